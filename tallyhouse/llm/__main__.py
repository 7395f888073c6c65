"""Run a ready-made corpus query from the command line."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tallyhouse.llm import queries
from tallyhouse.runtime import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.predicted_languages,
        queries.quality_scores,
        queries.repeated_lines_removed,
        queries.repeated_substrings_removed,
        queries.text_near_duplicates,
        queries.embedding_near_duplicates,
        queries.nearest_neighbours,
        queries.source_mixture,
        queries.packed_pieces,
        queries.formatted_turns,
        queries.document_fingerprints,
        queries.document_proofs,
        queries.benchmark_matches,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="tallyhouse.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--data", required=True, help="folder with the corpus tables")
    parser.add_argument(
        "--save",
        help="new Parquet folder for the result; without it the first rows are shown",
    )
    arguments = parser.parse_args(argv)
    result = QUERIES[arguments.query](build_session(arguments.query), arguments.data)
    if arguments.save:
        result.write.mode("errorifexists").parquet(arguments.save)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
