"""Test the corpus pipeline stage by stage on synthetic documents and end to end on the sample data."""

from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.runtime import materialise, create_small_df
from tests.llm.support import reference_token_ids, random_text, with_conflicting_columns
from tests.support import collect_records, collect_sorted_rows, read_table_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FOOTER = "\nthis site\nis in the hands\nof its readers"

EDGE_CASE_ROWS = [
    (900, None, None, None, None),
    (901, "", "en", None, 0),
    (None, random_text(0, 50), "en", "a", 1),
]


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = {
        i: "\n".join(random_text(10 * i + line, 40) for line in range(3))
        for i in range(1, 61)
    }
    texts = clean_texts | {
        100: "12345 678",
        101: random_text(1, 60, "αβγδεζη"),
        102: clean_texts[1],
        103: random_text(2, 90) + FOOTER,
        104: random_text(3, 90) + FOOTER,
        105: random_text(4, 20_000),
        106: random_text(4, 20_000) + " end",
    }
    rows = [
        (i, text, None if i == 101 else "en", "hot" if i <= 48 else f"s{i % 3}", 0)
        for i, text in texts.items()
    ]
    docs, outputs = (
        create_small_df(spark, [*rows, rows[59], *EDGE_CASE_ROWS], DOCUMENTS_SCHEMA),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise(
            stage(
                spark,
                with_conflicting_columns(docs, "score", "slot", "n_removed", "row"),
                "",
            ),
            name,
        )
        assert tuple(docs.columns) == corpus_pipeline.DOCUMENT
        outputs[name] = {row["doc_id"]: row for row in collect_records(docs)}
    assert (
        texts.keys() - outputs["language_id"].keys() == {100, 101}
        and outputs["language_id"].keys() < texts.keys()
    )
    assert outputs["language_id"].keys() - outputs["line_dedup"].keys() == {102}
    assert [outputs["line_dedup"][i]["text"] for i in (103, 104)] == [
        texts[103],
        random_text(3, 90),
    ]
    assert all(
        row["n_chars"] == len(row["text"]) for row in outputs["line_dedup"].values()
    )
    assert outputs["line_dedup"].keys() - outputs["simhash_dedup"].keys() == {106}
    # A quarter of 18 blocks rounds up to 5. The hot source also gets the next slot, the last before another source is exhausted.
    assert Counter(row["source"] for row in collect_records(docs)) == {
        "hot": 6 * 4,
        "s0": 5,
        "s1": 5,
        "s2": 5,
    }

    conflicting_df = with_conflicting_columns(
        docs, "slot", "start", "ids", "offset", "name"
    )
    pieces = collect_records(corpus_pipeline.pack_sequences(spark, conflicting_df, ""))
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece["doc_id"]] += piece["length"]
    assert token_counts == {
        i: len(reference_token_ids(row["text"])) + 1
        for i, row in outputs["source_mixing"].items()
    }
    first_piece = min(pieces, key=lambda piece: (piece["sequence_id"], piece["offset"]))
    assert first_piece["doc_id"] == next(iter(outputs["source_mixing"]))


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", []),
        ("line_dedup", [900, 900, 901]),
        ("simhash_dedup", [900]),
        ("source_mixing", [900, 900, 901]),
        ("packing", [900, 900, 901]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    result = collect_records(
        stage(
            spark,
            create_small_df(
                spark, [*EDGE_CASE_ROWS, EDGE_CASE_ROWS[0]], DOCUMENTS_SCHEMA
            ),
            "",
        )
    )
    assert sorted(row["doc_id"] for row in result) == kept
    assert (
        stage(spark, create_small_df(spark, [], DOCUMENTS_SCHEMA), "").collect() == []
    )


def test_language_filter_is_consistent_across_text_lengths(spark):
    training_rows = [(i, random_text(i, 200), "en") for i in range(20)]
    unknown_rows = [
        (200 + length, random_text(0, 40, "αβγδεζη")[:length], None)
        for length in (2, 63, 64, 200)
    ]
    test_rows = [
        (100, random_text(0, 3), "en"),
        (101, random_text(0, 40)[:63], None),
        (102, random_text(0, 40), None),
        *unknown_rows,
    ]
    docs = create_small_df(
        spark,
        [(*row, "web", len(row[1])) for row in training_rows + test_rows],
        DOCUMENTS_SCHEMA,
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, "").filter(
        "doc_id >= 100"
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "lang") == [
        (100, "en"),
        (101, "en"),
        (102, "en"),
    ]


def test_stages_chain_without_materialising_and_packing_preserves_mixture_order(spark):
    rows = [(i, random_text(i, 12), "en", f"s{i % 3}", 0) for i in range(60)]
    docs = create_small_df(spark, rows[:30], DOCUMENTS_SCHEMA).union(
        create_small_df(spark, rows[30:], DOCUMENTS_SCHEMA)
    )
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    mixed_df = corpus_pipeline.mix_to_target_weights(
        spark, docs, "", {"s0": 5, "s1": 2}
    )
    mixed_rows = collect_records(mixed_df)
    assert Counter(row["source"] for row in mixed_rows) == {"s0": 20, "s1": 8}
    # All documents fit in one sequence, so the offsets depend only on input order.
    pieces = collect_sorted_rows(
        corpus_pipeline.pack_sequences(spark, mixed_df, ""),
        "sequence_id",
        "offset",
        "doc_id",
    )
    assert [doc_id for *_, doc_id in pieces] == [row["doc_id"] for row in mixed_rows]


def test_mixing_respects_token_weights_with_skewed_text_lengths(spark):
    rows = [
        (i, random_text(i, 10 if i % 4 else 80), "en", "short" if i % 4 else "long", 0)
        for i in range(400)
    ]
    docs = create_small_df(spark, [*rows, *EDGE_CASE_ROWS], DOCUMENTS_SCHEMA)
    token_counts = Counter()
    for row in collect_records(
        corpus_pipeline.mix_to_target_weights(
            spark, docs, "", {"short": 1, "long": 1}, by_tokens=True
        )
    ):
        token_counts[row["source"]] += len(reference_token_ids(row["text"])) + 1
    assert token_counts.keys() == {"short", "long"}
    assert token_counts["short"] == sum(
        len(reference_token_ids(text)) + 1
        for _, text, _, source, _ in rows
        if source == "short"
    )
    assert token_counts["long"] == pytest.approx(token_counts["short"], rel=0.1)


def test_full_pipeline_removes_duplicates_and_retains_most_documents(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    packed_ids = {
        piece["doc_id"]
        for piece in collect_records(corpus_pipeline.run(spark, data_dir))
    }
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > 0.85 * len(texts)
    )
