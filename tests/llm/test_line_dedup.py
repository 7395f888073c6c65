"""Test line deduplication against hand-computed cases, a line-by-line reference implementation and SQL."""

import random
import re

import pytest

from tallyhouse.llm import queries, queries_sql
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    get_executed_plan,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows, collect_sorted_rows


def reference_line_dedup(texts, width):
    seen = set()
    for text in texts:
        lines, removed = text.split("\n"), set()
        non_blank = [
            (number, line.strip(" \t\r"))
            for number, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for start in range(len(non_blank) - width + 1):
            line_numbers, window = zip(*non_blank[start : start + width])
            if window in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(window)
        yield "\n".join(
            line for number, line in enumerate(lines) if number not in removed
        ), len(removed)


def test_edge_cases_match_expected_values(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (2, "x\n a\r\n\nb\nc\nd\ny\nb\nc\nd"),
        (3, "a\nb\nc"),
        (3, "same id\nother\ntext"),
        (4, "a\nb"),
        (5, "z\nz\nz\nz\nz"),
        (6, "\n\n\n\n"),
        (7, ""),
        (8, None),
        (None, "a\nb\nc"),
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, rows),
        "lines",
        "Version",
        "repeats",
        "n_lines",
        "start",
        "filled",
    )
    cleaned = remove_repeated_lines(documents)
    assert_rows(
        cleaned.selectExpr(
            "doc_id",
            "text",
            "n_lines",
            "n_removed",
            "removed_spans.start",
            "removed_spans.stop",
        ),
        [
            *[(1, "a\nb\nc\nd", 4, 0, [], [])] * 2,
            (2, "x\ny", 10, 8, [1, 7], [6, 10]),
            (3, "", 3, 3, [0], [3]),
            (3, "same id\nother\ntext", 3, 0, [], []),
            (4, "a\nb", 2, 0, [], []),
            (5, "z", 5, 4, [1], [5]),
            (6, "\n\n\n\n", 5, 0, [], []),
            (7, "", 1, 0, [], []),
            (8, None, 0, 0, [], []),
            (None, "a\nb\nc", 3, 0, [], []),
        ],
    )
    assert set(collect_sorted_rows(cleaned, "lines", "Version", "repeats")) == {
        ("the caller's",) * 3
    }
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(cleaned))


@pytest.mark.parametrize("width", [1, 3])
def test_matches_reference_with_duplicate_lines_skew_and_long_text(spark, width):
    rng = random.Random(width)
    texts = [
        "\n".join(rng.choices(["a", "b ", "b", "c", "d", "é", ""], k=rng.randint(1, 9)))
        for _ in range(200)
    ]
    texts += [f"own {number}\nall\nrights\nreserved" for number in range(100)]
    texts.append(
        "\n".join(
            str(number % 40_000 if number % 5 else number) for number in range(100_000)
        )
    )
    cleaned = remove_repeated_lines(make_documents_df(spark, enumerate(texts)), width)
    expected = [
        (doc_id, *result)
        for doc_id, result in enumerate(reference_line_dedup(texts, width))
    ]
    assert_rows(cleaned.select("doc_id", "text", "n_removed"), expected)


def test_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_query_matches_sql(spark, data_dir):
    result = queries.repeated_lines_removed(spark, data_dir)
    assert_matches_sql(result, queries_sql.TEXTS_WITHOUT_REPEATED_LINES, data_dir)
