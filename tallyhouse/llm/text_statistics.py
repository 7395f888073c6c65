"""Language-agnostic text statistics for distinguishing prose from spam, menus and other low-quality content."""

from __future__ import annotations

import operator
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnLike
from tallyhouse.llm.batches import (
    to_list_array,
    map_characters,
    one_by_one,
    chunk_texts,
)

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "upper_case_share",
    "digit_share",
    "punctuation_per_word",
    "symbol_share",
    "short_word_share",
    "vocabulary_growth",
    "echoed_word_share",
    "repeated_line_share",
    "finished_line_share",
    "compression_ratio",
)

SENTENCE_ENDS = (".", "!", "?", "…", "。", "！", "？", "।", "؟")
PUNCTUATION = frozenset((*SENTENCE_ENDS, ",", ";", ":", "，", "、", "،"))
SHORT_WORD_LENGTH = 3

# Approximate chunk size for long texts. Chunking bounds the working set and does not affect the result.
CHUNK_CHARACTERS = 1 << 18

_LOWER, _UPPER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = _KINDS = range(6)
_WORD_AND_LINE_COUNTS = 9

# The delimiters used by str.split and str.splitlines.
_WORD_END = re.compile(r"\s")
_LINE_END = re.compile(r"[\n\r\v\f\x1c-\x1e\x85\u2028\u2029]")


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isdigit():
        return _DIGIT
    if character.isspace():
        return _SPACE
    return _PUNCTUATION if character in PUNCTUATION else _SYMBOL


def _chunk_at_boundaries(boundary: re.Pattern, text: str) -> Iterator[str]:
    start = 0
    while match := boundary.search(text, start + CHUNK_CHARACTERS):
        yield text[start : match.end()]
        start = match.end()
    yield text[start:]


def _word_counts(text: str) -> tuple[int, ...]:
    total = 0
    short = 0
    adjacent_repeats = 0
    distinct = set()
    previous = [None]
    for words in map(str.split, _chunk_at_boundaries(_WORD_END, text)):
        total += len(words)
        short += np.count_nonzero(
            np.fromiter(map(len, words), np.int64, len(words)) <= SHORT_WORD_LENGTH
        )
        adjacent_repeats += sum(map(operator.eq, words, previous + words))
        distinct.update(words)
        previous = words[-1:] or previous
    return total, short, len(distinct), adjacent_repeats


def _line_counts(text: str) -> tuple[int, ...]:
    total, terminated, distinct = 0, 0, set()
    for chunk in _chunk_at_boundaries(_LINE_END, text):
        lines = [line for line in map(str.strip, chunk.splitlines()) if line]
        total += len(lines)
        terminated += sum(line.endswith(SENTENCE_ENDS) for line in lines)
        distinct.update(lines)
    return total, total - len(distinct), terminated


def _word_and_line_counts(text: str) -> tuple[int, ...]:
    encoded = text.encode()
    return (
        *_word_counts(text),
        *_line_counts(text),
        len(encoded),
        min(len(zlib.compress(encoded, 1)), len(encoded)),
    )


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    char_counts = np.zeros((len(texts), len(_KINDS)))
    counts = np.zeros((len(texts), _WORD_AND_LINE_COUNTS))
    for chunks in chunk_texts(one_by_one(texts), CHUNK_CHARACTERS):
        row_offsets = np.arange(len(chunks.rows)) * len(_KINDS)
        bins = np.repeat(row_offsets, chunks.lengths) + map_characters(
            "".join(chunks.parts), _classify_character
        )
        char_counts[chunks.rows] += np.bincount(
            bins, minlength=len(chunks.rows) * len(_KINDS)
        ).reshape(-1, len(_KINDS))
    for row, text in enumerate(one_by_one(texts)):
        counts[row] = _word_and_line_counts(text or "")

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    (
        words,
        short,
        distinct,
        adjacent_repeats,
        lines,
        duplicate_lines,
        terminated,
        raw_size,
        compressed_size,
    ) = counts.T
    non_whitespace = char_counts.sum(axis=1) - char_counts[:, _SPACE]
    values = {
        "log_words": np.log1p(words),
        "log_word_length": np.log1p(safe_divide(non_whitespace, words)),
        "log_line_length": np.log1p(safe_divide(words, lines)),
        "upper_case_share": safe_divide(
            char_counts[:, _UPPER], char_counts[:, _UPPER] + char_counts[:, _LOWER]
        ),
        "digit_share": safe_divide(char_counts[:, _DIGIT], non_whitespace),
        "punctuation_per_word": np.log1p(
            safe_divide(char_counts[:, _PUNCTUATION], words)
        ),
        "symbol_share": safe_divide(char_counts[:, _SYMBOL], non_whitespace),
        "short_word_share": safe_divide(short, words),
        "vocabulary_growth": safe_divide(np.log2(1 + distinct), np.log2(1 + words)),
        "echoed_word_share": safe_divide(adjacent_repeats, words),
        "repeated_line_share": safe_divide(duplicate_lines, lines),
        "finished_line_share": safe_divide(terminated, lines),
        "compression_ratio": safe_divide(compressed_size, raw_size),
    }
    return np.column_stack([values[name] for name in STATISTICS])


def text_statistics(text: ColumnLike) -> Column:
    """Compute ``STATISTICS`` over the full text as an array of finite doubles, all 0 for a null or empty text."""

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return to_list_array(
            _compute_statistics(texts).ravel(), np.full(len(texts), len(STATISTICS))
        )

    return statistics(F.make_valid_utf8(text))
