"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import string
from collections.abc import Iterable, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.batches import list_lengths, lengths_to_offsets

# The vocabulary file is sent to every executor, so its size is capped.
MAX_VOCABULARY_BYTES = 128 << 20

# Latin-1 letters and common trailing punctuation.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
TRAILING_MARKS = '.,;:!?)"#$%&*'

_PLAIN_WORD = f"^[{LETTERS}]+[{TRAILING_MARKS}]*$"
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_STRINGS_PER_BATCH = 512

# Covers every letter, trailing mark and ASCII whitespace character, plus digits, an apostrophe and non-Latin scripts.
_PROBE_TEXT = " The  naïve\tFOX's\n\n42nd\r\nleap\vof\f3.5m, 東京 ΟΔΟΣ " + " ".join(
    f"{letter}an{letter}{mark} {letter}{mark}{mark}"
    for letter in LETTERS
    for mark in TRAILING_MARKS
)


def read_vocabulary(filename: str, directory: str | None = None) -> str:
    """Read a vocabulary file from ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    path = Path(directory or os.environ["TOKENIZER_DIR"]) / filename
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} has more than {MAX_VOCABULARY_BYTES} bytes.")
    return path.read_text(encoding="utf-8")


def _concat_id_lists(batches: Iterable[Sequence[Sequence[int]]]) -> pa.ListArray:
    return pa.chunked_array(
        [pa.array(batch, _TOKEN_IDS_TYPE) for batch in batches], _TOKEN_IDS_TYPE
    ).combine_chunks()


def _joined(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups of the given sizes."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(lengths_to_offsets(group_sizes)), lists.values
    )


class TextEncoder:
    """Encodes batches of texts as token ids, without adding special tokens.

    If the tokenizer ignores case and whitespace and splits letters from punctuation, a word's ids do not
    depend on its context. Each distinct word is then encoded only once per batch, which is several times
    faster. A probe text checks whether this fast path applies; otherwise texts are encoded whole.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.by_word = False
        if tokenizer.normalizer and tokenizer.pre_tokenizer:
            self._spelling = {
                ord(letter): self._as_the_model_sees(letter) for letter in LETTERS
            }
            self.by_word = self._encode_by_word(
                pa.array([_PROBE_TEXT])
            ) == self._encode_whole(pa.array([_PROBE_TEXT]))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        return (self._encode_by_word if self.by_word else self._encode_whole)(
            texts.fill_null("")
        )

    def _as_the_model_sees(self, letter: str) -> str:
        parts = self._tokenizer.pre_tokenizer.pre_tokenize_str(
            self._tokenizer.normalizer.normalize_str(letter)
        )
        return "".join(part for part, _ in parts)

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        distinct = texts.dictionary_encode()
        encode = self._tokenizer.encode_batch_fast
        batches = batched(
            distinct.dictionary.to_numpy(zero_copy_only=False), _STRINGS_PER_BATCH
        )
        ids = _concat_id_lists(
            [encoding.ids for encoding in encode(batch, add_special_tokens=False)]
            for batch in batches
        )
        return ids.take(distinct.indices)

    def _encode_stems(self, stems: pa.Array) -> pa.ListArray:
        """Encode runs of ``LETTERS`` directly with the tokenizer's model, since they need no splitting."""
        distinct = pc.utf8_lower(stems).dictionary_encode()
        tokenize = self._tokenizer.model.tokenize
        normalised = (
            stem.translate(self._spelling)
            for stem in distinct.dictionary.to_numpy(zero_copy_only=False)
        )
        batches = batched(normalised, _STRINGS_PER_BATCH)
        ids = _concat_id_lists(
            [[token.id for token in tokenize(stem)] for stem in batch]
            for batch in batches
        )
        return ids.take(distinct.indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        stem_ids = self._encode_stems(
            pc.if_else(is_plain, pc.utf8_rtrim(words, TRAILING_MARKS), "")
        )
        remainder_ids = self._encode_whole(
            pc.if_else(is_plain, pc.utf8_ltrim(words, LETTERS), words)
        )
        interleaved_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        return _joined(
            pa.concat_arrays([stem_ids, remainder_ids]).take(interleaved_indices),
            np.full(len(words), 2),
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts)
        word_counts = list_lengths(words)
        words = words.flatten().dictionary_encode()
        return _joined(
            self._encode_words(words.dictionary).take(words.indices), word_counts
        )
