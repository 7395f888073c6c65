"""Language identification with hyperdimensional profiles.

Each letter maps to a random vector of 1 and -1. A trigram *binds* its letters by multiplying their vectors,
each rotated by its position. A text *bundles* its trigrams by summing their vectors. A language's prototype is the
bundle of all its training texts, and each text is assigned the language with the highest cosine similarity.

Trigrams are weighted by the square root of their frequency, so repeated words and heavily duplicated
documents do not dominate a profile. Weights are integers, so sums are exact regardless of order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import TextChunks, map_characters, one_by_one, chunk_texts
from tallyhouse.llm.tables import unique_column_name

UNDETERMINED = "und"

# Maximum total number of values across all prototypes, since they are collected and broadcast.
MAX_PROTOTYPE_CELLS = 8_000_000

# Chunk size for counting trigrams. For longer texts, counts are summed across chunks before weighting.
CHUNK_CHARACTERS = 1 << 18

_PROFILES_PER_BATCH = 512
_TRIGRAMS_PER_BATCH = 512
_LETTER_BITS = 21
_SPACE_CODE = ord(" ")


def _letter_code(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else _SPACE_CODE


def _chunk_padded_texts(texts: pa.Array, chunk_size: int) -> Iterator[TextChunks]:
    return chunk_texts(
        (text and f" {text} " for text in one_by_one(texts)), chunk_size, overlap=2
    )


@dataclass(frozen=True)
class _TrigramCounts:
    """Sparse trigram counts per owner (a text or language), sorted by their index into ``trigrams``."""

    trigrams: np.ndarray
    index: np.ndarray
    owner: np.ndarray
    count: np.ndarray


def _count_trigrams(chunks: TextChunks, owner_ids: np.ndarray) -> _TrigramCounts:
    """Count the trigrams centred on each letter, per owner. Non-letters are treated as spaces."""
    letters = map_characters("".join(chunks.parts), _letter_code)
    is_centre = letters != _SPACE_CODE
    ends = np.cumsum(chunks.lengths)
    is_centre[ends - 1] = is_centre[ends - chunks.lengths] = False
    packed = (
        letters[:-2] << 2 * _LETTER_BITS | letters[1:-1] << _LETTER_BITS | letters[2:]
    )[is_centre[1:-1]]
    encoded = pa.array(packed).dictionary_encode()
    num_owners = int(owner_ids.max()) + 1
    keys = (
        encoded.indices.to_numpy().astype(np.int64) * num_owners
        + np.repeat(owner_ids, chunks.lengths)[is_centre]
    )
    keys, counts = np.unique(
        keys.astype(np.min_scalar_type(len(packed) * num_owners)), return_counts=True
    )
    return _TrigramCounts(
        encoded.dictionary.to_numpy(),
        *np.divmod(keys.astype(np.int64), num_owners),
        counts,
    )


def _count_trigrams_chunked(text: pa.Array) -> _TrigramCounts:
    """Count the trigrams of a single text, one chunk at a time."""
    trigrams = counts = np.empty(0, np.int64)
    for chunks in _chunk_padded_texts(text, CHUNK_CHARACTERS):
        chunk_counts = _count_trigrams(chunks, chunks.rows)
        trigrams, index = np.unique(
            np.append(trigrams, chunk_counts.trigrams[chunk_counts.index]),
            return_inverse=True,
        )
        counts = np.bincount(index, np.append(counts, chunk_counts.count))
    return _TrigramCounts(
        trigrams, np.arange(len(trigrams)), np.zeros_like(trigrams), counts
    )


class HypervectorSpace:
    """Letter and trigram hypervectors, generated from the seed so they never need to be stored or broadcast."""

    def __init__(self, dimensions: int, seed: int):
        self.dimensions, self.seed = dimensions, seed
        self._letters: dict[int, np.ndarray] = {}

    def letter(self, code_point: int) -> np.ndarray:
        """Return the random vector for a letter."""
        if code_point not in self._letters:
            rng = np.random.default_rng([self.seed, code_point])
            self._letters[code_point] = rng.choice(
                np.array([-1, 1], np.int8), self.dimensions
            )
        return self._letters[code_point]

    def bundle(
        self, counts: _TrigramCounts, num_owners: int, dtype: type
    ) -> np.ndarray:
        """Return the weighted sum of trigram vectors for each owner."""
        bundles = np.zeros((num_owners, self.dimensions), dtype)
        position_lookups = []
        for position in range(3):
            letters = (counts.trigrams >> position * _LETTER_BITS) % 2**_LETTER_BITS
            alphabet, indices = np.unique(letters, return_inverse=True)
            vectors = np.array(
                [self.letter(code) for code in alphabet.tolist()]
            ).reshape(-1, self.dimensions)
            position_lookups.append((np.roll(vectors, position, axis=1), indices))
        for start in range(0, len(counts.trigrams), _TRIGRAMS_PER_BATCH):
            last, middle, first = (
                rotated[indices[start : start + _TRIGRAMS_PER_BATCH]]
                for rotated, indices in position_lookups
            )
            entries = slice(
                *np.searchsorted(counts.index, [start, start + _TRIGRAMS_PER_BATCH])
            )
            weights = np.zeros((num_owners, len(first)), dtype)
            weights[counts.owner[entries], counts.index[entries] - start] = np.rint(
                4 * np.sqrt(counts.count[entries])
            )
            bundles += weights @ (first * middle * last).astype(dtype)
        return bundles

    def profiles(self, texts: pa.Array) -> np.ndarray:
        """Return the bundled trigram vector for each text, or a zero vector if it has no letters."""
        profiles = np.zeros((len(texts), self.dimensions))
        is_long = pc.utf8_length(texts).fill_null(0).to_numpy() > CHUNK_CHARACTERS
        short_rows = np.flatnonzero(~is_long)
        for chunks in _chunk_padded_texts(texts.take(short_rows), CHUNK_CHARACTERS):
            counts = _count_trigrams(chunks, np.arange(len(chunks.rows)))
            profiles[short_rows[chunks.rows]] = self.bundle(
                counts, len(chunks.rows), np.float32
            )
        for row in np.flatnonzero(is_long):
            profiles[row] = self.bundle(
                _count_trigrams_chunked(texts[row : row + 1]), 1, np.float64
            )[0]
        return profiles


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype per language, in alphabetical order."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    seed: int

    def _nearest(self, profiles: np.ndarray) -> pa.StructArray:
        norms = np.outer(
            np.linalg.norm(profiles, axis=1), np.linalg.norm(self.prototypes, axis=1)
        )
        cosines = np.divide(
            profiles @ self.prototypes.T,
            norms,
            out=np.full(norms.shape, -np.inf),
            where=norms > 0,
        )
        # Fall back to UNDETERMINED only when cosine similarity is undefined for every language.
        cosines = np.column_stack([cosines, np.full(len(profiles), -2.0)])
        labels = pa.array([*self.languages, UNDETERMINED]).take(cosines.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, cosines.max(axis=1).clip(0, 1)], ["lang_pred", "score"]
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the predicted language of ``text``, and ``score``, its cosine similarity floored at 0.

        Ties are broken alphabetically. Texts that are null or have no letters get ``und`` and a score of 0,
        as do all texts if the model has no languages. Rows are classified independently, without a shuffle.
        These two columns are replaced if present, and all others are preserved. Duplicate rows get identical
        results, and empty input gives empty output. A text may be of any length that fits in one task.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (self.languages, self.prototypes, self.seed)
        )

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = LanguageProfiles(*broadcast_model.value)
            space = HypervectorSpace(model.prototypes.shape[1], model.seed)
            for texts in batches:
                sub_batches = [
                    texts.slice(start, _PROFILES_PER_BATCH)
                    for start in range(0, len(texts) or 1, _PROFILES_PER_BATCH)
                ]
                yield pa.concat_arrays(
                    [
                        model._nearest(space.profiles(sub_batch))
                        for sub_batch in sub_batches
                    ]
                )

        prediction_col = unique_column_name(documents, "verdict")
        # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on its result.
        predictions = documents.withColumn(
            prediction_col,
            predict_language.asNondeterministic()(F.make_valid_utf8("text")),
        )
        return predictions.withColumns(
            {name: F.col(prediction_col)[name] for name in ("lang_pred", "score")}
        ).drop(prediction_col)


def _count_trigrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        for chunks in _chunk_padded_texts(batch["text"], 4 * CHUNK_CHARACTERS):
            counts = _count_trigrams(chunks, languages.indices.to_numpy()[chunks.rows])
            columns = [
                languages.dictionary.take(counts.owner),
                counts.trigrams[counts.index],
                counts.count,
            ]
            yield pa.record_batch(columns, ["lang", "trigram", "count"])


def _partial_prototypes(
    batches: Iterator[pa.RecordBatch], space: HypervectorSpace
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        entries = (
            np.arange(len(batch)),
            languages.indices.to_numpy(),
            batch["count"].to_numpy(),
        )
        bundles = space.bundle(
            _TrigramCounts(batch["trigram"].to_numpy(), *entries),
            len(languages.dictionary),
            np.float64,
        )
        language_indices, dimension_indices = np.indices(bundles.shape).reshape(2, -1)
        columns = [
            languages.dictionary.take(language_indices),
            dimension_indices,
            bundles.ravel(),
        ]
        yield pa.record_batch(columns, ["lang", "dimension", "value"])


def fit_language_profiles(
    examples: DataFrame, dimensions: int = 2048, seed: int = 0
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` using the full ``text`` of every example.

    Trigrams are counted map-side before the shuffle, so a dominant language does not become a hot key.
    Rows with no language or no letters are ignored, and duplicate rows are counted each time they occur.
    More dimensions separate more, and more similar, languages; cosine similarity noise is 1 / sqrt(dimensions).
    """
    counts = (
        examples.select(
            *[F.make_valid_utf8(name).alias(name) for name in ("lang", "text")]
        )
        .dropna()
        .mapInArrow(
            _count_trigrams_by_language, "lang string, trigram bigint, count bigint"
        )
        .groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
    )
    bundle_trigrams = partial(
        _partial_prototypes, space=HypervectorSpace(dimensions, seed)
    )
    components = (
        counts.mapInArrow(
            bundle_trigrams, "lang string, dimension bigint, value double"
        )
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
    )
    ordered_values = F.sort_array(F.collect_list(F.struct("dimension", "value")))[
        "value"
    ]
    max_languages = MAX_PROTOTYPE_CELLS // dimensions
    rows = (
        components.groupBy("lang")
        .agg(ordered_values.alias("prototype"))
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(rows) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages do not fit in {dimensions} dimensions each."
        )
    prototypes = np.array([row.prototype for row in rows]).reshape(-1, dimensions)
    return LanguageProfiles(tuple(row.lang for row in rows), prototypes, seed)
