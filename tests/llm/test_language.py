"""Test hyperdimensional language profiles against a reference implementation and for held-out accuracy."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from tallyhouse.llm import queries
from tallyhouse.llm.language import (
    CHUNK_CHARACTERS,
    HypervectorSpace,
    fit_language_profiles,
)
from tallyhouse.llm.vectors import unit_length
from tallyhouse.runtime import create_small_df
from tests.llm.support import (
    get_executed_plan,
    random_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows,
    collect_records,
    collect_sorted_rows,
    read_table_rows,
)

# Synthetic languages, distinguished by their alphabets.
LETTERS = {"north": "etaoins", "south": "αβγδεζη", "west": "etaokuz"}


def make_examples_df(spark, *extra_rows):
    rows = [
        (lang, random_text(seed, 80, letters))
        for lang, letters in LETTERS.items()
        for seed in range(5)
    ]
    return create_small_df(spark, [*rows, *extra_rows], "lang string, text string")


def reference_bundle(space, *texts):
    trigram_counts = Counter()
    bundle = np.zeros(space.dimensions)
    for text in texts:
        code_points = [
            ord(char) if char.isalpha() else 32 for char in f" {text or ''} ".lower()
        ]
        trigram_counts.update(zip(code_points, code_points[1:], code_points[2:]))
    for (first, middle, last), count in trigram_counts.items():
        trigram_vector = (
            np.roll(space.letter(first), 2)
            * np.roll(space.letter(middle), 1)
            * space.letter(last)
        )
        bundle += (middle != 32) * float(round(4 * count**0.5)) * trigram_vector
    return bundle


def test_profiles_match_reference_bundle_at_any_length():
    long_text = (
        random_text(1, 90_000, LETTERS["north"])
        + " "
        + random_text(2, 90_000, LETTERS["west"])
    )
    chunk_boundary_texts = [long_text[: CHUNK_CHARACTERS + offset] for offset in (0, 1)]
    space = HypervectorSpace(64, seed=1)
    texts = [
        "The thé, THE 4 I",
        long_text,
        None,
        *chunk_boundary_texts,
        "12 -",
        "😀 東京",
    ]
    assert len(long_text) > 1_000_000
    assert np.array_equal(
        space.profiles(pa.array(texts)),
        [reference_bundle(space, text) for text in texts],
    )


def test_prototypes_and_cosine_scores_match_reference(spark):
    model = fit_language_profiles(make_examples_df(spark), 256, seed=3)
    space = HypervectorSpace(256, seed=3)
    prototypes = np.array(
        [
            reference_bundle(
                space, *[random_text(seed, 80, letters) for seed in range(5)]
            )
            for letters in LETTERS.values()
        ]
    )
    assert np.array_equal(model.prototypes, prototypes)
    texts = [
        random_text(seed, 1 + 9 * seed, "etaoinskuzαβγ"[seed:]) for seed in range(12)
    ]
    cosines = (
        unit_length(np.array([reference_bundle(space, text) for text in texts]))
        @ unit_length(prototypes).T
    )
    expected = [
        (doc_id, [*LETTERS][scores.argmax()], max(float(scores.max()), 0.0))
        for doc_id, scores in enumerate(cosines)
    ]
    assert_rows(
        model.identify(make_documents_df(spark, enumerate(texts))).drop("text"),
        expected,
    )


def test_handles_edge_cases(spark):
    duplicate_examples = [
        ("zenith", random_text(seed, 80, LETTERS["west"])) for seed in range(5)
    ]
    model = fit_language_profiles(
        make_examples_df(
            spark,
            (None, "unmarked"),
            ("mute", "123"),
            ("mute", None),
            *duplicate_examples,
        )
    )
    assert model.languages == ("north", "south", "west", "zenith")
    mostly_south = (
        random_text(9, 3_000, LETTERS["north"])
        + " "
        + random_text(9, 150_000, LETTERS["south"])
    )
    cases = [
        (1, random_text(7, 40, LETTERS["north"]).upper(), "north"),
        *[(2, random_text(8, 40, LETTERS["west"]), "west")] * 2,
        (None, mostly_south, "south"),
        *[(3, None, "und"), (4, "", "und"), (5, "42 !?", "und")],
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, [case[:2] for case in cases]),
        "verdict",
        "score",
        "lang_pred",
    )
    predictions = model.identify(documents)
    assert_rows(
        predictions.selectExpr(
            "doc_id",
            "lang_pred",
            "if(lang_pred = 'und', score = 0, score > 0.3)",
            "verdict",
        ),
        [(doc_id, lang, True, "the caller's") for doc_id, _, lang in cases],
    )
    plan = get_executed_plan(predictions.filter("score > 0.1"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_prototypes_do_not_depend_on_partitioning(spark):
    single_partition, multi_partition = (
        fit_language_profiles(make_examples_df(spark).repartition(count), 256)
        for count in (1, 5)
    )
    assert np.array_equal(single_partition.prototypes, multi_partition.prototypes)


def test_empty_tables(spark):
    model = fit_language_profiles(make_examples_df(spark).limit(0))
    assert collect_sorted_rows(
        model.identify(make_documents_df(spark, [(1, "word")])), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert model.identify(make_documents_df(spark, [])).collect() == []


def test_held_out_accuracy(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data_dir, "documents")
    }
    predictions = collect_records(queries.predicted_languages(spark, data_dir))
    assert sorted(row["doc_id"] for row in predictions) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in predictions
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        >= 0.98
    )
