"""Test Pfair mixing against its lag bound and a slot-by-slot reference scheduler."""

import hashlib
import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import mixing, pfair, queries
from tallyhouse.runtime import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import collect_records, collect_sorted_rows, read_table_rows


def make_sources_df(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return create_small_df(spark, enumerate(sources), "doc_id bigint, source string")


def reference_schedule(weights, num_slots):
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    scheduled = Counter()
    for slot in range(num_slots):
        released = [name for name in shares if scheduled[name] // shares[name] <= slot]
        selected = min(
            released,
            key=lambda name: (math.ceil((scheduled[name] + 1) / shares[name]), name),
        )
        yield selected, scheduled[selected]
        scheduled[selected] += 1
        assert all(
            abs(scheduled[name] - share * (slot + 1)) < 1
            for name, share in shares.items()
        )


@settings(deadline=None)
@given(st.dictionaries(st.sampled_from("abcdefg"), st.integers(1, 20), min_size=1))
def test_lag_stays_below_one_block_over_a_period(quotas):
    assert list(pfair.earliest_deadline_first(quotas)) == list(
        reference_schedule(quotas, sum(quotas.values()))
    )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.sampled_from("abcdefghi"), st.integers(1, 40) | st.integers(1, 3), min_size=1
    ),
    st.integers(1, 30),
)
def test_segment_can_start_at_any_slot(quotas, length):
    period = sum(quotas.values())
    expected = list(reference_schedule(quotas, period + length))
    for start in range(period):
        pending = pfair.pending_blocks(quotas, pfair.open_blocks(quotas, 0, start))
        assert (
            list(pfair.earliest_deadline_first(quotas, start, start + length, pending))
            == expected[start:][:length]
        )


@pytest.mark.parametrize("segment_slots", [1, 97, 5_000])
def test_schedule_does_not_depend_on_segment_size(spark, segment_slots):
    quotas = {
        "hot": 701,
        "big": 333,
        "even": 250,
        "twin": 250,
        "few": 7,
        "fewer": 3,
        "rare": 1,
        "": 1,
        "scarce": 2,
    }
    schedule = pfair.build_schedule(spark, quotas, 2_000, segment_slots)
    expected = [
        (slot, *block) for slot, block in enumerate(reference_schedule(quotas, 2_000))
    ]
    assert collect_sorted_rows(schedule, "slot", "name", "block") == expected


def test_weights_with_very_long_period_are_not_rounded(spark):
    weights = {"a": 1 / 3, "b": math.pi / 10, "c": 1e-30}
    mixed = collect_records(
        mixing.mix_sources(
            make_sources_df(spark, {"a": 300, "b": 90, "c": 5}),
            weights,
            1,
            segment_slots=16,
        )
    )
    exact_weights = {name: Fraction(str(weight)) for name, weight in weights.items()}
    slots = {
        block: slot for slot, block in enumerate(reference_schedule(exact_weights, 396))
    }
    assert len(mixed) == 395
    for row in mixed:
        assert row["slot"] == slots.get((row["source"], row["block"]))
    assert sorted(row["slot"] for row in mixed if row["in_mixture"]) == list(
        range(slots["b", 90])
    )


def test_mixes_source_with_invalid_utf8_name(spark):
    # Synthetic source name containing an invalid UTF-8 byte.
    documents = spark.range(16).selectExpr(
        "id AS doc_id", "if(id < 8, 'a', cast(X'62FF' AS string)) AS source"
    )
    assert (
        collect_sorted_rows(mixing.mix_sources(documents), "in_mixture")
        == [(True,)] * 16
    )


def test_quotas_are_exact():
    assert mixing.integer_quotas({"a": 0.5, "b": 0.3, "c": 0.2, "d": 0}) == {
        "a": 5,
        "b": 3,
        "c": 2,
    }
    assert mixing.integer_quotas({"a": 10**9, "b": 10**9, "c": 1}) == {
        "a": 10**9,
        "b": 10**9,
        "c": 1,
    }
    assert mixing.capped_weights({"a": 80, "b": 15, "c": 5}, max_share=0.5) == {
        "a": 50,
        "b": 15,
        "c": 5,
    }


def test_mixture_ends_when_a_source_is_exhausted(spark):
    documents = make_sources_df(spark, {"a": 500, "b": 41, "c": 90, "unwanted": 3})
    weights = {"a": 5, "b": 3, "c": 2}
    mixed = collect_records(
        mixing.mix_sources(documents, weights | {"absent": 9}, block_documents=2)
    )
    slots = {block: slot for slot, block in enumerate(reference_schedule(weights, 600))}
    assert sorted(row["doc_id"] for row in mixed) == list(range(634))
    for row in mixed:
        assert row["slot"] == slots.get((row["source"], row["block"]))
        assert row["in_mixture"] == (
            row["source"] != "unwanted" and row["slot"] < slots["b", 21]
        )
        assert row["slot"] is None or row["release"] <= row["slot"] < row["deadline"]
    repartitioned = mixing.mix_sources(
        documents.repartition(7), weights, block_documents=2
    )
    assert collect_sorted_rows(repartitioned, "doc_id", "slot") == sorted(
        (row["doc_id"], row["slot"]) for row in mixed
    )


def test_weights_can_apply_to_tokens_instead_of_documents(spark):
    rng = random.Random(3)
    weights = {"books": 1, "chat": 2}
    rows = [
        (
            (i, "chat", rng.randint(1, 60))
            if i % 5
            else (i, "books", rng.randint(200, 900))
        )
        for i in range(600)
    ]
    rows += [
        (600, "chat", None),
        (601, "chat", -4),
        (602, "books", 9_000),
        (7, "chat", 55),
    ]
    documents = with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, source string, tokens int"),
        "size",
        "reached",
    )
    mixed = mixing.mix_sources(documents.repartition(5), weights, size="tokens")

    keyed_rows = [
        (hashlib.md5(f"0:{i}".encode()).hexdigest(), i, max(size or 0, 1), source)
        for i, source, size in rows
    ]
    block_size = 4 * (sum(size for _, _, size, _ in keyed_rows) // len(keyed_rows))
    slots = {
        block: slot for slot, block in enumerate(reference_schedule(weights, 1_000))
    }
    assignments, offsets = [], Counter()
    for _, doc_id, size, source in sorted(keyed_rows):
        assignments.append(
            (slots[source, offsets[source] // block_size], doc_id, source, size)
        )
        offsets[source] += size
    end = slots["chat", math.ceil(offsets["chat"] / block_size)]
    assert collect_sorted_rows(mixed, "slot", "doc_id", "in_mixture") == sorted(
        (slot, i, slot < end) for slot, i, *_ in assignments
    )
    for source, weight in weights.items():
        token_counts = [
            size
            for slot, _, doc_source, size in assignments
            if doc_source == source and slot < end
        ]
        assert (
            -block_size
            < sum(token_counts) - end * block_size * weight / 3
            < block_size + max(token_counts)
        )


def test_default_weights_cap_only_the_dominant_source(spark):
    sizes = {"hot": 400, None: 1, **{f"small {number}": 40 for number in range(15)}}
    documents = make_sources_df(spark, sizes).union(
        create_small_df(spark, [(None, ""), (400, None)], "a long, b string")
    )
    mixed = collect_records(
        mixing.mix_sources(
            with_conflicting_columns(
                documents, "name", "slot", "block", "row_no", "_block"
            )
        )
    )
    assert len(mixed) == 1_003
    # The cap is 26 blocks (10% of 251, rounded up); "hot" also gets the last slot before another source is exhausted.
    assert Counter(row["source"] for row in mixed if row["in_mixture"]) == sizes | {
        "hot": 27 * 4,
        None: 2,
        "": 1,
    }


def test_empty_input_and_invalid_weights(spark):
    assert mixing.mix_sources(make_sources_df(spark, {})).collect() == []
    assert mixing.mix_sources(make_sources_df(spark, {}), size="doc_id").collect() == []
    with pytest.raises(ValueError, match="not negative"):
        mixing.mix_sources(make_sources_df(spark, {}), {"a": -1})


def test_query_keeps_each_source_within_one_block_of_its_share(spark, data_dir):
    mixed = collect_records(queries.source_mixture(spark, data_dir))
    assert len(mixed) == len(read_table_rows(data_dir, "documents"))
    weights = {row["source"]: row["weight"] for row in mixed}
    scheduled = Counter()
    for i, (slot, source) in enumerate(
        sorted({(row["slot"], row["source"]) for row in mixed if row["in_mixture"]})
    ):
        scheduled[source] += 1
        assert slot == i and all(
            abs(scheduled[name] - weight * (i + 1)) < 1
            for name, weight in weights.items()
        )
