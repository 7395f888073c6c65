"""Tests for detecting the first sequence gap in each company's ledger calls."""

from tallyhouse.runtime import create_small_df
from tallyhouse.streaming import ledger
from tests.support import assert_rows, make_input_df


def test_detects_gaps_despite_duplicates_without_materialising_calls(
    spark, monkeypatch
):
    gaps = [1, 62, 63, 64, 65, 127, 128, 200]
    calls = [
        {"company_id": gap, "seq": seq}
        for gap in gaps
        for seq in (*range(gap), 0, gap - 1, gap + 1, 2**63 - 1)
    ]
    calls += [{"company_id": 0, "seq": seq} for seq in range(64)] + [
        {"company_id": -1, "seq": 1}
    ]
    state = ledger._LedgerState(
        *[
            create_small_df(spark, [], schema)
            for schema in ledger.STATE_SCHEMAS.values()
        ]
    )
    calls += [{"company_id": 2, "seq": seq} for seq in (3, 70, 71, 73)]
    state = state._replace(
        companies=create_small_df(
            spark, [(2, 70)], "company_id bigint, next_seq bigint"
        )
    )
    materialised_columns = []
    materialise = ledger.materialise
    monkeypatch.setattr(
        ledger,
        "materialise",
        lambda df, name: materialised_columns.append(df.columns)
        or materialise(df, name),
    )
    pending_df, gaps_df = ledger._merge_pending_calls(
        state, make_input_df(spark, "ledger_calls", calls)
    )
    assert_rows(gaps_df, [(0, 64), (2, 72), *zip(gaps, gaps)])
    assert pending_df.count() == len(calls) - 1 and materialised_columns == [
        ["company_id", "gap"]
    ]
