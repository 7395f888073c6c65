"""Streaming job that maintains share holdings from ledger calls that may be late, duplicated or out of order.

State is stored in keyed tables rather than in one object per company, so a skewed company with a third of all
calls and holders is still distributed across the cluster:

* ``companies``: the first call, the next ``seq`` to apply and the running proposal count;
* ``waiting``: calls buffered because an earlier call for their company is still missing;
* ``ballots``: when each proposal was made, and when each board member first voted on it;
* ``operators``: which operators are currently approved to transfer each holder's shares;
* ``balances``: each holder's balance per token.

All five are partitioned by a hash bucket of ``company_id``. A batch reads and rewrites only its companies' buckets,
and validates its calls with the same rules as the batch audit. Applied calls are never read again.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.ledger.audit import is_delegated, judge_debits
from tallyhouse.ledger.balances import (
    ACCOUNT,
    BOOK,
    MOVE_COLUMNS,
    closing_balances,
    postings,
)
from tallyhouse.ledger.calls import MINTS, check_calls, is_call
from tallyhouse.ledger.governance import PROPOSAL, approved_mints, proposals
from tallyhouse.ledger.settlement import SEGMENT_SIZE, settle
from tallyhouse.operators.joins import skew_safe_lookup
from tallyhouse.operators.rows import keep_first
from tallyhouse.runtime import materialise
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.streaming.batches import start_batch_query
from tallyhouse.streaming.stores import (
    StreamTable,
    assign_bucket,
    rewrite_partitions,
    get_affected_partitions,
    upsert_rows,
)

COMPANY_KEYS = ["company_id"]
PROGRESS_COLUMNS = ("next_seq", "proposals")

# A micro-batch covers only a short range of each book, so a second bounds pass is not worth the cost.
BOUND_PASSES = 1

STATE_SCHEMAS = {
    "companies": f"{SCHEMAS['ledger_calls']}, next_seq bigint, proposals bigint",
    "waiting": SCHEMAS["ledger_calls"],
    # A row with a null voter represents the proposal itself.
    "ballots": "company_id bigint, proposal_no bigint, voter string, seq bigint",
    "operators": "company_id bigint, sender string, operator string, seq bigint, approved boolean",
    "balances": "company_id bigint, token_no bigint, holder string, balance decimal(38,0)",
}


class _LedgerState(NamedTuple):
    """The contents of the state tables for a subset of companies."""

    companies: DataFrame
    waiting: DataFrame
    ballots: DataFrame
    operators: DataFrame
    balances: DataFrame


def _state_table(spark: SparkSession, folder: str, name: str) -> StreamTable:
    return StreamTable(
        spark, f"{folder}/{name}", f"{STATE_SCHEMAS[name]}, bucket string", "bucket"
    )


def _filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return skew_safe_lookup(rows, keys.distinct(), keys.columns, "left_semi").select(
        *rows.columns
    )


def _find_first_sequence_gaps(calls: DataFrame) -> DataFrame:
    """Return each company's ``gap``: the lowest missing ``seq`` at or after its ``next_seq``.

    Sequence numbers are packed into 64-bit words. Each word also emits an empty successor, so that an entirely
    missing word is detected.
    """
    group_keys = [*COMPANY_KEYS, "next_seq"]
    bitmaps = calls.groupBy(*group_keys, F.expr("(seq - next_seq) div 64 AS word"))
    bitmaps = bitmaps.agg(
        F.expr("bit_or(shiftleft(1L, int((seq - next_seq) % 64))) AS present")
    )
    padded_df = bitmaps.selectExpr(
        *group_keys, "stack(2, word, present, word + 1, 0L) AS (word, present)"
    )
    missing_bits_df = (
        padded_df.groupBy(*group_keys, "word")
        .agg(F.expr("~bit_or(present) AS absent"))
        .filter("absent != 0")
    )
    # Subtracting 1 overflows only when the sign bit (63) is the only bit set.
    lowest_bit_expr = "coalesce(bit_count(try_subtract(absent, 1L) & ~absent), 63)"
    gap_expr = (
        f"min(try_add(try_multiply(word, 64), next_seq + {lowest_bit_expr})) AS gap"
    )
    return missing_bits_df.groupBy(*COMPANY_KEYS).agg(F.expr(gap_expr))


def _merge_pending_calls(
    state: _LedgerState, batch_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the new and buffered calls, including duplicates, and the first gap of each company that can advance.

    Calls of other companies have a null ``gap``. Gaps are computed from sequence numbers alone, which avoids
    shuffling or materialising the full call rows.
    """
    cursors_df = state.companies.select(*COMPANY_KEYS, "next_seq")
    new_calls_df = (
        skew_safe_lookup(batch_df, cursors_df, COMPANY_KEYS)
        .fillna({"next_seq": 0})
        .filter("seq >= next_seq")
    )
    ready_companies_df = (
        new_calls_df.filter("seq = next_seq")
        .select(*COMPANY_KEYS, "next_seq")
        .distinct()
    )
    pending_df = new_calls_df.drop("next_seq").unionByName(state.waiting)
    gaps_df = materialise(
        _find_first_sequence_gaps(
            skew_safe_lookup(
                pending_df.select(*COMPANY_KEYS, "seq"),
                ready_companies_df,
                COMPANY_KEYS,
                "inner",
            )
        ),
        "gaps",
    )
    return skew_safe_lookup(pending_df, gaps_df, COMPANY_KEYS), gaps_df


def _advance_company_progress(
    companies: DataFrame, gaps_df: DataFrame, ready_df: DataFrame, valid_df: DataFrame
) -> DataFrame:
    first_calls_df = companies.unionByName(
        ready_df.filter("seq = 0").drop("gap").distinct(), allowMissingColumns=True
    )
    cursors_df = gaps_df.withColumnRenamed("gap", "next_seq")
    proposal_counts_df = (
        valid_df.filter(is_call("propose"))
        .groupBy(*COMPANY_KEYS)
        .agg(F.count("*").alias("made"))
    )
    progress_df = (
        first_calls_df.drop("next_seq")
        .join(cursors_df, COMPANY_KEYS)
        .join(proposal_counts_df, COMPANY_KEYS, "left")
    )
    return progress_df.withColumn(
        "proposals", F.expr("coalesce(proposals, 0) + coalesce(made, 0)")
    )


def _ballot_events(state: _LedgerState, valid_df: DataFrame) -> DataFrame:
    """Merge the batch's proposals and votes into the stored ballots, keeping each voter's first vote per proposal."""
    new_proposals_df = skew_safe_lookup(
        proposals(valid_df),
        state.companies.select(*COMPANY_KEYS, "proposals"),
        COMPANY_KEYS,
    ).selectExpr(
        *COMPANY_KEYS,
        "proposal_no + coalesce(proposals, 0) AS proposal_no",
        "proposed_seq AS seq",
    )
    votes_df = valid_df.filter(is_call("confirm")).selectExpr(
        *PROPOSAL, "sender AS voter", "seq"
    )
    events_df = state.ballots.unionByName(votes_df).unionByName(
        new_proposals_df, allowMissingColumns=True
    )
    return events_df.groupBy(*PROPOSAL, "voter").agg(F.min("seq").alias("seq"))


def _changed_balances(
    state: _LedgerState, ballots: DataFrame, valid_df: DataFrame, segment_size: int
) -> DataFrame:
    """Settle authorised moves against the stored balances and return the affected accounts' closing balances."""
    mint_ballots_df = _filter_by_keys(
        ballots, valid_df.filter(is_call(*MINTS)).select(*PROPOSAL)
    )
    ballot_seqs_df = mint_ballots_df.groupBy(*PROPOSAL).agg(
        F.expr("max(seq) FILTER (WHERE voter IS NULL) AS proposed_seq"),
        F.expr(
            "sort_array(collect_list(seq) FILTER (WHERE voter IS NOT NULL)) AS vote_seqs"
        ),
    )
    operator_keys_df = valid_df.filter(is_delegated()).selectExpr(
        *COMPANY_KEYS, "debit AS sender", "sender AS operator"
    )
    approvals_df = _filter_by_keys(state.operators, operator_keys_df).withColumn(
        "call_name", F.lit("set_approval")
    )
    debits_df = judge_debits(
        valid_df.unionByName(approvals_df, allowMissingColumns=True)
    )
    moves_df = (
        approved_mints(valid_df, ballot_seqs_df)
        .unionByName(debits_df)
        .filter("reason IS NULL")
    )
    moves_df = materialise(moves_df.select(*MOVE_COLUMNS), "moves")
    opening_balances_df = _filter_by_keys(
        state.balances, postings(moves_df).select(*ACCOUNT)
    ).selectExpr(
        *BOOK,
        "0L AS seq",
        "string(null) AS debit",
        "holder AS credit",
        "balance AS quantity",
    )
    settled_df = settle(
        moves_df.unionByName(materialise(opening_balances_df, "balances")),
        segment_size,
        BOUND_PASSES,
    )
    return materialise(
        closing_balances(settled_df.filter("funded")), "changed-balances"
    )


def _apply_batch(
    state: _LedgerState, batch_df: DataFrame, segment_size: int
) -> _LedgerState:
    """Apply the calls before each company's first sequence gap, buffer the rest and return the updated state."""
    pending_df, gaps_df = _merge_pending_calls(state, batch_df)
    ready_df = pending_df.filter("seq < gap")
    buffered_df = pending_df.filter("(seq < gap) IS NOT TRUE").drop("gap")
    call_log_df = ready_df.drop("gap").unionByName(
        state.companies.drop(*PROGRESS_COLUMNS)
    )
    valid_df = materialise(check_calls(call_log_df).filter("reason IS NULL"), "calls")
    ballots_df = materialise(_ballot_events(state, valid_df), "ballots")
    approvals_df = state.operators.union(
        valid_df.filter(is_call("set_approval")).select(*state.operators.columns)
    )
    return _LedgerState(
        upsert_rows(
            state.companies,
            _advance_company_progress(state.companies, gaps_df, ready_df, valid_df),
            COMPANY_KEYS,
        ),
        buffered_df.distinct(),
        ballots_df,
        keep_first(
            approvals_df, [*COMPANY_KEYS, "sender", "operator"], [F.desc("seq")]
        ).filter("approved"),
        upsert_rows(
            state.balances,
            _changed_balances(state, ballots_df, valid_df, segment_size),
            ACCOUNT,
        ).filter("balance > 0"),
    )


def start_holdings(
    calls: DataFrame,
    folder: str,
    interval: str | None = None,
    segment_size: int = SEGMENT_SIZE,
    buckets: int | None = None,
) -> StreamingQuery:
    """Maintain holder balances, applying each call once all earlier calls for its company have arrived."""
    state_tables = [
        _state_table(calls.sparkSession, folder, name) for name in _LedgerState._fields
    ]
    bucket_col = assign_bucket("company_id", buckets, *state_tables)

    def process_batch(incoming_df: DataFrame, batch_id: int) -> None:
        batch_df = materialise(incoming_df, "arrivals", session=calls.sparkSession)

        def update_state(*existing_dfs: DataFrame) -> list[DataFrame]:
            state = _apply_batch(
                _LedgerState(*[df.drop("bucket") for df in existing_dfs]),
                batch_df,
                segment_size,
            )
            return [df.withColumn("bucket", bucket_col) for df in state]

        rewrite_partitions(
            state_tables,
            get_affected_partitions(batch_df, bucket_col),
            batch_id,
            update_state,
        )

    return start_batch_query(calls, process_batch, folder, interval)


def read_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the positive balances written to ``folder`` by ``start_holdings``."""
    return _state_table(spark, folder, "balances").read().drop("bucket")
