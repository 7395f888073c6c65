"""Referential integrity audit of workbook inputs: check whether rows match one roster employee, several or none."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.labels import case_when
from tallyhouse.operators.rows import append
from tallyhouse.reports.people import is_on_roster
from tallyhouse.runtime import materialise, scratch_tables
from tallyhouse.sinks.formats import TabLayout
from tallyhouse.sinks.workbook import Workbook
from tallyhouse.sources.tables import conform_inputs

AUDITED_INPUTS = (
    "employees",
    "goal_totals",
    "activity_counts",
    "goals",
    "review_assignments",
    "cycle_answers",
)

# Foreign keys that reference an employee by user id, or by email within the organisation.
ID_LINKS = (
    "goals.owner_id",
    "goal_totals.user_id",
    "activity_counts.user_id",
    "cycle_answers.reviewee_id",
    "employees.superior_id",
)
EMAIL_LINKS = ("review_assignments.reviewee_email", "review_assignments.reviewer_email")

MATCHED = "matched"
_GROUP_KEYS = ("org", "link", "outcome")


def _classify_link_values(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[str],
    employee_key: str,
    within: list[str],
) -> DataFrame:
    """Classify each distinct foreign key value by how it matches the roster.

    Both sides are aggregated before the join, so hot keys and duplicate employee keys cannot cause fan-out.
    """
    foreign_key_dfs = []
    for foreign_key in foreign_keys:
        table, column = foreign_key.split(".")
        foreign_key_dfs.append(
            tables[table].select(
                "org", F.lit(foreign_key).alias("link"), F.col(column).alias("value")
            )
        )
    value_counts_df = (
        append(foreign_key_dfs)
        .groupBy("org", "link", "value")
        .agg(F.count("*").alias("row_count"))
    )
    employees_by_key = tables["employees"].groupBy(
        *within, F.col(employee_key).alias("value")
    )
    match_count = F.col("on_roster")
    outcome = case_when(
        [
            (F.col("value").isNull(), "no_key"),
            (match_count.isNull(), "unknown"),
            (match_count == 0, "off_roster"),
            (match_count > 1, "ambiguous"),
        ],
        default=MATCHED,
    )
    joined_df = value_counts_df.join(
        employees_by_key.agg(F.count_if(is_on_roster()).alias("on_roster")),
        [*within, "value"],
        "left",
    )
    return joined_df.select(
        "org",
        "link",
        outcome.alias("outcome"),
        F.col("value").cast("string"),
        "row_count",
    )


def audit_link_values(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct ``value`` per organisation and foreign key, with its match ``outcome`` and row count."""
    tables = dict(zip(AUDITED_INPUTS, conform_inputs(inputs, AUDITED_INPUTS)))
    id_audit_df = _classify_link_values(tables, ID_LINKS, "user_id", within=[])
    return id_audit_df.unionByName(
        _classify_link_values(tables, EMAIL_LINKS, "email", within=["org"])
    )


def audit_inputs(inputs: Mapping[str, DataFrame], workbook: Workbook) -> None:
    """Publish a ``summary`` of row and distinct value counts by foreign key and outcome, and all ``unmatched`` values."""
    with scratch_tables(workbook.spark):
        audit_df = materialise(audit_link_values(inputs), "linked-values")
        aggregations = [
            F.sum("row_count").alias("row_count"),
            F.count("value").alias("key_count"),
        ]
        tabs = {
            "summary": audit_df.groupBy(*_GROUP_KEYS).agg(*aggregations),
            "unmatched": audit_df.filter(F.col("outcome") != MATCHED),
        }
        workbook.publish(
            tabs,
            {
                "summary": TabLayout(_GROUP_KEYS),
                "unmatched": TabLayout((*_GROUP_KEYS, "value")),
            },
        )
