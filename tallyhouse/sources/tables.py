"""Declared schemas and readers for the input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from tallyhouse.operators.rows import MissingColumnsError, require_columns
from tallyhouse.runtime import run_concurrently

SAMPLE_FEATURES = [f"x{index}" for index in range(1, 31)]

SCHEMAS = {
    "employees": """
        user_id bigint, org string, external_id string, email string, name string, state string,
        registered_at timestamp_ntz, first_login_at timestamp_ntz, performance_role string,
        job_title string, job_role string, manager_position string, manager_name string, superior string,
        superior_id bigint, directorate string, department string, division string, salary_level string,
        region string, city string
    """,
    "goal_totals": """
        user_id bigint, org string, period_year int, total_parent_weight double,
        total_parent_percentage double
    """,
    "activity_counts": """
        user_id bigint, org string, period_start date, name string, directorate string, department string,
        division string, create_goal bigint, complete_goal bigint, update_goal bigint, edit_goal bigint,
        comment_goal bigint, review_goal bigint, goal_alignment bigint, total_recognition_given bigint,
        total_feedback_given bigint, create_task bigint, complete_task bigint, update_task bigint,
        edit_task bigint, comment_task bigint, review_task bigint
    """,
    "goals": """
        row_id bigint, goal_id bigint, org string, owner_id bigint, goal_name string,
        calculation_type string, start_value double, current_value double, target double,
        start_date timestamp_ntz, due_date timestamp_ntz, last_updated_at timestamp_ntz,
        kpi_dependency string, objective_type string, goal_type string, goal_state string, weight double,
        complexity string, description string, metrics string, label string, creator_name string,
        owner_name string, owner_email string, reviewer_name string, directorate string, followers string,
        date_created timestamp_ntz, completion_date timestamp_ntz, review_date timestamp_ntz,
        overdue_status string, recurrence string, last_activity string, review_comment string,
        average_score double, review_score double
    """,
    "review_assignments": """
        cycle_id bigint, org string, review_period string, review_type string, state string,
        reviewee_email string, reviewer_email string, reviewer_name string
    """,
    "cycle_answers": """
        cycle_id bigint, org string, cycle_kind string, reviewee_id bigint, reviewee_email string,
        reviewee_name string, reviewer string, phase_type string, state string, question_order int,
        question string, answer string, rating double
    """,
    "posts": """
        post_id bigint, org string, fetched_at timestamp_ntz, group_name string, label string,
        creator string, email string, date_created date, time_created string, post_type string,
        content string, hashtags string, post_state string, views bigint, comments bigint, likes bigint
    """,
    "students": """
        student_id bigint, school string, sex string, age int, famsize string, studytime int, failures int,
        activities string, higher string, internet string, romantic string, famrel int, freetime int,
        goout int, dalc int, walc int, health int, absences int, g1 int, g2 int, g3 int
    """,
    "binary_samples": f"sample_id bigint, {' double, '.join(SAMPLE_FEATURES)} double, label int",
    "garment_images": "image_id bigint, image_set string, pixels array<smallint>, label int",
    "ledger_calls": """
        company_id bigint, seq bigint, sender string, call_name string, proposal_no bigint, token_no bigint,
        from_address string, to_address string, amount decimal(38,0), approved boolean,
        charter struct<company_name: string, board_members: array<string>, origin_token_count: decimal(38,0),
                       founding_date: string, system_address: string, uri: string>,
        logged_at timestamp_ntz
    """,
    "ledger_cuts": "cut_id bigint, company_id bigint, as_of_seq bigint",
    "landed_files": """
        file_id bigint, feed string, org string, path string, landed_at timestamp_ntz, body string
    """,
}


@cache
def schema_of(table: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(SCHEMAS[table])


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate that all declared columns exist and cast atomic columns to their declared types.

    For example, decimal measures are cast to double, the type in which scores are defined.
    """
    expected_schema = schema_of(table)
    require_columns(df, expected_schema.names, table)
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in expected_schema
        if isinstance(field.dataType, AtomicType)
        and actual_types[field.name] != field.dataType
    }
    return df.withColumns(casts) if casts else df


def conform_inputs(
    inputs: Mapping[str, DataFrame], table_names: Sequence[str]
) -> list[DataFrame]:
    """Return the named tables from a job's inputs, each conformed to its schema."""
    missing_tables = [table for table in table_names if table not in inputs]
    if missing_tables:
        raise MissingColumnsError(
            f"The inputs lack these tables: {', '.join(missing_tables)}"
        )
    return [conform_to_schema(inputs[table], table) for table in table_names]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<table>.parquet`` and conform it to its schema."""
    return conform_to_schema(spark.read.parquet(f"{data_dir}/{table}.parquet"), table)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    """Read tables into a dict keyed by name, in the requested order. File listing runs concurrently."""
    readers = [partial(read_table, spark, data_dir, table) for table in table_names]
    return dict(zip(table_names, run_concurrently(spark, readers)))
