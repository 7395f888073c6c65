"""Tests for the physical plan properties that determine whether jobs scale on a large cluster."""

import re
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from tallyhouse.operators import hierarchy
from tallyhouse.plans import evaluation, posts, workforce
from tallyhouse.reports import cycles, kpis, workbooks
from tallyhouse.runtime import (
    materialise,
    release_materialised,
    run_concurrently,
    scratch_tables,
    new_checkpoint_path,
)
from tallyhouse.sinks.workbook import Workbook
from tests.support import settings, make_input_df

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Spark's default AQE skew handling, with size thresholds lowered to suit a few megabytes of data.
SMALL_SCALE_CLUSTER_CONF = NO_BROADCASTS | {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert "EqualTo(period_start,2022-07-01)" in get_executed_plan(
            workforce.activity_month_detail(spark, data_dir)
        )
        assert "GreaterThanOrEqual(last_updated_at" in get_executed_plan(
            workforce.directorate_scorecard(spark, data_dir)
        )
        assert "description" not in get_executed_plan(
            workforce.goal_status_by_directorate(spark, data_dir)
        )
        assert "content" not in get_executed_plan(
            posts.post_weekly_engagement(spark, data_dir)
        )


def test_partial_deduplication_runs_before_shuffle(spark, data_dir):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_executed_plan(workforce.goal_detail_first_rows(spark, data_dir)),
    )


def test_exact_holdout_split_avoids_shuffle(spark, data_dir):
    assert "Exchange" not in get_executed_plan(
        evaluation.random_holdout(spark, data_dir)
    )


def test_skewed_owner_key_is_split_in_join_and_row_numbering(spark):
    null_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in make_input_df(spark, "goals", []).schema
    }
    unique_columns = {
        "row_id": F.col("id"),
        "goal_id": F.col("id"),
        "goal_name": F.expr("md5(string(id))"),
    }
    goals_df = spark.range(80_000, numPartitions=16).withColumns(
        null_columns
        | unique_columns
        | {"owner_id": F.expr("if(id % 2 = 0, 1, id % 999)")}
    )
    people_df = spark.range(1_000).selectExpr("id AS user_id", "'acme' AS org")
    with settings(spark, SMALL_SCALE_CLUSTER_CONF):
        numbered_df = kpis.numbered_kpis(
            kpis.kpi_rows(people_df, goals_df, datetime(2022, 7, 15))
        )
        partition_stats_df = numbered_df.groupBy(F.spark_partition_id()).agg(
            F.count("row_no"), F.max("goal_name")
        )
        partition_sizes = [row[1] for row in partition_stats_df.collect()]
    assert "skew=true" in get_executed_plan(partition_stats_df)
    assert sum(partition_sizes) == 80_000 and max(partition_sizes) < 80_000 / 4


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(spark):
    answers_df = spark.range(60_000, numPartitions=16).selectExpr(
        *[
            f"md5(string(id)) AS {name}"
            for name in ("org", "reviewee_name", "reviewee_email", "reviewer")
        ],
        "'feedback' AS cycle_kind",
        "id % 2 AS cycle_id",
        "if(id % 2 = 0, 0, id) AS reviewee_id",
        "1 AS question_order",
        "3D AS rating",
    )
    with settings(spark, SMALL_SCALE_CLUSTER_CONF):
        ratings_df = cycles.feedback_ratings(answers_df)
        assert ratings_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_executed_plan(ratings_df)


def test_hierarchy_join_distributes_skewed_parent_key_and_root_nodes(spark):
    nodes_df = spark.range(90_000, numPartitions=16).selectExpr(
        "id AS node", "if(id % 2 = 1, 0L, null) AS jump"
    )
    with settings(spark, SMALL_SCALE_CLUSTER_CONF):
        joined_df = hierarchy._join_jump_target(
            nodes_df.withColumn("name", F.expr("md5(string(node))")), nodes_df
        )
        partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.max("name"), F.count("above")
        )
        assert max(row[1] for row in partition_stats_df.collect()) < 90_000 / 4


@pytest.mark.parametrize(
    "refresh", [workbooks.refresh_kpi_workbook, workbooks.refresh_simple_kpi_workbook]
)
def test_kpi_workbook_scans_goals_at_most_twice(spark, tmp_path, refresh):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    goals_df = make_input_df(
        spark,
        "goals",
        [{"row_id": 1, "goal_id": 1, "owner_id": 1, "goal_name": "Grow"}],
    )
    inputs = {name: make_input_df(spark, name, []) for name in workbooks.KPI_INPUTS} | {
        "employees": make_input_df(
            spark,
            "employees",
            [{"user_id": 1}],
            org="acme",
            state="active",
            performance_role="",
        ),
        "goals": goals_df.mapInArrow(count_rows, goals_df.schema),
    }
    refresh(inputs, datetime(2022, 7, 15), Workbook(spark, str(tmp_path)))
    assert 1 <= rows_read.value <= 2


def test_scratch_tables_deletes_only_unretained_tables_created_in_scope(
    spark, tmp_path
):
    spark.range(1).write.parquet(f"{tmp_path}/input")
    tables = {
        "input": spark.read.parquet(f"{tmp_path}/input"),
        "earlier": materialise(spark.range(1), "earlier"),
    }
    with scratch_tables(spark) as retain:
        (tables["threaded"],) = run_concurrently(
            spark, [lambda: materialise(spark.range(1), "threaded")]
        )
        with scratch_tables(spark) as retain_inner:
            tables["inner"] = retain_inner(materialise(spark.range(1), "inner"))
        tables["result"] = retain(materialise(tables["inner"], "result"))
        release_materialised(tables["input"])
    remaining_tables = [
        name
        for name, df in tables.items()
        if Path(df.inputFiles()[0].removeprefix("file:")).exists()
    ]
    assert remaining_tables == ["input", "earlier", "result"]


def test_intermediate_tables_use_shared_checkpoint_dir(spark, tmp_path):
    fake_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://example.com/shared/"},
        sparkContext=SimpleNamespace(
            master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
        ),
    )
    assert new_checkpoint_path(fake_spark, "step").startswith(
        "hdfs://example.com/shared/tallyhouse-app-1/step-"
    )
    fake_spark.conf.clear()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_checkpoint_path(fake_spark, "step")
    assert "Range" not in get_executed_plan(materialise(spark.range(3), "numbers"))
