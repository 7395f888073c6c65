"""Tests for the command-line interface."""

import pytest

from tallyhouse.cli import main
from tests.support import make_input_df


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "goal_status_by_directorate       How many goals" in capsys.readouterr().out


def test_run_applies_settings_and_saves_output(spark, data_dir, tmp_path):
    for name, as_of in (("then", "2019-01-15"), ("now", "2022-06-15")):
        main(
            [
                "run",
                "activity_month_detail",
                "--data",
                data_dir,
                "--set",
                f"as_of={as_of}",
                "--save",
                f"{tmp_path}/{name}",
            ],
        )
    assert (
        spark.read.parquet(f"{tmp_path}/then").count()
        == 0
        < spark.read.parquet(f"{tmp_path}/now").count()
    )


def test_invalid_input_exits_with_error_message(spark, data_dir, tmp_path):
    with pytest.raises(SystemExit, match="has no setting asof; it has: as_of"):
        main(["run", "activity_flags", "--data", data_dir, "--set", "asof=2022-01-01"])
    make_input_df(spark, "employees", []).drop("state").write.parquet(
        f"{tmp_path}/employees.parquet"
    )
    with pytest.raises(SystemExit, match="employees lacks required columns: state"):
        main(["run", "active_roster", "--data", str(tmp_path)])
    with pytest.raises(SystemExit, match="goals.parquet"):
        main(["run", "goal_pace_scores", "--data", str(tmp_path)])


def test_posts_on_first_of_month_writes_previous_month_partition(
    spark, data_dir, tmp_path
):
    main(
        [
            "posts",
            "--data",
            data_dir,
            "--output",
            str(tmp_path),
            "--as-of",
            "2022-01-01",
        ]
    )
    assert [
        partition_dir.name for partition_dir in (tmp_path / "posts" / "posts").iterdir()
    ] == ["period=2021-12"]
