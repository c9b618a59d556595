"""The command line runs jobs in the current session."""

from _support import data_dir
from callscope.__main__ import jobs, main


def test_runs_a_job_to_parquet(spark, tmp_path):
    out = str(tmp_path / "rollup")
    assert main(["run", "metric_rollup", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == jobs()["metric_rollup"](spark, data_dir("sf0.001")).count()
