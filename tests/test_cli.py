"""The command-line runner."""

import pytest

from tidemark.__main__ import find_job, main


def test_find_job_knows_every_plan_job_and_rejects_others():
    assert find_job("revenue_by_state").__name__ == "revenue_by_state"
    assert find_job("train_churn_model").__module__.endswith("ml_jobs")
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("Inputs")


def test_main_writes_the_result(spark, data_root, tmp_path):
    out = str(tmp_path / "by_state")
    assert main(["revenue_by_state", str(data_root / "sf0.001"), "--show", "0", "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
