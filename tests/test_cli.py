"""The command-line runner lists jobs and runs one."""

from __future__ import annotations

from lakeworks.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "daily_tips_mart" in names and "item_similarity" in names and len(names) == len(jobs())


def test_runs_a_job_to_parquet(spark, sf001, scratch):
    assert main(["quality_report", sf001, "--out", f"{scratch}/q"]) == 0
    assert spark.read.parquet(f"{scratch}/q").count() == 15
