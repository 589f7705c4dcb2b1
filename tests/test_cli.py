"""The command-line runner."""

from __future__ import annotations

import pytest

from eventpulse import cli
from eventpulse.plans import country


def test_jobs_are_found_by_name():
    assert cli.find_job("country_summary_daily") is country.country_summary_daily
    with pytest.raises(SystemExit):
        cli.find_job("profile_rows_missing")


def test_runner_writes_a_new_folder_and_never_over_one(spark, small_dir, tmp_path):
    out = str(tmp_path / "daily")
    cli.main(["country_summary_daily", small_dir, out])
    assert spark.read.parquet(out).count() == country.country_summary_daily(spark, small_dir).count()
    with pytest.raises(Exception):
        cli.main(["country_summary_daily", small_dir, out])
