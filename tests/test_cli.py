"""The command line runs a job and writes its result."""

from __future__ import annotations

import pytest

from bidscope.__main__ import jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "region_kpi_report" in out and "user_profiles_job" in out
    assert "region_kpi_report" in jobs()


def test_runs_a_job_into_a_new_folder(spark, tables_small, scratch):
    assert main(["kpi_by_carrier", tables_small, f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").columns[0] == "ispname"


def test_job_options(spark, tables_small, scratch, capsys):
    assert main(["region_volume_report", tables_small, "--set", f"json_dir={scratch}/json"]) == 0
    assert spark.read.json(f"{scratch}/json").count() > 0
    with pytest.raises(SystemExit):
        main(["region_volume_report", tables_small, "--set", "nothing=1"])
    assert "no option nothing" in capsys.readouterr().err
