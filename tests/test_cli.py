"""The command line lists the jobs and runs one against a folder of tables."""

from __future__ import annotations

from strata.__main__ import main
from strata.plans.registry import JOBS


def test_list_names_every_job(capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert names == sorted(JOBS) and "species_summary" in names and "readings" not in names


def test_run_prints_the_result(spark, small, capsys):
    main(["run", "null_profile", "--tables", small, "--show", "6"])
    out = capsys.readouterr().out
    assert "total_rows" in out and "sepal_length_cm" in out
