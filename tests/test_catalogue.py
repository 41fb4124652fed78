"""The job catalogue: every SQL check belongs to a job, and the command line finds the jobs."""

from __future__ import annotations

import inspect

from tabquant.__main__ import jobs
from tabquant.plans import (admissions, check_sql, evaluation, gdp, loans, passengers, quote_files,
                            quotes, streams)

MODULES = [admissions, evaluation, gdp, loans, passengers, quote_files, quotes, streams]


def test_every_sql_check_names_a_job():
    names = {n for m in MODULES for n, f in inspect.getmembers(m, inspect.isfunction)
             if f.__module__ == m.__name__}
    assert set(check_sql()) <= names


def test_command_line_finds_every_table_job():
    found = jobs()
    assert {"yearly_best_symbol", "evaluation_report", "stream_align_closes", "loan_summaries",
            "passenger_cross_validation", "quote_restatements"} <= set(found)
    for fn in found.values():
        assert list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]


def test_command_line_runs_a_job(spark, sf0001, scratch, capsys):
    from tabquant.__main__ import main
    assert main(["gdp_moments", sf0001, "--show", "3"]) == 0
    assert "series" in capsys.readouterr().out
    out = f"{scratch}/cli_output"
    assert main(["gdp_moments", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 12
