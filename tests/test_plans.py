"""Physical plan checks: no Python evaluation, no single-task steps over raw rows, pruned scans."""

from __future__ import annotations

import re

import pytest

from tabquant.plans import evaluation, gdp, loans, passengers, quote_files, quotes

# Jobs that only read tables (the storing jobs return read-backs of what they wrote).
READ_ONLY = {
    "quotes": (quotes, ["large_moves", "percent_change", "max_change_per_symbol", "rows_at_max_change",
                        "top_twenty_moves", "align_closes", "yearly_average_closes",
                        "yearly_greatest_average", "yearly_best_symbol", "yearly_average_by_symbol"]),
    "quote_files": (quote_files, ["parse_quote_lines", "quote_line_rejects", "drop_header_lines",
                                  "drop_header_by_first_field", "split_quote_fields"]),
    "loans": (loans, ["select_loan_positions", "mean_population_by_loan_type", "means_by_ethnicity",
                      "loan_column_moments", "loan_zscores", "loan_summaries"]),
    "gdp": (gdp, ["gdp_moments", "gdp_zscores", "gdp_time_index", "gdp_series_long",
                  "gdp_series_scaled", "gdp_series_report"]),
    "evaluation": (evaluation, ["accuracy_by_model", "error_rate_by_model", "confusion_counts_by_model",
                                "confusion_matrix_by_model", "precision_by_label",
                                "weighted_metrics_by_model", "misclassified_rows", "evaluation_report",
                                "threshold_counts", "pr_curve", "roc_curve", "area_under_pr",
                                "area_under_roc", "binned_area_under_roc", "score_to_class"]),
    "passengers": (passengers, ["passenger_typed"]),
}
CASES = [(module, name) for module, names in READ_ONLY.values() for name in names]

# A step gathered into one task is allowed only over an input of bounded size:
# the numbering of the final n rows of a top-n.
SINGLE_TASK_ALLOWED = {"top_twenty_moves"}

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas", "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_task_inputs(plan: str) -> list[str]:
    """The child of every single-partition exchange that is not a partial aggregate.

    A global aggregate gathers one partial row per task, which is fine, and so
    does the numbering of runs, one summed row for each 65,536; any other
    single-partition exchange moves raw rows into one task.
    """
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line and i + 1 < len(lines):
            if "partial_" not in lines[i + 1] and "HashAggregate(keys=[_run#" not in lines[i + 1]:
                bad.append(lines[i + 1].strip())
    return bad


@pytest.mark.parametrize("module, name", CASES, ids=[n for _, n in CASES])
def test_plan_shape(spark, sf0001, module, name):
    plan = _plan(getattr(module, name)(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan], plan
    if name not in SINGLE_TASK_ALLOWED:
        assert _single_task_inputs(plan) == [], plan


def _read_columns(plan: str, table: str) -> set[str]:
    cols = set()
    for m in re.finditer(r"FileScan parquet \[([^\]]*)\][^\n]*" + re.escape(table), plan):
        cols |= {c.split("#")[0] for c in m.group(1).split(",")}
    return cols


@pytest.mark.parametrize("module, name, table, expected", [
    (quotes, "large_moves", "daily_quotes", {"symbol", "dt", "open", "high", "low", "close", "volume"}),
    (quotes, "align_closes", "daily_quotes", {"symbol", "dt", "close"}),
    (loans, "loan_summaries", "loan_records",
     {"population", "minority_population", "hud_median_family_income", "loan_type_name",
      "applicant_ethnicity_name"}),
    (loans, "means_by_ethnicity", "loan_records",
     {"minority_population", "hud_median_family_income", "applicant_ethnicity_name"}),
    (evaluation, "binned_area_under_roc", "predictions", {"model", "label", "score"}),
])
def test_scans_read_only_needed_columns(spark, sf0001, module, name, table, expected):
    plan = _plan(getattr(module, name)(spark, sf0001))
    assert _read_columns(plan, table) == expected


def test_symbol_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(quotes.align_closes(spark, sf0001, symbols=["AAAA1", "BBBB2", "CCCC3"]))
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,AAAA1)" in plan
