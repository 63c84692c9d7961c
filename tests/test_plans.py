"""Physical plans stay in the JVM, push filters to the scan and never window over everything."""

from __future__ import annotations

import pytest

from harvest_panel.operators.cleaning import clean_yield
from harvest_panel.operators.evaluation import forecast_latest
from harvest_panel.plans import cleaning_jobs, forecast_jobs, panel_jobs, weather_jobs

JOBS = {
    "panel_unmatched": panel_jobs.panel_unmatched_job,
    "season_variant_compare": weather_jobs.season_variant_compare_job,
    "weather_duplicate_keys": weather_jobs.weather_duplicate_keys_job,
    "regression_metrics": forecast_jobs.regression_metrics_job,
    "latest_holdout_row": panel_jobs.latest_holdout_row_job,
    "yield_reject_inputs": cleaning_jobs.parse_yield_values_job,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_global_window(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert all(", [], [" not in line for line in windows), windows


def test_weather_filters_reach_the_scan(spark, sf0001):
    plan = _plan(weather_jobs.season_day_weighted_job(spark, sf0001))
    assert "PushedFilters: [IsNotNull(Year), IsNotNull(Month)" in plan
    assert "ReadSchema: struct<State:string,Year:int,Month:int,T2M:double,PRECTOTCORR:double>" in plan


def test_each_number_is_parsed_once(spark, sf0001):
    plan = _plan(clean_yield(spark.read.parquet(f"{sf0001}/yield_export.parquet")))
    assert plan.count("[eE]") <= 10
