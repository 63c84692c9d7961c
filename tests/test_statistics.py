"""Quartiles, metrics and the scenario defaults on small hand-computed tables."""

from __future__ import annotations

import math

import pytest

from harvest_panel.operators.evaluation import error_metrics
from harvest_panel.operators.profile import latest_holdout_row
from harvest_panel.operators.scenarios import scenario_inputs
from harvest_panel.operators.statistics import approx_quantiles, describe_columns

PANEL = "Year int, State string, corn_yield_bu_acre double, avg_temp_growing double, total_rain_growing double"


def test_exact_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double").repartition(3)
    r = describe_columns(df, ["x"]).first()
    assert (r["count"], r.mean, r.min, r.q1, r.median, r.q3, r.max) == (4, 2.5, 1.0, 1.75, 2.5, 3.25, 4.0)
    assert math.isclose(r.std, 1.290994, rel_tol=1e-6)


def test_exact_quartiles_match_a_brute_force_sort(spark):
    values = [((i * 7919) % 1013) / 7.0 for i in range(3001)]
    df = spark.createDataFrame([(v, -v) for v in values], "a double, b double").repartition(7)
    got = {r.column_name: r for r in describe_columns(df, ["a", "b"]).collect()}
    for col, vs in (("a", values), ("b", [-v for v in values])):
        s = sorted(vs)
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            h = p * (len(s) - 1)
            lo = math.floor(h)
            want = s[lo] + (h - lo) * (s[min(lo + 1, len(s) - 1)] - s[lo])
            assert math.isclose(got[col][name], want, rel_tol=1e-12, abs_tol=1e-12)


def test_approx_quartiles_stay_within_rank_error(spark):
    values = list(range(10000))
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    for r in approx_quantiles(df, ["x"]).collect():
        assert abs(r.value - r.p * (len(values) - 1)) <= 0.01 * len(values)


@pytest.mark.parametrize(
    "actual,predicted,mae,rmse,r2",
    [
        ([100, 150, 200], [110, 140, 230], 16.666667, 19.148542, 0.78),
        ([0, 1, 2, 3, 4], [10, 11, 12, 13, 14], 10.0, 10.0, -49.0),
        ([1, 1, 1], [1, 1, 1], 0.0, 0.0, 1.0),
        ([1, 1, 1], [2, 2, 2], 1.0, 1.0, 0.0),
    ],
)
def test_error_metrics(spark, actual, predicted, mae, rmse, r2):
    df = spark.createDataFrame([(float(a), float(p)) for a, p in zip(actual, predicted)], "actual double, predicted double")
    r = error_metrics(df).first()
    assert (r.n, round(r.mae, 6), round(r.rmse, 6), round(r.r2, 6)) == (len(actual), mae, rmse, r2)


def test_r2_is_null_below_two_rows(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "actual double, predicted double")
    assert error_metrics(df).first().r2 is None


def _hand_panel(spark):
    return spark.createDataFrame([(2020, "IOWA", 1234.5, 18.0, 641.0), (2021, "IOWA", 180.0, 20.0, 62.0)], PANEL)


def test_latest_holdout_row_and_defaults(spark):
    p = _hand_panel(spark)
    r = latest_holdout_row(p).first()
    assert (r.State, r.Year, r.avg_temp_growing, r.total_rain_growing, r.actual) == ("IOWA", 2021, 20.0, 62.0, 180.0)
    r = latest_holdout_row(p, 2023, 2025).first()
    assert (r.Year, r.avg_temp_growing, r.total_rain_growing, r.actual) == (2023, 19.0, 351.5, None)


def test_scenario_defaults_and_bounds(spark):
    p = _hand_panel(spark)
    req = spark.createDataFrame(
        [(1, " iowa", None, None, None), (2, "IOWA", 2030, None, None), (3, "NOWHERE", None, 19.0, 100.0),
         (4, "IOWA", None, 25.0, None)],
        "request_id long, State string, Year int, avg_temp_growing double, total_rain_growing double",
    )
    got = {r.request_id: r for r in scenario_inputs(req, p).collect()}
    assert (got[1].State, got[1].Year, got[1].avg_temp_growing, got[1].total_rain_growing, got[1].in_bounds) == (
        "IOWA", 2021, 19.0, 351.5, True)
    assert not got[2].in_bounds and not got[3].in_bounds and not got[4].in_bounds


def test_region_filters_and_trend(spark):
    from harvest_panel.operators.profile import filter_entity, filter_years, region_trend

    p = _hand_panel(spark)
    assert filter_years(p, 2021, 2025).count() == 1
    assert filter_entity(p, "IOWA", 2020).first().corn_yield_bu_acre == 1234.5
    assert [r.Year for r in region_trend(p, "IOWA").collect()] == [2020, 2021]
    assert region_trend(p, "OHIO").count() == 0
