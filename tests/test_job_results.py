"""Jobs without reference SQL against plain Python calculations over the same tables."""

from __future__ import annotations

import calendar
import json
import math
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from harvest_panel.operators import forest as fo
from harvest_panel.plans import cleaning_jobs, ingest_jobs, model_jobs, panel_jobs, weather_jobs
from harvest_panel.plans.common import clean_yields, panel, read_stored
from harvest_panel.sources.tables import REQUIRED_COLUMNS, require_columns

BOTH = pytest.mark.parametrize("folder", ["sf0001", "odd"])
REQUESTS = "request_id long, State string, Year int, avg_temp_growing double, total_rain_growing double, submitted_at timestamp_ntz"


def refuse(word: str) -> None:
    raise ValueError(word)


def series_of(response) -> tuple[dict, dict] | None:
    """The two period maps of a stored response, None where it failed."""
    try:
        found = json.loads(response.body or "", parse_constant=refuse)["properties"]["parameter"]
        maps = found["T2M"], found["PRECTOTCORR"]
    except (ValueError, KeyError, TypeError):
        return None
    return maps if response.status == 200 and all(isinstance(m, dict) for m in maps) else None


def plain_months(spark, base: str) -> tuple[dict, set]:
    """Monthly values of the covered regions' latest responses, and the regions where these failed."""
    covered = {r.State for r in ingest_jobs.covered_regions_job(spark, base).collect()}
    latest = {}
    for r in spark.read.parquet(f"{base}/power_responses.parquet").collect():
        state, order = r.State.strip().upper(), (r.requested_at, r.response_id)
        if state in covered and (state not in latest or order > latest[state][0]):
            latest[state] = order, r
    months, failed = {}, set()
    for state, (_, r) in latest.items():
        maps = series_of(r)
        if maps is None:
            failed.add(state)
            continue
        for year in range(r.start_year, r.end_year + 1):
            for month in range(1, 13):
                values = [m.get(f"{year}{month:02}") for m in maps]
                months[state, year, month] = tuple(
                    float(v) if isinstance(v, int | float) and not isinstance(v, bool) and math.isfinite(v) else None for v in values
                )
    return months, failed


@BOTH
def test_ingested_months_and_the_panel_built_on_them(spark, folder, request, tmp_path):
    base = request.getfixturevalue(folder)
    months, failed = plain_months(spark, base)
    built = ingest_jobs.panel_from_responses_job(spark, base, str(tmp_path)).collect()
    monthly = read_stored(spark, f"{tmp_path}/ingest/monthly_weather").collect()
    assert len(monthly) == len(months) > 0
    assert {(r.State, r.Year, r.Month): (r.T2M, r.PRECTOTCORR) for r in monthly} == months
    assert {r.State for r in read_stored(spark, f"{tmp_path}/ingest/fetch_failures").collect()} == failed

    seasons = defaultdict(list)
    for (state, year, month), (temp, rain) in months.items():
        if 4 <= month <= 9 and temp is not None and rain is not None:
            seasons[state, year].append((temp, rain * calendar.monthrange(year, month)[1]))
    yields = {(r.State, r.Year): r.corn_yield_bu_acre for r in clean_yields(spark, base).collect()}
    assert len(built) == len(set(yields) & set(seasons)) and {(r.State, r.Year) for r in built} == set(yields) & set(seasons)
    for r in built:
        temps, rains = zip(*seasons[r.State, r.Year], strict=True)
        expected = yields[r.State, r.Year], sum(temps) / len(temps), sum(rains)
        assert (r.corn_yield_bu_acre, r.avg_temp_growing, r.total_rain_growing) == pytest.approx(expected)


@pytest.fixture(scope="module")
def saved(spark, sf001, tmp_path_factory):
    """A panel and the path of a small forest trained on it."""
    p = model_jobs.stored_panel(spark, sf001)
    path = str(tmp_path_factory.mktemp("forest"))
    fo.save_model(fo.train_forest(p, fo.ForestParams(num_trees=3)), path)
    return p, path


def test_scenarios_are_completed_checked_and_scored(spark, sf001, saved, tmp_path):
    p, path = saved
    state, temp, rain = p.groupBy("State").agg(F.avg("avg_temp_growing"), F.avg("total_rain_growing")).orderBy("State").first()
    at = datetime(2024, 5, 1)
    # Requests made up for this test.
    asked = [
        (1, f" {state.lower()}\t", 2021, temp, rain, at), (2, state, 2021, None, None, at), (3, state, 2010, temp, rain, at),
        (4, state, 2021, 999.0, rain, at), (5, "NOWHERE AT ALL", 2021, temp, rain, at), (6, state, 1700, temp, rain, at), (7, state, None, temp, rain, at),
    ]
    spark.createDataFrame(asked, REQUESTS).write.parquet(f"{tmp_path}/whatif_requests.parquet")
    for name in ("yield_export", "monthly_weather"):
        os.symlink(f"{sf001}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    got = {r.request_id: r for r in model_jobs.whatif_scoring_job(spark, str(tmp_path), path).collect()}
    last = min(2024, p.agg(F.max("Year")).first()[0])
    assert {i: (r.State, r.Year, r.split) for i, r in got.items()} == {
        1: (state, 2021, "TEST"), 2: (state, 2021, "TEST"), 3: (state, 2010, "TRAIN"), 7: (state, last, "TEST" if last >= 2020 else "TRAIN")
    }
    assert all((r.avg_temp_growing, r.total_rain_growing) == pytest.approx((temp, rain)) for r in got.values())
    rows = spark.createDataFrame([(r.request_id, r.State, r.Year, r.avg_temp_growing, r.total_rain_growing) for r in got.values()], REQUESTS.rsplit(",", 1)[0])
    direct = {r.request_id: r.prediction for r in fo.predict(fo.load_model(spark, path), rows).collect()}
    assert {i: r.prediction for i, r in got.items()} == direct


def test_latest_holdout_rows_are_predicted_as_in_the_whole_holdout(spark, sf001, saved):
    _, path = saved
    whole = {(r.State, r.Year): r for r in model_jobs.score_holdout_job(spark, sf001, path).collect()}
    rows = model_jobs.holdout_point_predictions_job(spark, sf001, path).collect()
    assert {r.State for r in rows} == {r.State for r in panel(spark, sf001).select("State").distinct().collect()}
    for r in rows:
        known = whole.get((r.State, r.Year))
        assert r.Year == max((y for s, y in whole if s == r.State), default=2020)
        assert (r.actual, r.abs_error) == ((known.actual, abs(known.prediction - known.actual)) if known else (None, None))


def assert_described(rows, values: dict[str, list[float]]) -> None:
    """Exact counts, means and extremes, and quartiles whose rank is off by at most one in a hundred."""
    assert {r.column_name for r in rows} == set(values)
    for r in rows:
        v = sorted(values[r.column_name])
        assert (r.count_, r.min, r.max) == (len(v), v[0], v[-1]) and r.mean == pytest.approx(math.fsum(v) / len(v))
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            low, high, place = bisect_left(v, q), bisect_right(v, q) - 1, p * (len(v) - 1)
            assert low <= high and low - 0.01 * len(v) <= place <= high + 0.01 * len(v)


@BOTH
def test_approximate_profiles(spark, folder, request):
    base = request.getfixturevalue(folder)
    weather = spark.read.parquet(f"{base}/monthly_weather.parquet").collect()
    for job, rows in ((weather_jobs.weather_describe_approx_job, weather), (panel_jobs.describe_panel_approx_job, panel(spark, base).collect())):
        described = job(spark, base).withColumnRenamed("count", "count_").collect()
        values = {r.column_name: [x[r.column_name] for x in rows if x[r.column_name] is not None and not math.isnan(x[r.column_name])] for r in described}
        assert_described(described, values)
    summary = weather_jobs.weather_summary_approx_job(spark, base).first()
    states, years = {r.State.strip().upper() for r in weather}, [r.Year for r in weather if r.Year is not None]
    assert (summary.rows, summary.first_year, summary.last_year) == (len(weather), min(years), max(years))
    assert abs(summary.regions_approx - len(states)) <= 0.02 * len(states)


def test_required_columns(spark, sf0001):
    rows = cleaning_jobs.check_required_columns_job(spark, sf0001).collect()
    expected = {("yield_export", c) for c in ("Year", "State", "Value")} | {("monthly_weather", c) for c in ("State", "Year", "Month", "T2M", "PRECTOTCORR")}
    assert {(r.table_name, r.column_name) for r in rows} == expected and len(rows) == 8 and all(r.present for r in rows)
    weather = spark.read.parquet(f"{sf0001}/monthly_weather.parquet").withColumnRenamed("T2M", "t2m")
    with pytest.raises(ValueError, match="T2M.*t2m"):
        require_columns(weather, REQUIRED_COLUMNS["monthly_weather"], "monthly_weather")


def test_stored_season_features_are_those_returned(spark, sf0001, tmp_path):
    returned = weather_jobs.season_features_job(spark, sf0001, str(tmp_path)).collect()
    assert sorted(returned) == sorted(read_stored(spark, f"{tmp_path}/season_features").collect())
    assert sorted(returned) == sorted(weather_jobs.season_day_weighted_job(spark, sf0001).collect())
