"""Jobs that plan requests, fill gaps and replay the model: laws that tie them to the tables they rest on."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from harvest_panel.plans import forecast_jobs, ingest_jobs, model_jobs, weather_jobs
from harvest_panel.plans.common import panel


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backlog_agrees_with_uncovered_regions_and_failures(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = ingest_jobs.weather_request_backlog_job(spark, base).collect()
    by_reason = {r: {x.State for x in rows if x.reason == r} for r in ("no_centroid", "failed")}
    assert len({r.State for r in rows}) == len(rows)
    assert by_reason["no_centroid"] == {r.State for r in ingest_jobs.uncovered_regions_job(spark, base).collect()}
    assert by_reason["failed"] == {r.State for r in ingest_jobs.fetch_failures_job(spark, base).collect()}
    assert all((r.lat is None) == (r.reason == "no_centroid") for r in rows)


def test_all_locations_hold_the_features_of_every_region_with_a_centroid(spark, sf001):
    months = ingest_jobs.densify_months_job(spark, sf001).join(ingest_jobs.location_dimension_job(spark, sf001), "State", "left_semi")
    season = months.where("Month between 4 and 9").groupBy("State", "Year").agg(F.avg("T2M"), F.coalesce(F.sum("PRECTOTCORR"), F.lit(0.0)))
    found = {(r[0], r[1]): r[2:] for r in ingest_jobs.ingest_all_locations_job(spark, sf001).collect()}
    wanted = {(r[0], r[1]): r[2:] for r in season.collect()}
    assert found.keys() == wanted.keys()
    assert all(found[k] == pytest.approx(wanted[k]) for k in wanted)


def test_missing_yields_are_predicted_by_the_saved_model_alone(spark, sf001, tmp_path, monkeypatch):
    p = model_jobs.stored_panel(spark, sf001)
    _, path = model_jobs.fit_and_save(spark, p, "saved", str(tmp_path))
    monkeypatch.setattr(model_jobs.fo, "train_forest", None)
    rows = model_jobs.predict_missing_yields_job(spark, sf001, path)
    keys = panel(spark, sf001).select("State", "Year")
    low, high = p.where("Year between 2000 and 2019").agg(F.min("corn_yield_bu_acre"), F.max("corn_yield_bu_acre")).first()
    assert rows.count() > 0
    assert rows.join(keys, ["State", "Year"], "left_semi").count() == 0
    assert rows.where(~F.col("prediction").between(low, high)).count() == 0
    assert rows.join(weather_jobs.season_day_weighted_job(spark, sf001), ["State", "Year"], "left_anti").count() == 0


def test_forest_and_forecasts_are_judged_on_the_same_rows(spark, sf001):
    rows = {r.model: r for r in model_jobs.forest_vs_forecasts_job(spark, sf001).collect()}
    submitted = {r.model: r for r in forecast_jobs.regression_metrics_job(spark, sf001).collect()}
    assert rows.keys() == submitted.keys()
    for model, r in rows.items():
        assert 0 < r.n <= submitted[model].n
        assert r.model_rmse >= r.model_mae and r.forest_rmse >= r.forest_mae
        assert r.forest_better == (r.forest_rmse < r.model_rmse) == (r.forest_r2 > r.model_r2)


def test_walk_forward_trains_on_earlier_years_only(spark, sf001):
    rows = model_jobs.walk_forward_backtest_job(spark, sf001).collect()
    years = dict(panel(spark, sf001).groupBy("Year").count().collect())
    assert [r.Year for r in rows] == [y for y in range(2020, 2026) if y in years]
    for r in rows:
        assert r.n == years[r.Year] and r.rmse >= r.mae
        assert r.train_rows == sum(n for y, n in years.items() if 2000 <= y < r.Year)
    assert sum(r.n * r.rmse**2 for r in rows) < sum(r.n * r.baseline_rmse**2 for r in rows)
