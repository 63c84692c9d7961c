"""Weather effects, forest tuning and the dashboard's tables against plain calculations."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from harvest_panel.operators import forest as fo
from harvest_panel.operators.weather_effects import region_weather_effects
from harvest_panel.plans import model_jobs, panel_jobs
from harvest_panel.plans.common import panel, read_stored

PANEL = "Year int, State string, corn_yield_bu_acre double, avg_temp_growing double, total_rain_growing double"
QUALITY = "State string, Year int, flagged boolean"


def plain_effects(rows) -> tuple:
    """Least squares by numpy on centred columns, None where years are few or the fit isn't unique."""
    table = np.array([(r[0], r[3], r[4], r[2]) for r in rows], float).reshape(-1, 4)
    if len(table) < 8:
        return len(table), None
    centred = table - table.mean(axis=0)
    spread = np.abs(centred[:, :3]).max(axis=0)
    if not (spread > 1e-9).all() or np.linalg.matrix_rank(centred[:, :3] / spread, tol=1e-6) < 3:
        return len(table), None
    found = np.linalg.lstsq(centred[:, :3] / spread, centred[:, 3], rcond=None)[0] / spread
    return len(table), (found[0], found[1], found[2] * 100)


def assert_effects(result, by_region) -> None:
    got = {r.State: r for r in result.collect()}
    assert set(got) == set(by_region)
    for state, rows in by_region.items():
        n, effects = plain_effects(rows)
        r = got[state]
        assert r.years == n, state
        if effects is None:
            assert (r.yield_per_year, r.yield_per_degree, r.yield_per_100mm) == (None, None, None), state
        else:
            assert (r.yield_per_year, r.yield_per_degree, r.yield_per_100mm) == pytest.approx(effects, rel=1e-5, abs=1e-7), state


def test_weather_effects_equal_least_squares(spark):
    random = np.random.default_rng(5)
    rows, flagged = [], []
    for state, years in {"MANY": 40, "EIGHT": 8, "SEVEN": 7, "FLAGGED": 9, "NONE SOUND": 9, "STEADY RAIN": 20, "TIED": 20, "SAME YIELD": 12}.items():
        for i in range(years):
            temp, rain = float(random.normal(20, 2)), float(random.normal(500, 90))
            rain = {"STEADY RAIN": 0.1, "TIED": 3 * temp + 2 * i}.get(state, rain)
            crop = 80.3 if state == "SAME YIELD" else float(100 + 2 * i - 3 * temp + 0.05 * rain + random.normal())
            rows.append((1980 + i, state, crop, temp, rain))
            flagged.append((state, 1980 + i, state == "NONE SOUND" or state == "FLAGGED" and i in (2, 5)))
    sound = {(s, y) for s, y, bad in flagged if not bad}
    by_region = defaultdict(list)
    for r in rows:
        by_region[r[1]] += [r] if (r[1], r[0]) in sound else []
    result = region_weather_effects(spark.createDataFrame(rows, PANEL).repartition(5), spark.createDataFrame(flagged, QUALITY))
    assert_effects(result, by_region)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_weather_effects_of_stored_tables(spark, folder, request):
    base = request.getfixturevalue(folder)
    sound = {(r.State, r.Year) for r in panel_jobs.panel_quality_flags_job(spark, base).where("not flagged").collect()}
    by_region = defaultdict(list)
    for r in panel(spark, base).select("Year", "State", "corn_yield_bu_acre", "avg_temp_growing", "total_rain_growing").collect():
        by_region[r.State] += [r] if (r.State, r.Year) in sound else []
    assert by_region
    assert_effects(panel_jobs.region_weather_effects_job(spark, base), by_region)


@pytest.fixture(scope="module")
def stored(spark, sf001):
    return model_jobs.stored_panel(spark, sf001)


def test_tuning_sees_training_years_only(spark, stored):
    few = (fo.ForestParams(num_trees=3, max_depth=2), fo.ForestParams(num_trees=3, max_depth=8))
    best, tried = fo.tune_forest(stored, few)
    later = F.when(F.col("Year") > 2019, 1e6).otherwise(F.col("corn_yield_bu_acre"))
    again, same = fo.tune_forest(stored.withColumn("corn_yield_bu_acre", later), few)
    rows = sorted(tried.collect())
    assert again == best and rows == sorted(same.collect())
    assert {r.n for r in rows} == {stored.where("Year between 2015 and 2019").count()}
    assert [r.setting for r in rows if r.chosen] == [str(best)] == [min(rows, key=lambda r: r.rmse).setting]


def test_tuned_forest_is_saved_and_beats_region_means(spark, sf001, stored, tmp_path):
    rows = model_jobs.tune_forest_job(spark, sf001, str(tmp_path)).collect()
    assert len({r.setting for r in rows}) == len(rows) >= 4 and sum(r.chosen for r in rows) == 1
    assert all(r.rmse >= r.mae for r in rows)
    history, tried = defaultdict(list), []
    for r in stored.where("Year between 2000 and 2019").collect():
        if r.Year < 2015:
            history[r.State].append(r.corn_yield_bu_acre)
        else:
            tried.append(r)
    overall = np.mean([y for ys in history.values() for y in ys])
    misses = [r.corn_yield_bu_acre - (np.mean(history[r.State]) if r.State in history else overall) for r in tried]
    assert next(r.rmse for r in rows if r.chosen) < np.sqrt(np.mean(np.square(misses)))
    model = fo.load_model(spark, f"{tmp_path}/forest_model")
    assert model.region_means.count() == stored.where("Year between 2000 and 2019").select("State").distinct().count()


def test_dashboard_shows_the_saved_model(spark, sf001, stored, tmp_path, monkeypatch):
    fo.save_model(fo.train_forest(stored, fo.ForestParams(num_trees=3)), f"{tmp_path}/model")
    monkeypatch.setattr(fo, "train_forest", None)
    first, second = (model_jobs.publish_dashboard_job(spark, sf001, f"{tmp_path}/model", f"{tmp_path}/out").collect() for _ in range(2))
    assert first == second
    scored = {(r.State, r.Year): r for r in read_stored(spark, f"{tmp_path}/out/holdout").collect()}
    by_region = defaultdict(list)
    for r in stored.collect():
        by_region[r.State].append(r)
    assert {r.State for r in first} == set(by_region) and len(first) == len(by_region)
    assert set(scored) == {(r.State, r.Year) for rows in by_region.values() for r in rows if 2020 <= r.Year <= 2025}
    for r in first:
        rows = by_region[r.State]
        yields = [x.corn_yield_bu_acre for x in rows]
        assert (r.min_yield, r.max_yield) == (min(yields), max(yields)) and r.mean_yield == pytest.approx(np.mean(yields))
        assert (r.default_temp, r.default_rain) == pytest.approx(tuple(np.mean([(x.avg_temp_growing, x.total_rain_growing) for x in rows], axis=0)))
        held_out = [x for x in rows if 2020 <= x.Year <= 2025]
        if held_out:
            last = max(held_out, key=lambda x: x.Year)
            assert (r.Year, r.avg_temp_growing, r.total_rain_growing, r.actual) == (last.Year, last.avg_temp_growing, last.total_rain_growing, last.corn_yield_bu_acre)
            assert r.prediction == scored[r.State, r.Year].prediction and r.abs_error == abs(r.prediction - r.actual)
        else:
            assert (r.Year, r.avg_temp_growing, r.total_rain_growing, r.actual, r.abs_error) == (2020, r.default_temp, r.default_rain, None, None)
    misses = [r.residual for r in scored.values()]
    metrics = read_stored(spark, f"{tmp_path}/out/holdout_metrics").first()
    assert (metrics.n, metrics.rmse) == (len(misses), pytest.approx(np.sqrt(np.mean(np.square(misses)))))
    assert read_stored(spark, f"{tmp_path}/out/feature_importances").count() == 4
    assert read_stored(spark, f"{tmp_path}/out/yield_trends").count() == stored.count()
