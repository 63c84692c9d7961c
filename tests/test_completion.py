"""Filled, suggested, combined and ranged results against plain calculations, on tables of a small folder and made-up rows."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from harvest_panel.operators import forest as fo
from harvest_panel.operators import gaps
from harvest_panel.operators.combination import combined_forecast
from harvest_panel.operators.gaps import fill_weather_gaps
from harvest_panel.operators.level_breaks import cut_into_runs, yield_level_breaks
from harvest_panel.operators.regions import suggest_centroids
from harvest_panel.operators.season import season_as_of, season_day_weighted
from harvest_panel.plans import cleaning_jobs, ingest_jobs, model_jobs, panel_jobs
from harvest_panel.plans.common import panel, read_stored

WEATHER = "State string, Year int, Month int, T2M double, PRECTOTCORR double, loaded_at timestamp_ntz"
PLACES = "State string, lat double, lon double"


def test_published_tables_are_renewed_and_match_their_report(spark, odd, tmp_path):
    first = panel_jobs.publish_panel_tables_job(spark, odd, str(tmp_path)).collect()
    before = {t: sorted(map(str, read_stored(spark, f"{tmp_path}/{t}").collect())) for t in ("clean_yield", "season_weather", "panel")}
    again = panel_jobs.publish_panel_tables_job(spark, odd, str(tmp_path)).collect()
    assert first == again and {r.stage for r in again} == {*before, "monthly_weather"}
    for r in again:
        if r.stage in before:
            current = read_stored(spark, f"{tmp_path}/{r.stage}")
            assert current.count() == r.rows and sorted(map(str, current.collect())) == before[r.stage]
            assert (current.select("State").distinct().count(), *current.agg(F.min("Year"), F.max("Year")).first()) == (r.regions, r.first_year, r.last_year)


def test_an_empty_stage_has_its_row(spark, odd, tmp_path):
    for name in ("yield_export", "monthly_weather"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = panel_jobs.publish_panel_tables_job(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert len(rows) == 4 and all((r.rows, r.regions, r.first_year, r.max_rain) == (0, 0, None, None) for r in rows)


def test_stored_outputs_take_a_second_run(spark, sf0001, tmp_path):
    for job in (cleaning_jobs.clean_yield_job, cleaning_jobs.csv_roundtrip_yield_export_job, panel_jobs.export_panel_csv_job, model_jobs.train_forest_job):
        first, second = (sorted(map(str, job(spark, sf0001, f"{tmp_path}/{job.__name__}").collect())) for _ in range(2))
        assert first == second and first


def test_gaps_are_filled_from_the_nearest_region(spark):
    random = np.random.default_rng(2)
    places = [(f"R{i:02}", float(random.uniform(-80, 80)), float(random.uniform(-180, 180))) for i in range(40)]
    places += [("TWIN A", 10.0, 179.9), ("TWIN B", 10.0, 179.9), ("ACROSS", 10.0, -179.9), ("SILENT", -60.0, 5.0)]
    at = datetime(2020, 1, 1)
    rows = []
    for name, _, _ in places[:-1]:
        for year in (2000, 2001):
            for month in range(1, 13):
                if random.random() < 0.3:
                    continue
                values = [float(random.choice([v, -999.0, float("nan")], p=[0.7, 0.2, 0.1])) for v in random.normal(10, 5, 2)]
                rows += [(f" {name.lower()}\t", year, month, 1.0, None, at - timedelta(1)), (name, year, month, *values, at)]
    rows = [r for r in rows if (r[1], r[2]) != (2001, 12)] + [("UNKNOWN", 2001, 12, 5.0, 5.0, at), ("R00", 2001, 13, 5.0, 5.0, at)]
    got = fill_weather_gaps(spark.createDataFrame(rows, WEATHER), spark.createDataFrame(places, PLACES), (2000, 2001)).collect()

    own = {(r[0].strip().upper(), r[1], r[2]): r[3:5] for r in rows if r[5] == at}

    def present(state, year, month, i):
        value = own.get((state, year, month), (None, None))[i]
        return value if value is not None and not math.isnan(value) and value != -999 else None

    def angle(a, b):
        (p, q), (r, s) = (map(math.radians, x[1:]) for x in (a, b))
        return math.asin(math.sqrt(min(1, math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))

    assert len(got) == len(places) * 24
    order = {p[0]: sorted(places, key=lambda o: (o[0] != p[0], angle(p, o), o[0])) for p in places}
    for r in got:
        for i, (value, donor) in enumerate(((r.T2M, r.t2m_from), (r.PRECTOTCORR, r.prectotcorr_from))):
            want = next(((present(o[0], r.Year, r.Month, i), o[0]) for o in order[r.State] if present(o[0], r.Year, r.Month, i) is not None), (None, None))
            assert (value, donor) == want, (r, want)
    assert any(r.T2M is None for r in got) and any(r.t2m_from == "TWIN A" and r.State == "TWIN B" for r in got)


def test_only_weather_that_had_landed_counts(spark, odd):
    weather = spark.read.parquet(f"{odd}/monthly_weather.parquet")
    at = datetime(2015, 6, 1)
    moments = weather.selectExpr("upper(trim(State)) State", "Year").where("State is not null and Year is not null").distinct()
    early, late = (moments.withColumn("seen", F.lit(t).cast("timestamp_ntz")) for t in (at, datetime(2100, 1, 1)))
    got = {(r.State, r.Year): r for r in season_as_of(early, weather, "seen").collect()}
    want = {(r.State, r.Year): r for r in season_day_weighted(weather.where(F.col("loaded_at") <= F.lit(at).cast("timestamp_ntz"))).collect()}
    assert len(got) == moments.count()
    for key, r in got.items():
        temp, rain = (want[key].avg_temp_growing, want[key].total_rain_growing) if key in want else (None, None)
        assert (r.avg_temp_growing, r.total_rain_growing) == (pytest.approx(temp), pytest.approx(rain)) and 0 <= r.months_known <= 6
    assert {r.months_known == 0 for r in got.values()} == {True, False}
    assert season_as_of(late, weather, "seen").where("rows_later > 0").count() == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_misspelt_regions_find_all_equally_near_names(spark, odd):
    names = ["KORAVE MIDA", "KORAVE MIDO", "ÉLA SO", "AB", "BELANO", "TUMA"]
    asked = ["KORAVE MIDE", "KORVE MIDA", "ELA SO", "A", "BLENAO", "NOWHERE AT ALL", "BELANO", "😀TUMA!"]
    yields = spark.createDataFrame([(2000, s, 1.0) for s in [*asked, "KORAVE MIDO"]], "Year int, State string, corn_yield_bu_acre double")
    got = suggest_centroids(yields, spark.createDataFrame([(n, 1.0, 2.0) for n in names], PLACES))
    want = set()
    for a in set(asked) - set(names):
        least = min(edits(a, n) for n in names)
        want |= {(a, n, least, 1.0, 2.0, n in ("KORAVE MIDO", "BELANO")) for n in names if edits(a, n) == least <= 2}
    assert set(map(tuple, got.collect())) == want and len(want) == 6
    assert ingest_jobs.suggest_centroids_job(spark, odd).where("edits not in (1, 2)").count() == 0


def test_regions_that_lie_close_together_meet_few_others(spark, monkeypatch):
    random = np.random.default_rng(5)
    places = [(f"R{i:03}", float(40 + random.random()), float(-90 + random.random())) for i in range(400)]
    rows = [(name, 2000, month, 1.0 if month > 1 or i % 2 else None, 2.0, datetime(2020, 1, 1)) for i, (name, _, _) in enumerate(places) for month in range(1, 13)]
    met, within = [], gaps.regions_within
    monkeypatch.setattr(gaps, "regions_within", lambda *a: met.append(within(*a).count()) or within(*a))
    got = fill_weather_gaps(spark.createDataFrame(rows, WEATHER), spark.createDataFrame(places, PLACES), (2000, 2000))
    assert got.where("T2M is null or PRECTOTCORR is null").count() == 0
    assert 0 < met[0] < 20 * len(places)


def test_spellings_are_not_broadcast(spark, tmp_path):
    spark.createDataFrame([("MIDAH", 2000, 1.0)], "State string, Year int, yield double").write.parquet(f"{tmp_path}/yields")
    spark.createDataFrame([("MIDA", 1.0, 2.0)], PLACES).write.parquet(f"{tmp_path}/places")
    got = suggest_centroids(*(spark.read.parquet(f"{tmp_path}/{t}") for t in ("yields", "places")))
    joins = [line for line in got._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [spelling" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
    assert [tuple(r) for r in got.collect()] == [("MIDAH", "MIDA", 1, 1.0, 2.0, False)]


def test_runs_are_the_cheapest_cut():
    random = np.random.default_rng(6)
    for _ in range(60):
        levels = np.repeat(random.normal(0, 0.4, 4), random.integers(1, 5, 4)) + random.normal(0, 0.05, 1)
        n = len(levels)
        cuts = [[0, *c, n] for k in range(n) for c in combinations(range(1, n), k)]
        cuts = [c for c in cuts if len(c) == 2 or min(np.diff(c)) >= 3]
        best = min(cuts, key=lambda c: (round(sum(np.var(levels[a:b]) * (b - a) + 0.05 for a, b in zip(c, c[1:])), 9), len(c), [-b for b in c]))
        assert cut_into_runs(levels) == np.repeat(range(1, len(best)), np.diff(best)).tolist()
    assert cut_into_runs(np.zeros(0)) == []


def test_a_change_of_unit_is_found(spark):
    rows = [(y, f"R{i}", (100.0 + i + y % 7) * (56 if i == 3 and y >= 2010 else 1)) for i in range(9) for y in range(2000, 2026)] + [(2003, "ZERO", 0.0)]
    schema = "Year int, State string, corn_yield_bu_acre double"
    got = {(r.State, r.run): r for r in yield_level_breaks(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == 10 and (got["R3", 1].last_year, got["R3", 2].first_year) == (2009, 2010)
    assert got["R3", 2].change == pytest.approx(56, rel=0.05) and got["R3", 1].change is None
    scaled = yield_level_breaks(spark.createDataFrame([(y, s, 7 * v) for y, s, v in rows], schema)).collect()
    assert all(r.mean_yield == pytest.approx(7 * got[r.State, r.run].mean_yield) and r.change == pytest.approx(got[r.State, r.run].change) for r in scaled)


def test_weights_equal_a_direct_solution(spark):
    random = np.random.default_rng(8)
    rows = []
    for region in range(30):
        for year in range(2020, 2024):
            actual = float(random.uniform(50, 200)) if random.random() < 0.9 else None
            for model, bias in (("a", 1.1), ("b", 0.8), ("c", 1.0)):
                if random.random() < 0.8:
                    rows.append((model, f"R{region}", year, (actual or 100.0) * bias + float(random.normal(0, 5)), actual))
    rows += [("a", "NAN", 2021, float("nan"), 1.0), ("b", "NAN", 2021, None, 1.0)]
    got = {(r.State, r.Year): r for r in combined_forecast(spark.createDataFrame(rows, "model string, State string, Year int, predicted double, actual double")).collect()}
    forecasts, actuals = defaultdict(dict), {}
    for model, state, year, predicted, actual in rows[:-2]:
        forecasts[state, year][model] = predicted
        actuals[state, year] = actual
    assert got.keys() == forecasts.keys()
    for (state, year), own in forecasts.items():
        models = sorted(own)
        earlier = [k for k, f in forecasts.items() if k[1] < year and actuals[k] is not None and own.keys() <= f.keys()]
        x, y = np.array([[forecasts[k][m] for m in models] for k in earlier]), np.array([actuals[k] for k in earlier])
        weights = np.linalg.lstsq(x, y)[0] if len(earlier) >= len(models) else np.full(len(models), 1 / len(models))
        r = got[state, year]
        assert r.models == len(models) and r.combined == pytest.approx(float(np.dot(weights, [own[m] for m in models])), rel=1e-6)
        assert r.abs_error == (None if r.actual is None else abs(r.combined - r.actual))


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    p = panel(spark, sf001).checkpoint(eager=True)
    return p, fo.train_forest(p)


def test_ranges_hold_nine_in_ten_and_know_no_later_yield(fitted):
    p, model = fitted
    got = fo.prediction_ranges(model, p).checkpoint(eager=True)
    share = got.agg(F.avg(F.col("covered").cast("int"))).first()[0]
    assert 0.8 <= share <= 0.99 and got.where("lower > prediction or prediction > upper or isnan(lower)").count() == 0
    lo, hi = fo.training_rows(p).agg(F.min("corn_yield_bu_acre"), F.max("corn_yield_bu_acre")).first()
    assert got.where(F.col("upper") - F.col("lower") < (hi - lo) / 2).count() >= got.count() / 2
    other = p.withColumn("corn_yield_bu_acre", F.when(F.col("Year") > 2019, 1.0).otherwise(F.col("corn_yield_bu_acre")))
    columns = ["State", "Year", "lower", "upper"]
    assert fo.prediction_ranges(model, other).select(columns).exceptAll(got.select(columns)).count() == 0


def test_scrambling_an_unused_input_changes_nothing(fitted):
    p, model = fitted
    constant = p.withColumn("avg_temp_growing", F.lit(20.0))
    got = {r.Feature: r for r in fo.permutation_importance(model, constant).collect()}
    assert got["avg_temp_growing"].Importance == 0 and len({r.rmse for r in got.values()}) == 1
    assert max(got.values(), key=lambda r: r.Importance).Feature == "State"


def test_whatif_scores_follow_the_requests(spark, fitted, tmp_path, sf001):
    p, model = fitted
    region = p.where("Year between 2000 and 2019").orderBy("State").first().State
    requests = [(1, f" {region.lower()} ", 2010, 20.0, 500.0), (2, region, None, None, None), (3, "NO SUCH REGION", 2010, 20.0, 500.0), (4, region, 2010, 9999.0, 500.0)]
    schema = "request_id long, State string, Year int, avg_temp_growing double, total_rain_growing double"
    got = {r.request_id: r for r in model_jobs.score_scenarios(spark.createDataFrame(requests, schema), p, model).collect()}
    assert 4 not in got and {1, 2} <= got.keys() and got[1].split == "TRAIN"
    plain = spark.createDataFrame([(2010, region, 0.0, 20.0, 500.0)], p.schema)
    assert got[1].prediction == fo.predict(model, plain).first().prediction
    fo.save_model(model, f"{tmp_path}/model")
    saved = model_jobs.score_holdout_job(spark, sf001, f"{tmp_path}/model").agg(F.sum("prediction")).first()[0]
    assert saved == pytest.approx(fo.score_holdout(model, p).agg(F.sum("prediction")).first()[0]) and os.path.isdir(f"{tmp_path}/model")
