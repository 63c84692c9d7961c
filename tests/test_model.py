"""Laws of the random-forest yield model on the regular sf0.01 tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from harvest_panel.operators import forest as fo
from harvest_panel.operators.evaluation import error_metrics, region_mean_baseline
from harvest_panel.plans.common import panel


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    p = panel(spark, sf001).checkpoint(eager=True)
    return p, fo.train_forest(p)


def test_holdout_beats_region_mean_and_stays_in_training_range(fitted):
    p, model = fitted
    scored = fo.score_holdout(model, p)
    lo, hi = fo.training_rows(p).agg(F.min("corn_yield_bu_acre"), F.max("corn_yield_bu_acre")).first()
    assert scored.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0
    forest_rmse = error_metrics(scored, predicted="prediction").first().rmse
    base_rmse = error_metrics(region_mean_baseline(p)).first().rmse
    assert forest_rmse < base_rmse


def test_saved_model_predicts_exactly_as_fitted(fitted):
    p, model = fitted
    path = os.path.join(tempfile.mkdtemp(prefix="forest-"), "model")
    fo.save_model(model, path)
    both = fo.compare_saved(model, fo.load_model(p.sparkSession, path), p)
    assert both.count() > 0
    assert both.where(F.col("prediction_fitted") != F.col("prediction_loaded")).count() == 0


def test_importances_are_a_distribution(fitted):
    _, model = fitted
    rows = fo.top_feature_importances(model).collect()
    assert 0 < len(rows) <= 15
    assert all(0 <= r.Importance <= 1 for r in rows) and sum(r.Importance for r in rows) <= 1 + 1e-9
    assert [r.Importance for r in rows] == sorted((r.Importance for r in rows), reverse=True)


def test_only_training_years_reach_training(fitted):
    p, _ = fitted
    s = fo.training_summary(p).first()
    assert (s.first_year, s.last_year) == (2000, 2019)
    assert s.train_rows == p.where(F.col("Year").between(2000, 2019)).count()


def test_unseen_regions_share_the_last_slot(spark, fitted):
    p, _ = fitted
    extra = spark.createDataFrame([(2021, "NEW REGION", 1.0, 20.0, 500.0)], p.schema)
    enc = fo.encode_features(p.unionByName(extra))
    n_train = fo.training_rows(p).select("State").distinct().count()
    assert enc.where(F.col("State") == "NEW REGION").first().state_index == n_train


def test_forest_takes_more_regions_than_bins(spark, fitted):
    p, model = fitted
    assert p.select("State").distinct().count() > 32
    assert model.pipeline.stages[-1].numFeatures == 4
    extra = spark.createDataFrame([(2021, "NEW REGION", 1.0, 20.0, 500.0)], p.schema)
    assert fo.predict(model, extra).first().prediction > 0


def small_panel(spark):
    rows = spark.range(2000).selectExpr("int(2000 + id % 22) as Year", "concat('REGION ', id div 22) as State")
    return rows.selectExpr("*", "double(hash(State) % 50 + Year % 7 + 100) as corn_yield_bu_acre", "double(Year % 5) as avg_temp_growing", "double(Year % 3) as total_rain_growing")


def test_fit_reads_no_more_partitions_than_cores(spark, monkeypatch):
    read, fit = [], fo.RandomForestRegressor.fit
    monkeypatch.setattr(fo.RandomForestRegressor, "fit", lambda self, rows: read.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        fo.train_forest(small_panel(spark), fo.ForestParams(num_trees=2, max_depth=2))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert 1 < read[0] <= spark.sparkContext.defaultParallelism


def test_tuning_prepares_its_rows_once(spark, monkeypatch):
    calls, rows = [], fo.training_rows
    monkeypatch.setattr(fo, "training_rows", lambda *args: calls.append(args) or rows(*args))
    candidates = [fo.ForestParams(num_trees=2, max_depth=depth) for depth in (1, 3)]
    _, tried = fo.tune_forest(small_panel(spark), candidates)
    assert len(calls) == 1 and tried.count() == 2 and tried.where("chosen").count() == 1
