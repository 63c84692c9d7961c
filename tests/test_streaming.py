"""Streaming jobs consume landed files in several micro-batches and resume after a stop."""

from __future__ import annotations

import os
import tempfile

from harvest_panel.operators.forest import train_forest
from harvest_panel.operators.panel import build_panel
from harvest_panel.operators.season import season_day_weighted
from harvest_panel.operators.weather import weather_latest_revision
from harvest_panel.plans.common import panel
from harvest_panel.plans.model_jobs import score_scenarios
from harvest_panel.streaming import jobs
from tests.compare import assert_same_rows


def _land(df, folder: str, parts: int) -> None:
    """Write ``df`` as ``parts`` files, each landing as its own micro-batch."""
    df.repartition(parts).write.mode("overwrite").parquet(folder)


def _split(spark, table_path: str, n: int):
    df = spark.read.parquet(table_path)
    return df, df.randomSplit([1.0] * n, seed=3)


def test_weather_upsert_over_batches_and_restart(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-weather-")
    whole, (first, second) = _split(spark, os.path.join(odd, "monthly_weather.parquet"), 2)
    _land(first, f"{work}/land/a", 3)
    out = jobs.weather_stream_upsert(spark, f"{work}/land/*", f"{work}/table", f"{work}/ckpt", max_files=1)
    _land(second, f"{work}/land/b", 3)
    # A restart with the same checkpoint sees only the new files.
    out = jobs.weather_stream_upsert(spark, f"{work}/land/*", f"{work}/table", f"{work}/ckpt", max_files=1)
    want = weather_latest_revision(whole)
    assert_same_rows(out.collect(), out.columns, want.collect(), want.columns)


def test_season_stream_over_batches_and_restart(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-season-")
    whole, (first, second) = _split(spark, os.path.join(odd, "monthly_weather.parquet"), 2)
    _land(first, f"{work}/land/a", 2)
    jobs.season_features_stream(spark, f"{work}/land/*", f"{work}/table", f"{work}/ckpt", max_files=1)
    _land(second, f"{work}/land/b", 2)
    out = jobs.season_features_stream(spark, f"{work}/land/*", f"{work}/table", f"{work}/ckpt", max_files=1)
    want = season_day_weighted(whole)
    assert_same_rows(out.collect(), out.columns, want.collect(), want.columns)


def test_panel_upsert_over_batches(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-panel-")
    y_whole, y_parts = _split(spark, os.path.join(odd, "yield_export.parquet"), 2)
    w_whole, w_parts = _split(spark, os.path.join(odd, "monthly_weather.parquet"), 2)
    for i, (y, w) in enumerate(zip(y_parts, w_parts)):
        _land(y, f"{work}/yield/{i}", 2)
        _land(w, f"{work}/weather/{i}", 2)
        out = jobs.panel_upsert(
            spark, f"{work}/yield/*", f"{work}/weather/*", f"{work}/table", f"{work}/ckpt", max_files=1
        )
    want = build_panel(y_whole, w_whole)
    assert_same_rows(out.collect(), out.columns, want.collect(), want.columns)


def test_requests_are_scored_once_each(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-whatif-")
    whole, parts = _split(spark, os.path.join(sf0001, "whatif_requests.parquet"), 2)
    known = panel(spark, sf0001).checkpoint(eager=True)
    model = train_forest(known)
    for i, part in enumerate(parts):
        _land(part, f"{work}/land/{i}", 1)
        out = jobs.whatif_stream_scoring(spark, f"{work}/land/*", f"{work}/out", f"{work}/ckpt", known, model, max_files=1)
    want = score_scenarios(whole, known, model)
    assert_same_rows(out.collect(), out.columns, want.collect(), want.columns)
