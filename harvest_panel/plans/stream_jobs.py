"""The continuous jobs run over an input folder until everything landed is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvest_panel.operators import forest as fo
from harvest_panel.plans.common import job_folder
from harvest_panel.plans.model_jobs import stored_panel
from harvest_panel.streaming import jobs


def landed(base_dir: str, name: str) -> str:
    """A glob naming one table file of a folder, as the file stream source needs."""
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def weather_stream_upsert_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the weather deliveries into the current latest-revision table."""
    folder = job_folder(spark, "weather_stream_upsert", out_dir)
    return jobs.weather_stream_upsert(
        spark, landed(base_dir, "monthly_weather"), f"{folder}/current_weather", f"{folder}/checkpoint"
    )


def season_features_stream_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Maintain day-weighted season features from the weather stream."""
    folder = job_folder(spark, "season_features_stream", out_dir)
    return jobs.season_features_stream(
        spark, landed(base_dir, "monthly_weather"), f"{folder}/season_features", f"{folder}/checkpoint"
    )


def responses_stream_ingest_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream stored responses into monthly weather of each region's latest response."""
    folder = job_folder(spark, "responses_stream_ingest", out_dir)
    monthly, _failures = jobs.responses_stream_ingest(
        spark, landed(base_dir, "power_responses"), folder, f"{folder}/checkpoint"
    )
    return monthly.select("State", "Year", "Month", "T2M", "PRECTOTCORR")


def whatif_stream_scoring_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score streamed what-if requests with a forest fitted once beforehand."""
    folder = job_folder(spark, "whatif_stream_scoring", out_dir)
    p = stored_panel(spark, base_dir)
    model = fo.train_forest(p)
    return jobs.whatif_stream_scoring(
        spark, landed(base_dir, "whatif_requests"), f"{folder}/scores", f"{folder}/checkpoint", p, model
    )


def panel_upsert_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the stored panel current from the export and weather streams."""
    folder = job_folder(spark, "panel_upsert", out_dir)
    return jobs.panel_upsert(
        spark,
        landed(base_dir, "yield_export"),
        landed(base_dir, "monthly_weather"),
        f"{folder}/panel",
        f"{folder}/checkpoint",
    )
