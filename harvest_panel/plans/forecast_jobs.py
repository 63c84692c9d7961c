"""Jobs that merge submitted forecasts and score them against actual yields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvest_panel.functions import normalized_entity
from harvest_panel.operators import evaluation as ev
from harvest_panel.operators.combination import combined_forecast
from harvest_panel.operators.season import season_as_of
from harvest_panel.plans.common import clean_yields, job_folder, panel, renew, table


def forecast_latest_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert all forecasts into the current-forecast table; a row replaces the stored one only if later."""
    folder = job_folder(spark, "forecast_latest", out_dir)
    return renew(table(spark, base_dir, "yield_forecasts"), f"{folder}/current_forecasts", ev.forecast_latest)


def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    current = ev.forecast_latest(table(spark, base_dir, "yield_forecasts"))
    return ev.backtest_points(current, clean_yields(spark, base_dir))


def backtest_points_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current holdout forecasts with actual yield and absolute error."""
    return _points(spark, base_dir)


def regression_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled holdout n, MAE, RMSE and R-squared per model."""
    return ev.error_metrics(ev.scored_points(_points(spark, base_dir)), ["model"])


def metrics_by_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout n, MAE and RMSE per model and year."""
    return ev.error_metrics(ev.scored_points(_points(spark, base_dir)), ["model", "Year"], with_r2=False)


def actual_vs_predicted_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual-versus-predicted pairs with the diagonal's endpoints per model."""
    return ev.actual_vs_predicted(_points(spark, base_dir))


def residuals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residual of every scored holdout forecast."""
    return ev.residuals(_points(spark, base_dir))


def region_mean_baseline_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout rows predicted by the per-region mean of training yields."""
    return ev.region_mean_baseline(panel(spark, base_dir))


def baseline_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled holdout metrics of the per-region-mean baseline."""
    return ev.error_metrics(ev.region_mean_baseline(panel(spark, base_dir)))


def combined_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One forecast per region and year from those of all models, weighted by earlier years."""
    return combined_forecast(_points(spark, base_dir))


def forecast_weather_as_of_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each submitted forecast with the season weather that had arrived when it was issued."""
    issued = table(spark, base_dir, "yield_forecasts").select("forecast_id", "model", normalized_entity("State").alias("State"), "Year", "issued_at")
    return season_as_of(issued, table(spark, base_dir, "monthly_weather"), "issued_at")
