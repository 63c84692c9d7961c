"""Jobs over the raw monthly weather: season features, revisions and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvest_panel.operators import season, weather
from harvest_panel.plans.common import job_folder, renew, store, table


def _weather(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "monthly_weather")


def season_rate_sum_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season mean temperature and plain sum of daily rain rates over complete months."""
    return season.season_rate_sum(_weather(spark, base_dir))


def season_null_tolerant_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season features skipping missing values per measure."""
    return season.season_null_tolerant(_weather(spark, base_dir))


def season_day_weighted_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season mean temperature and rain in mm over complete months: the default features."""
    return season.season_day_weighted(_weather(spark, base_dir))


def monthly_rain_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each complete monthly row with its month length and monthly rain in mm."""
    return season.monthly_rain_totals(_weather(spark, base_dir))


def season_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region-year: season rows, complete rows and months, repeats."""
    return season.season_coverage(_weather(spark, base_dir))


def season_variant_compare_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three season definitions side by side per region-year."""
    return season.season_variant_compare(_weather(spark, base_dir))


def weather_duplicate_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month keys delivered more than once."""
    return weather.weather_duplicate_keys(_weather(spark, base_dir))


def weather_latest_revision_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge all deliveries into the current table, the latest delivery per month key."""
    folder = job_folder(spark, "weather_latest_revision", out_dir)
    return renew(weather.keyed_deliveries(_weather(spark, base_dir)), f"{folder}/current_weather", weather.latest_revision)


def weather_null_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per raw weather column."""
    return weather.weather_null_counts(_weather(spark, base_dir))


def weather_summary_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, approximate distinct regions and year range of the raw weather."""
    return weather.weather_summary_approx(_weather(spark, base_dir))


def weather_describe_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact moments and approximate quartiles of raw temperature and rain rate."""
    return weather.weather_describe_approx(_weather(spark, base_dir))


def season_features_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the day-weighted season features."""
    folder = job_folder(spark, "season_features", out_dir)
    return store(season.season_day_weighted(_weather(spark, base_dir)), f"{folder}/season_features")
