"""Raw monthly weather: revisions, repeated deliveries and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvest_panel.functions import normalized_entity
from harvest_panel.operators.season import keyed_weather
from harvest_panel.operators.statistics import approx_quantiles, describe_columns, null_counts

MONTH_KEY = ["State", "Year", "Month"]


def keyed_deliveries(weather: DataFrame) -> DataFrame:
    """Deliveries with a normalized State and all three key parts present."""
    return weather.select(
        normalized_entity("State").alias("State"), "Year", "Month", "T2M", "PRECTOTCORR", "loaded_at"
    ).where(F.col("State").isNotNull() & F.col("Year").isNotNull() & F.col("Month").isNotNull())


def latest_revision(deliveries: DataFrame) -> DataFrame:
    """Per (State, Year, Month), the latest delivery; ties to larger T2M, then PRECTOTCORR.

    ``max`` of (loaded_at, T2M, PRECTOTCORR) orders nulls lowest. It is an
    aggregate combined map-side, so a key delivered many times is reduced
    before it is shuffled, and applying it to stored rows plus new rows
    gives the same result as applying it once to everything.
    """
    m = F.max(F.struct("loaded_at", "T2M", "PRECTOTCORR")).alias("m")
    return deliveries.groupBy(*MONTH_KEY).agg(m).select(
        *MONTH_KEY, F.col("m.T2M").alias("T2M"), F.col("m.PRECTOTCORR").alias("PRECTOTCORR"),
        F.col("m.loaded_at").alias("loaded_at"),
    )


def weather_latest_revision(weather: DataFrame) -> DataFrame:
    """The current monthly weather table: one row per month key, the latest delivery."""
    return latest_revision(keyed_deliveries(weather))


def weather_duplicate_keys(weather: DataFrame) -> DataFrame:
    """Month keys delivered more than once, with row count, value versions and load span.

    Distinct (T2M, PRECTOTCORR) pairs, nulls equal, are counted in a first
    aggregation by key and pair, so no list of values is built per key.
    """
    d = keyed_deliveries(weather)
    per_version = d.groupBy(*MONTH_KEY, "T2M", "PRECTOTCORR").agg(
        F.count(F.lit(1)).alias("rows"), F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded")
    )
    per_key = per_version.groupBy(*MONTH_KEY).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("value_versions"),
        F.min("first_loaded").alias("first_loaded"),
        F.max("last_loaded").alias("last_loaded"),
    )
    return per_key.where(F.col("rows") >= 2)


def weather_null_counts(weather: DataFrame) -> DataFrame:
    """Missing values per raw weather column; NaN counts as missing, -999 does not."""
    return null_counts(weather, ["State", "Year", "Month", "T2M", "PRECTOTCORR", "loaded_at"])


def weather_summary_approx(weather: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Exact row count and year range with an approximate distinct region count.

    ``approx_count_distinct`` keeps a fixed-size sketch per task instead of
    shuffling every distinct key.
    """
    return weather.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct(normalized_entity("State"), rsd).cast("bigint").alias("regions_approx"),
        F.min("Year").cast("int").alias("first_year"),
        F.max("Year").cast("int").alias("last_year"),
    )


def weather_describe_approx(weather: DataFrame) -> DataFrame:
    """Exact count, mean, min and max with approximate quartiles of T2M and PRECTOTCORR."""
    return describe_columns(weather, ["T2M", "PRECTOTCORR"], exact=False, with_std=False).select(
        "column_name", "count", "mean", "min", "max", "q1", "median", "q3"
    )


__all__ = [
    "approx_quantiles",
    "keyed_weather",
    "latest_revision",
    "weather_describe_approx",
    "weather_duplicate_keys",
    "weather_latest_revision",
    "weather_null_counts",
    "weather_summary_approx",
]
