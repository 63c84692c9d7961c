"""Reducing monthly weather to growing-season features per region and year.

Three definitions of season rain are in use and all are kept:

* ``rate_sum``: the plain sum of the daily rain rates of the season months,
  over complete months only (both measures present);
* ``null_tolerant``: each measure over its own non-missing values, so a
  month missing one measure still counts for the other, and a season with
  no rain value totals 0;
* ``day_weighted`` (the default): each complete month's rate times the days
  of that month, i.e. millimetres.

Temperature is always the plain mean of the monthly values, never weighted
by days. Weather is not deduplicated or range-checked: a repeated or
re-delivered month counts every time, a missing month lowers the total and a
fill value such as -999 counts as data. Rows are grouped by (State, Year),
which Spark pre-aggregates map-side, so a region with a large share of the
rows never sits whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvest_panel.config import DEFAULT, PanelConfig
from harvest_panel.functions import days_in_month, is_missing_number, normalized_entity

WEATHER_MEASURES = ("T2M", "PRECTOTCORR")


def keyed_weather(weather: DataFrame) -> DataFrame:
    """Monthly weather with a normalized State and null keys dropped."""
    return weather.select(
        normalized_entity("State").alias("State"), "Year", "Month", "T2M", "PRECTOTCORR"
    ).where(F.col("State").isNotNull() & F.col("Year").isNotNull() & F.col("Month").isNotNull())


def complete_flag() -> Column:
    return ~is_missing_number("T2M") & ~is_missing_number("PRECTOTCORR")


def complete_weather(weather: DataFrame) -> DataFrame:
    """Rows with a key and both measures present; NaN counts as missing."""
    return keyed_weather(weather).where(complete_flag())


def filter_season(df: DataFrame, months: Sequence[int] = DEFAULT.season_months, month_col: str = "Month") -> DataFrame:
    """Keep the season months; other values, such as the annual month 13, drop."""
    return df.where(F.col(month_col).isin(list(months)))


def monthly_rain_totals(weather: DataFrame) -> DataFrame:
    """Each complete monthly row with its month length and rain in mm.

    ``days_in_month`` is null outside months 1-12, and so is the total.
    Repeated rows stay repeated and fill values are multiplied like data.
    """
    days = days_in_month("Year", "Month")
    return complete_weather(weather).select(
        "State",
        "Year",
        "Month",
        "T2M",
        "PRECTOTCORR",
        days.alias("days_in_month"),
        (F.col("PRECTOTCORR") * days).alias("monthly_rain_mm"),
    )


def _season_rows(weather: DataFrame, months: Sequence[int]) -> DataFrame:
    return filter_season(keyed_weather(weather), months).select(
        "State",
        "Year",
        "Month",
        "T2M",
        "PRECTOTCORR",
        complete_flag().alias("_complete"),
        (F.col("PRECTOTCORR") * days_in_month("Year", "Month")).alias("_rain_mm"),
    )


def season_aggregates(weather: DataFrame, months: Sequence[int] = DEFAULT.season_months) -> DataFrame:
    """All season statistics of one (State, Year) in a single aggregation.

    One shuffle serves every variant: complete-month count, mean temperature
    and both rain totals over complete months, plus the null-tolerant mean
    and sum over each measure's own non-missing values.
    """
    c = F.col("_complete")
    t_ok = ~is_missing_number("T2M")
    p_ok = ~is_missing_number("PRECTOTCORR")
    return _season_rows(weather, months).groupBy("State", "Year").agg(
        F.count_if(c).alias("complete_rows"),
        F.avg(F.when(c, F.col("T2M"))).alias("temp_complete"),
        F.sum(F.when(c, F.col("PRECTOTCORR"))).alias("rain_rate_sum"),
        F.sum(F.when(c, F.col("_rain_mm"))).alias("rain_day_weighted"),
        F.avg(F.when(t_ok, F.col("T2M"))).alias("temp_null_tolerant"),
        F.coalesce(F.sum(F.when(p_ok, F.col("PRECTOTCORR"))), F.lit(0.0)).alias("rain_null_tolerant"),
    )


def _features(df: DataFrame, temp: str, rain: str, config: PanelConfig) -> DataFrame:
    return df.select(
        F.col("State").alias(config.entity),
        F.col("Year").alias(config.year),
        F.col(temp).alias(config.temp),
        F.col(rain).alias(config.rain),
    )


def season_day_weighted(
    weather: DataFrame, months: Sequence[int] = DEFAULT.season_months, config: PanelConfig = DEFAULT
) -> DataFrame:
    """Mean temperature and total rain in mm over the complete season months."""
    rows = filter_season(complete_weather(weather), months)
    agg = rows.groupBy("State", "Year").agg(
        F.avg("T2M").alias("t"),
        F.sum(F.col("PRECTOTCORR") * days_in_month("Year", "Month")).alias("r"),
    )
    return _features(agg, "t", "r", config)


def season_rate_sum(
    weather: DataFrame, months: Sequence[int] = DEFAULT.season_months, config: PanelConfig = DEFAULT
) -> DataFrame:
    """Mean temperature and the plain sum of daily rain rates over complete season months."""
    rows = filter_season(complete_weather(weather), months)
    agg = rows.groupBy("State", "Year").agg(F.avg("T2M").alias("t"), F.sum("PRECTOTCORR").alias("r"))
    return _features(agg, "t", "r", config)


def season_null_tolerant(
    weather: DataFrame, months: Sequence[int] = DEFAULT.season_months, config: PanelConfig = DEFAULT
) -> DataFrame:
    """Each measure over its own non-missing values; no rain value gives a total of 0."""
    rows = filter_season(keyed_weather(weather), months)
    agg = rows.groupBy("State", "Year").agg(
        F.avg(F.when(~is_missing_number("T2M"), F.col("T2M"))).alias("t"),
        F.coalesce(F.sum(F.when(~is_missing_number("PRECTOTCORR"), F.col("PRECTOTCORR"))), F.lit(0.0)).alias("r"),
    )
    return _features(agg, "t", "r", config)


def season_variant_compare(weather: DataFrame, months: Sequence[int] = DEFAULT.season_months) -> DataFrame:
    """The three season definitions side by side per (State, Year).

    A key found only by the null-tolerant variant (no complete month) has
    null complete-month figures. Computed in one aggregation, not three
    aggregations and two outer joins.
    """
    has_complete = F.col("complete_rows") > 0
    return season_aggregates(weather, months).select(
        "State",
        "Year",
        F.when(has_complete, F.col("rain_rate_sum")).alias("rain_rate_sum"),
        "rain_null_tolerant",
        F.when(has_complete, F.col("rain_day_weighted")).alias("rain_day_weighted"),
        F.when(has_complete, F.col("temp_complete")).alias("temp_complete"),
        "temp_null_tolerant",
    )


def season_coverage(weather: DataFrame, months: Sequence[int] = DEFAULT.season_months) -> DataFrame:
    """Completeness of each region-year's season: rows, complete rows and months.

    Counted in two aggregation levels, first per month and then per season,
    both combined map-side.
    """
    per_month = _season_rows(weather, months).groupBy("State", "Year", "Month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_complete").alias("complete_rows"),
    )
    n_months = len(set(months))
    return per_month.groupBy("State", "Year").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("complete_rows").cast("bigint").alias("complete_rows"),
        F.count_if(F.col("complete_rows") > 0).cast("int").alias("months_complete"),
        (F.count_if(F.col("complete_rows") > 0) == n_months).alias("full_season"),
        F.count_if(F.col("rows") > 1).cast("int").alias("repeated_months"),
    )


def season_quality(weather: DataFrame, months: Sequence[int] = DEFAULT.season_months, fill: float = -999.0) -> DataFrame:
    """Per region-year with season data: missing and repeated months, and complete rows that hold a fill value.

    A month known only by fill values isn't missing, as such rows enter the features.
    """
    filled = F.col("_complete") & ((F.col("T2M") == fill) | (F.col("PRECTOTCORR") == fill))
    per_month = _season_rows(weather, months).groupBy("State", "Year", "Month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("_complete").alias("complete_rows"), F.count_if(filled).alias("fill_rows")
    )
    counted = per_month.groupBy("State", "Year").agg(
        (F.lit(len(set(months))) - F.count_if(F.col("complete_rows") > 0)).cast("int").alias("missing_months"),
        F.count_if(F.col("rows") > 1).cast("int").alias("repeated_months"),
        F.sum("fill_rows").cast("bigint").alias("fill_rows"),
    )
    return counted.withColumn("flagged", F.greatest("missing_months", "repeated_months", "fill_rows") > 0)


def season_as_of(
    moments: DataFrame, weather: DataFrame, at: str, months: Sequence[int] = DEFAULT.season_months, config: PanelConfig = DEFAULT
) -> DataFrame:
    """``moments`` (with State and Year) and the day-weighted season features from rows that had landed by the time in ``at``.

    ``months_known`` counts the months among these rows, ``rows_later`` the
    season's rows that landed afterwards. Each moment's rows are summed up as
    they are joined, so a season with many deliveries is never gathered.
    """
    loaded = weather.select(normalized_entity("State").alias("State"), "Year", "Month", "T2M", "PRECTOTCORR", "loaded_at").where(complete_flag())
    rows = filter_season(loaded, months).select(
        "State", "Year", "T2M", "loaded_at",
        (F.col("PRECTOTCORR") * days_in_month("Year", "Month")).alias("_rain"), F.call_function("shiftleft", F.lit(1), F.col("Month")).alias("_month"),
    )
    known = F.col("loaded_at") <= F.col(at)
    return moments.join(rows, ["State", "Year"], "left").groupBy(*moments.columns).agg(
        F.avg(F.when(known, F.col("T2M"))).alias(config.temp),
        F.sum(F.when(known, F.col("_rain"))).alias(config.rain),
        F.coalesce(F.bit_count(F.bit_or(F.when(known, F.col("_month")))), F.lit(0)).cast("int").alias("months_known"),
        F.count_if(F.col("loaded_at") > F.col(at)).alias("rows_later"),
    )
