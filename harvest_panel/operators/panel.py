"""Joining yearly outcomes with season features into the region-year panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvest_panel.config import DEFAULT, PanelConfig
from harvest_panel.operators.cleaning import clean_yield
from harvest_panel.operators.season import season_day_weighted, season_rate_sum
from harvest_panel.sources.tables import REQUIRED_COLUMNS, require_columns


def join_panel(yields: DataFrame, features: DataFrame, config: PanelConfig = DEFAULT) -> DataFrame:
    """Inner equi-join on (State, Year); keys found on one side only are dropped.

    Both inputs come out of an aggregation on the same keys, so they are
    already hash-partitioned on (State, Year) and the join adds no shuffle.
    Each side has one row per key, so no key can be skewed here.
    """
    joined = yields.join(features, config.keys, "inner")
    return joined.select(*config.panel_columns)


def build_panel(
    raw_yield: DataFrame,
    weather: DataFrame,
    months: Sequence[int] = DEFAULT.season_months,
    config: PanelConfig = DEFAULT,
) -> DataFrame:
    """The region-year panel: clean yield with day-weighted season features."""
    require_columns(weather, REQUIRED_COLUMNS["monthly_weather"], "monthly_weather")
    return join_panel(clean_yield(raw_yield, config=config), season_day_weighted(weather, months, config), config)


def build_panel_rate_sum(
    raw_yield: DataFrame,
    weather: DataFrame,
    months: Sequence[int] = DEFAULT.season_months,
    config: PanelConfig = DEFAULT,
) -> DataFrame:
    """The panel with season rain as the plain sum of daily rates."""
    require_columns(weather, REQUIRED_COLUMNS["monthly_weather"], "monthly_weather")
    return join_panel(clean_yield(raw_yield, config=config), season_rate_sum(weather, months, config), config)


def panel_unmatched(yields: DataFrame, features: DataFrame, config: PanelConfig = DEFAULT) -> DataFrame:
    """Keys the panel join drops: ``yield_only`` and ``weather_only`` (State, Year)."""
    y = yields.select(*config.keys).withColumn("_y", F.lit(True))
    w = features.select(*config.keys).withColumn("_w", F.lit(True))
    both = y.join(w, config.keys, "full_outer")
    return both.where(F.col("_y").isNull() | F.col("_w").isNull()).select(
        config.entity,
        config.year,
        F.when(F.col("_w").isNull(), "yield_only").otherwise("weather_only").alias("side"),
    )
