"""Cleaning the raw yearly yield export into one yield per region and year.

Keep-first deduplication is an aggregation, ``min_by(value, order)`` per key,
rather than a window: Spark combines it map-side, so a region holding a large
share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvest_panel.config import DEFAULT, PanelConfig
from harvest_panel.functions import integer_from_double, normalized_entity, number_from_text, strip_unicode
from harvest_panel.operators.statistics import describe_columns
from harvest_panel.session import reliable_checkpoint
from harvest_panel.sources.tables import REQUIRED_COLUMNS, require_columns


def parse_yield_rows(
    raw: DataFrame, order_col: str = "row_id", strict_year: bool = False, extra: Sequence[Column] = ()
) -> DataFrame:
    """Typed view of the raw export: order, State, Year, value, any extra columns and a usable flag.

    Texts are stripped in one projection and parsed in the next, so each
    regular expression runs once per row.
    """
    require_columns(raw, REQUIRED_COLUMNS["yield_export"], "yield_export")
    stripped = raw.select(
        F.col(order_col).alias(order_col),
        normalized_entity("State").alias("State"),
        strip_unicode(F.col("Year").cast("string")).alias("_year_text"),
        strip_unicode(F.translate(F.col("Value").cast("string"), ",", "")).alias("_value_text"),
        *extra,
    )
    kept = stripped.columns[4:]
    numbers = stripped.select(
        order_col,
        "State",
        number_from_text("_year_text").alias("_year_number"),
        number_from_text("_value_text").alias("value"),
        *kept,
    )
    # Year decides first, so that a fractional one is noticed whatever else the row lacks.
    usable = F.when(F.col("Year").isNotNull(), F.col("State").isNotNull() & F.col("value").isNotNull()).otherwise(False)
    return numbers.select(
        order_col,
        "State",
        integer_from_double("_year_number", strict=strict_year, what="Year").alias("Year"),
        "value",
        *kept,
    ).withColumn("usable", usable)


def parse_yield_values(raw: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Per raw row: the normalized State, integer Year, numeric value and usability.

    A Year with a fraction, such as 2013.5, is null here rather than an error.
    """
    return parse_yield_rows(raw, order_col, strict_year=False).select(
        F.col(order_col).alias("row_id"), "State", "Year", "value", "usable"
    )


def dedup_keep_first(df: DataFrame, keys: list[str], order_col: str, value: str) -> DataFrame:
    """Keep, per key, ``value`` of the row with the smallest ``order_col``.

    ``min_by`` is a hash aggregate combined map-side before the shuffle; the
    order column must be unique for the choice to be deterministic.
    """
    return df.groupBy(*keys).agg(F.min_by(value, order_col).alias(value))


def clean_yield(raw: DataFrame, order_col: str = "row_id", config: PanelConfig = DEFAULT) -> DataFrame:
    """One yield per (State, Year): the first usable row in ``order_col`` order.

    Rules: State is stripped of Unicode whitespace and upper-cased, and an
    empty key is missing; Year must be an integral number (``2013.0`` is
    2013) and a fractional Year fails the job; Value loses every comma and
    must be a plain finite number, so ``(D)``, ``(NA)``, ``NaN`` and ``12d``
    are missing. Rows missing any of the three are dropped before the first
    row per key is chosen, so a later valid row replaces an earlier invalid
    one. Other columns, such as the period or the unit, are ignored and zeros
    are kept.
    """
    parsed = parse_yield_rows(raw, order_col, strict_year=True).where("usable")
    kept = dedup_keep_first(parsed, ["State", "Year"], order_col, "value")
    return kept.select(
        F.col("Year").alias(config.year),
        F.col("State").alias(config.entity),
        F.col("value").alias(config.target),
    )


def yield_reject_report(raw: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Every raw row the cleaner drops, with the first reason that applies.

    Reasons, in order: ``missing_state``, ``bad_year``, ``bad_value`` and
    ``duplicate`` (a usable row whose key already has a usable row earlier in
    ``order_col`` order). Rejected rows plus clean rows equal the input rows.
    """
    parsed = parse_yield_rows(raw, order_col, strict_year=False)
    firsts = (
        parsed.where("usable")
        .groupBy("State", "Year")
        .agg(F.min(order_col).alias("_first"))
    )
    usable = parsed.where("usable").join(firsts, ["State", "Year"])
    duplicates = usable.where(F.col(order_col) != F.col("_first")).select(
        F.col(order_col).alias("row_id"), F.lit("duplicate").alias("reason")
    )
    invalid = parsed.where(~F.col("usable")).select(
        F.col(order_col).alias("row_id"),
        F.when(F.col("State").isNull(), "missing_state")
        .when(F.col("Year").isNull(), "bad_year")
        .otherwise("bad_value")
        .alias("reason"),
    )
    return invalid.unionByName(duplicates)


def unit_consistency(raw: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Per region, the units its kept yields are stated in and how its median compares with all regions'.

    ``other_unit`` marks regions with yields in tons or pounds, ``off_scale``
    those whose median is below a third or above three times the median of
    all regions' medians. The unit enters as a number, so the choice of each
    region-year's first row stays a hash aggregate.
    """
    item = F.upper(strip_unicode("Data_Item"))
    unit = F.when(item.endswith("BU / ACRE"), 1).when(item.endswith("TONS / ACRE"), 2).when(item.endswith("LB / ACRE"), 3).otherwise(0)
    parsed = parse_yield_rows(raw, order_col, strict_year=True, extra=[unit.alias("unit")]).where("usable")
    kept = parsed.groupBy("State", "Year").agg(F.min_by("value", order_col).alias("value"), F.min_by("unit", order_col).alias("unit"))
    regions = reliable_checkpoint(
        kept.groupBy("State").agg(
            *[F.count_if(F.col("unit") == u).alias(c) for c, u in (("bu_years", 1), ("tons_years", 2), ("lb_years", 3), ("other_years", 0))],
            F.median("value").alias("median_yield"),
        )
    )
    usual = describe_columns(regions, ["median_yield"], exact=True).select("median").scalar()
    scaled = regions.withColumn("scale", F.col("median_yield") / F.nullif(usual, F.lit(0.0)))
    return scaled.select(
        "*",
        ((F.col("tons_years") > 0) | (F.col("lb_years") > 0)).alias("other_unit"),
        F.coalesce((F.col("scale") < 1 / 3) | (F.col("scale") > 3), F.lit(False)).alias("off_scale"),
    )
