"""Profiles and lookups over the region-year panel.

All per-region results are one ``groupBy`` on the region, combined map-side;
all global results are one aggregation. Per-region "latest row" choices are
aggregates of a struct led by the year, not windows, so no region's rows
need to meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvest_panel.config import DEFAULT, PanelConfig
from harvest_panel.operators.statistics import describe_columns, null_counts


def panel_summary(panel: DataFrame, config: PanelConfig = DEFAULT) -> DataFrame:
    """Rows, columns, exact distinct regions and the year range, in one row."""
    return panel.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.lit(len(panel.columns)).cast("int").alias("columns"),
        F.count_distinct(config.entity).cast("bigint").alias("regions"),
        F.min(config.year).cast("int").alias("first_year"),
        F.max(config.year).cast("int").alias("last_year"),
    )


def describe_panel(panel: DataFrame, exact: bool = True, config: PanelConfig = DEFAULT) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of the three measures."""
    return describe_columns(panel, list(config.measures), exact=exact)


def profile_columns(panel: DataFrame, config: PanelConfig = DEFAULT) -> DataFrame:
    """Per panel column: count, missing and, for the measures, summary statistics.

    Key columns get their non-null count and missing count only.
    """
    spark = panel.sparkSession
    measures = list(config.measures)
    stats = describe_columns(panel, measures, exact=True).drop("count")
    missing = null_counts(panel, config.panel_columns)
    counts = panel.agg(*[F.count(c).alias(c) for c in config.panel_columns]).select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("count")) for c in config.panel_columns])
        ).alias("r")
    ).select("r.column_name", F.col("r.count").cast("bigint").alias("count"))
    order = spark.createDataFrame(list(enumerate(config.panel_columns)), "_pos int, column_name string")
    out = order.join(counts, "column_name").join(missing, "column_name").join(stats, "column_name", "left")
    return out.orderBy("_pos").select(
        "column_name", "count", "missing", "mean", "std", "min", "q1", "median", "q3", "max"
    )


def feature_bounds(panel: DataFrame, config: PanelConfig = DEFAULT) -> DataFrame:
    """Global min and max of year, temperature and rain over all panel rows."""
    return panel.agg(
        F.min(config.year).cast("int").alias("year_min"),
        F.max(config.year).cast("int").alias("year_max"),
        F.min(config.temp).alias("temp_min"),
        F.max(config.temp).alias("temp_max"),
        F.min(config.rain).alias("rain_min"),
        F.max(config.rain).alias("rain_max"),
    )


def region_feature_means(panel: DataFrame, config: PanelConfig = DEFAULT) -> DataFrame:
    """Each region's mean temperature and rain over all its panel years."""
    return panel.groupBy(config.entity).agg(
        F.avg(config.temp).alias(config.temp), F.avg(config.rain).alias(config.rain)
    )


def region_yield_snapshot(panel: DataFrame, config: PanelConfig = DEFAULT) -> DataFrame:
    """Per region: number of years and mean, min and max of the target."""
    return panel.groupBy(config.entity).agg(
        F.count(F.lit(1)).cast("bigint").alias("years"),
        F.avg(config.target).alias("mean_yield"),
        F.min(config.target).alias("min_yield"),
        F.max(config.target).alias("max_yield"),
    )


def distinct_regions(panel: DataFrame, config: PanelConfig = DEFAULT) -> DataFrame:
    """The panel's regions once each, ascending."""
    return panel.select(config.entity).distinct().orderBy(config.entity)


def holdout_years(panel: DataFrame, lo: int | None = None, hi: int | None = None, config: PanelConfig = DEFAULT) -> DataFrame:
    """Distinct (State, Year) inside the holdout range, ordered by State then Year."""
    lo, hi = (lo, hi) if lo is not None else config.holdout_years
    return (
        panel.where(F.col(config.year).between(lo, hi))
        .select(config.entity, config.year)
        .distinct()
        .orderBy(config.entity, config.year)
    )


def panel_preview(panel: DataFrame, n: int = 10, config: PanelConfig = DEFAULT) -> DataFrame:
    """The first ``n`` rows in State, Year order; a top-k, not a full sort."""
    return panel.orderBy(config.entity, config.year).limit(n)


def filter_years(df: DataFrame, lo: int, hi: int, config: PanelConfig = DEFAULT) -> DataFrame:
    """Rows with the year inside [lo, hi]; a pushed-down range filter on the scan."""
    return df.where(F.col(config.year).between(lo, hi))


def filter_entity(df: DataFrame, entity: str, year: int | None = None, config: PanelConfig = DEFAULT) -> DataFrame:
    """Rows of one region, optionally of one year: the lookup behind a single-region view."""
    cond = F.col(config.entity) == F.lit(entity)
    if year is not None:
        cond = cond & (F.col(config.year) == F.lit(year))
    return df.where(cond)


def region_trend(panel: DataFrame, entity: str | None = None, config: PanelConfig = DEFAULT) -> DataFrame:
    """Each region's target by year, unsmoothed, ordered by State then Year; one region if named."""
    rows = filter_entity(panel, entity, config=config) if entity is not None else panel
    return rows.select(config.entity, config.year, config.target).orderBy(config.entity, config.year)


def panel_balance(panel: DataFrame, config: PanelConfig = DEFAULT) -> DataFrame:
    """Per region: years present, first and last year and the missing years between."""
    agg = panel.groupBy(config.entity).agg(
        F.count(F.lit(1)).cast("bigint").alias("years"),
        F.min(config.year).cast("int").alias("first_year"),
        F.max(config.year).cast("int").alias("last_year"),
    )
    return agg.withColumn(
        "gaps", (F.col("last_year") - F.col("first_year") + 1 - F.col("years")).cast("bigint")
    )


def label_split(panel: DataFrame, lo: int | None = None, hi: int | None = None, config: PanelConfig = DEFAULT) -> DataFrame:
    """Adds ``split``: TEST inside the holdout years, TRAIN everywhere else."""
    lo, hi = (lo, hi) if lo is not None else config.holdout_years
    return panel.withColumn("split", F.when(F.col(config.year).between(lo, hi), "TEST").otherwise("TRAIN"))


def latest_holdout_row(panel: DataFrame, lo: int | None = None, hi: int | None = None, config: PanelConfig = DEFAULT) -> DataFrame:
    """Per region, its latest holdout year with weather and actual target.

    A region without holdout rows gets year ``lo``, its mean weather over all
    years and no actual. Both the latest row and the means come out of a
    single aggregation per region.
    """
    lo, hi = (lo, hi) if lo is not None else config.holdout_years
    in_holdout = F.col(config.year).between(lo, hi)
    latest = F.max(
        F.when(
            in_holdout,
            F.struct(
                F.col(config.year).alias("y"),
                F.col(config.temp).alias("t"),
                F.col(config.rain).alias("r"),
                F.col(config.target).alias("a"),
            ),
        )
    ).alias("latest")
    agg = panel.groupBy(config.entity).agg(
        latest, F.avg(config.temp).alias("mean_t"), F.avg(config.rain).alias("mean_r")
    )
    has = F.col("latest").isNotNull()
    return agg.select(
        config.entity,
        F.when(has, F.col("latest.y")).otherwise(F.lit(lo)).cast("int").alias(config.year),
        F.when(has, F.col("latest.t")).otherwise(F.col("mean_t")).alias(config.temp),
        F.when(has, F.col("latest.r")).otherwise(F.col("mean_r")).alias(config.rain),
        F.when(has, F.col("latest.a")).alias("actual"),
    )


def season_anomalies(panel: DataFrame, config: PanelConfig = DEFAULT) -> DataFrame:
    """How far each season departs from its region's norm.

    Yield is compared with the region's least-squares line over the years,
    temperature and rain with their means. A window over the region is
    bounded here, as the panel has one row for each region and year.
    """
    region = Window.partitionBy(config.entity)
    year, target = F.col(config.year), F.col(config.target)
    slope = F.coalesce(F.regr_slope(target, year).over(region), F.lit(0.0))
    trend = F.avg(target).over(region) + slope * (year - F.avg(year).over(region))
    norms = panel.select(
        "*", trend.alias("trend_yield"), F.avg(config.temp).over(region).alias("_temp"), F.avg(config.rain).over(region).alias("_rain")
    )
    pairs = [("yield", config.target, "trend_yield"), ("temp", config.temp, "_temp"), ("rain", config.rain, "_rain")]
    away = {f"{name}_anomaly": F.col(value) - F.col(norm) for name, value, norm in pairs}
    # What rounding leaves of a zero isn't an anomaly.
    return norms.select(
        config.entity, config.year, "trend_yield", *[F.when(F.abs(a) < 1e-6, 0.0).otherwise(a).alias(name) for name, a in away.items()]
    )
