"""Jobs that build, export and profile the region-year panel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvest_panel.config import DEFAULT
from harvest_panel.operators import profile
from harvest_panel.operators.cleaning import clean_yield
from harvest_panel.operators.panel import join_panel, panel_unmatched
from harvest_panel.operators.season import complete_weather, season_day_weighted, season_quality, season_rate_sum
from harvest_panel.operators.weather_effects import region_weather_effects
from harvest_panel.plans.common import job_folder, log, panel, rate_sum_panel, report, report_panel, store, table
from harvest_panel.sources.csv_io import read_csv_table, write_csv_table
from harvest_panel.sources.tables import REQUIRED_COLUMNS, require_columns

PANEL_ORDER = [DEFAULT.entity, DEFAULT.year]


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = require_columns(table(spark, base_dir, "yield_export"), REQUIRED_COLUMNS["yield_export"], "yield_export")
    weather = require_columns(
        table(spark, base_dir, "monthly_weather"), REQUIRED_COLUMNS["monthly_weather"], "monthly_weather"
    )
    return raw, weather


def build_panel_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The main job: clean yield joined with day-weighted season features, stored sorted."""
    raw, weather = _inputs(spark, base_dir)
    folder = job_folder(spark, "build_panel", out_dir)
    built = join_panel(clean_yield(raw), season_day_weighted(weather))
    stored = store(built, f"{folder}/panel", PANEL_ORDER)
    report_panel(stored)
    return stored


def _stage_report(stage: str, df: DataFrame) -> DataFrame:
    """One row: rows, regions, year range and, where the table has it, range of season rain."""
    rain = F.col(DEFAULT.rain) if DEFAULT.rain in df.columns else F.lit(None).cast("double")
    return df.agg(
        F.lit(stage).alias("stage"), F.count(F.lit(1)).alias("rows"), F.count_distinct(DEFAULT.entity).alias("regions"),
        F.min(DEFAULT.year).cast("int").alias("first_year"), F.max(DEFAULT.year).cast("int").alias("last_year"),
        F.min(rain).alias("min_rain"), F.max(rain).alias("max_rain"),
    )


def publish_panel_tables_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean yields, season features and the panel, stored under these names in ``out_dir``; returns and shows the run's report.

    A further run to the same place renews all three. ``read_stored`` finds the current ones.
    """
    raw, weather = _inputs(spark, base_dir)
    folder = job_folder(spark, "publish_panel_tables", out_dir)
    yields = store(clean_yield(raw), f"{folder}/clean_yield", PANEL_ORDER)
    features = store(season_day_weighted(weather), f"{folder}/season_weather", PANEL_ORDER)
    built = store(join_panel(yields, features), f"{folder}/panel", PANEL_ORDER)
    stages = {"clean_yield": yields, "monthly_weather": complete_weather(weather), "season_weather": features, "panel": built}
    result = store(reduce(DataFrame.unionByName, [_stage_report(s, df) for s, df in stages.items()]), f"{folder}/run_report")
    # Four rows.
    for r in result.collect():
        log.info("%s: %d rows, %d regions, years %s to %s, season rain %s to %s mm", *r)
    return result


def build_panel_rate_sum_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The panel with rain as a plain sum of rates; stores the features and the panel."""
    raw, weather = _inputs(spark, base_dir)
    folder = job_folder(spark, "build_panel_rate_sum", out_dir)
    features = store(season_rate_sum(weather), f"{folder}/season_features")
    report("season_features", features)
    stored = store(join_panel(clean_yield(raw), features), f"{folder}/panel", PANEL_ORDER)
    report("panel", stored)
    return stored


def panel_quality_flags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel rows with the gaps, repeats and fill values of the season weather they rest on."""
    raw, weather = _inputs(spark, base_dir)
    return clean_yield(raw).select("State", "Year").join(season_quality(weather).where("missing_months < 6"), ["State", "Year"])


def panel_unmatched_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region-years the panel join drops, by side."""
    raw, weather = _inputs(spark, base_dir)
    return panel_unmatched(clean_yield(raw), season_day_weighted(weather))


def export_panel_csv_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the panel as headered CSV in State, Year order and return it read back typed.

    Doubles are written with Spark's shortest round-trip representation, so
    they read back without loss.
    """
    folder = job_folder(spark, "export_panel_csv", out_dir)
    path = f"{folder}/panel_csv"
    write_csv_table(panel(spark, base_dir), path, order_by=PANEL_ORDER)
    back = read_csv_table(spark, path, DEFAULT.panel_columns, missing_tokens=())
    return back.select(
        F.col(DEFAULT.year).cast("int").alias(DEFAULT.year),
        F.col(DEFAULT.entity),
        *[F.col(c).cast("double").alias(c) for c in (DEFAULT.target, DEFAULT.temp, DEFAULT.rain)],
    )


def panel_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns, regions and year range of the panel."""
    return profile.panel_summary(panel(spark, base_dir))


def describe_panel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact description of the panel measures, interpolated quartiles included."""
    return profile.describe_panel(panel(spark, base_dir), exact=True)


def describe_panel_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The panel description with approximate quartiles, for very large panels."""
    return profile.describe_panel(panel(spark, base_dir), exact=False)


def profile_panel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-column counts, missing values and exact statistics of the rate-sum panel."""
    return profile.profile_columns(rate_sum_panel(spark, base_dir))


def feature_bounds_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global bounds of year, temperature and rain over the panel."""
    return profile.feature_bounds(panel(spark, base_dir))


def region_feature_means_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-region mean season temperature and rain."""
    return profile.region_feature_means(panel(spark, base_dir))


def region_yield_snapshot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-region yield mean, extremes and years."""
    return profile.region_yield_snapshot(panel(spark, base_dir))


def distinct_regions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct panel regions."""
    return profile.distinct_regions(panel(spark, base_dir))


def holdout_years_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each region's holdout years in the panel, sorted."""
    return profile.holdout_years(panel(spark, base_dir))


def panel_preview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten panel rows in State, Year order."""
    return profile.panel_preview(panel(spark, base_dir))


def region_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each region's yield by year, sorted."""
    return profile.region_trend(panel(spark, base_dir))


def panel_balance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region: years present, span and missing years."""
    return profile.panel_balance(panel(spark, base_dir))


def label_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel rows labelled TRAIN or TEST by year."""
    return profile.label_split(panel(spark, base_dir))


def latest_holdout_row_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region, its latest holdout row or its defaults."""
    return profile.latest_holdout_row(panel(spark, base_dir))


def season_anomalies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each season's departure from its region's yield trend and mean weather."""
    return profile.season_anomalies(panel(spark, base_dir))


def region_weather_effects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region, how much yield changes with a later, warmer or wetter season, from seasons with sound weather."""
    return region_weather_effects(panel(spark, base_dir), season_quality(table(spark, base_dir, "monthly_weather")))
