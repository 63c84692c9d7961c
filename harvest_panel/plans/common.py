"""Shared steps of the jobs: reading inputs, storing tables and logging reports."""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvest_panel.config import DEFAULT
from harvest_panel.operators.cleaning import clean_yield
from harvest_panel.operators.panel import build_panel, build_panel_rate_sum
from harvest_panel.session import run_folder
from harvest_panel.sources.runs import latest_run, new_run
from harvest_panel.sources.tables import read_table

log = logging.getLogger("harvest_panel")
if not log.handlers:
    # The jobs' reports are shown without any setting; a program that wants them elsewhere replaces the handler.
    log.addHandler(logging.StreamHandler(sys.stderr))
    log.setLevel(logging.INFO)
    log.propagate = False


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def clean_yields(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_yield(table(spark, base_dir, "yield_export"))


def panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day-weighted region-year panel of the folder's export and weather."""
    return build_panel(table(spark, base_dir, "yield_export"), table(spark, base_dir, "monthly_weather"))


def rate_sum_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_panel_rate_sum(table(spark, base_dir, "yield_export"), table(spark, base_dir, "monthly_weather"))


def store(df: DataFrame, path: str, sort_by: list[str] | None = None) -> DataFrame:
    """Make ``df`` the current Parquet table at ``path``, in place of an earlier run's, and return it read back.

    Reading back cuts the lineage, so later steps start from the stored
    files instead of recomputing the plan.
    """
    out = df.orderBy(*sort_by) if sort_by else df
    run = new_run(path)
    out.write.parquet(run)
    return df.sparkSession.read.parquet(run)


def renew(rows: DataFrame, path: str, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Let ``choose`` pick each key's row from new rows and those stored by earlier runs, and store them as the current table."""
    spark = rows.sparkSession
    try:
        earlier = read_stored(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return store(choose(rows), path)
    return store(choose(earlier.unionByName(rows.select(*earlier.columns))), path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The table that ``store`` last wrote to ``path``."""
    return spark.read.parquet(latest_run(spark, path))


def job_folder(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else run_folder(spark, job)


def report(name: str, df: DataFrame) -> None:
    """Log row and column counts of a stored table (a footer-only count)."""
    log.info("%s: %d rows, %d columns", name, df.count(), len(df.columns))


def report_panel(df: DataFrame) -> None:
    """Log rows, regions, year range and rain range of a stored panel in one aggregation."""
    r = df.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(DEFAULT.entity).alias("regions"),
        F.min(DEFAULT.year).alias("y0"), F.max(DEFAULT.year).alias("y1"),
        F.min(DEFAULT.rain).alias("r0"), F.max(DEFAULT.rain).alias("r1"),
    ).first()
    log.info("panel: %s rows, %s regions, years %s-%s, rain %s-%s mm", *r)
