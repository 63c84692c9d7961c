"""Jobs that clean and check the raw yield export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvest_panel.operators.cleaning import clean_yield, parse_yield_values, unit_consistency, yield_reject_report
from harvest_panel.operators.level_breaks import yield_level_breaks
from harvest_panel.operators.regions import normalize_region_keys
from harvest_panel.plans.common import clean_yields, job_folder, report, store, table
from harvest_panel.sources.csv_io import ORDER_COLUMN, read_csv_table, write_csv_table
from harvest_panel.sources.tables import column_presence

EXPORT_COLUMNS = [
    "row_id", "Program", "Year", "Period", "Geo_Level", "State", "State_ANSI",
    "Commodity", "Data_Item", "Domain", "Value", "CV_pct",
]


def clean_yield_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the export into one yield per (State, Year) and store it sorted by State, Year."""
    folder = job_folder(spark, "clean_yield", out_dir)
    stored = store(clean_yield(table(spark, base_dir, "yield_export")), f"{folder}/clean_yield", ["State", "Year"])
    report("clean_yield", stored)
    return stored


def parse_yield_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every export row with its parsed year and value and whether the cleaner can use it."""
    return parse_yield_values(table(spark, base_dir, "yield_export"))


def yield_reject_report_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine the export rows the cleaner drops, each with its reason."""
    folder = job_folder(spark, "yield_reject_report", out_dir)
    return store(yield_reject_report(table(spark, base_dir, "yield_export")), f"{folder}/quarantine")


def normalize_region_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw region texts of all five inputs mapped to their normalized key, with counts."""
    names = ["yield_export", "monthly_weather", "power_responses", "whatif_requests", "yield_forecasts"]
    return normalize_region_keys({n: table(spark, base_dir, n) for n in names})


def check_required_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Presence of each required column in the export and the weather table."""
    tables = {n: table(spark, base_dir, n) for n in ("yield_export", "monthly_weather")}
    return column_presence(spark, tables)


def csv_roundtrip_yield_export_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the export as headered CSV in row_id order and read it back as text by header."""
    folder = job_folder(spark, "csv_roundtrip_yield_export", out_dir)
    path = f"{folder}/yield_export_csv"
    write_csv_table(table(spark, base_dir, "yield_export").select(*EXPORT_COLUMNS), path, order_by=["row_id"])
    back = read_csv_table(spark, path, EXPORT_COLUMNS)
    return back.orderBy(ORDER_COLUMN).select(*[F.col(c) for c in EXPORT_COLUMNS])


def unit_consistency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regions' stated units and the scale of their yields."""
    return unit_consistency(table(spark, base_dir, "yield_export"))


def yield_level_breaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of years in which a region's yields keep their level against all others."""
    return yield_level_breaks(clean_yields(spark, base_dir))
