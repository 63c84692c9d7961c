"""Headered CSV tables that keep every text exactly and remember file order.

Spark's CSV writer trims outer whitespace by default and its reader binds an
explicit schema by position; both are switched off here so that a round trip
is lossless and columns bind by header name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvest_panel.sources.runs import latest_run, new_run
from harvest_panel.sources.tables import lacking, null_tokens_to_null

# Texts read as missing, as common CSV readers do.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>", "#N/A")

ORDER_COLUMN = "_source_order"

_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}


def write_csv_table(df: DataFrame, path: str, order_by: Iterable[str] | None = None) -> None:
    """Make ``df`` the current headered CSV table at ``path``, one part file per partition; a later run renews it.

    With ``order_by`` the rows are range-partitioned and sorted first, so part
    file names ascend with the sort key and a reader can recover the order.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.write.options(**_WRITE_OPTIONS).csv(new_run(path))


def read_csv_table(
    spark: SparkSession,
    path: str,
    columns: Iterable[str] | None = None,
    missing_tokens: Iterable[str] = MISSING_TOKENS,
    multiline: bool = True,
) -> DataFrame:
    """Read a headered CSV as text, binding columns by header name; of a renewed table, the latest run.

    Adds ``_source_order``, a sortable key of (file name, offset, position in
    split) that reproduces file order, captured at the scan before any shuffle.
    Empty fields and the missing-value tokens read as null. Values may hold line
    breaks; files known to have none can be split into parts with ``multiline=False``.
    """
    raw = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("inferSchema", "false")
        .option("multiLine", "true" if multiline else "false")
        .option("mode", "PERMISSIVE")
        .csv(latest_run(spark, path))
    )
    names = list(columns) if columns is not None else raw.columns
    missing = [c for c in names if c not in raw.columns]
    if missing:
        raise ValueError(lacking(f"CSV {path}", missing, raw.columns))
    ordered = raw.select(
        *[F.col(f"`{c}`").alias(c) for c in names],
        F.struct(
            F.col("_metadata.file_name").alias("file"),
            F.col("_metadata.file_block_start").alias("offset"),
            F.monotonically_increasing_id().alias("position"),
        ).alias(ORDER_COLUMN),
    )
    return null_tokens_to_null(ordered, missing_tokens, names)
