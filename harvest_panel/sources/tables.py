"""Reading the raw input tables and checking their columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns each raw input must carry before any job starts.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "yield_export": ("Year", "State", "Value"),
    "monthly_weather": ("State", "Year", "Month", "T2M", "PRECTOTCORR"),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of an input folder. Projection and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def lacking(table: str, missing: Iterable[str], found: Iterable[str]) -> str:
    return f"{table} lacks {', '.join(missing)}; its columns are {', '.join(found)}"


def require_columns(df: DataFrame, columns: Iterable[str], table: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` naming missing and found columns.

    The check is case-sensitive and reads only the schema, so it starts no job.
    """
    found = list(df.columns)
    missing = [c for c in columns if c not in found]
    if missing:
        raise ValueError(lacking(table, missing, found))
    return df


def column_presence(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    required: Mapping[str, Iterable[str]] = REQUIRED_COLUMNS,
    fail: bool = True,
) -> DataFrame:
    """One row per required (table, column) pair telling whether the column exists.

    With ``fail`` set, a missing column raises ``ValueError`` after all tables
    have been inspected, naming what is missing and what was found.
    """
    rows, problems = [], []
    for table, cols in required.items():
        found = list(tables[table].columns)
        for c in cols:
            rows.append((table, c, c in found))
        missing = [c for c in cols if c not in found]
        if missing:
            problems.append(lacking(table, missing, found))
    if fail and problems:
        raise ValueError("; ".join(problems))
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def null_tokens_to_null(df: DataFrame, tokens: Iterable[str], columns: Iterable[str] | None = None) -> DataFrame:
    """Replace empty text and the given missing-value tokens with null."""
    tokens = list(tokens)
    cols = list(columns) if columns is not None else df.columns
    return df.select(
        *[
            (F.when(~F.col(c).isin(tokens) & (F.col(c) != ""), F.col(c)).alias(c) if c in cols else F.col(c))
            for c in df.columns
        ]
    )
