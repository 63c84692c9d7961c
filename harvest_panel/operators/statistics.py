"""Column statistics that stay distributed at any table size.

``percentile`` keeps every value of a group in one aggregation buffer, which
for a global statistic means one task holds a whole column. Exact quartiles
here come from a range-partitioned sort instead: each row's global rank is
its position within its sorted partition plus the row count of the
partitions before it, and only the few rows at the wanted ranks are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvest_panel.functions import is_missing_number
from harvest_panel.session import reliable_checkpoint, shared_root

QUARTILES = (0.25, 0.5, 0.75)


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, v) for every non-missing value of the listed columns."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
    ).alias("cell")
    return df.select(cells).select("cell.column_name", "cell.v").where(~is_missing_number("v"))


def with_global_rank(df: DataFrame, column: str, name: str) -> DataFrame:
    """``df`` with each row's place in the ascending order of ``column``, from 0, nulls last.

    A row's place is its position in its range partition plus the rows of the
    partitions before it, so no task sorts more than its own range.
    """
    order = [F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")]
    placed = reliable_checkpoint(df.orderBy(F.col(column).asc_nulls_last()).select("*", *order))
    parts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_from"))
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    # One row per partition of the sort, so broadcasting it is safe.
    parts = parts.select("_part", "_from", F.coalesce(before, F.lit(0)).alias("_before"))
    rank = F.col("_row") - F.col("_from") + F.col("_before")
    return placed.join(F.broadcast(parts), "_part").select(*df.columns, rank.alias(name))


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = QUARTILES) -> DataFrame:
    """Exact quantiles by linear interpolation at position p(n-1), per column.

    Returns (column_name, p, value). Every column is sorted in one
    range-partitioned sort; the sorted, numbered rows are checkpointed so
    that row positions stay fixed while ranks are assigned.
    """
    spark = df.sparkSession
    shared_root(spark)
    numbered = (
        long_values(df, columns)
        .orderBy("column_name", "v")
        .select(
            "column_name",
            "v",
            F.spark_partition_id().alias("pid"),
            F.monotonically_increasing_id().alias("mid"),
        )
        .checkpoint(eager=True)
    )
    segments = numbered.groupBy("column_name", "pid").agg(
        F.count(F.lit(1)).alias("cnt"), F.min("mid").alias("first_mid")
    )
    before = Window.partitionBy("column_name").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("column_name")
    # One row per (column, partition): bounded by the partition count, so broadcasting it is safe.
    offsets = segments.select(
        "column_name",
        "pid",
        "first_mid",
        F.coalesce(F.sum("cnt").over(before), F.lit(0)).alias("offset"),
        F.sum("cnt").over(whole).alias("n"),
    )
    ranked = numbered.join(F.broadcast(offsets), ["column_name", "pid"]).select(
        "column_name", "v", (F.col("offset") + F.col("mid") - F.col("first_mid")).alias("rank")
    )
    sizes = offsets.select("column_name", "n").distinct()
    positions = sizes.select(
        "column_name",
        F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"),
        "n",
    ).select("column_name", "p", (F.col("p") * (F.col("n") - 1)).alias("h"))
    wanted = positions.select(
        "column_name",
        "p",
        "h",
        F.explode(F.array_distinct(F.array(F.floor("h").cast("long"), F.ceil("h").cast("long")))).alias("rank"),
    )
    picked = ranked.join(F.broadcast(wanted), ["column_name", "rank"])
    return picked.groupBy("column_name", "p").agg(
        F.first("h").alias("h"),
        F.min_by("v", "rank").alias("v_lo"),
        F.max_by("v", "rank").alias("v_hi"),
        F.min("rank").alias("lo"),
    ).select(
        "column_name",
        "p",
        (F.col("v_lo") + (F.col("h") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo"))).alias("value"),
    )


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = QUARTILES, accuracy: int = 10000) -> DataFrame:
    """Quantiles from ``percentile_approx``: each is a value of the column whose
    rank lies within n/accuracy of the exact position. Returns (column_name, p, value)."""
    vals = long_values(df, columns)
    agg = vals.groupBy("column_name").agg(
        F.percentile_approx("v", list(probs), accuracy).alias("qs")
    )
    return agg.select(
        "column_name",
        F.posexplode("qs").alias("i", "value"),
    ).select(
        "column_name",
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
        "value",
    )


def moments(df: DataFrame, columns: Sequence[str], with_std: bool = True) -> DataFrame:
    """Exact count, mean, sample std, min and max per column, skipping missing values."""
    aggs: list[Column] = [
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
    ]
    if with_std:
        aggs.append(F.stddev_samp("v").alias("std"))
    aggs += [F.min("v").alias("min"), F.max("v").alias("max")]
    return long_values(df, columns).groupBy("column_name").agg(*aggs)


def _quantile_columns(q: DataFrame, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    return q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == float(p), F.col("value"))).alias(n) for p, n in zip(probs, names)]
    )


def describe_columns(df: DataFrame, columns: Sequence[str], exact: bool = True, with_std: bool = True) -> DataFrame:
    """count, mean, std, min, q1, median, q3 and max per column.

    Columns with no value still get a row with count 0. ``exact`` chooses the
    sort-based quartiles over ``percentile_approx``.
    """
    spark = df.sparkSession
    q = exact_quantiles(df, columns) if exact else approx_quantiles(df, columns)
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    stats = names.join(moments(df, columns, with_std), "column_name", "left").join(
        _quantile_columns(q, QUARTILES, ("q1", "median", "q3")), "column_name", "left"
    )
    out = [
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
    ]
    if with_std:
        out.append("std")
    return stats.select(*out, "min", "q1", "median", "q3", "max")


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column (null, or NaN for floating columns) in one pass."""
    cols = list(columns) if columns is not None else df.columns
    types = dict(df.dtypes)

    def missing(c: str) -> Column:
        x = F.col(c)
        return x.isNull() | F.isnan(x) if types[c] in ("double", "float") else x.isNull()

    counts = df.agg(*[F.count_if(missing(c)).alias(c) for c in cols])
    return counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in cols])).alias("r")
    ).select("r.column_name", F.col("r.missing").cast("bigint").alias("missing"))
