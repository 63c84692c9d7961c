"""Exact top-k search by inner product over vector-approximation files.

Vectors are integers. The approximation file holds for each vector one byte
per component, the cell its value falls into; cells divide each dimension's
range evenly. From a vector's cells follow a lower and an upper bound of its
score, so most vectors are ruled out without being read:

1. The cells are scanned in blocks, against the queries in blocks. Each task
   keeps a query's candidates whose upper bound reaches the k-th best lower
   bound it has seen.
2. The exact vectors of a query's candidates are read in the order of their
   bounds: first the k most promising. Their k-th score is certain to be
   reached, so then only candidates whose upper bound still reaches it.

Equal vectors are searched once, as a query and as a candidate; of the ids
that share a vector only the smallest k + 1 can appear in a result.

Defined cases: vectors that are null, empty or hold null or non-finite
components take no part; a query meets only vectors of its own length; of rows
that share an id the smallest vector counts; ties go to the smaller id; fewer
candidates than k are all returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvest_panel.llm.tables import stored

CELLS = 256
BLOCK_ROWS = 4096
QUERY_ROWS = 1024


def integer_vector(embedding: Column | str, scale: int = 1024) -> Column:
    """floor(scale * x) of each component as long; null where a component is null or not finite."""
    embedding = F.col(embedding) if isinstance(embedding, str) else embedding
    sound = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound & (F.size(embedding) > 0), F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def approximation_file(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cells, grid): blocks of cell bytes, and each dimension's first value and cell width by vector length.

    ``vectors`` has key and vector. A block holds up to ``BLOCK_ROWS`` vectors of one length.
    """
    spread = (
        vectors.select(F.size("vector").alias("dims"), F.posexplode("vector").alias("dim", "x"))
        .groupBy("dims", "dim")
        .agg(F.min("x").alias("low"), F.max("x").alias("high"))
    )
    width = F.floor((F.col("high") - F.col("low")) / CELLS) + 1
    edges = spread.groupBy("dims").agg(F.array_sort(F.collect_list(F.struct("dim", "low", width.alias("width")))).alias("e"))
    # One row for each length of vector.
    grid = stored(edges.select("dims", F.col("e.low").alias("low"), F.col("e.width").alias("width")), "grid")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for d in np.unique(dims):
                own = batch.filter(pa.array(dims == d))
                low, width = (own.column(c)[0].values.to_numpy() for c in ("low", "width"))
                for at in range(0, own.num_rows, BLOCK_ROWS):
                    part = own.slice(at, BLOCK_ROWS)
                    x = part.column("vector").flatten().to_numpy().reshape(-1, d)
                    cells = ((x - low) // width).astype(np.uint8)
                    row = [[int(d)], [part.column("key").to_numpy().tobytes()], [cells.tobytes()]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row[0], pa.int32()), pa.array(row[1], pa.binary()), pa.array(row[2], pa.binary())], ["dims", "keys", "cells"]
                    )

    placed = vectors.withColumn("dims", F.size("vector")).join(F.broadcast(grid), "dims")
    return stored(placed.mapInArrow(blocks, "dims int, keys binary, cells binary"), "vector_cells"), grid


def _query_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch.column("dims").to_numpy()
        for d in np.unique(dims):
            own = batch.filter(pa.array(dims == d))
            for at in range(0, own.num_rows, QUERY_ROWS):
                part = own.slice(at, QUERY_ROWS)
                x = part.column("vector").flatten().to_numpy()
                # The narrowest type that holds them all, as every group of cells gets its own copy.
                x = x.astype(next(t for t in (np.int16, np.int32, np.int64) if np.iinfo(t).min <= x.min() and x.max() <= np.iinfo(t).max))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(d)], pa.int32()), pa.array([part.column("key").to_numpy().tobytes()], pa.binary()), pa.array([x.tobytes()], pa.binary())],
                    ["dims", "query_keys", "queries"],
                )


def _bounded(k: int):
    """Candidates of each query in one block of cells: those that may be among its k best there."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                dims = row["dims"]
                size = len(row["queries"]) * 8 // (len(row["query_keys"]) * dims)
                queries = np.frombuffer(row["queries"], f"i{size}").reshape(-1, dims).astype(np.float64)
                cells = np.frombuffer(row["cells"], np.uint8).reshape(-1, dims)
                low, width = np.array(row["low"], np.float64), np.array(row["width"], np.float64)
                middle = queries @ (cells * width + low + (width - 1) / 2).T
                reach = np.abs(queries) @ ((width - 1) / 2)
                # Rounding of the sums must not cut a bound short.
                reach = (reach + 1e-9 * (np.abs(queries) @ np.maximum(np.abs(low), np.abs(low + CELLS * width))) + 1)[:, None]
                n = middle.shape[1]
                least = np.partition(middle, n - k, axis=1)[:, n - k, None] - reach if n > k else np.full((len(queries), 1), -np.inf)
                query, found = np.nonzero(middle + reach >= least)
                score = middle[query, found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.frombuffer(row["query_keys"], np.int64)[query]),
                        pa.array(np.frombuffer(row["keys"], np.int64)[found]),
                        pa.array(score - reach[query, 0]),
                        pa.array(score + reach[query, 0]),
                    ],
                    ["query", "key", "low", "high"],
                )

    return scan


def _scores(candidates: DataFrame, queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """The exact score of each candidate, from the vectors themselves."""
    asked = queries.select(F.col("key").alias("query"), F.col("vector").alias("q"))
    products = F.zip_with("q", "vector", lambda a, b: a * b)
    score = F.aggregate(products, F.lit(0).cast("long"), lambda total, x: total + x)
    return candidates.join(vectors, "key").join(asked, "query").select("query", "key", score.alias("score"))


def _best(scores: DataFrame, k: int, by: str = "score") -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.col(by).desc(), "key"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= k)


def _search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query, key and score of the k best of ``vectors`` for each of ``queries``; both have key and vector."""
    cells, grid = approximation_file(vectors)
    blocks = queries.withColumn("dims", F.size("vector")).mapInArrow(_query_blocks, "dims int, query_keys binary, queries binary")
    # Every block of queries goes to every group of cell blocks, so a pair of blocks is one row of some task.
    groups = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = stored(blocks, "query_blocks").withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    dealt = cells.withColumn("group", F.pmod(F.xxhash64("keys"), F.lit(groups)).cast("int"))
    # Spark takes the copies for as small as the stored blocks and would gather them all on the driver to broadcast them.
    met = dealt.join(asked.hint("merge"), ["dims", "group"]).join(F.broadcast(grid), "dims")
    bounded = stored(met.mapInArrow(_bounded(k), "query long, key long, low double, high double"), "bounded_scores")

    def certain(scores: DataFrame, by: str) -> DataFrame:
        """What k candidates of a query are sure to reach; nothing is ruled out where there are fewer."""
        found = scores.groupBy("query").agg(F.min(by).cast("double").alias("sure"), F.count(F.lit(1)).alias("n"))
        return found.select("query", F.when(F.col("n") == k, F.col("sure")).otherwise(float("-inf")).alias("sure"))

    left = bounded.join(certain(_best(bounded, k, "low"), "low"), "query").where("high >= sure")
    left = stored(left.select("query", "key", "high"), "candidates")
    first = stored(_best(left, k, "high").select("query", "key"), "first_read")
    read = stored(_scores(first, queries, vectors), "first_scores")
    more = left.join(certain(read, "score"), "query").where("high >= sure").join(first, ["query", "key"], "left_anti")
    return _best(read.union(_scores(more.select("query", "key"), queries, vectors)), k).select("query", "key", "score")


def nearest_by_score(rows: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k best.

    ``rows`` has vec_id, vector (array<long>) and asks, whether the row is a query.
    """
    known = rows.where(F.col("vector").isNotNull() & F.col("vec_id").isNotNull())
    known = stored(known.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")), "vectors_by_id")
    distinct = known.groupBy("vector").agg(F.min("vec_id").alias("key"), F.max("asks").alias("asks"))
    distinct = stored(distinct, "distinct_vectors")
    # One more than asked for, as a query's own row may be among them.
    best = stored(_search(distinct.select("key", "vector"), distinct.where("asks").select("key", "vector"), k + 1), "best_vectors")
    owners = stored(known.join(distinct.select("vector", "key"), "vector").select("key", "vec_id", "asks"), "vector_owners")
    place = F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))
    few = stored(owners.select("key", "vec_id").withColumn("place", place).where(F.col("place") <= k + 1), "smallest_owners")

    order = [F.col("score").desc(), F.col("vec_id")]
    found = best.join(few, "key").select("query", "vec_id", "score")
    found = found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("place") <= k + 1)
    asking = owners.where("asks").select(F.col("key").alias("query"), F.col("vec_id").alias("query_id"))
    found = asking.join(stored(found, "best_ids"), "query").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
