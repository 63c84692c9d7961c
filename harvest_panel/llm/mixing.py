"""Mix sources to target weights by hash thresholds, without sorting the documents.

Every document has a fixed 60-bit hash. A source's budget of words is met by
taking the documents whose hash lies under a threshold. The threshold is
found from histograms: words are summed by source and leading hash digits,
the digit where the running sum meets the budget is the boundary, and only
the documents in that one bucket are counted again, by their next digits.
Documents over all are never ranked.

A source whose target exceeds its own size is repeated: every document as
often as the target holds the whole source, and those under the threshold
once more. The hash depends on id and text only, so reruns take the same rows.

Defined cases: a null text has size 0 and is never short of its budget; null
is a source of its own, last in order; rows alike in id and text share a hash
and are taken or left together; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvest_panel.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
DIGIT_BITS = 12
LEVELS = 5
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """Weight the sources 1, 2, ..., cycle, repeating, in order of their names with null last.

    The order is a range-partitioned sort; a source's place is its row within
    its partition plus the rows of the partitions before.
    """
    placed = stored(
        sizes.orderBy(F.col("source").asc_nulls_last()).select(
            "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")
        ),
        "source_order",
    )
    # One row per partition of the sort.
    parts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.min("row").alias("from"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", "from", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    place = F.col("row") - F.col("from") + F.col("before")
    return placed.join(F.broadcast(parts), "part").select(
        "source", "source_size", (place % cycle + 1).cast("double").alias("weight")
    )


def capped_targets(weighted: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share all words by weight; a source's target stops at ``max_repeats`` times its size.

    What a capped source leaves goes to the others by weight, until none is
    above its cap. Each pass needs two sums over the sources; only those
    reach the driver.
    """
    weighted = stored(weighted, "source_weights")
    cap = F.col("source_size") * float(max_repeats)
    per_weight = 0.0
    while True:
        capped = F.col("weight") * per_weight > cap
        left, weights = weighted.agg(
            F.sum(F.col("source_size") - F.when(capped, cap).otherwise(0.0)), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        following = (left or 0.0) / weights if weights else per_weight
        if following <= per_weight:
            break
        per_weight = following
    return weighted.select("source", "source_size", F.least(cap, F.col("weight") * per_weight).alias("target"))


def _digit(level: int) -> Column:
    return F.shiftright("hash", DIGIT_BITS * (LEVELS - 1 - level)).bitwiseAND((1 << DIGIT_BITS) - 1)


def hash_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the hash under which documents add up to its budget.

    ``sized`` has source, size and hash; ``budgets`` has source and budget.
    Of the last bucket, where all rows share a hash, the nearer side is chosen.
    """
    open_ = stored(budgets.select("source", F.col("budget").alias("left"), F.lit(0).cast("long").alias("prefix")), "budgets")
    for level in range(LEVELS):
        bound = open_.select(F.col("source").alias("s"), "left", "prefix")
        inside = F.shiftright("hash", DIGIT_BITS * (LEVELS - level)) == F.col("prefix")
        histogram = (
            sized.join(bound, sized.source.eqNullSafe(F.col("s")) & inside)
            .groupBy("source", "left", "prefix", _digit(level).alias("digit"))
            .agg(F.sum("size").alias("words"))
        )
        running = F.sum("words").over(Window.partitionBy("source").orderBy("digit"))
        found = (
            histogram.withColumn("upto", running)
            .groupBy("source", "left", "prefix")
            .agg(
                F.min(F.when(F.col("upto") > F.col("left"), F.col("digit"))).alias("digit"),
                F.coalesce(F.max(F.when(F.col("upto") <= F.col("left"), F.col("upto"))), F.lit(0)).alias("under"),
                F.min(F.when(F.col("upto") > F.col("left"), F.col("upto"))).alias("over"),
            )
        )
        # Where nothing passes the budget, it holds the whole bucket and goes on in the next one.
        digit = F.coalesce("digit", F.lit(1 << DIGIT_BITS))
        if level == LEVELS - 1:
            digit = digit + F.when(F.col("over") - F.col("left") < F.col("left") - F.col("under"), 1).otherwise(0)
        found = found.select(F.col("source").alias("s"), "under", digit.alias("digit"))
        # A source without documents in the bucket keeps its budget and the bucket's beginning.
        open_ = stored(
            open_.join(found, open_.source.eqNullSafe(found.s), "left").select(
                "source",
                (F.col("left") - F.coalesce("under", F.lit(0))).alias("left"),
                (F.col("prefix") * (1 << DIGIT_BITS) + F.coalesce("digit", F.lit(0))).cast("long").alias("prefix"),
            ),
            "hash_boundaries",
        )
    return open_.select("source", F.col("prefix").alias("threshold"))


def document_hash() -> Column:
    """The fixed hash by which a document is taken or left, from its id and text."""
    return F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.col("text")), 64 - DIGIT_BITS * LEVELS)


def sized_documents(docs: DataFrame) -> DataFrame:
    """doc_id, source, size in words and hash of every document."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), document_hash().alias("hash"))
    return stored(sized, "document_sizes")


def source_cuts(sized: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Per source its size and target, how often all its documents are taken, and the hash under which once more.

    ``weights`` has source and weight, one row per source; without it the
    sources weigh 1, 2, 3, repeating. The source's name is in column ``mixed``.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        weighted = cyclic_weights(sizes)
    else:
        named = weights.select(F.col("source").alias("s"), F.col("weight").cast("double").alias("weight"))
        weighted = sizes.join(named, sizes.source.eqNullSafe(named.s), "left").select(
            "source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")
        )
    targets = stored(capped_targets(weighted), "source_targets")
    whole = F.least(F.floor(F.try_divide("target", "source_size")), F.lit(MAX_REPEATS))
    targets = targets.withColumn("whole", F.coalesce(whole, F.lit(0)).cast("int"))
    budget = F.col("target") - F.col("whole") * F.col("source_size")
    thresholds = hash_thresholds(sized, targets.select("source", budget.alias("budget"))).withColumnRenamed("source", "mixed")
    joined = targets.join(thresholds, F.col("source").eqNullSafe(F.col("mixed")))
    return stored(joined.select("mixed", "source_size", "target", "whole", "threshold"), "source_cuts")


def copies(hashed: Column) -> Column:
    """How often a document beside its source's cut stands in the mix."""
    return F.col("whole") + ((hashed < F.col("threshold")) & (F.col("whole") < MAX_REPEATS)).cast("int")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Per document its size, its source's size and target, and the words that the mix takes from it."""
    sized = sized_documents(docs)
    cuts = source_cuts(sized, weights)
    taken = (copies(F.col("hash")) * F.col("size")).cast("long")
    return sized.join(cuts, sized.source.eqNullSafe(cuts.mixed)).select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source")


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken."""
    cuts = source_cuts(sized_documents(docs), weights)
    rows = docs.select(F.struct("*").alias("doc"), F.col("source").alias("own"), document_hash().alias("hash"))
    repeated = F.explode(F.array_repeat(F.col("doc"), copies(F.col("hash"))))
    return rows.join(cuts, rows.own.eqNullSafe(cuts.mixed)).select(repeated.alias("doc")).select("doc.*")
