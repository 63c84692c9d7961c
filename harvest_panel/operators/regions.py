"""Region keys across inputs and the regions covered by the location dimension."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvest_panel.functions import normalize_key


def normalize_region_keys(tables: Mapping[str, DataFrame], column: str = "State") -> DataFrame:
    """Every distinct raw key text with its normalized form and row count across tables.

    Each table contributes only its key column; the union is grouped by the
    exact text, which Spark pre-aggregates per task.
    """
    parts = [t.select(F.col(column).alias("raw")) for t in tables.values()]
    keys = parts[0]
    for p in parts[1:]:
        keys = keys.unionByName(p)
    counted = keys.where(F.col("raw").isNotNull()).groupBy("raw").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return counted.select("raw", normalize_key("raw").alias("normalized"), "rows")


def covered_regions(yields: DataFrame | None, locations: DataFrame, entity: str = "State") -> DataFrame:
    """Regions with both a clean yield and a location, sorted; all locations without yields."""
    loc = locations.select(entity).distinct()
    if yields is None:
        return loc.orderBy(entity)
    return yields.select(entity).distinct().join(loc, entity, "left_semi").orderBy(entity)


def uncovered_regions(yields: DataFrame, locations: DataFrame, entity: str = "State") -> DataFrame:
    """Clean-yield regions without a location, sorted; weather ingestion skips them."""
    return yields.select(entity).distinct().join(locations.select(entity), entity, "left_anti").orderBy(entity)


def attach_coordinates(yields: DataFrame, locations: DataFrame, entity: str = "State") -> DataFrame:
    """Covered regions with their centroid, ready to be requested."""
    regions = yields.select(entity).distinct()
    return regions.join(locations.select(entity, "lat", "lon"), entity)


def _one_character_less(word: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.char_length(word)), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.char_length(word))))


def _shortened(word: Column) -> Column:
    """Hashes of ``word`` with up to two characters left out."""
    once = _one_character_less(word)
    return F.array_distinct(F.transform(F.concat(F.array(word), once, F.flatten(F.transform(once, _one_character_less))), lambda spelling: F.xxhash64(spelling)))


def suggest_centroids(yields: DataFrame, locations: DataFrame, entity: str = "State", max_edits: int = 2) -> DataFrame:
    """For each yield region without a location, the located regions with the most similar names, up to two edits away.

    Names within two edits share a spelling once up to two characters are left
    out of each, so candidates meet in a join on such spellings instead of in
    all pairs. ``has_yield`` tells whether the candidate reports yields itself.
    """
    if not 0 < max_edits <= 2:
        raise ValueError("names are compared up to two edits")
    unplaced = uncovered_regions(yields, locations, entity).select(entity, F.explode(_shortened(F.col(entity))).alias("spelling"))
    named = locations.select(F.col(entity).alias("candidate"), F.explode(_shortened(F.col(entity))).alias("spelling"))
    # Spark takes the spellings for as small as the names and would gather them all on the driver to broadcast them.
    pairs = unplaced.join(named.hint("merge"), "spelling").select(entity, "candidate").distinct()
    near = pairs.withColumn("edits", F.levenshtein(entity, "candidate")).where(F.col("edits") <= max_edits)
    best = near.groupBy(entity).agg(F.min("edits").alias("edits"))
    places = locations.select(F.col(entity).alias("candidate"), "lat", "lon")
    reporting = yields.select(F.col(entity).alias("candidate")).distinct().withColumn("has_yield", F.lit(True))
    chosen = near.join(best, [entity, "edits"]).join(places, "candidate").join(reporting, "candidate", "left")
    return chosen.select(entity, "candidate", "edits", "lat", "lon", F.coalesce("has_yield", F.lit(False)).alias("has_yield"))
