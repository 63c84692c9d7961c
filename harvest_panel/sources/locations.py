"""The location dimension: one centroid per normalized region key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvest_panel.functions import normalize_key


def location_dimension(centroids: DataFrame, entity: str = "State") -> DataFrame:
    """Normalize region keys of a centroid table and fail on a repeated key.

    The duplicate check counts rows per key in a window partitioned by the
    key, so it needs no extra job and every key is checked by the task that
    owns it.
    """
    keyed = centroids.select(normalize_key(entity).alias(entity), "lat", "lon")
    per_key = F.count(F.lit(1)).over(Window.partitionBy(entity))
    return keyed.select(
        F.when(per_key > 1, F.raise_error(F.concat(F.lit("duplicate centroid for key "), F.col(entity))))
        .otherwise(F.col(entity))
        .alias(entity),
        "lat",
        "lon",
    )
