"""One forecast from several models, weighted by what would have worked best in earlier years."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvest_panel.functions import is_missing_number


def least_squares(products: np.ndarray, targets: np.ndarray) -> list[float] | None:
    """The weights that solve the normal equations, or None where these don't determine them."""
    scale = np.sqrt(np.diag(products))
    if not (scale > 0).all():
        return None
    scaled = products / np.outer(scale, scale)
    if np.linalg.cond(scaled) > 1e12:
        return None
    return (np.linalg.solve(scaled, targets / scale) / scale).tolist()


def _weights(models: pa.Array, sums: pa.Array) -> pa.Array:
    found = []
    for names, cells in zip(models.to_pylist(), sums.to_pylist(), strict=True):
        place = {m: i for i, m in enumerate(names)}
        products, targets = np.zeros((len(names), len(names))), np.zeros(len(names))
        for cell in cells or ():
            products[place[cell["a"]], place[cell["b"]]] += cell["product"]
            if cell["a"] == cell["b"]:
                targets[place[cell["a"]]] += cell["target"]
        found.append(least_squares(products, targets))
    return pa.array(found, pa.list_(pa.float64()))


def combined_forecast(points: DataFrame) -> DataFrame:
    """One forecast per region and year from ``points`` (model, State, Year, predicted, actual).

    Weights are fitted for each year and set of models on the region-years of
    earlier years that have an actual yield and a forecast by each of these
    models. Their sums of products are added up by year and set where the rows
    lie; only these few sums are joined. Where they don't determine the
    weights, as in the first year, the plain mean is taken.
    """
    rows = points.where(~is_missing_number("predicted")).groupBy("State", "Year").agg(
        F.array_sort(F.collect_list(F.struct("model", "predicted"))).alias("forecasts"), F.max("actual").alias("actual")
    )
    rows = rows.withColumn("models", F.col("forecasts.model"))
    known = rows.where("actual is not null").select("Year", "models", "actual", "forecasts", F.explode("forecasts").alias("a"))
    known = known.select("Year", "models", "actual", "a", F.explode("forecasts").alias("b"))
    sums = known.groupBy("Year", "models", F.col("a.model").alias("a"), F.col("b.model").alias("b")).agg(
        F.sum(F.col("a.predicted") * F.col("b.predicted")).alias("product"), F.sum(F.col("a.predicted") * F.col("actual")).alias("target")
    )
    # From here to the join back there are a few rows for each year and set of models.
    sums = sums.select(F.col("Year").alias("earlier"), F.col("models").alias("having"), "a", "b", "product", "target")
    wanted = rows.select("Year", "models").distinct()
    fits = (F.col("earlier") < F.col("Year")) & (F.size(F.array_except("models", "having")) == 0)
    fits &= F.array_contains("models", F.col("a")) & F.array_contains("models", F.col("b"))
    cells = wanted.join(F.broadcast(sums), fits, "left").groupBy("Year", "models", "a", "b").agg(F.sum("product").alias("product"), F.sum("target").alias("target"))
    cells = cells.groupBy("Year", "models").agg(F.collect_list(F.when(F.col("a").isNotNull(), F.struct("a", "b", "product", "target"))).alias("cells"))
    weights = cells.select("Year", "models", F.arrow_udf(_weights, "array<double>")("models", "cells").alias("weights"))

    predicted = F.col("forecasts.predicted")
    mean = F.aggregate(predicted, F.lit(0.0), lambda total, x: total + x) / F.size(predicted)
    weighted = F.aggregate(F.zip_with(predicted, "weights", lambda x, w: x * w), F.lit(0.0), lambda total, x: total + x)
    joined = rows.join(F.broadcast(weights), ["Year", "models"])
    combined = F.when(F.col("weights").isNotNull(), weighted).otherwise(mean)
    return joined.select("State", "Year", F.size("models").alias("models"), combined.alias("combined"), "actual").withColumn(
        "abs_error", F.abs(F.col("combined") - F.col("actual"))
    )
