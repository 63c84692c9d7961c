"""Years in which a region's yield level changes for good, as after a change of unit."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvest_panel.config import DEFAULT, PanelConfig
from harvest_panel.operators.statistics import with_global_rank

LEAST_ROWS = 3
COST_PER_RUN = 0.05


def cut_into_runs(levels: np.ndarray, least: int = LEAST_ROWS, per_run: float = COST_PER_RUN) -> list[int]:
    """The run of each level, from 1, in the cut with the smallest squared differences from the runs' means plus ``per_run`` each.

    The best cut of what follows each place is found from the end backwards.
    Of equally good cuts the one with fewer runs counts, then longer earlier runs.
    """
    n = len(levels)
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (levels, levels * levels))
    best: list[tuple[float, int, int]] = [(0.0, 0, 0)] * (n + 1)
    for start in range(n - 1, -1, -1):
        options = []
        for end in range(start + least, n + 1):
            if end == n or n - end >= least:
                apart = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
                # Rounded, so that equally good cuts are equal whatever the order of their sums.
                options.append((round(max(apart, 0.0) + per_run + best[end][0], 10), best[end][1] + 1, -end))
        best[start] = min(options, default=(0.0, 1, -n))
    runs, start = [], 0
    while start < n:
        end = -best[start][2]
        runs += [runs[-1] + 1 if runs else 1] * (end - start)
        start = end
    return runs


def _runs(levels: pa.Array) -> pa.Array:
    return pa.array([cut_into_runs(np.array(x.as_py())) for x in levels], pa.list_(pa.int32()))


def year_medians(rows: DataFrame, year: str, value: str) -> DataFrame:
    """The exact median of each year, from places in one distributed sort; no task holds a year."""
    ranked = with_global_rank(rows.select(F.struct(year, value).alias("o")), "o", "place").select("o.*", "place")
    spans = ranked.groupBy(year).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    middle = (F.col("place") - F.col("first")) * 2 - F.col("n") + 1
    # One row per year.
    return ranked.join(F.broadcast(spans), year).where(F.abs(middle) <= 1).groupBy(year).agg(F.avg(value).alias("median"))


def yield_level_breaks(yields: DataFrame, config: PanelConfig = DEFAULT) -> DataFrame:
    """Each region's runs of years with one yield level, measured against the median region of each year.

    ``change`` is the factor from the run before. A region's list of years is
    short, so one call cuts it.
    """
    rows = yields.where(F.col(config.target) > 0).select(F.col(config.entity).alias("State"), F.col(config.year).alias("Year"), F.col(config.target).alias("bushels"))
    levels = rows.join(F.broadcast(year_medians(rows, "Year", "bushels")), "Year").withColumn("level", F.log(F.col("bushels") / F.col("median")))
    regions = levels.groupBy("State").agg(F.array_sort(F.collect_list(F.struct("Year", "level", "bushels"))).alias("years"))
    cut = regions.select("State", "years", F.arrow_udf(_runs, "array<int>")("years.level").alias("runs"))
    each = cut.select("State", F.explode(F.arrays_zip("years", "runs")).alias("r")).select("State", "r.years.*", F.col("r.runs").alias("run"))
    runs = each.groupBy("State", "run").agg(
        F.min("Year").alias("first_year"), F.max("Year").alias("last_year"), F.count(F.lit(1)).alias("years"), F.avg("bushels").alias("mean_yield"), F.avg("level").alias("mean_level")
    )
    before = F.lag("mean_level").over(Window.partitionBy("State").orderBy("run"))
    return runs.withColumn("change", F.exp(F.col("mean_level") - before)).drop("mean_level")
