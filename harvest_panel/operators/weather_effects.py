"""How much a region's yield changes with its season's weather, apart from the long-term trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvest_panel.config import DEFAULT, PanelConfig

#: Inputs whose correlations leave less than this aren't told apart.
LEAST_DETERMINANT = 1e-12


def region_weather_effects(panel: DataFrame, quality: DataFrame, least_years: int = 8, config: PanelConfig = DEFAULT) -> DataFrame:
    """Each region's least-squares change in yield for one more year, one more degree and 100 mm more rain.

    Only rows that ``quality`` (State, Year, flagged) calls sound count. The fit
    needs a region's spreads and correlations alone, so one aggregation, combined
    where the rows lie, serves all regions. The effects are null with fewer than
    ``least_years`` sound rows, and where the inputs don't determine them.
    """
    sound = quality.where(~F.col("flagged")).select(*config.keys, F.lit(True).alias("_sound"))
    names = {"year": config.year, "temp": config.temp, "rain": config.rain, "yield": config.target}
    rows = panel.join(sound, config.keys, "left").select(
        F.col(config.entity).alias("State"), *[F.when(F.col("_sound"), F.col(c).cast("double")).alias(n) for n, c in names.items()]
    )
    inputs = ["year", "temp", "rain"]

    def others(x: str) -> list[str]:
        return [o for o in inputs if o != x]

    # Equal values can leave a tiny spread when partial results are merged, so constancy is read from the extremes.
    spread = {x: F.when(F.min(x) < F.max(x), F.stddev_pop(x)) for x in inputs}
    sums = rows.groupBy("State").agg(
        F.count("yield").alias("years"),
        *[spread[x].alias(f"s_{x}") for x in inputs],
        *[F.covar_pop(x, "yield").alias(f"c_{x}") for x in inputs],
        *[F.covar_pop(*others(x)).alias(f"c_without_{x}") for x in inputs],
    )

    # r[x] correlates the two inputs other than x.
    r = {x: F.col(f"c_without_{x}") / F.col(f"s_{others(x)[0]}") / F.col(f"s_{others(x)[1]}") for x in inputs}
    left = 1 + 2 * r["year"] * r["temp"] * r["rain"] - sum(r[x] * r[x] for x in inputs)
    unique = (F.col("years") >= least_years) & (left > LEAST_DETERMINANT)
    solved = sums.withColumn("_left", F.when(unique, left))

    def effect(x: str) -> Column:
        y, z = others(x)
        pull = {o: F.col(f"c_{o}") / F.col(f"s_{o}") for o in inputs}
        own = (1 - r[x] * r[x]) * pull[x] + (r[x] * r[y] - r[z]) * pull[y] + (r[x] * r[z] - r[y]) * pull[z]
        return own / F.col("_left") / F.col(f"s_{x}")

    return solved.select(
        "State", "years", effect("year").alias("yield_per_year"), effect("temp").alias("yield_per_degree"), (effect("rain") * 100).alias("yield_per_100mm")
    )
