"""Completing monthly weather from the nearest region that has the missing value.

Regions are looked up through a grid of cells around the globe's centre: all
regions within one cell's width lie in the 27 cells around a region. Values
not found that near are looked for again with cells twice as wide, so only
the few that are far from any other region meet many candidates, and no
step compares all regions with each other.

Until each gap has its donor, a region is one row with a list of the values it
lacks. The values themselves are read once, for the chosen donors only.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvest_panel.functions import is_missing_number
from harvest_panel.operators.weather import MONTH_KEY, weather_latest_revision
from harvest_panel.session import stored

FILL_VALUE = -999.0
MEASURES = ("T2M", "PRECTOTCORR")
AXES = ("x", "y", "z")


def _on_sphere(locations: DataFrame) -> DataFrame:
    """Regions as points on the unit sphere, where straight distances order as great-circle ones do."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return locations.select("State", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def regions_within(some: DataFrame, points: DataFrame, reach: float) -> DataFrame:
    """(State, donor, distance) for each region of ``some`` and every other one at most ``reach`` away."""

    def cell(axis: str) -> Column:
        return F.floor(F.col(axis) / reach)

    around = [F.explode(F.sequence(cell(a) - 1, cell(a) + 1)).alias(f"c{a}") for a in AXES]
    asking = some.join(points, "State")
    for axis, cells in zip(AXES, around, strict=True):
        asking = asking.select("*", cells)
    donors = points.select(F.col("State").alias("donor"), *[F.col(a).alias(f"d{a}") for a in AXES], *[cell(a).alias(f"c{a}") for a in AXES])
    distance = F.sqrt(sum((F.pow(F.col(a) - F.col(f"d{a}"), 2) for a in AXES), F.lit(0.0)))
    pairs = asking.join(donors, [f"c{a}" for a in AXES]).where("State != donor")
    return pairs.select("State", "donor", distance.alias("distance")).where(F.col("distance") <= reach)


def _first_reach(points: DataFrame) -> float:
    """A distance within which a region has only a few others, however closely the regions lie."""
    places = points.select(*AXES).distinct()
    n = max(1, places.count())
    reach = math.sqrt(16 / n)
    while reach > 1e-9:
        taken = max(1, places.select(*[F.floor(F.col(a) / reach) for a in AXES]).distinct().count())
        if 4 * taken >= n:
            break
        reach *= math.sqrt(2 * taken / n)
    return min(2.0, reach)


def nearest_donors(lacks: DataFrame, points: DataFrame) -> DataFrame:
    """(State, slot, donor) for each number in a region's list ``lacks``: the nearest region whose own list is without it."""
    donors = lacks.select(F.col("State").alias("donor"), F.col("lacks").alias("donor_lacks"))
    left, reach, found = lacks.where(F.size("lacks") > 0), _first_reach(points), []
    while not left.isEmpty():
        near = regions_within(left.select("State"), points, reach).join(left, "State").join(donors, "donor")
        offers = near.select("State", F.explode(F.array_except("lacks", "donor_lacks")).alias("slot"), "distance", "donor")
        nearest = offers.groupBy("State", "slot").agg(F.min(F.struct("distance", "donor")).alias("best"))
        found.append(stored(nearest.select("State", "slot", "best.donor"), "nearest_donors"))
        if reach >= 2:
            break  # the whole globe
        done = found[-1].groupBy("State").agg(F.collect_list("slot").alias("done"))
        rest = F.array_except("lacks", F.coalesce("done", F.array().cast("array<int>"))).alias("lacks")
        left, reach = stored(left.join(done, "State", "left").select("State", rest).where(F.size("lacks") > 0), "weather_gaps"), min(2.0, 2 * reach)
    return reduce(DataFrame.unionByName, found, lacks.select("State", F.lit(0).alias("slot"), F.col("State").alias("donor")).limit(0))


def fill_weather_gaps(weather: DataFrame, locations: DataFrame, years: tuple[int, int] = (2000, 2025)) -> DataFrame:
    """Every located region's months, each measure its own or that of the nearest region which has one.

    A region's own values are its latest revisions; null, NaN and -999 are
    missing. Copied values are never passed on. ``t2m_from`` and
    ``prectotcorr_from`` name the region a value comes from.
    """
    current = weather_latest_revision(weather).where(F.col("Year").between(*years) & F.col("Month").between(1, 12))
    present = [F.when(~is_missing_number(m) & (F.col(m) != FILL_VALUE), F.col(m)).alias(m) for m in MEASURES]
    own = stored(current.join(locations.select("State"), "State", "left_semi").select(*MONTH_KEY, *present), "own_weather")

    # Each value of a region has a number, its slot: months in order, and the measures of each.
    month = (F.col("Year") - years[0]) * 12 + F.col("Month") - 1
    slots = [F.when(F.col(m).isNotNull(), month * len(MEASURES) + i) for i, m in enumerate(MEASURES)]
    has = own.groupBy("State").agg(F.concat(*[F.collect_list(s) for s in slots]).alias("has"))
    # What no region has can't be filled from anywhere. There are as many slots as months and measures.
    anywhere = own.select(F.explode(F.array_compact(F.array(*slots))).alias("slot")).agg(F.sort_array(F.collect_set("slot"))).first()[0]
    none = F.array().cast("array<int>")
    lacks = F.array_except(F.lit(anywhere).cast("array<int>") if anywhere else none, F.coalesce("has", none)).alias("lacks")
    lacking = stored(locations.select("State").join(has, "State", "left").select("State", lacks), "weather_gaps")

    donors = nearest_donors(lacking, stored(_on_sphere(locations), "region_points"))
    at = F.floor(F.col("slot") / len(MEASURES)).cast("int")
    donors = donors.select("State", "slot", "donor", (F.floor(at / 12) + years[0]).cast("int").alias("Year"), (at % 12 + 1).alias("Month"))
    offered = donors.join(own.withColumnRenamed("State", "donor"), ["donor", "Year", "Month"])

    def of(i: int, column: str) -> Column:
        return F.max(F.when(F.col("slot") % len(MEASURES) == i, F.col(column)))

    copied = offered.groupBy(*MONTH_KEY).agg(
        *[of(i, m).alias(f"other_{m}") for i, m in enumerate(MEASURES)], *[of(i, "donor").alias(f"donor_{m}") for i, m in enumerate(MEASURES)]
    )
    months = locations.select("State", F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))).alias("Year"))
    months = months.select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("Month"))
    return months.join(own, MONTH_KEY, "left").join(copied, MONTH_KEY, "left").select(
        *MONTH_KEY,
        *[F.coalesce(m, f"other_{m}").alias(m) for m in MEASURES],
        *[F.when(F.col(m).isNotNull(), F.col("State")).otherwise(F.col(f"donor_{m}")).alias(f"{m.lower()}_from") for m in MEASURES],
    )
