"""What-if scenario inputs filled from region history and checked against panel bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvest_panel.config import DEFAULT, PanelConfig
from harvest_panel.functions import normalized_entity
from harvest_panel.operators.profile import feature_bounds, region_feature_means


def scenario_inputs(requests: DataFrame, panel: DataFrame, config: PanelConfig = DEFAULT) -> DataFrame:
    """Complete model inputs per request, with ``in_bounds``.

    Unset weather takes the region's mean over all its panel years; an unset
    year takes the smaller of ``scenario_year_cap`` and the panel's last
    year. ``in_bounds`` requires a known region and year, temperature and
    rain inside the global panel range, bounds inclusive. The bounds are one
    aggregate row read through a scalar subquery; the region means join on
    the region key.
    """
    b = feature_bounds(panel, config)
    bounds = b.select(F.struct(*b.columns)).scalar()
    means = region_feature_means(panel, config).select(
        F.col(config.entity).alias("_k"),
        F.col(config.temp).alias("_mt"),
        F.col(config.rain).alias("_mr"),
        F.lit(True).alias("_known"),
    )
    req = requests.select(
        "request_id",
        normalized_entity(config.entity).alias(config.entity),
        F.col(config.year).alias("_ry"),
        F.col(config.temp).alias("_rt"),
        F.col(config.rain).alias("_rr"),
    )
    joined = req.join(means, req[config.entity].eqNullSafe(means["_k"]), "left")
    year = F.coalesce(F.col("_ry"), F.least(F.lit(config.scenario_year_cap), bounds["year_max"])).cast("int")
    temp = F.coalesce(F.col("_rt"), F.col("_mt"))
    rain = F.coalesce(F.col("_rr"), F.col("_mr"))
    ok = (
        F.col("_known").isNotNull()
        & year.between(bounds["year_min"], bounds["year_max"])
        & temp.between(bounds["temp_min"], bounds["temp_max"])
        & rain.between(bounds["rain_min"], bounds["rain_max"])
    )
    return joined.select(
        "request_id",
        config.entity,
        year.alias(config.year),
        temp.alias(config.temp),
        rain.alias(config.rain),
        F.coalesce(ok, F.lit(False)).alias("in_bounds"),
    )
