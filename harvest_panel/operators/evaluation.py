"""Forecast bookkeeping and holdout error metrics.

The metric functions accept any table with an actual and a predicted
column, so the same code scores submitted forecasts, the per-region-mean
baseline and the forest. R-squared is written out by hand: ``regr_r2`` is a
different statistic, and it must be 1 or 0 on a constant target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvest_panel.config import DEFAULT, PanelConfig
from harvest_panel.functions import normalized_entity, time_then_id


def forecast_latest(forecasts: DataFrame) -> DataFrame:
    """One current forecast per (model, State, Year): latest ``issued_at``, ties to the larger id.

    The latest row wins even when its prediction is null. A busy key is reduced
    in every task before the shuffle.
    """
    keyed = forecasts.select(
        "model",
        normalized_entity("State").alias("State"),
        "Year",
        "forecast_id",
        "predicted",
        "issued_at",
        time_then_id("issued_at", "forecast_id").alias("_order"),
    ).where(F.col("State").isNotNull())
    return keyed.groupBy("model", "State", "Year").agg(*[F.max_by(c, "_order").alias(c) for c in ("forecast_id", "predicted", "issued_at")])


def backtest_points(
    current: DataFrame, actuals: DataFrame, lo: int | None = None, hi: int | None = None, config: PanelConfig = DEFAULT
) -> DataFrame:
    """Holdout forecasts with the actual target and the absolute error.

    ``actuals`` has one row per (State, Year), so the left join cannot
    multiply forecasts.
    """
    lo, hi = (lo, hi) if lo is not None else config.holdout_years
    a = actuals.select(
        F.col(config.entity).alias("State"), F.col(config.year).alias("Year"), F.col(config.target).alias("actual")
    )
    pts = current.where(F.col("Year").between(lo, hi)).join(a, ["State", "Year"], "left")
    return pts.select(
        "model", "State", "Year", "predicted", "actual", F.abs(F.col("predicted") - F.col("actual")).alias("abs_error")
    )


def scored_points(points: DataFrame) -> DataFrame:
    """Points where both the prediction and the actual are present."""
    return points.where(F.col("predicted").isNotNull() & F.col("actual").isNotNull())


def r_squared(actual: str = "actual", predicted: str = "predicted") -> Column:
    """1 - SSE/SST as an aggregate; null below two rows, 1 or 0 on a constant target."""
    e = F.col(actual) - F.col(predicted)
    n = F.count(F.lit(1))
    sse = F.sum(e * e)
    sst = F.var_pop(actual) * n
    # Merged variances of equal values leave a tiny remainder, so constancy is read from the extremes.
    constant = F.min(actual) == F.max(actual)
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(constant, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1 - sse / sst)
    )


def error_metrics(
    scored: DataFrame,
    group_by: Sequence[str] = (),
    actual: str = "actual",
    predicted: str = "predicted",
    with_r2: bool = True,
) -> DataFrame:
    """n, MAE, RMSE and optionally R-squared, pooled and unweighted, per group."""
    e = F.col(actual) - F.col(predicted)
    aggs = [
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    ]
    if with_r2:
        aggs.append(r_squared(actual, predicted).alias("r2"))
    rows = scored.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    return rows.groupBy(*group_by).agg(*aggs) if group_by else rows.agg(*aggs)


def actual_vs_predicted(points: DataFrame) -> DataFrame:
    """Scored pairs with the diagonal's endpoints: min and max actual per model.

    The extremes reach the points as one value, a map with an entry for each
    model, so the points themselves aren't shuffled.
    """
    pts = scored_points(points)
    ends = pts.groupBy("model").agg(F.struct(F.min("actual").alias("low"), F.max("actual").alias("high")).alias("ends"))
    line = F.element_at(ends.select(F.map_from_entries(F.collect_list(F.struct("model", "ends")))).scalar(), F.col("model"))
    return pts.select("model", "State", "Year", "actual", "predicted", line["low"].alias("line_min"), line["high"].alias("line_max"))


def residuals(points: DataFrame) -> DataFrame:
    """actual - predicted per scored point, positive when the forecast was too low."""
    return scored_points(points).select(
        "model", "State", "Year", "predicted", (F.col("actual") - F.col("predicted")).alias("residual")
    )


def region_mean_baseline(panel: DataFrame, config: PanelConfig = DEFAULT) -> DataFrame:
    """Holdout rows predicted by the region's mean training target.

    Regions without training rows get the mean of all training rows, taken
    from a scalar subquery so that no table is collected.
    """
    t_lo, t_hi = config.train_years
    h_lo, h_hi = config.holdout_years
    train = panel.where(F.col(config.year).between(t_lo, t_hi))
    means = train.groupBy(config.entity).agg(F.avg(config.target).alias("_region_mean"))
    overall = train.select(F.avg(config.target)).scalar()
    hold = panel.where(F.col(config.year).between(h_lo, h_hi)).join(means, config.entity, "left")
    predicted = F.coalesce(F.col("_region_mean"), overall)
    return hold.select(
        config.entity,
        config.year,
        F.col(config.target).alias("actual"),
        predicted.alias("predicted"),
        F.abs(F.col(config.target) - predicted).alias("abs_error"),
    )
