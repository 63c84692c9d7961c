"""Jobs that train, store, explain and apply the random-forest yield model."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvest_panel.config import DEFAULT, PanelConfig
from harvest_panel.operators import forest as fo
from harvest_panel.operators.evaluation import error_metrics, forecast_latest, region_mean_baseline
from harvest_panel.operators.profile import label_split, latest_holdout_row, region_feature_means, region_trend, region_yield_snapshot
from harvest_panel.operators.scenarios import scenario_inputs
from harvest_panel.operators.season import season_day_weighted
from harvest_panel.plans.common import clean_yields, job_folder, panel, report_panel, store, table
from harvest_panel.session import reliable_checkpoint


def stored_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The panel computed once and checkpointed, as every model step reads it several times."""
    return reliable_checkpoint(panel(spark, base_dir))


def fit_and_save(
    spark: SparkSession, p: DataFrame, job: str, out_dir: str | None = None, params: fo.ForestParams = fo.ForestParams()
) -> tuple[fo.YieldForest, str]:
    model = fo.train_forest(p, params)
    path = f"{job_folder(spark, job, out_dir)}/forest_model"
    fo.save_model(model, path)
    return model, path


def encode_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each panel row's region slot in the model's encoding."""
    return fo.encode_features(panel(spark, base_dir))


def train_forest_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the forest on the training years, save it, and describe the training set."""
    p = stored_panel(spark, base_dir)
    fit_and_save(spark, p, "train_forest", out_dir)
    return fo.training_summary(p)


def save_load_model_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the fitted model, load it back and score the holdout with both."""
    p = stored_panel(spark, base_dir)
    model, path = fit_and_save(spark, p, "save_load_model", out_dir)
    return fo.compare_saved(model, fo.load_model(spark, path), p)


def score_holdout_job(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Predictions for every holdout panel row, by the model saved at ``model_path`` or a forest trained now."""
    p = stored_panel(spark, base_dir)
    return fo.score_holdout(_scoring_model(spark, p, model_path), p)


def holdout_point_predictions_job(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Each region's latest holdout row predicted and compared with the actual."""
    p = stored_panel(spark, base_dir)
    scored = fo.predict(_scoring_model(spark, p, model_path), latest_holdout_row(p))
    return scored.select(
        "State", "Year", "avg_temp_growing", "total_rain_growing", "actual", "prediction",
        F.abs(F.col("prediction") - F.col("actual")).alias("abs_error"),
    )


def top_feature_importances_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The forest's fifteen most important encoded features."""
    return fo.top_feature_importances(fo.train_forest(stored_panel(spark, base_dir)))


def evaluate_holdout_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on 2000-2019, save, score 2020-2025 and compare with the region-mean baseline."""
    p = stored_panel(spark, base_dir)
    model, _ = fit_and_save(spark, p, "evaluate_holdout", out_dir)
    return fo.evaluate_holdout(model, p, region_mean_baseline(p))


def scenario_inputs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What-if requests completed from region history, flagged when out of range."""
    return scenario_inputs(table(spark, base_dir, "whatif_requests"), panel(spark, base_dir))


def score_scenarios(requests: DataFrame, p: DataFrame, model: fo.YieldForest, config: PanelConfig = DEFAULT) -> DataFrame:
    """In-bounds scenarios with split label and forest prediction."""
    inputs = scenario_inputs(requests, p, config).where("in_bounds")
    labelled = label_split(inputs, config=config)
    return fo.predict(model, labelled).select(
        "request_id", config.entity, config.year, config.temp, config.rain, "split", "prediction"
    )


def whatif_scoring_job(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Bulk what-if scenarios scored with the model saved at ``model_path``, or with a forest trained now."""
    p = stored_panel(spark, base_dir)
    model = _scoring_model(spark, p, model_path)
    return score_scenarios(table(spark, base_dir, "whatif_requests"), p, model)


def forest_vs_forecasts_job(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Holdout errors of each submitted model and of the forest, on the region-years that both predict."""
    current = forecast_latest(table(spark, base_dir, "yield_forecasts")).where("predicted is not null and not isnan(predicted)")
    both = reliable_checkpoint(current.select("model", "State", "Year", "predicted").join(score_holdout_job(spark, base_dir, model_path), ["State", "Year"]))
    submitted, forest = error_metrics(both, ["model"]), error_metrics(both, ["model"], predicted="prediction")
    names = ["mae", "rmse", "r2"]
    compared = submitted.select("model", "n", *[F.col(c).alias(f"model_{c}") for c in names]).join(
        forest.select("model", *[F.col(c).alias(f"forest_{c}") for c in names]), "model"
    )
    return compared.withColumn("forest_better", F.col("forest_rmse") < F.col("model_rmse"))


def predict_missing_yields_job(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Predicted yields of panel regions' seasons that have weather but no reported yield.

    The model is loaded from ``model_path``; only without one is a forest trained and saved first.
    """
    p = stored_panel(spark, base_dir)
    path = model_path or fit_and_save(spark, p, "predict_missing_yields")[1]
    seasons = season_day_weighted(table(spark, base_dir, "monthly_weather"))
    unreported = seasons.join(clean_yields(spark, base_dir), ["State", "Year"], "left_anti").join(p.select("State").distinct(), "State", "left_semi")
    return fo.predict(fo.load_model(spark, path), unreported)


def walk_forward_backtest_job(spark: SparkSession, base_dir: str, config: PanelConfig = DEFAULT) -> DataFrame:
    """Each holdout year scored by a forest trained on exactly the years before it."""
    p = stored_panel(spark, base_dir)
    start, (lo, hi) = config.train_years[0], config.holdout_years
    # One row for each year of the range.
    rows = dict(p.where(F.col(config.year).between(start, hi)).groupBy(config.year).count().collect())
    results = [spark.createDataFrame([], "Year int, train_rows long, n long, mae double, rmse double, baseline_rmse double")]
    for year in range(lo, hi + 1):
        train_rows = sum(n for y, n in rows.items() if y < year)
        if year in rows and train_rows:
            own = replace(config, train_years=(start, year - 1), holdout_years=(year, year))
            scores = fo.evaluate_holdout(fo.train_forest(p, config=own), p, region_mean_baseline(p, own), own)
            results.append(
                scores.select(F.lit(year).alias("Year"), F.lit(train_rows).cast("long").alias("train_rows"), "n", "mae", "rmse", "baseline_rmse")
            )
    return reduce(DataFrame.unionByName, results)


def _scoring_model(spark: SparkSession, p: DataFrame, model_path: str | None) -> fo.YieldForest:
    return fo.load_model(spark, model_path) if model_path else fo.train_forest(p)


def prediction_ranges_job(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Holdout predictions, each with a range that holds the actual yield nine times in ten."""
    p = stored_panel(spark, base_dir)
    return fo.prediction_ranges(_scoring_model(spark, p, model_path), p)


def permutation_importance_job(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """How much the forest's holdout error grows when one input is scrambled."""
    p = stored_panel(spark, base_dir)
    return fo.permutation_importance(_scoring_model(spark, p, model_path), p)


def tune_forest_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Errors of several forest settings on the last five training years; a forest with the best one is fitted on all training years and saved."""
    p = stored_panel(spark, base_dir)
    best, tried = fo.tune_forest(p)
    fit_and_save(spark, p, "tune_forest", out_dir, best)
    return tried


def publish_dashboard_job(spark: SparkSession, base_dir: str, model_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Everything a prediction dashboard shows, for all regions, stored as tables in ``out_dir``.

    ``regions``, which is also returned, has each region's yield history, default
    weather and latest holdout season with its prediction. Beside it lie ``holdout``
    (every holdout row with its residual), ``holdout_metrics``, ``feature_importances``
    and ``yield_trends``. Predictions come from the model saved at ``model_path``; only
    without one is a forest trained and saved first.
    """
    p = stored_panel(spark, base_dir)
    folder = job_folder(spark, "publish_dashboard", out_dir)
    model = fo.load_model(spark, model_path or fit_and_save(spark, p, "publish_dashboard", folder)[1])
    holdout = store(fo.score_holdout(model, p).withColumn("residual", F.col("actual") - F.col("prediction")), f"{folder}/holdout", ["State", "Year"])
    store(error_metrics(holdout, predicted="prediction"), f"{folder}/holdout_metrics")
    store(fo.top_feature_importances(model), f"{folder}/feature_importances")
    store(region_trend(p), f"{folder}/yield_trends")
    defaults = region_feature_means(p).toDF("State", "default_temp", "default_rain")
    latest = fo.predict(model, latest_holdout_row(p)).withColumn("abs_error", F.abs(F.col("prediction") - F.col("actual")))
    regions = region_yield_snapshot(p).drop("years").join(defaults, "State").join(latest, "State")
    report_panel(p)
    return store(regions, f"{folder}/regions", ["State"])
