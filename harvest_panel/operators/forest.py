"""The random-forest yield model on Spark MLlib.

The region enters the forest as one number, its mean yield over the training
years; regions never seen in training get the mean of all training rows. The
feature has a fixed width however many regions there are, and the means stay
a table that is joined to the rows, so no list of regions is ever collected.

Training uses exactly the training years. Rows are hash-partitioned by
region and sorted before fitting, so the same data, seed and session settings
give the same forest regardless of how the input arrived.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvest_panel.config import DEFAULT, PanelConfig
from harvest_panel.operators.evaluation import error_metrics
from harvest_panel.operators.statistics import exact_quantiles, with_global_rank
from harvest_panel.session import reliable_checkpoint
from harvest_panel.sources.runs import latest_run, new_run

INDEX_COL = "state_index"
MEAN_COL = "region_mean"
FEATURES_COL = "features"
PARTITION_ROWS = 2_000_000


@dataclass(frozen=True)
class ForestParams:
    """Forest settings; fixed for a run so results are reproducible."""

    num_trees: int = 20
    max_depth: int = 10
    feature_subset: str = "all"
    min_instances_per_node: int = 1
    max_bins: int = 1024
    seed: int = 17

    def __str__(self) -> str:
        return ", ".join(f"{name}={value}" for name, value in asdict(self).items() if name != "seed")


#: The settings that tuning compares.
CANDIDATES = (
    ForestParams(),
    ForestParams(max_depth=6),
    ForestParams(min_instances_per_node=5),
    ForestParams(feature_subset="0.75"),
)


@dataclass(frozen=True)
class YieldForest:
    """A fitted forest with the region means it was trained on, and the mean of all training rows."""

    pipeline: PipelineModel
    region_means: DataFrame
    overall_mean: float


@dataclass(frozen=True)
class TrainingSet:
    """Stored feature vectors and targets, the step that assembles such vectors, and the means they hold."""

    rows: DataFrame
    assembler: VectorAssembler
    region_means: DataFrame
    overall_mean: float


def training_rows(panel: DataFrame, config: PanelConfig = DEFAULT) -> DataFrame:
    """Panel rows of the training years with every feature and the target present."""
    lo, hi = config.train_years
    cols = [config.entity, config.year, config.temp, config.rain, config.target]
    return panel.where(F.col(config.year).between(lo, hi)).dropna(subset=cols)


def training_summary(panel: DataFrame, config: PanelConfig = DEFAULT) -> DataFrame:
    """What a model is trained on: rows, regions and the first and last year."""
    return training_rows(panel, config).agg(
        F.count(F.lit(1)).cast("bigint").alias("train_rows"),
        F.count_distinct(config.entity).cast("bigint").alias("regions"),
        F.min(config.year).cast("int").alias("first_year"),
        F.max(config.year).cast("int").alias("last_year"),
    )


def encode_features(panel: DataFrame, config: PanelConfig = DEFAULT) -> DataFrame:
    """Each panel row's region slot: training regions in ascending binary order, unseen ones last."""
    regions = with_global_rank(training_rows(panel, config).select(config.entity).distinct(), config.entity, INDEX_COL)
    slots = panel.select(config.entity, config.year).join(regions, config.entity, "left")
    index = F.coalesce(F.col(INDEX_COL), regions.select(F.count(F.lit(1))).scalar())
    return slots.select(config.entity, config.year, index.cast("int").alias(INDEX_COL))


def _with_region_mean(rows: DataFrame, region_means: DataFrame, overall_mean: float, config: PanelConfig) -> DataFrame:
    joined = rows.join(region_means, config.entity, "left")
    return joined.withColumn(MEAN_COL, F.coalesce(F.col(MEAN_COL), F.lit(overall_mean)))


def training_set(panel: DataFrame, config: PanelConfig = DEFAULT) -> TrainingSet:
    """The rows of the training years as the forest reads them, stored so that any number of fits can share them.

    Every pass over the rows fills one table of node statistics in each partition, whatever its size. So there are as
    many partitions as cores, and more only when they would hold over ``PARTITION_ROWS`` rows.
    """
    train = training_rows(panel, config).select(config.entity, config.year, config.temp, config.rain, config.target)
    means = reliable_checkpoint(train.groupBy(config.entity).agg(F.avg(config.target).alias(MEAN_COL)))
    n, mean = train.agg(F.count(F.lit(1)), F.avg(config.target)).first()
    overall = float(mean or 0.0)
    assembler = VectorAssembler(
        inputCols=[MEAN_COL, config.year, config.temp, config.rain], outputCol=FEATURES_COL, handleInvalid="keep"
    )
    ready = _with_region_mean(train, means, overall, config).repartition(config.entity).sortWithinPartitions(config.entity, config.year)
    cores = panel.sparkSession.sparkContext.defaultParallelism
    few = ready.coalesce(cores * max(1, -(-n // (cores * PARTITION_ROWS))))
    return TrainingSet(reliable_checkpoint(assembler.transform(few).select(FEATURES_COL, config.target)), assembler, means, overall)


def fit_forest(train: TrainingSet, params: ForestParams = ForestParams(), config: PanelConfig = DEFAULT) -> YieldForest:
    forest = RandomForestRegressor(
        featuresCol=FEATURES_COL,
        labelCol=config.target,
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        maxBins=params.max_bins,
        featureSubsetStrategy=params.feature_subset,
        minInstancesPerNode=params.min_instances_per_node,
        seed=params.seed,
    )
    return YieldForest(PipelineModel(stages=[train.assembler, forest.fit(train.rows)]), train.region_means, train.overall_mean)


def train_forest(panel: DataFrame, params: ForestParams = ForestParams(), config: PanelConfig = DEFAULT) -> YieldForest:
    """Fit region means, feature assembly and the forest on the training years only."""
    return fit_forest(training_set(panel, config), params, config)


def predict(model: YieldForest, rows: DataFrame, output: str = "prediction", config: PanelConfig = DEFAULT) -> DataFrame:
    """Rows with the model's prediction appended; the input columns are kept."""
    scored = model.pipeline.transform(_with_region_mean(rows, model.region_means, model.overall_mean, config))
    return scored.select(*[F.col(c) for c in rows.columns], F.col("prediction").alias(output))


def holdout_rows(panel: DataFrame, config: PanelConfig = DEFAULT) -> DataFrame:
    lo, hi = config.holdout_years
    return panel.where(F.col(config.year).between(lo, hi))


def score_holdout(model: YieldForest, panel: DataFrame, config: PanelConfig = DEFAULT) -> DataFrame:
    """(State, Year, actual, prediction) for every holdout panel row."""
    scored = predict(model, holdout_rows(panel, config))
    return scored.select(config.entity, config.year, F.col(config.target).alias("actual"), "prediction")


def save_model(model: YieldForest, path: str) -> None:
    """Make this the current model at ``path``: the forest in MLlib's format, then its region means beside it."""
    path = new_run(path)
    model.pipeline.write().save(f"{path}/forest")
    model.region_means.withColumn("overall_mean", F.lit(model.overall_mean)).write.parquet(f"{path}/region_means")


def load_model(spark: SparkSession, path: str) -> YieldForest:
    """The model last saved at ``path``."""
    path = latest_run(spark, path, "region_means/")
    means = spark.read.parquet(f"{path}/region_means")
    overall = means.select("overall_mean").first()
    return YieldForest(PipelineModel.load(f"{path}/forest"), means.drop("overall_mean"), overall[0] if overall else 0.0)


def compare_saved(model: YieldForest, loaded: YieldForest, panel: DataFrame, config: PanelConfig = DEFAULT) -> DataFrame:
    """Holdout rows scored by the fitted and by the reloaded model, side by side."""
    first = predict(model, holdout_rows(panel, config), "prediction_fitted")
    both = predict(loaded, first, "prediction_loaded")
    return both.select(config.entity, config.year, "prediction_fitted", "prediction_loaded")


def feature_names(model: YieldForest, config: PanelConfig = DEFAULT) -> list[str]:
    """Names of the encoded inputs in vector order."""
    assembler = next(s for s in model.pipeline.stages if isinstance(s, VectorAssembler))
    return [config.entity if c == MEAN_COL else c for c in assembler.getInputCols()]


def top_feature_importances(model: YieldForest, k: int = 15, config: PanelConfig = DEFAULT) -> DataFrame:
    """The k largest importances of the encoded features, descending, ties by name.

    The list has one entry per model input, a small fixed number, so it is
    built on the driver from the fitted model.
    """
    spark = SparkSession.getActiveSession()
    final = model.pipeline.stages[-1]
    schema = "Feature string, Importance double"
    if not hasattr(final, "featureImportances"):
        warnings.warn("model has no feature importances", stacklevel=2)
        return spark.createDataFrame([], schema)
    values = final.featureImportances.toArray().tolist()
    rows = sorted(zip(feature_names(model, config), values), key=lambda r: (-r[1], r[0]))[:k]
    return spark.createDataFrame([(n, float(v)) for n, v in rows], schema)


def evaluate_holdout(model: YieldForest, panel: DataFrame, baseline: DataFrame, config: PanelConfig = DEFAULT) -> DataFrame:
    """Forest n, MAE, RMSE and R-squared on the holdout, with the baseline's RMSE."""
    forest = error_metrics(score_holdout(model, panel, config), predicted="prediction")
    base_rmse = error_metrics(baseline, with_r2=False).select("rmse").scalar()
    return forest.select("n", "mae", "rmse", "r2", base_rmse.alias("baseline_rmse"))


def before_last_years(held_back: int, config: PanelConfig = DEFAULT) -> PanelConfig:
    """The configuration that trains without the last ``held_back`` training years and holds these out."""
    lo, hi = config.train_years
    return replace(config, train_years=(lo, hi - held_back), holdout_years=(hi - held_back + 1, hi))


def tune_forest(
    panel: DataFrame, candidates: Sequence[ForestParams] = CANDIDATES, held_back: int = 5, config: PanelConfig = DEFAULT
) -> tuple[ForestParams, DataFrame]:
    """The candidate with the lowest RMSE on the last ``held_back`` training years, and all candidates' errors there.

    Every candidate is fitted on the training years before those. Holdout years
    enter neither the fits nor the choice. Of equal candidates the first in order of
    their texts is chosen.
    """
    earlier = before_last_years(held_back, config)
    train, errors = training_set(panel, earlier), []
    for params in candidates:
        scored = score_holdout(fit_forest(train, params, earlier), panel, earlier)
        errors.append(error_metrics(scored, predicted="prediction", with_r2=False).select(F.lit(str(params)).alias("setting"), "n", "mae", "rmse"))
    tried = reliable_checkpoint(reduce(DataFrame.unionByName, errors))
    best = tried.orderBy(F.col("rmse").asc_nulls_last(), "setting").first().setting
    return next(p for p in candidates if str(p) == best), tried.withColumn("chosen", F.col("setting") == best)


def prediction_ranges(
    model: YieldForest, panel: DataFrame, coverage: float = 0.9, held_back: int = 5, params: ForestParams = ForestParams(), config: PanelConfig = DEFAULT
) -> DataFrame:
    """Holdout predictions with a range meant to hold the actual yield in ``coverage`` of all cases.

    A second forest is fitted without the last ``held_back`` training years.
    Its errors there, relative to its predictions, stand for those on the
    holdout: the range is as wide as the ``coverage`` quantile of them, times the
    prediction, so regions that report in other units get ranges of their own size.
    """
    earlier = before_last_years(held_back, config)
    tried = score_holdout(train_forest(panel, params, earlier), panel, earlier).where("actual is not null and prediction > 0")
    errors = reliable_checkpoint(tried.select((F.abs(F.col("actual") - F.col("prediction")) / F.col("prediction")).alias("error")))
    n = errors.count()
    # One more error, the new one, is as likely to lie anywhere among the known.
    level = min(1.0, coverage * (n + 1) / max(n, 1))
    reach = F.abs("prediction") * F.coalesce(exact_quantiles(errors, ["error"], [level]).select("value").scalar(), F.lit(0.0))
    ranged = score_holdout(model, panel, config).withColumn("reach", reach)
    ranged = ranged.select("*", (F.col("prediction") - F.col("reach")).alias("lower"), (F.col("prediction") + F.col("reach")).alias("upper"))
    covered = F.coalesce(F.col("actual").between(F.col("lower"), F.col("upper")), F.lit(False))
    return ranged.select(config.entity, config.year, "actual", "prediction", "lower", "upper", covered.alias("covered"))


def permutation_importance(model: YieldForest, panel: DataFrame, seed: int = 17, config: PanelConfig = DEFAULT) -> DataFrame:
    """How much the holdout error grows when one input's values are put into random order across all holdout rows.

    Rows are numbered in two orders, and each takes the input of the row that has
    its number in the other one. So the reordering is distributed and exact.
    """
    inputs = [config.entity, config.year, config.temp, config.rain]
    rows = holdout_rows(panel, config).select(*inputs, config.target)
    rows = with_global_rank(rows.withColumn("_key", F.xxhash64(F.lit(seed), *config.keys)), "_key", "_place")
    rows = reliable_checkpoint(with_global_rank(rows.withColumn("_key", F.xxhash64(F.lit(seed + 1), *config.keys)), "_key", "_other"))
    others = rows.select(F.col("_other").alias("_place"), *[F.col(c).alias(f"_{c}") for c in inputs])
    scored = predict(model, rows.join(others, "_place"), "_as_is", config)
    for i, name in enumerate(inputs):
        swapped = scored.withColumnsRenamed({name: "_own", f"_{name}": name})
        scored = predict(model, swapped, f"_p{i}", config).withColumnsRenamed({name: f"_{name}", "_own": name})
    scored = reliable_checkpoint(scored)

    def rmse(column: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(column) - F.col(config.target), 2)))

    errors = scored.agg(rmse("_as_is").alias("rmse"), F.array(*[F.struct(F.lit(c).alias("Feature"), rmse(f"_p{i}").alias("rmse_permuted")) for i, c in enumerate(inputs)]).alias("each"))
    return errors.select("rmse", F.explode("each").alias("e")).select("e.Feature", "rmse", "e.rmse_permuted", (F.col("e.rmse_permuted") - F.col("rmse")).alias("Importance"))
