"""Continuous jobs: each consumes a landing folder and keeps a stored table current.

Every micro-batch reduces its rows to one per key and writes them to a
partition of its own; on reading, the latest row per key counts. So a batch
never rewrites what others have stored.

All run with ``trigger(availableNow=True)`` by default, which processes what
has landed in micro-batches and stops; on a cluster pass a processing-time
trigger to run continuously. Restarting with the same checkpoint resumes
after the last committed micro-batch. A batch that runs again replaces its
own partition, so rows are neither lost nor applied twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvest_panel.config import DEFAULT, PanelConfig
from harvest_panel.functions import days_in_month
from harvest_panel.operators.cleaning import parse_yield_rows
from harvest_panel.operators.forest import YieldForest
from harvest_panel.operators.season import complete_weather, filter_season
from harvest_panel.operators.weather import latest_revision, weather_latest_revision
from harvest_panel.session import reliable_checkpoint
from harvest_panel.sources.point_service import (
    densify_months,
    latest_responses,
    parse_point_payloads,
    response_outcomes,
)
from harvest_panel.streaming.sources import (
    EXPORT_SCHEMA,
    RESPONSES_SCHEMA,
    WEATHER_SCHEMA,
    WHATIF_SCHEMA,
    parquet_stream,
)

BATCH = "_batch"


def _run(stream: DataFrame, apply, checkpoint: str, output_mode: str = "append", trigger: dict | None = None) -> None:
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    query.awaitTermination()


def _keep_batches(
    stream: DataFrame, reduce: Callable[[DataFrame], DataFrame], table: str, checkpoint: str, output_mode: str = "append", trigger: dict | None = None
) -> DataFrame:
    """Write ``reduce`` of each micro-batch to its own partition of ``table``; returns all of them, with the batch's number in ``_batch``."""

    def numbered(rows: DataFrame, batch_id: int) -> DataFrame:
        return reduce(rows).withColumn(BATCH, F.lit(batch_id).cast("long"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        writer = numbered(batch, batch_id).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(BATCH).parquet(table)

    _run(stream, apply, checkpoint, output_mode, trigger)
    # The schema is given, as a table without any row has no file to read it from.
    return stream.sparkSession.read.schema(numbered(stream, 0).schema).parquet(table)


def _newest(batches: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row from the last micro-batch that has one."""
    values = [c for c in batches.columns if c not in (*keys, BATCH)]
    return batches.groupBy(*keys).agg(*[F.max_by(c, BATCH).alias(c) for c in values])


def weather_stream_upsert(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None, trigger: dict | None = None
) -> DataFrame:
    """Keep the latest revision of every month as deliveries arrive; late rows for old months apply, exact repeats change nothing."""
    stream = parquet_stream(spark, source, WEATHER_SCHEMA, max_files)
    return latest_revision(_keep_batches(stream, weather_latest_revision, table, checkpoint, trigger=trigger))


def season_features_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
    trigger: dict | None = None,
    config: PanelConfig = DEFAULT,
) -> DataFrame:
    """Keep day-weighted season features current as weather lands.

    A streaming aggregation per (State, Year) holds running sums in the state
    store; in update mode each micro-batch emits only the region-years it
    changed, with their full current values.
    """
    rows = filter_season(complete_weather(parquet_stream(spark, source, WEATHER_SCHEMA, max_files)), config.season_months)
    agg = rows.groupBy("State", "Year").agg(
        F.avg("T2M").alias(config.temp),
        F.sum(F.col("PRECTOTCORR") * days_in_month("Year", "Month")).alias(config.rain),
    )
    current = _newest(_keep_batches(agg, lambda batch: batch, table, checkpoint, "update", trigger), ["State", "Year"])
    return current.select(F.col("State").alias(config.entity), F.col("Year").alias(config.year), config.temp, config.rain)


def responses_stream_ingest(
    spark: SparkSession,
    source: str,
    folder: str,
    checkpoint: str,
    max_files: int | None = None,
    trigger: dict | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Keep monthly rows from each region's latest stored response, and a failure list.

    Each micro-batch stores its latest response per region, parsed and with its
    outcome. Monthly rows and failures come from each region's latest one of
    all, so a newer response replaces all of a region's rows and a failed one
    removes them. Returns (monthly, failures).
    """

    def outcomes(batch: DataFrame) -> DataFrame:
        return response_outcomes(parse_point_payloads(latest_responses(batch))).drop("body")

    stream = parquet_stream(spark, source, RESPONSES_SCHEMA, max_files)
    current = reliable_checkpoint(latest_responses(_keep_batches(stream, outcomes, f"{folder}/responses", checkpoint, trigger=trigger)))
    return densify_months(current.where("ok")), current.where(~F.col("ok")).select("State", F.col("failure").alias("error"))


def whatif_stream_scoring(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    panel: DataFrame,
    model: YieldForest,
    max_files: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Score what-if requests as they arrive with a model fitted beforehand.

    Each micro-batch's scores overwrite that batch's own partition of the
    output, so a re-run batch replaces its rows instead of adding them.
    """
    from harvest_panel.plans.model_jobs import score_scenarios

    panel = reliable_checkpoint(panel)

    def apply(batch: DataFrame, batch_id: int) -> None:
        scored = score_scenarios(batch, panel, model).withColumn("_batch", F.lit(batch_id))
        (
            scored.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_batch")
            .parquet(table)
        )

    _run(parquet_stream(spark, source, WHATIF_SCHEMA, max_files), apply, checkpoint, trigger=trigger)
    # The schema is given, as a table without any scored request has no file to read it from.
    columns = score_scenarios(spark.createDataFrame([], WHATIF_SCHEMA), panel, model).withColumn("_batch", F.lit(0)).schema
    return spark.read.schema(columns).parquet(table).drop("_batch")


def panel_upsert(
    spark: SparkSession,
    yield_source: str,
    weather_source: str,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
    trigger: dict | None = None,
    config: PanelConfig = DEFAULT,
) -> DataFrame:
    """Keep the stored panel equal to the batch panel as export and weather rows land.

    Both streams feed one streaming aggregation per (State, Year) that holds
    the first usable yield in row_id order and the running season sums.
    Region-years that are not (yet) on both sides don't show.
    """
    yields = parse_yield_rows(parquet_stream(spark, yield_source, EXPORT_SCHEMA, max_files), strict_year=True).where(
        "usable"
    ).select(
        "State", "Year", F.col("row_id"), F.col("value"),
        F.lit(None).cast("double").alias("T2M"), F.lit(None).cast("double").alias("rain_mm"),
    )
    weather = filter_season(complete_weather(parquet_stream(spark, weather_source, WEATHER_SCHEMA, max_files))).select(
        "State", "Year", F.lit(None).cast("bigint").alias("row_id"), F.lit(None).cast("double").alias("value"),
        "T2M", (F.col("PRECTOTCORR") * days_in_month("Year", "Month")).alias("rain_mm"),
    )
    agg = yields.unionByName(weather).groupBy("State", "Year").agg(
        F.min_by("value", "row_id").alias(config.target),
        F.avg("T2M").alias(config.temp),
        F.sum("rain_mm").alias(config.rain),
        F.count("T2M").alias("_weather_rows"),
    )
    current = _newest(_keep_batches(agg, lambda batch: batch, table, checkpoint, "update", trigger), ["State", "Year"])
    return current.where(F.col(config.target).isNotNull() & (F.col("_weather_rows") > 0)).select(
        F.col("Year").alias(config.year), F.col("State").alias(config.entity), config.target, config.temp, config.rain
    )
