"""Jobs that choose locations and turn stored weather-service responses into monthly weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvest_panel.operators.cleaning import clean_yield
from harvest_panel.operators.gaps import fill_weather_gaps
from harvest_panel.operators.panel import join_panel
from harvest_panel.operators.regions import attach_coordinates, covered_regions, suggest_centroids, uncovered_regions
from harvest_panel.operators.season import season_day_weighted, season_null_tolerant
from harvest_panel.plans.common import job_folder, report, store, table
from harvest_panel.sources.locations import location_dimension
from harvest_panel.sources.point_service import (
    Transport,
    densify_months,
    fetch_point_series,
    latest_responses,
    parse_point_payloads,
    response_outcomes,
)


def _locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return location_dimension(table(spark, base_dir, "centroids"))


def _yields(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_yield(table(spark, base_dir, "yield_export"))


def location_dimension_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centroids keyed by normalized region; a repeated key fails the job."""
    return _locations(spark, base_dir)


def covered_regions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regions with both clean yields and a centroid: the ones to request weather for."""
    return covered_regions(_yields(spark, base_dir), _locations(spark, base_dir))


def uncovered_regions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean-yield regions without a centroid."""
    return uncovered_regions(_yields(spark, base_dir), _locations(spark, base_dir))


def attach_coordinates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Covered regions with their centroid."""
    return attach_coordinates(_yields(spark, base_dir), _locations(spark, base_dir))


def suggest_centroids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known regions whose names a region without a centroid may misspell."""
    return suggest_centroids(_yields(spark, base_dir), _locations(spark, base_dir))


def fill_weather_gaps_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete monthly weather of all known regions; stores it and its season features."""
    folder = job_folder(spark, "fill_weather_gaps", out_dir)
    filled = fill_weather_gaps(table(spark, base_dir, "monthly_weather"), _locations(spark, base_dir))
    monthly = store(filled, f"{folder}/monthly_weather", ["State", "Year", "Month"])
    report("monthly_weather", monthly)
    report("season_features", store(season_day_weighted(monthly), f"{folder}/season_features"))
    return monthly


def parse_point_payloads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored response with its parsed period maps."""
    parsed = parse_point_payloads(table(spark, base_dir, "power_responses"))
    return parsed.select("response_id", "State", "parsed", "t2m", "prectotcorr")


def _latest_outcomes(spark: SparkSession, base_dir: str, regions: DataFrame) -> DataFrame:
    """The regions' latest responses, parsed, each with its outcome."""
    latest = latest_responses(table(spark, base_dir, "power_responses"))
    return response_outcomes(parse_point_payloads(latest.join(regions, "State", "left_semi")))


def _covered_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return _latest_outcomes(spark, base_dir, covered_regions(_yields(spark, base_dir), _locations(spark, base_dir)))


def _store_ingested(outcomes: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Store the failures, monthly weather and season features of latest responses; return the last two."""
    outcomes = store(outcomes, f"{folder}/latest_responses")
    failures = store(outcomes.where(~F.col("ok")).select("State", F.col("failure").alias("error")), f"{folder}/fetch_failures")
    report("fetch_failures", failures)
    monthly = store(densify_months(outcomes.where("ok")), f"{folder}/monthly_weather", ["State", "Year", "Month"])
    report("monthly_weather", monthly)
    features = store(season_null_tolerant(monthly), f"{folder}/season_features")
    report("season_features", features)
    return monthly, features


def fetch_failures_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Covered regions whose latest response failed, with the cause."""
    return _covered_latest(spark, base_dir).where(~F.col("ok")).select("State", F.col("failure").alias("error"))


def densify_months_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly rows from every region's latest response, when it succeeded."""
    latest = response_outcomes(parse_point_payloads(latest_responses(table(spark, base_dir, "power_responses"))))
    return densify_months(latest.where("ok"))


def ingest_monthly_weather_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly weather of covered regions from their latest responses.

    Stores the monthly table, the failure table and null-tolerant season
    features, and the clean-yield regions that have no centroid. The
    parsed latest responses are stored once so both tables come from the
    same read of the responses.
    """
    folder = job_folder(spark, "ingest_monthly_weather", out_dir)
    yields = _yields(spark, base_dir)
    missing = uncovered_regions(yields, _locations(spark, base_dir))
    report("regions_without_centroid", store(missing, f"{folder}/regions_without_centroid"))
    return _store_ingested(_covered_latest(spark, base_dir), folder)[0]


def ingest_all_locations_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Season features of every known location, for use before any yields have arrived.

    Stores the monthly weather, the failed regions with their error and the features.
    """
    folder = job_folder(spark, "ingest_all_locations", out_dir)
    regions = covered_regions(None, _locations(spark, base_dir))
    return _store_ingested(_latest_outcomes(spark, base_dir, regions), folder)[1]


def weather_request_backlog_job(spark: SparkSession, base_dir: str, start_year: int = 2000, end_year: int = 2025) -> DataFrame:
    """Yield regions without a full stored weather series, each with the first reason that applies."""
    regions = _yields(spark, base_dir).select("State").distinct()
    places = _locations(spark, base_dir).select("State", "lat", "lon", F.lit(True).alias("placed"))
    outcomes = _latest_outcomes(spark, base_dir, regions).select("State", "ok", "start_year", "end_year")
    reason = (
        F.when(F.col("placed").isNull(), "no_centroid")
        .when(F.col("ok").isNull(), "never_requested")
        .when(~F.col("ok"), "failed")
        .when((F.col("start_year") > start_year) | (F.col("end_year") < end_year), "short")
    )
    known = regions.join(places, "State", "left").join(outcomes, "State", "left")
    return known.select("State", "lat", "lon", reason.alias("reason")).where("reason is not null")


def panel_from_responses_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole chain: export and stored responses to the day-weighted panel, all stored."""
    folder = job_folder(spark, "panel_from_responses", out_dir)
    yields = store(_yields(spark, base_dir), f"{folder}/clean_yield", ["State", "Year"])
    monthly = ingest_monthly_weather_job(spark, base_dir, f"{folder}/ingest")
    panel = store(join_panel(yields, season_day_weighted(monthly)), f"{folder}/panel", ["State", "Year"])
    report("panel", panel)
    return panel


def fetch_point_series_job(
    spark: SparkSession,
    base_dir: str,
    transport: Transport,
    start_year: int = 2000,
    end_year: int = 2025,
    out_dir: str | None = None,
    partitions: int = 4,
    pause_seconds: float = 0.25,
) -> DataFrame:
    """Request each covered region's monthly series and store every response or failure."""
    folder = job_folder(spark, "fetch_point_series", out_dir)
    requests = attach_coordinates(_yields(spark, base_dir), _locations(spark, base_dir))
    fetched = fetch_point_series(requests, start_year, end_year, transport, partitions, pause_seconds)
    return store(fetched, f"{folder}/responses")
