"""Every job with a reference SQL returns the same rows as DuckDB, on regular and odd tables."""

from __future__ import annotations

import pytest

from harvest_panel.plans import cleaning_jobs as cj
from harvest_panel.plans import forecast_jobs as fj
from harvest_panel.plans import ingest_jobs as ij
from harvest_panel.plans import model_jobs as mj
from harvest_panel.plans import oracle_sql as sql
from harvest_panel.plans import panel_jobs as pj
from harvest_panel.plans import weather_jobs as wj
from tests.compare import assert_same_rows, duck

CASES = {
    "clean_yield": (cj.clean_yield_job, sql.CLEAN_YIELD_SQL, False),
    "parse_yield_values": (cj.parse_yield_values_job, sql.PARSE_YIELD_VALUES_SQL, False),
    "yield_reject_report": (cj.yield_reject_report_job, sql.YIELD_REJECT_REPORT_SQL, False),
    "normalize_region_keys": (cj.normalize_region_keys_job, sql.NORMALIZE_REGION_KEYS_SQL, False),
    "csv_roundtrip_yield_export": (cj.csv_roundtrip_yield_export_job, sql.CSV_ROUNDTRIP_YIELD_EXPORT_SQL, False),
    "season_rate_sum": (wj.season_rate_sum_job, sql.SEASON_RATE_SUM_SQL, False),
    "season_null_tolerant": (wj.season_null_tolerant_job, sql.SEASON_NULL_TOLERANT_SQL, False),
    "season_day_weighted": (wj.season_day_weighted_job, sql.SEASON_DAY_WEIGHTED_SQL, False),
    "monthly_rain_totals": (wj.monthly_rain_totals_job, sql.MONTHLY_RAIN_TOTALS_SQL, False),
    "season_variant_compare": (wj.season_variant_compare_job, sql.SEASON_VARIANT_COMPARE_SQL, False),
    "season_coverage": (wj.season_coverage_job, sql.SEASON_COVERAGE_SQL, False),
    "weather_latest_revision": (wj.weather_latest_revision_job, sql.WEATHER_LATEST_REVISION_SQL, False),
    "weather_duplicate_keys": (wj.weather_duplicate_keys_job, sql.WEATHER_DUPLICATE_KEYS_SQL, False),
    "weather_null_counts": (wj.weather_null_counts_job, sql.WEATHER_NULL_COUNTS_SQL, False),
    "build_panel": (pj.build_panel_job, sql.BUILD_PANEL_SQL, False),
    "build_panel_rate_sum": (pj.build_panel_rate_sum_job, sql.BUILD_PANEL_RATE_SUM_SQL, False),
    "export_panel_csv": (pj.export_panel_csv_job, sql.BUILD_PANEL_SQL, False),
    "panel_quality_flags": (pj.panel_quality_flags_job, sql.PANEL_QUALITY_FLAGS_SQL, False),
    "panel_unmatched": (pj.panel_unmatched_job, sql.PANEL_UNMATCHED_SQL, False),
    "panel_summary": (pj.panel_summary_job, sql.PANEL_SUMMARY_SQL, False),
    "describe_panel": (pj.describe_panel_job, sql.DESCRIBE_PANEL_SQL, False),
    "profile_panel": (pj.profile_panel_job, sql.PROFILE_PANEL_SQL, False),
    "feature_bounds": (pj.feature_bounds_job, sql.FEATURE_BOUNDS_SQL, False),
    "region_feature_means": (pj.region_feature_means_job, sql.REGION_FEATURE_MEANS_SQL, False),
    "region_yield_snapshot": (pj.region_yield_snapshot_job, sql.REGION_YIELD_SNAPSHOT_SQL, False),
    "distinct_regions": (pj.distinct_regions_job, sql.DISTINCT_REGIONS_SQL, True),
    "holdout_years": (pj.holdout_years_job, sql.HOLDOUT_YEARS_SQL, True),
    "panel_preview": (pj.panel_preview_job, sql.PANEL_PREVIEW_SQL, True),
    "region_trend": (pj.region_trend_job, sql.REGION_TREND_SQL, True),
    "season_anomalies": (pj.season_anomalies_job, sql.SEASON_ANOMALIES_SQL, False),
    "unit_consistency": (cj.unit_consistency_job, sql.UNIT_CONSISTENCY_SQL, False),
    "panel_balance": (pj.panel_balance_job, sql.PANEL_BALANCE_SQL, False),
    "label_split": (pj.label_split_job, sql.LABEL_SPLIT_SQL, False),
    "latest_holdout_row": (pj.latest_holdout_row_job, sql.LATEST_HOLDOUT_ROW_SQL, False),
    "encode_features": (mj.encode_features_job, sql.ENCODE_FEATURES_SQL, False),
    "scenario_inputs": (mj.scenario_inputs_job, sql.SCENARIO_INPUTS_SQL, False),
    "region_mean_baseline": (fj.region_mean_baseline_job, sql.REGION_MEAN_BASELINE_SQL, False),
    "baseline_metrics": (fj.baseline_metrics_job, sql.BASELINE_METRICS_SQL, False),
    "forecast_latest": (fj.forecast_latest_job, sql.FORECAST_LATEST_SQL, False),
    "backtest_points": (fj.backtest_points_job, sql.BACKTEST_POINTS_SQL, False),
    "regression_metrics": (fj.regression_metrics_job, sql.REGRESSION_METRICS_SQL, False),
    "metrics_by_year": (fj.metrics_by_year_job, sql.METRICS_BY_YEAR_SQL, False),
    "actual_vs_predicted": (fj.actual_vs_predicted_job, sql.ACTUAL_VS_PREDICTED_SQL, False),
    "residuals": (fj.residuals_job, sql.RESIDUALS_SQL, False),
    "location_dimension": (ij.location_dimension_job, sql.LOCATION_DIMENSION_SQL, False),
    "covered_regions": (ij.covered_regions_job, sql.COVERED_REGIONS_SQL, True),
    "uncovered_regions": (ij.uncovered_regions_job, sql.UNCOVERED_REGIONS_SQL, True),
    "attach_coordinates": (ij.attach_coordinates_job, sql.ATTACH_COORDINATES_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    import os

    from tests.conftest import data_root

    base = os.path.join(data_root(), folder)
    job, query, ordered = CASES[name]
    df = job(spark, base)
    cols, rows = duck(base, query)
    assert_same_rows(df.collect(), df.columns, rows, cols, ordered=ordered)
