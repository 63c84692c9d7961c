"""Reference SQL (DuckDB dialect) stating what the main jobs return.

Each constant is a self-contained query over the raw tables registered as
views under their names. Tests run them next to the Spark jobs.
"""

from harvest_panel.functions.text import NUMBER_PATTERN, WHITESPACE_CLASS

_EDGE = f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"

CLEAN_YIELD_SQL = f"""
WITH s AS (
  SELECT row_id,
         nullif(upper(regexp_replace("State", '{_EDGE}', '', 'g')), '') AS st,
         regexp_replace(CAST("Year" AS VARCHAR), '{_EDGE}', '', 'g') AS yt,
         regexp_replace(replace(CAST("Value" AS VARCHAR), ',', ''), '{_EDGE}', '', 'g') AS vt
  FROM yield_export
), n AS (
  SELECT row_id, st,
         CASE WHEN regexp_matches(yt, '{NUMBER_PATTERN}') THEN try_cast(yt AS DOUBLE) END AS yd,
         CASE WHEN regexp_matches(vt, '{NUMBER_PATTERN}') THEN try_cast(vt AS DOUBLE) END AS vd
  FROM s
), t AS (
  SELECT row_id, st,
         CASE WHEN yd = floor(yd) THEN try_cast(yd AS INTEGER) END AS y,
         CASE WHEN isfinite(vd) THEN vd END AS v
  FROM n
)
SELECT y AS "Year", st AS "State", arg_min(v, row_id) AS corn_yield_bu_acre
FROM t WHERE st IS NOT NULL AND y IS NOT NULL AND v IS NOT NULL
GROUP BY st, y
"""

SEASON_DAY_WEIGHTED_SQL = f"""
WITH w AS (
  SELECT nullif(upper(regexp_replace("State", '{_EDGE}', '', 'g')), '') AS st, "Year" AS y, "Month" AS m,
         "T2M" AS t, "PRECTOTCORR" AS p
  FROM monthly_weather
)
SELECT st AS "State", y AS "Year", avg(t) AS avg_temp_growing,
       sum(p * CASE WHEN m = 2 AND ((y % 4 = 0 AND y % 100 <> 0) OR y % 400 = 0) THEN 29
                    ELSE [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][m] END) AS total_rain_growing
FROM w
WHERE st IS NOT NULL AND y IS NOT NULL AND m IS NOT NULL AND t IS NOT NULL AND NOT isnan(t)
  AND p IS NOT NULL AND NOT isnan(p) AND m IN (4, 5, 6, 7, 8, 9)
GROUP BY st, y
"""

BUILD_PANEL_SQL = f"""
WITH y AS ({CLEAN_YIELD_SQL}), f AS ({SEASON_DAY_WEIGHTED_SQL})
SELECT y."Year", y."State", y.corn_yield_bu_acre, f.avg_temp_growing, f.total_rain_growing
FROM y JOIN f ON y."State" = f."State" AND y."Year" = f."Year"
"""

_NORM = f"nullif(upper(regexp_replace(@COL@, '{_EDGE}', '', 'g')), '')"
_NORM_STATE = _NORM.replace("@COL@", '"State"')
_DAYS = (
    "CASE WHEN {m} BETWEEN 1 AND 12 THEN CASE WHEN {m} = 2 AND (({y} % 4 = 0 AND {y} % 100 <> 0) OR {y} % 400 = 0) "
    "THEN 29 ELSE [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][{m}] END END"
)

PARSE_YIELD_VALUES_SQL = f"""
WITH s AS (
  SELECT row_id, {_NORM_STATE} AS st,
         regexp_replace(CAST("Year" AS VARCHAR), '{_EDGE}', '', 'g') AS yt,
         regexp_replace(replace(CAST("Value" AS VARCHAR), ',', ''), '{_EDGE}', '', 'g') AS vt
  FROM yield_export
), n AS (
  SELECT row_id, st,
         CASE WHEN regexp_matches(yt, '{NUMBER_PATTERN}') THEN try_cast(yt AS DOUBLE) END AS yd,
         CASE WHEN regexp_matches(vt, '{NUMBER_PATTERN}') THEN try_cast(vt AS DOUBLE) END AS vd
  FROM s
), t AS (
  SELECT row_id, st, CASE WHEN yd = floor(yd) THEN try_cast(yd AS INTEGER) END AS y,
         CASE WHEN isfinite(vd) THEN vd END AS v
  FROM n
)
SELECT row_id, st AS "State", y AS "Year", v AS value,
       (st IS NOT NULL AND y IS NOT NULL AND v IS NOT NULL) AS usable
FROM t
"""

YIELD_REJECT_REPORT_SQL = f"""
WITH p AS ({PARSE_YIELD_VALUES_SQL}),
f AS (SELECT "State", "Year", min(row_id) AS first_id FROM p WHERE usable GROUP BY "State", "Year")
SELECT p.row_id,
       CASE WHEN p."State" IS NULL THEN 'missing_state' WHEN p."Year" IS NULL THEN 'bad_year'
            WHEN p.value IS NULL THEN 'bad_value' ELSE 'duplicate' END AS reason
FROM p LEFT JOIN f ON p."State" = f."State" AND p."Year" = f."Year"
WHERE NOT p.usable OR p.row_id <> f.first_id
"""

_KEYED_WEATHER = f"""
SELECT {_NORM_STATE} AS st, "Year" AS y, "Month" AS m, "T2M" AS t, "PRECTOTCORR" AS p, loaded_at
FROM monthly_weather
"""

_COMPLETE = "t IS NOT NULL AND NOT isnan(t) AND p IS NOT NULL AND NOT isnan(p)"
_SEASON = "m IN (4, 5, 6, 7, 8, 9)"

SEASON_RATE_SUM_SQL = f"""
WITH w AS ({_KEYED_WEATHER})
SELECT st AS "State", y AS "Year", avg(t) AS avg_temp_growing, sum(p) AS total_rain_growing
FROM w WHERE st IS NOT NULL AND y IS NOT NULL AND m IS NOT NULL AND {_COMPLETE} AND {_SEASON}
GROUP BY st, y
"""

SEASON_NULL_TOLERANT_SQL = f"""
WITH w AS ({_KEYED_WEATHER})
SELECT st AS "State", y AS "Year",
       avg(CASE WHEN NOT isnan(t) THEN t END) AS avg_temp_growing,
       coalesce(sum(CASE WHEN NOT isnan(p) THEN p END), 0.0) AS total_rain_growing
FROM w WHERE st IS NOT NULL AND y IS NOT NULL AND m IS NOT NULL AND {_SEASON}
GROUP BY st, y
"""

MONTHLY_RAIN_TOTALS_SQL = f"""
WITH w AS ({_KEYED_WEATHER})
SELECT st AS "State", y AS "Year", m AS "Month", t AS "T2M", p AS "PRECTOTCORR",
       CAST({_DAYS.format(m='m', y='y')} AS INTEGER) AS days_in_month,
       p * {_DAYS.format(m='m', y='y')} AS monthly_rain_mm
FROM w WHERE st IS NOT NULL AND y IS NOT NULL AND m IS NOT NULL AND {_COMPLETE}
"""

SEASON_VARIANT_COMPARE_SQL = f"""
WITH w AS ({_KEYED_WEATHER}),
s AS (SELECT * FROM w WHERE st IS NOT NULL AND y IS NOT NULL AND m IS NOT NULL AND {_SEASON})
SELECT st AS "State", y AS "Year",
       sum(CASE WHEN {_COMPLETE} THEN p END) AS rain_rate_sum,
       coalesce(sum(CASE WHEN NOT isnan(p) THEN p END), 0.0) AS rain_null_tolerant,
       sum(CASE WHEN {_COMPLETE} THEN p * {_DAYS.format(m='m', y='y')} END) AS rain_day_weighted,
       avg(CASE WHEN {_COMPLETE} THEN t END) AS temp_complete,
       avg(CASE WHEN NOT isnan(t) THEN t END) AS temp_null_tolerant
FROM s GROUP BY st, y
"""

SEASON_COVERAGE_SQL = f"""
WITH w AS ({_KEYED_WEATHER}),
per_month AS (
  SELECT st, y, m, count(*) AS n, count(*) FILTER (WHERE {_COMPLETE}) AS c
  FROM w WHERE st IS NOT NULL AND y IS NOT NULL AND m IS NOT NULL AND {_SEASON} GROUP BY st, y, m
)
SELECT st AS "State", y AS "Year", CAST(sum(n) AS BIGINT) AS "rows", CAST(sum(c) AS BIGINT) AS complete_rows,
       CAST(count(*) FILTER (WHERE c > 0) AS INTEGER) AS months_complete,
       count(*) FILTER (WHERE c > 0) = 6 AS full_season,
       CAST(count(*) FILTER (WHERE n > 1) AS INTEGER) AS repeated_months
FROM per_month GROUP BY st, y
"""

WEATHER_LATEST_REVISION_SQL = f"""
WITH w AS ({_KEYED_WEATHER}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY st, y, m
        ORDER BY loaded_at DESC, t DESC NULLS LAST, p DESC NULLS LAST) AS rn
  FROM w WHERE st IS NOT NULL AND y IS NOT NULL AND m IS NOT NULL
)
SELECT st AS "State", y AS "Year", m AS "Month", t AS "T2M", p AS "PRECTOTCORR", loaded_at FROM r WHERE rn = 1
"""

WEATHER_DUPLICATE_KEYS_SQL = f"""
WITH w AS ({_KEYED_WEATHER})
SELECT st AS "State", y AS "Year", m AS "Month", count(*) AS "rows",
       count(DISTINCT row(t, p)) AS value_versions, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM w WHERE st IS NOT NULL AND y IS NOT NULL AND m IS NOT NULL
GROUP BY st, y, m HAVING count(*) >= 2
"""

WEATHER_NULL_COUNTS_SQL = """
SELECT 'State' AS column_name, count(*) FILTER (WHERE "State" IS NULL) AS missing FROM monthly_weather
UNION ALL SELECT 'Year', count(*) FILTER (WHERE "Year" IS NULL) FROM monthly_weather
UNION ALL SELECT 'Month', count(*) FILTER (WHERE "Month" IS NULL) FROM monthly_weather
UNION ALL SELECT 'T2M', count(*) FILTER (WHERE "T2M" IS NULL OR isnan("T2M")) FROM monthly_weather
UNION ALL SELECT 'PRECTOTCORR', count(*) FILTER (WHERE "PRECTOTCORR" IS NULL OR isnan("PRECTOTCORR")) FROM monthly_weather
UNION ALL SELECT 'loaded_at', count(*) FILTER (WHERE loaded_at IS NULL) FROM monthly_weather
"""

PANEL_UNMATCHED_SQL = f"""
WITH y AS ({CLEAN_YIELD_SQL}), f AS ({SEASON_DAY_WEIGHTED_SQL})
SELECT coalesce(y."State", f."State") AS "State", coalesce(y."Year", f."Year") AS "Year",
       CASE WHEN f."State" IS NULL THEN 'yield_only' ELSE 'weather_only' END AS side
FROM y FULL OUTER JOIN f ON y."State" = f."State" AND y."Year" = f."Year"
WHERE y."State" IS NULL OR f."State" IS NULL
"""

BUILD_PANEL_RATE_SUM_SQL = f"""
WITH y AS ({CLEAN_YIELD_SQL}), f AS ({SEASON_RATE_SUM_SQL})
SELECT y."Year", y."State", y.corn_yield_bu_acre, f.avg_temp_growing, f.total_rain_growing
FROM y JOIN f ON y."State" = f."State" AND y."Year" = f."Year"
"""

_WITH_PANEL = f"WITH panel AS ({BUILD_PANEL_SQL})"

PANEL_SUMMARY_SQL = f"""{_WITH_PANEL}
SELECT count(*) AS "rows", CAST(5 AS INTEGER) AS "columns", count(DISTINCT "State") AS regions,
       min("Year") AS first_year, max("Year") AS last_year FROM panel
"""

FEATURE_BOUNDS_SQL = f"""{_WITH_PANEL}
SELECT min("Year") AS year_min, max("Year") AS year_max, min(avg_temp_growing) AS temp_min,
       max(avg_temp_growing) AS temp_max, min(total_rain_growing) AS rain_min, max(total_rain_growing) AS rain_max
FROM panel
"""

REGION_FEATURE_MEANS_SQL = f"""{_WITH_PANEL}
SELECT "State", avg(avg_temp_growing) AS avg_temp_growing, avg(total_rain_growing) AS total_rain_growing
FROM panel GROUP BY "State"
"""

REGION_YIELD_SNAPSHOT_SQL = f"""{_WITH_PANEL}
SELECT "State", count(*) AS years, avg(corn_yield_bu_acre) AS mean_yield, min(corn_yield_bu_acre) AS min_yield,
       max(corn_yield_bu_acre) AS max_yield
FROM panel GROUP BY "State"
"""

DISTINCT_REGIONS_SQL = f"""{_WITH_PANEL}
SELECT DISTINCT "State" FROM panel ORDER BY "State"
"""

HOLDOUT_YEARS_SQL = f"""{_WITH_PANEL}
SELECT DISTINCT "State", "Year" FROM panel WHERE "Year" BETWEEN 2020 AND 2025 ORDER BY "State", "Year"
"""

PANEL_PREVIEW_SQL = f"""{_WITH_PANEL}
SELECT * FROM panel ORDER BY "State", "Year" LIMIT 10
"""

REGION_TREND_SQL = f"""{_WITH_PANEL}
SELECT "State", "Year", corn_yield_bu_acre FROM panel ORDER BY "State", "Year"
"""

PANEL_BALANCE_SQL = f"""{_WITH_PANEL}
SELECT "State", count(*) AS years, min("Year") AS first_year, max("Year") AS last_year,
       CAST(max("Year") - min("Year") + 1 - count(*) AS BIGINT) AS gaps
FROM panel GROUP BY "State"
"""

LABEL_SPLIT_SQL = f"""{_WITH_PANEL}
SELECT *, CASE WHEN "Year" BETWEEN 2020 AND 2025 THEN 'TEST' ELSE 'TRAIN' END AS split FROM panel
"""

LATEST_HOLDOUT_ROW_SQL = f"""{_WITH_PANEL},
h AS (
  SELECT *, row_number() OVER (PARTITION BY "State" ORDER BY "Year" DESC) AS rn
  FROM panel WHERE "Year" BETWEEN 2020 AND 2025
), m AS (
  SELECT "State", avg(avg_temp_growing) AS t, avg(total_rain_growing) AS r FROM panel GROUP BY "State"
)
SELECT m."State", coalesce(h."Year", 2020) AS "Year",
       CASE WHEN h."State" IS NULL THEN m.t ELSE h.avg_temp_growing END AS avg_temp_growing,
       CASE WHEN h."State" IS NULL THEN m.r ELSE h.total_rain_growing END AS total_rain_growing,
       h.corn_yield_bu_acre AS actual
FROM m LEFT JOIN h ON m."State" = h."State" AND h.rn = 1
"""

DESCRIBE_PANEL_SQL = f"""{_WITH_PANEL},
v AS (
  SELECT 'corn_yield_bu_acre' AS column_name, corn_yield_bu_acre AS x FROM panel
  UNION ALL SELECT 'avg_temp_growing', avg_temp_growing FROM panel
  UNION ALL SELECT 'total_rain_growing', total_rain_growing FROM panel
)
SELECT column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM v GROUP BY column_name
"""

ENCODE_FEATURES_SQL = f"""{_WITH_PANEL},
r AS (
  SELECT "State", CAST(row_number() OVER (ORDER BY "State") - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT "State" FROM panel WHERE "Year" BETWEEN 2000 AND 2019)
)
SELECT p."State", p."Year", coalesce(r.idx, CAST((SELECT count(*) FROM r) AS INTEGER)) AS state_index
FROM panel p LEFT JOIN r ON p."State" = r."State"
"""

REGION_MEAN_BASELINE_SQL = f"""{_WITH_PANEL},
m AS (SELECT "State", avg(corn_yield_bu_acre) AS mu FROM panel WHERE "Year" BETWEEN 2000 AND 2019 GROUP BY "State"),
o AS (SELECT avg(corn_yield_bu_acre) AS mu FROM panel WHERE "Year" BETWEEN 2000 AND 2019)
SELECT p."State", p."Year", p.corn_yield_bu_acre AS actual, coalesce(m.mu, o.mu) AS predicted,
       abs(p.corn_yield_bu_acre - coalesce(m.mu, o.mu)) AS abs_error
FROM panel p LEFT JOIN m ON p."State" = m."State" CROSS JOIN o
WHERE p."Year" BETWEEN 2020 AND 2025
"""

_METRIC_AGGS = """count(*) AS n, avg(abs(actual - predicted)) AS mae, sqrt(avg((actual - predicted) ^ 2)) AS rmse,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN var_pop(actual) * count(*) = 0 THEN CASE WHEN sum((actual - predicted) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((actual - predicted) ^ 2) / (var_pop(actual) * count(*)) END AS r2"""

BASELINE_METRICS_SQL = f"""
WITH b AS ({REGION_MEAN_BASELINE_SQL})
SELECT {_METRIC_AGGS} FROM b
"""

SCENARIO_INPUTS_SQL = f"""{_WITH_PANEL},
m AS (SELECT "State", avg(avg_temp_growing) AS t, avg(total_rain_growing) AS r FROM panel GROUP BY "State"),
b AS (SELECT min("Year") AS y0, max("Year") AS y1, min(avg_temp_growing) AS t0, max(avg_temp_growing) AS t1,
             min(total_rain_growing) AS r0, max(total_rain_growing) AS r1 FROM panel),
q AS (
  SELECT w.request_id, {_NORM.replace("@COL@", 'w."State"')} AS st,
         CAST(coalesce(w."Year", least(2024, b.y1)) AS INTEGER) AS y,
         coalesce(w.avg_temp_growing, m.t) AS t, coalesce(w.total_rain_growing, m.r) AS r,
         m."State" IS NOT NULL AS known, b.*
  FROM whatif_requests w CROSS JOIN b LEFT JOIN m ON {_NORM.replace("@COL@", 'w."State"')} = m."State"
)
SELECT request_id, st AS "State", y AS "Year", t AS avg_temp_growing, r AS total_rain_growing,
       coalesce(known AND y BETWEEN y0 AND y1 AND t BETWEEN t0 AND t1 AND r BETWEEN r0 AND r1, false) AS in_bounds
FROM q
"""

_CENTROIDS = f'SELECT upper(regexp_replace("State", \'{_EDGE}\', \'\', \'g\')) AS "State", lat, lon FROM centroids'

LOCATION_DIMENSION_SQL = _CENTROIDS

COVERED_REGIONS_SQL = f"""
WITH y AS ({CLEAN_YIELD_SQL}), c AS ({_CENTROIDS})
SELECT DISTINCT y."State" FROM y WHERE y."State" IN (SELECT "State" FROM c) ORDER BY 1
"""

UNCOVERED_REGIONS_SQL = f"""
WITH y AS ({CLEAN_YIELD_SQL}), c AS ({_CENTROIDS})
SELECT DISTINCT y."State" FROM y WHERE y."State" NOT IN (SELECT "State" FROM c) ORDER BY 1
"""

ATTACH_COORDINATES_SQL = f"""
WITH y AS ({CLEAN_YIELD_SQL}), c AS ({_CENTROIDS})
SELECT c."State", c.lat, c.lon FROM (SELECT DISTINCT "State" FROM y) d JOIN c ON d."State" = c."State"
"""

NORMALIZE_REGION_KEYS_SQL = f"""
WITH k AS (
  SELECT "State" AS raw FROM yield_export UNION ALL SELECT "State" FROM monthly_weather
  UNION ALL SELECT "State" FROM power_responses UNION ALL SELECT "State" FROM whatif_requests
  UNION ALL SELECT "State" FROM yield_forecasts
)
SELECT raw, upper(regexp_replace(raw, '{_EDGE}', '', 'g')) AS normalized, count(*) AS "rows"
FROM k WHERE raw IS NOT NULL GROUP BY raw
"""

FORECAST_LATEST_SQL = f"""
WITH f AS (
  SELECT model, {_NORM_STATE} AS st, "Year", forecast_id, predicted, issued_at FROM yield_forecasts
), r AS (
  SELECT *, row_number() OVER (PARTITION BY model, st, "Year" ORDER BY issued_at DESC, forecast_id DESC) AS rn
  FROM f WHERE st IS NOT NULL
)
SELECT model, st AS "State", "Year", forecast_id, predicted, issued_at FROM r WHERE rn = 1
"""

BACKTEST_POINTS_SQL = f"""
WITH c AS ({FORECAST_LATEST_SQL}), y AS ({CLEAN_YIELD_SQL})
SELECT c.model, c."State", c."Year", c.predicted, y.corn_yield_bu_acre AS actual,
       abs(c.predicted - y.corn_yield_bu_acre) AS abs_error
FROM c LEFT JOIN y ON c."State" = y."State" AND c."Year" = y."Year"
WHERE c."Year" BETWEEN 2020 AND 2025
"""

_POINTS = f"WITH pts AS (SELECT * FROM ({BACKTEST_POINTS_SQL}) WHERE predicted IS NOT NULL AND actual IS NOT NULL)"

REGRESSION_METRICS_SQL = f"""{_POINTS}
SELECT model, {_METRIC_AGGS} FROM pts GROUP BY model
"""

METRICS_BY_YEAR_SQL = f"""{_POINTS}
SELECT model, "Year", count(*) AS n, avg(abs(actual - predicted)) AS mae,
       sqrt(avg((actual - predicted) ^ 2)) AS rmse
FROM pts GROUP BY model, "Year"
"""

ACTUAL_VS_PREDICTED_SQL = f"""{_POINTS}
SELECT model, "State", "Year", actual, predicted,
       min(actual) OVER (PARTITION BY model) AS line_min, max(actual) OVER (PARTITION BY model) AS line_max
FROM pts
"""

RESIDUALS_SQL = f"""{_POINTS}
SELECT model, "State", "Year", predicted, actual - predicted AS residual FROM pts
"""

PROFILE_PANEL_SQL = f"""
WITH panel AS ({BUILD_PANEL_RATE_SUM_SQL}),
v AS (
  SELECT 'corn_yield_bu_acre' AS column_name, corn_yield_bu_acre AS x FROM panel
  UNION ALL SELECT 'avg_temp_growing', avg_temp_growing FROM panel
  UNION ALL SELECT 'total_rain_growing', total_rain_growing FROM panel
), s AS (
  SELECT column_name, count(x) AS count, count(*) - count(x) AS missing, avg(x) AS mean, stddev_samp(x) AS std,
         min(x) AS min, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3, max(x) AS max
  FROM v GROUP BY column_name
)
SELECT 'Year' AS column_name, count("Year") AS count, count(*) - count("Year") AS missing,
       NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q1, NULL::DOUBLE AS median,
       NULL::DOUBLE AS q3, NULL::DOUBLE AS max FROM panel
UNION ALL
SELECT 'State', count("State"), count(*) - count("State"), NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM panel
UNION ALL SELECT * FROM s
"""

CSV_ROUNDTRIP_YIELD_EXPORT_SQL = """
SELECT CAST(row_id AS VARCHAR) AS row_id,
""" + ",\n".join(
    f"""  CASE WHEN "{c}" IS NULL OR "{c}" = '' OR "{c}" IN ('NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None',
      '<NA>', '#N/A') THEN NULL ELSE "{c}" END AS "{c}\""""
    for c in ("Program", "Year", "Period", "Geo_Level", "State", "State_ANSI", "Commodity", "Data_Item", "Domain", "Value", "CV_pct")
) + "\nFROM yield_export\n"

PANEL_QUALITY_FLAGS_SQL = f"""
WITH w AS ({_KEYED_WEATHER}),
per_month AS (
  SELECT st, y, m, count(*) AS n, count(*) FILTER (WHERE {_COMPLETE}) AS c,
         count(*) FILTER (WHERE {_COMPLETE} AND (t = -999 OR p = -999)) AS f
  FROM w WHERE st IS NOT NULL AND y IS NOT NULL AND m IS NOT NULL AND {_SEASON} GROUP BY st, y, m
),
q AS (
  SELECT st, y, CAST(6 - count(*) FILTER (WHERE c > 0) AS INTEGER) AS missing_months,
         CAST(count(*) FILTER (WHERE n > 1) AS INTEGER) AS repeated_months, CAST(sum(f) AS BIGINT) AS fill_rows
  FROM per_month GROUP BY st, y
)
SELECT b."State", b."Year", missing_months, repeated_months, fill_rows,
       missing_months > 0 OR repeated_months > 0 OR fill_rows > 0 AS flagged
FROM ({BUILD_PANEL_SQL}) b JOIN q ON b."State" = q.st AND b."Year" = q.y
"""

SEASON_ANOMALIES_SQL = f"""
WITH p AS ({BUILD_PANEL_SQL}), r AS (
  SELECT "State" AS st, avg(corn_yield_bu_acre) AS my, avg("Year") AS mx, avg(avg_temp_growing) AS mt,
         avg(total_rain_growing) AS mr,
         CASE WHEN count(*) > 1 THEN regr_slope(corn_yield_bu_acre, "Year") ELSE 0 END AS slope
  FROM p GROUP BY "State"
), a AS (
  SELECT "State", "Year", my + slope * ("Year" - mx) AS trend_yield, corn_yield_bu_acre AS y,
         avg_temp_growing - mt AS t, total_rain_growing - mr AS w
  FROM p JOIN r ON st = "State"
)
SELECT "State", "Year", trend_yield,
       CASE WHEN abs(y - trend_yield) < 1e-6 THEN 0 ELSE y - trend_yield END AS yield_anomaly,
       CASE WHEN abs(t) < 1e-6 THEN 0 ELSE t END AS temp_anomaly,
       CASE WHEN abs(w) < 1e-6 THEN 0 ELSE w END AS rain_anomaly
FROM a
"""

UNIT_CONSISTENCY_SQL = f"""
WITH u AS (
  SELECT arg_min(p.value, p.row_id) AS v, p."State" AS st,
         arg_min(upper(trim(coalesce("Data_Item", ''))), p.row_id) AS item
  FROM ({PARSE_YIELD_VALUES_SQL}) p JOIN yield_export e ON p.row_id = e.row_id
  WHERE usable GROUP BY p."State", p."Year"
), r AS (
  SELECT st AS "State", count(*) FILTER (item LIKE '%BU / ACRE') AS bu_years,
         count(*) FILTER (item LIKE '%TONS / ACRE') AS tons_years, count(*) FILTER (item LIKE '%LB / ACRE') AS lb_years,
         median(v) AS median_yield, count(*) AS n
  FROM u GROUP BY st
), s AS (SELECT *, median_yield / nullif((SELECT median(median_yield) FROM r), 0) AS scale FROM r)
SELECT "State", bu_years, tons_years, lb_years, n - bu_years - tons_years - lb_years AS other_years, median_yield, scale,
       tons_years + lb_years > 0 AS other_unit, coalesce(scale < 1.0 / 3 OR scale > 3, false) AS off_scale
FROM s
"""
