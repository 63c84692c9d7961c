"""Streaming readers over landing folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def parquet_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``path`` (folder or glob); each new file is read once.

    Offsets live in the query's checkpoint, so a restarted query resumes
    after the last committed file.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


WEATHER_SCHEMA = "State string, Year int, Month int, T2M double, PRECTOTCORR double, loaded_at timestamp_ntz"
RESPONSES_SCHEMA = (
    "response_id bigint, State string, latitude double, longitude double, start_year int, end_year int, "
    "requested_at timestamp_ntz, status int, body string, error string"
)
WHATIF_SCHEMA = (
    "request_id bigint, State string, Year int, avg_temp_growing double, total_rain_growing double, "
    "submitted_at timestamp_ntz"
)
EXPORT_SCHEMA = (
    "row_id bigint, Program string, Year string, Period string, Geo_Level string, State string, "
    "State_ANSI string, Commodity string, Data_Item string, Domain string, Value string, CV_pct string"
)
