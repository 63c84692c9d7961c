"""Small cases built by hand for rules that ordinary inputs rarely touch."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from harvest_panel.operators.cleaning import clean_yield
from harvest_panel.operators.evaluation import error_metrics
from harvest_panel.operators.statistics import with_global_rank
from harvest_panel.sources.csv_io import ORDER_COLUMN, read_csv_table, write_csv_table
from harvest_panel.sources.locations import location_dimension


def test_csv_keeps_line_breaks_and_missing_value_words(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
    rows = [("a\nb", "NA"), ('say "x", y', "NULL"), ("  pad ", None)]
    write_csv_table(spark.createDataFrame(rows, "a string, b string").coalesce(1), path)
    back = read_csv_table(spark, path, missing_tokens=()).orderBy(ORDER_COLUMN).drop(ORDER_COLUMN)
    assert [tuple(r) for r in back.collect()] == rows


def test_r_squared_is_zero_on_a_constant_target_however_rows_are_split(spark):
    rows = spark.range(196).select(F.lit(0.1).alias("actual"), (F.col("id") * 0.01).alias("predicted"))
    assert error_metrics(rows.repartition(4)).first().r2 == 0.0
    assert error_metrics(rows.withColumn("predicted", F.col("actual")).repartition(4)).first().r2 == 1.0


def test_fractional_year_fails_even_without_a_state(spark):
    rows = spark.createDataFrame([(1, None, "2013.5", "100")], "row_id long, State string, Year string, Value string")
    with pytest.raises(Exception, match="Year"):
        clean_yield(rows).collect()


def test_global_rank_counts_over_partitions(spark):
    ranked = with_global_rank(spark.range(1000).select((999 - F.col("id")).alias("v")).repartition(7), "v", "place")
    assert ranked.where("v != place").count() == 0 and ranked.count() == 1000


def test_stored_jobs_work_in_a_plain_session():
    code = (
        "from pyspark.sql import SparkSession\n"
        "from harvest_panel.operators.statistics import with_global_rank\n"
        "from harvest_panel.session import run_folder\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "assert with_global_rank(spark.range(5), 'id', 'place').count() == 5\n"
        "spark.range(3).write.parquet(run_folder(spark, 'plain'))\n"
        "assert run_folder(spark, 'a').rsplit('/', 2)[0] == run_folder(spark, 'a').rsplit('/', 2)[0]\n"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", code], env=os.environ | {"PYTHONPATH": root}, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]


def test_a_repeated_centroid_fails(spark):
    places = spark.createDataFrame([("Iowa", 1.0, 2.0), (" IOWA\t", 1.0, 2.0), ("OHIO", 3.0, 4.0)], "State string, lat double, lon double")
    with pytest.raises(Exception, match="duplicate centroid for key IOWA"):
        location_dimension(places).collect()
    assert location_dimension(places.where("State != 'Iowa'")).count() == 2
