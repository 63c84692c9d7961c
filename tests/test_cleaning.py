"""Hand-computed cases for key normalization, number parsing and the yield cleaner."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from harvest_panel.functions import days_in_month, normalize_key, parse_formatted_number
from harvest_panel.operators.cleaning import clean_yield, parse_yield_values, yield_reject_report

EXPORT = "row_id long, Year string, State string, Value string"

RAW = [
    (1, "2020", " iowa ", "1,234.5"),
    (2, "2020", "IOWA", "99"),
    (3, "2021", "Iowa", "(D)"),
    (4, "2021", "IOWA", " 180 "),
    (5, "n/a", "OHIO", "150"),
    (6, "2020.0", "\tOhio", "0"),
    (7, "2020", None, "140"),
    (8, "2020", "ELSEWHERE", "120"),
    (9, "2022", "OHIO", "12d"),
    (10, "2023", " ohio　", "1.8e2"),
    (11, "2023", "   ", "5"),
]


def test_clean_yield_keeps_first_valid_row(spark):
    raw = spark.createDataFrame(RAW, EXPORT)
    got = sorted(tuple(r) for r in clean_yield(raw).collect())
    assert got == sorted([
        (2020, "ELSEWHERE", 120.0),
        (2020, "IOWA", 1234.5),
        (2021, "IOWA", 180.0),
        (2020, "OHIO", 0.0),
        (2023, "OHIO", 180.0),
    ])


def test_clean_yield_is_independent_of_partitioning_and_idempotent(spark):
    raw = spark.createDataFrame(RAW, EXPORT)
    once = sorted(tuple(r) for r in clean_yield(raw.repartition(5)).collect())
    assert once == sorted(tuple(r) for r in clean_yield(raw.coalesce(1)).collect())
    again = clean_yield(
        clean_yield(raw).select(
            F.monotonically_increasing_id().alias("row_id"),
            F.col("Year").cast("string").alias("Year"),
            "State",
            F.col("corn_yield_bu_acre").cast("string").alias("Value"),
        )
    )
    assert sorted(tuple(r) for r in again.collect()) == once


def test_reject_report_and_clean_rows_add_up(spark):
    raw = spark.createDataFrame(RAW, EXPORT)
    rejects = dict((r.row_id, r.reason) for r in yield_reject_report(raw).collect())
    assert rejects == {
        2: "duplicate", 3: "bad_value", 5: "bad_year", 7: "missing_state", 9: "bad_value", 11: "missing_state",
    }
    assert len(rejects) + clean_yield(raw).count() == len(RAW)


def test_fractional_year_fails_clean_but_is_null_when_parsing(spark):
    raw = spark.createDataFrame([(1, "2020.7", "IOWA", "5")], EXPORT)
    with pytest.raises(Exception, match="not an integer"):
        clean_yield(raw).collect()
    assert parse_yield_values(raw).first().Year is None


def test_missing_columns_name_missing_and_found(spark):
    raw = spark.createDataFrame([(1, "2020", "IOWA")], "row_id long, Year string, State string")
    with pytest.raises(ValueError, match="lacks Value; its columns are"):
        clean_yield(raw)


def test_number_parsing_rejects_non_plain_numbers(spark):
    texts = ["9,856", " 1.8e2 ", "(NA)", "", "NaN", "Infinity", "0x1p3", "12d", "1O8.4d", "-.5", "1e400", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_formatted_number("t")).collect()]
    assert got == [9856.0, 180.0, None, None, None, None, None, None, None, -0.5, None, None]


def test_normalize_key_strips_unicode_whitespace(spark):
    df = spark.createDataFrame([(" Korave mida\t",), ("  KORAVE MIDA",), (None,)], "s string")
    assert [r[0] for r in df.select(normalize_key("s")).collect()] == ["KORAVE MIDA", "KORAVE MIDA", None]


def test_days_in_month(spark):
    df = spark.createDataFrame([(2000, 2), (2024, 2), (2100, 2), (2023, 2), (2021, 13), (2021, 4), (2021, 0)], "y int, m int")
    assert [r[0] for r in df.select(days_in_month("y", "m")).collect()] == [29, 29, 28, 28, None, 30, None]
