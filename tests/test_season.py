"""Hand-computed season features for the three rain definitions, and the panel join."""

from __future__ import annotations

import pytest

from harvest_panel.operators.panel import build_panel
from harvest_panel.operators.season import (
    season_day_weighted,
    season_null_tolerant,
    season_rate_sum,
    season_variant_compare,
)

WEATHER = "State string, Year int, Month int, T2M double, PRECTOTCORR double"
ROWS = [
    ("IOWA", 2020, 3, 2.0, 9.0), ("iowa", 2020, 4, 10.0, 1.0), ("IOWA", 2020, 5, 15.0, 2.0),
    ("IOWA", 2020, 6, 20.0, 3.0), (" IOWA", 2020, 7, 25.0, 4.0), ("IOWA", 2020, 8, 22.0, 5.0),
    ("IOWA", 2020, 9, 16.0, 6.0),
    ("IOWA", 2021, 4, 10.0, None), ("IOWA", 2021, 5, 20.0, 2.0), ("IOWA", 2021, 6, None, 3.0),
    ("OHIO", 2020, 4, 12.0, float("nan")),
    ("OHIO", 2021, 7, 24.0, 1.0), ("OHIO", 2021, 7, 24.0, 1.0), ("OHIO", 2021, 13, 5.0, 5.0),
]


def _as_dict(df):
    return {(r.State, r.Year): (r.avg_temp_growing, r.total_rain_growing) for r in df.collect()}


@pytest.fixture()
def weather(spark):
    return spark.createDataFrame(ROWS, WEATHER)


def test_rate_sum(weather):
    assert _as_dict(season_rate_sum(weather)) == {("IOWA", 2020): (18.0, 21.0), ("IOWA", 2021): (20.0, 2.0), ("OHIO", 2021): (24.0, 2.0)}


def test_null_tolerant(weather):
    assert _as_dict(season_null_tolerant(weather)) == {
        ("IOWA", 2020): (18.0, 21.0), ("IOWA", 2021): (15.0, 5.0), ("OHIO", 2020): (12.0, 0.0), ("OHIO", 2021): (24.0, 2.0),
    }


def test_day_weighted(weather):
    assert _as_dict(season_day_weighted(weather)) == {("IOWA", 2020): (18.0, 641.0), ("IOWA", 2021): (20.0, 62.0), ("OHIO", 2021): (24.0, 62.0)}


def test_variant_compare_keeps_every_key(weather):
    got = {(r.State, r.Year): r for r in season_variant_compare(weather).collect()}
    assert set(got) == {("IOWA", 2020), ("IOWA", 2021), ("OHIO", 2020), ("OHIO", 2021)}
    assert got[("OHIO", 2020)].rain_rate_sum is None and got[("OHIO", 2020)].rain_null_tolerant == 0.0
    full = got[("IOWA", 2020)]
    assert 30 <= full.rain_day_weighted / full.rain_rate_sum <= 31


def test_build_panel_hand_case(spark, weather):
    raw = spark.createDataFrame(
        [(1, "2020", " iowa ", "1,234.5"), (2, "2020", "IOWA", "99"), (3, "2021", "Iowa", "(D)"), (4, "2021", "IOWA", " 180 ")],
        "row_id long, Year string, State string, Value string",
    )
    got = sorted(tuple(r) for r in build_panel(raw, weather).collect())
    assert got == [(2020, "IOWA", 1234.5, 18.0, 641.0), (2021, "IOWA", 180.0, 20.0, 62.0)]
