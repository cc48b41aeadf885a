"""Known answers on a twelve-reading input, and parsing and rounding edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gaugework.functions import parse_instant, parse_time, parse_value, round2
from gaugework.operators import quality
from tests.fixtures import golden


def test_value_parsing(spark):
    df = spark.createDataFrame([(v,) for v in ["NaN", "1d", "0x1p3", "1,000", "", " 5.5 ", "inf", "-1.2e1",
                                               ".5", "Ice", None, "\t7\t"]], "v string")
    got = [r[0] for r in df.select(parse_value("v")).collect()]
    assert got[:5] == [None] * 5
    assert got[5:9] == [5.5, float("inf"), -12.0, 0.5]
    assert got[9:] == [None, None, 7.0]


def test_time_and_instant_parsing(spark):
    df = spark.createDataFrame([(v,) for v in ["2024-01-03", "  2024-01-03  ", "2024-01-03T05:00:00-06:00",
                                               "bad", "2025-13-01", "0000-00-00", "2025", "", "2024-01-03\t"]],
                               "v string")
    got = [r[0] for r in df.select(parse_time("v")).collect()]
    assert got[0] == got[1] == got[8] == dt.datetime(2024, 1, 3)
    assert got[2] == dt.datetime(2024, 1, 3, 5)
    assert got[3:8] == [None] * 5
    inst = spark.createDataFrame([("2024-01-05T10:00:00+02:00",), ("2024-01-05T08:00:00Z",),
                                  ("2024-01-05T08:00:00",), ("n/a",)], "v string")
    micros = [r[0] for r in inst.select(F.unix_micros(parse_instant("v"))).collect()]
    assert micros[0] == micros[1] == micros[2] and micros[3] is None


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.545,), (1.015,), (0.125,), (5.1666,)], "x double")
    assert [r[0] for r in df.select(round2(F.col("x"))).collect()] == [0.55, 1.01, 0.12, 5.17]


def test_site_profile(spark):
    readings, stations, _, _ = golden(spark)
    prof = {r.monitoring_location_id: tuple(r)[1:] for r in quality.profile_observations(readings, stations).collect()}
    assert prof["S1"] == (7, 7, 0, 1, 0.0, 14.29)
    assert prof["S2"] == (4, 2, 2, 0, 50.0, 0.0)
    assert prof["S3"] == (1, 1, 0, 0, 0.0, 0.0)


def test_null_profile_of_joined_rows(spark):
    readings, stations, _, _ = golden(spark)
    prof = {r.column_name: (r.missing_count, r.missing_pct) for r in quality.null_profile(readings, stations).collect()}
    assert prof["qualifier"] == (11, 91.67)
    assert prof["value"] == (1, 8.33)
    assert prof["monitoring_location_name"] == (1, 8.33)
