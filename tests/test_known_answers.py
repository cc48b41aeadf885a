"""Answers worked out by hand for inputs that once went wrong; every row is made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gaugework.functions.parsing import parse_instant
from gaugework.operators.identity import station_identity_groups

PAGE = "page_id long, batch_no int, page_no int, request_sites string, time_range string, fetched_at timestamp, http_status int, body string"


def test_long_chain_of_shared_names_is_one_group(spark):
    rows = [(f"S{i:04}", f"name {i + k}") for i in range(500) for k in (0, 1)]
    found = station_identity_groups(spark.createDataFrame(rows, "id string, monitoring_location_name string")).collect()
    assert {(r["group_id"], r["group_size"]) for r in found} == {("S0000", 500)} and len(found) == 500


def test_short_forms_of_instants(spark):
    texts = ["2024-01-05T10:00", "2024-01-05T10:00:00+02", "2024-01-05T10:00-06:00", "2024-01-05", "2024-01-05T10:00:30.5Z", "bad"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r["s"] for r in rows.select("i", F.date_format(parse_instant("t"), "dd HH:mm:ss").alias("s")).orderBy("i").collect()]
    assert found == ["05 10:00:00", "05 08:00:00", "05 16:00:00", "05 00:00:00", "05 10:00:30", None]
