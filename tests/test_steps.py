"""The single-step jobs and shaping operators, checked against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gaugework.functions import is_missing, is_zero, parse_value
from gaugework.operators import shape
from gaugework.plans import jobs, steps
from gaugework.sources import tables
from tests.conftest import data_dir

SCALES = ["sf0.001", "odd"]


def test_project_columns_order_and_missing(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "k int, s string, x double")
    assert shape.project_columns(df, ["x", "k"]).columns == ["x", "k"]
    with pytest.raises(KeyError, match="nope"):
        shape.project_columns(df, ["k", "nope"])
    assert shape.drop_columns(df, ["s", "absent"]).columns == ["k", "x"]
    assert shape.rename_columns(df, {"s": "text", "absent": "z"}).columns == ["k", "text", "x"]
    with pytest.raises(ValueError):
        shape.rename_by_position(df, ["a", "b"])


def test_sort_by_time_puts_undated_last(spark):
    df = spark.createDataFrame([("b", None), ("a", None), ("c", 3), ("d", 1)], "id string, time int")
    assert [r.id for r in shape.sort_by_time(df).collect()] == ["d", "c", "a", "b"]


def test_missing_and_zero_flags(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (0.0,), (-0.0,), (1.5,)], "x double")
    got = [(r[0], r[1]) for r in df.select(is_missing(F.col("x")), is_zero(F.col("x"))).collect()]
    assert got == [(True, False), (True, False), (False, True), (False, True), (False, False)]
    text = spark.createDataFrame([("NaN",), ("0",), (" 0.0 ",), ("Ice",)], "v string")
    flags = [tuple(r) for r in text.select(is_missing(parse_value("v")), is_zero(parse_value("v"))).collect()]
    assert flags == [(True, False), (False, True), (False, True), (True, False)]


@pytest.mark.parametrize("scale", SCALES)
def test_site_quality_counts_and_rates_match_profile(spark, scale):
    root = data_dir(scale)
    profile = {r.monitoring_location_id: r for r in jobs.profile_observations(spark, root).collect()}
    rates = {r.monitoring_location_id: r for r in steps.site_quality_rates(spark, root).collect()}
    assert profile.keys() == rates.keys()
    for k, r in rates.items():
        assert r == profile[k]
        assert r.total_rows == r.total_non_null_obs + r.missing_value_count


@pytest.mark.parametrize("scale", SCALES)
def test_parameter_share_sums_to_all_rows(spark, scale):
    root = data_dir(scale)
    codes = Counter(r[0] for r in tables.readings(spark, root).select("parameter_code").collect())
    got = {r.parameter_code: (r.rows, r.pct_of_rows) for r in steps.parameter_share(spark, root).collect()}
    total = sum(codes.values())
    assert {k: v[0] for k, v in got.items()} == dict(codes)
    for code, (rows, pct) in got.items():
        assert math.isclose(pct, rows / total * 100, rel_tol=1e-12)


@pytest.mark.parametrize("scale", SCALES)
def test_attach_latest_agrees_with_site_summary(spark, scale):
    root = data_dir(scale)
    summary = {(r.site, r.parameter): r for r in jobs.site_summary(spark, root, token="").collect()}
    attached = steps.attach_latest(spark, root).collect()
    assert len(attached) == len(summary)
    for r in attached:
        s = summary[(r.site, r.parameter)]
        assert r.obs == s.obs
        for got, want in ((r.min_value, s.min_value), (r.max_value, s.max_value), (r.avg_value, s.avg_value),
                          (r.most_recent_value, s.recent)):
            assert round(got * 100) / 100 == want
        assert r.unit_of_measure == s.unit
        assert (r.most_recent_time.strftime("%Y-%m-%d") if r.most_recent_time else None) == s.recent_date


@pytest.mark.parametrize("scale", SCALES)
def test_join_ids_matches_fetch_plan(spark, scale):
    root = data_dir(scale)
    plan = jobs.plan_fetch_batches(spark, root).select("site_id", "seq", "batch_no").collect()
    by_batch = defaultdict(list)
    for r in sorted(plan, key=lambda r: r.seq):
        by_batch[r.batch_no].append(r.site_id)
    got = {r.batch_no: r.batch_sites for r in steps.join_ids(spark, root).collect()}
    assert got == {b: ",".join(ids) for b, ids in by_batch.items()}
    assert all(len(ids) <= 25 for ids in by_batch.values())


def test_time_range_of_data_ends_at_newest_instant(spark):
    root = data_dir("sf0.001")
    row = steps.time_range_string_of_data(spark, root, days=90).collect()[0]
    start, end = row.time_range.split("/")
    assert end == row.as_of.strftime("%Y-%m-%dT%H:%M:%SZ")
    parse = lambda s: dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%SZ")
    assert parse(end) - parse(start) == dt.timedelta(days=90)


@pytest.mark.parametrize("scale", SCALES)
def test_shorten_site_name_removes_every_token(spark, scale):
    for r in steps.shorten_site_name(spark, data_dir(scale)).collect():
        name = r.monitoring_location_name
        assert r.short_name == (None if name is None else name.replace(", NM", ""))


@pytest.mark.parametrize("scale", SCALES)
def test_load_code_tables_keeps_every_row(spark, scale):
    root = data_dir(scale)
    n = tables.parameter_catalog(spark, root).count() + tables.statistic_catalog(spark, root).count()
    got = steps.load_code_tables(spark, root)
    assert got.count() == n
    assert {r.table for r in got.select("table").distinct().collect()} == {"parameter", "statistic"}
