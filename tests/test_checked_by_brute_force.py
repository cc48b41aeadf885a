"""Queries without reference SQL, checked against plain Python over the same rows."""

from __future__ import annotations

import json
import math
import os
import tempfile
from collections import Counter, defaultdict

import pytest

from gaugework.operators import approx, series
from gaugework.sources import tables
from tests.conftest import data_dir

ROOT_SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", ROOT_SCALES)
def test_approx_distinct_sites(spark, scale):
    root = data_dir(scale)
    rows = tables.readings(spark, root).select("parameter_code", "monitoring_location_id").collect()
    exact = defaultdict(set)
    counts = Counter()
    for code, site in rows:
        counts[code] += 1
        if site is not None:
            exact[code].add(site)
    got = {r.parameter_code: (r.stations_estimate, r.rows) for r in approx.approx_distinct_sites(
        tables.readings(spark, root)).collect()}
    assert set(got) == set(counts)
    for code, (est, n) in got.items():
        true = len(exact[code])
        assert n == counts[code]
        if true < 100:
            assert est == true
        else:
            assert abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("scale", ROOT_SCALES)
def test_approx_busiest_sites(spark, scale):
    readings = tables.readings(spark, data_dir(scale)).repartition(7)
    ids = [r[0] for r in readings.select("monitoring_location_id").collect()]
    share = {k: v / len(ids) for k, v in Counter(ids).items()}
    got = {r.monitoring_location_id: r.share_estimate for r in approx.approx_busiest_sites(readings).collect()}
    for k, s in share.items():
        if s >= 0.01:
            assert k in got
        if s < 0.009:
            assert k not in got
    for k, est in got.items():
        assert abs(est - share[k]) <= 0.001


def test_approx_value_quantiles_rank_error(spark):
    root = data_dir("sf0.01")
    from gaugework.plans.inputs import cleaned as clean_of
    cleaned = clean_of(spark, root)
    values = defaultdict(list)
    for site, code, v in cleaned.select("monitoring_location_id", "parameter_code", "value").collect():
        values[(site, code)].append(v)
    for r in series.approx_value_quantiles(cleaned).collect():
        xs = sorted(values[(r.monitoring_location_id, r.parameter_code)])
        n = len(xs)
        assert r.n == n
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks, "estimate must be one of the values"
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def clip_by_hand(values, k):
    kept, rounds = list(values), 0
    while True:
        m = sum(kept) / len(kept)
        s = math.sqrt(sum((x - m) ** 2 for x in kept) / len(kept))
        if s == 0:
            break
        nxt = [x for x in kept if abs(x - m) <= k * s]
        if len(nxt) == len(kept):
            break
        kept, rounds = nxt, rounds + 1
    m = sum(kept) / len(kept)
    return len(kept), m, math.sqrt(sum((x - m) ** 2 for x in kept) / len(kept)), rounds


def test_iterative_outlier_clip(spark):
    from gaugework.plans.inputs import cleaned as clean_of
    cleaned = clean_of(spark, data_dir("sf0.01"))
    groups = defaultdict(list)
    for *key, v in cleaned.select(*series.SERIES, "value").collect():
        groups[tuple(key)].append(v)
    got = {tuple(r[:3]): r for r in series.iterative_outlier_clip(cleaned, 2.0).collect()}
    assert set(got) == set(groups)
    for key, vals in groups.items():
        kept, m, s, rounds = clip_by_hand(vals, 2.0)
        r = got[key]
        assert (r.kept, r.removed, r.rounds) == (kept, len(vals) - kept, rounds)
        assert math.isclose(r.mean_value, m, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.std_value, s, rel_tol=1e-6, abs_tol=1e-9)
