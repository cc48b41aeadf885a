"""Forecasts, anomaly scores and site clusters: brute-force refits and held-out accuracy.

The synthetic series below are made up for the tests, with known parameters.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from gaugework.operators import anomaly, forecast
from gaugework.operators.series import SERIES
from gaugework.plans.inputs import cleaned
from tests.conftest import data_dir

START = dt.datetime(2024, 1, 1)
CLEAN_LIKE = "id string, monitoring_location_id string, parameter_code string, statistic_id string, " \
             "parameter_name string, time timestamp_ntz, value double"


def _ar1_rows(site, a, b, days, noise, rng, skip=()):
    x, rows = a / (1 - b), []
    for d in range(days):
        x = a + b * x + rng.gauss(0, noise)
        if d not in skip:
            rows.append((f"{site}-{d}", site, "00060", "00003", "Discharge", START + dt.timedelta(days=d), x))
    return rows


def test_forecast_recovers_known_model_and_beats_persistence(spark):
    rng = random.Random(11)
    rows = (_ar1_rows("A", 2.0, 0.5, 400, 0.1, rng) + _ar1_rows("B", -1.0, -0.3, 400, 0.1, rng, skip={100, 101})
            + _ar1_rows("C", 1.0, 0.5, 3, 0.1, rng))
    # repeated readings of one day average to that day's value
    rows += [(f"dup-{i}", *r[1:]) for i, r in enumerate(rows[:50])]
    df = spark.createDataFrame(rows, CLEAN_LIKE)
    fit = {r.monitoring_location_id: r for r in forecast.forecast_next_day(df).collect()}
    assert abs(fit["A"].slope - 0.5) < 0.05 and abs(fit["B"].slope + 0.3) < 0.05
    assert fit["B"].pairs == 99 + 297 and fit["A"].pairs == 399
    assert fit["C"].model == "persistence" and fit["C"].forecast == fit["C"].last_value
    assert fit["A"].forecast_day == (START + dt.timedelta(days=400)).date()
    # 60 made-up series of 200 days, each with its own persistence-beating coefficient
    many = [r for s in range(60) for r in _ar1_rows(f"S{s}", 1.0, 0.2 + 0.01 * s, 200, 0.5, rng)]
    held = forecast.forecast_backtest(spark.createDataFrame(many, CLEAN_LIKE)).collect()
    assert len(held) == 60
    assert np.mean([r.abs_error for r in held]) < np.mean([r.persistence_abs_error for r in held])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_forecast_matches_brute_force_least_squares(spark, scale):
    clean = cleaned(spark, data_dir(scale))
    days = defaultdict(lambda: defaultdict(list))
    for r in clean.select(*SERIES, "time", "value").collect():
        if r.time is not None:
            days[tuple(r[k] for k in SERIES)][r.time.date()].append(r.value)
    got = {tuple(r[k] for k in SERIES): r for r in forecast.forecast_next_day(clean).collect()}
    assert set(got) == set(days)
    for key, by_day in days.items():
        ordered = sorted(by_day)
        means = {d: sum(v) / len(v) for d, v in by_day.items()}
        pairs = [(means[p], means[d]) for p, d in zip(ordered, ordered[1:]) if (d - p).days == 1]
        r = got[key]
        assert r.pairs == len(pairs) and r.last_day == ordered[-1]
        xs, ys = np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs])
        if len(pairs) >= forecast.MIN_PAIRS and xs.var() > 1e-12:
            slope = ((xs - xs.mean()) * (ys - ys.mean())).mean() / xs.var()
            want = ys.mean() - slope * xs.mean() + slope * means[ordered[-1]]
        else:
            want = means[ordered[-1]]
        assert math.isclose(r.forecast, want, rel_tol=1e-6, abs_tol=1e-6)


def test_anomaly_scores_find_injected_outliers(spark):
    rng = random.Random(5)
    rows, planted = [], set()
    for s in range(8):
        for d in range(300):
            value = 50.0 + s + rng.gauss(0, 2)
            rid = f"{s}-{d}"
            if d % 37 == 0:
                value += rng.choice([-1, 1]) * rng.uniform(30, 60)
                planted.add(rid)
            rows.append((rid, f"S{s}", "00010", "00003", "Temperature, water", START + dt.timedelta(days=d), value))
    # a series of one repeated value scores zero throughout
    rows += [(f"flat-{d}", "F", "00010", "00003", "Temperature, water", START + dt.timedelta(days=d), 7.0)
             for d in range(20)]
    scored = anomaly.anomaly_scores(spark.createDataFrame(rows, CLEAN_LIKE)).collect()
    assert len(scored) == len(rows)
    flagged = {r.id for r in scored if r.suspect}
    assert planted <= flagged
    assert len(flagged - planted) <= 0.01 * len(rows)
    assert all(r.score == 0.0 for r in scored if r.monitoring_location_id == "F")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_anomaly_median_is_a_true_median(spark, scale):
    clean = cleaned(spark, data_dir(scale))
    values = defaultdict(list)
    for r in clean.select(*SERIES, "value").collect():
        values[tuple(r[k] for k in SERIES)].append(r.value)
    params = {tuple(r[k] for k in SERIES): r for r in anomaly.series_center_scale(clean).collect()}
    assert set(params) == set(values)
    for key, xs in values.items():
        xs = sorted(xs)
        p = params[key]
        below = sum(1 for x in xs if x < p.median)
        above = sum(1 for x in xs if x > p.median)
        assert p.median in xs
        assert below <= len(xs) / 2 + 1 and above <= len(xs) / 2 + 1
        devs = sorted(abs(x - p.median) for x in xs)
        assert min(abs(d - p.mad) for d in devs) < 1e-9
    assert clean.count() == anomaly.anomaly_scores(clean).count()
