"""The run from recorded answers, against following the links in plain Python and cleaning in SQL."""

from __future__ import annotations

import json
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from gaugework.plans.service_run import PARAMETER_CODES, run_from_service
from gaugework.sources import answers

TABLES = {"monitoring-locations": "station_features", "parameter-codes": "parameter_catalog",
          "statistic-codes": "statistic_catalog", "daily": "daily_readings"}


def _followed(log: pd.DataFrame) -> dict[str, list[dict]]:
    """Features by table, following every link one by one; numbers are kept as their text."""
    best = {}
    for r in log.sort_values(["fetched_at", "response_id"]).itertuples():
        try:
            body = json.loads(r.body, parse_float=str, parse_int=str) if r.body else None
        except ValueError:
            continue
        if r.http_status == 200 and isinstance(body, dict):
            best[r.url] = (r.collection, body)
    todo = {r.url for r in log.itertuples() if r.page_offset == 0 and (r.collection != "daily" or r.parameter_code in PARAMETER_CODES)}
    seen, found = set(), {t: [] for t in TABLES.values()}
    while todo:
        url = todo.pop()
        seen.add(url)
        collection, body = best[url]
        features = body.get("features")
        found[TABLES[collection]] += features if isinstance(features, list) else []
        todo |= {link["href"] for link in body.get("links") or [] if link.get("rel") == "next"} - seen
    return found


def _log(spark, rows):
    """A made-up log: (url, status, next url or None, fetched second, offset)."""
    def body(after):
        return json.dumps({"links": [5, {"rel": "self", "href": "x"}] + ([{"rel": "next", "href": after}] if after else []), "features": []})

    return spark.createDataFrame([
        (i, "daily", url, offset, "00071", second, status, body(after) if status == 200 else None)
        for i, (url, status, after, second, offset) in enumerate(rows)],
        "response_id long, collection string, url string, page_offset long, parameter_code string, s int, http_status int, body string",
    ).withColumn("fetched_at", F.timestamp_seconds("s"))


def test_long_chains_loops_and_missing_answers(spark):
    chain = [(f"u{i}", 200, f"u{i + 1}" if i < 40 else "u7", 1, i) for i in range(41)]  # the last one links back
    leftover = [("left", 200, "over", 1, 100)]
    used = answers.requested_answers(_log(spark, chain + leftover), ["00071"])
    assert {r["url"] for r in used.collect()} == {f"u{i}" for i in range(41)}
    failed = [("a", 200, "b", 1, 0), ("b", 500, None, 2, 1), ("c", 429, None, 1, 0)]
    with pytest.raises(RuntimeError, match="b, c"):
        answers.requested_answers(_log(spark, failed), ["00071"])
    later = [("a", 200, "b", 1, 0), ("a", 200, None, 2, 0), ("b", 500, None, 2, 1)]
    assert [r["response_id"] for r in answers.requested_answers(_log(spark, later), ["00071"]).collect()] == [1]
    assert answers.requested_answers(_log(spark, later), ["00012"]).count() == 0
