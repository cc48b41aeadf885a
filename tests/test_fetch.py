"""The fetch source: paging, retries, stored layout and dimension caching.

The transports below are made up for the tests: plain callables that script
the service's answers, including failures, without any network.
"""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from gaugework.plans import fetching
from gaugework.sources import fetch

SERVICE = "https://service.example.invalid"


def _reading(rid, site):
    return {"type": "Feature", "id": rid, "geometry": None, "properties": {
        "id": rid, "monitoring_location_id": site, "parameter_code": "00060", "statistic_id": "00003",
        "time": "2025-09-01", "value": "1.5", "unit_of_measure": "ft^3/s", "approval_status": "Approved",
        "qualifier": None, "last_modified": "2025-09-02T00:00:00Z"}}


class ScriptedService:
    """Two pages per request; the first attempt at every second page answers 503."""

    def __init__(self):
        self._seen = set()

    def __call__(self, url, params):
        if params is not None:
            sites = params["monitoring_location_id"].split(",")
            feats = [_reading(f"{s}-a", s) for s in sites]
            return 200, json.dumps({"type": "FeatureCollection", "features": feats, "links": [
                {"rel": "next", "href": f"{url}?page=2&sites={','.join(sites)}"}]})
        if url not in self._seen:
            self._seen.add(url)
            return 503, None
        sites = url.split("sites=")[1].split(",")
        return 200, json.dumps({"type": "FeatureCollection", "features": [_reading(f"{s}-b", s) for s in sites],
                                "links": []})


def test_next_link():
    assert fetch.next_link('{"links":[{"rel":"self","href":"a"},{"rel":"next","href":"b"}]}') == "b"
    assert fetch.next_link('{"links":null}') is None
    assert fetch.next_link('{"features":[') is None
    assert fetch.next_link(None) is None


def test_fetch_gives_up_after_max_attempts(spark):
    requests = spark.createDataFrame([("k", SERVICE, {"a": "1"})], "request_key string, url string, params map<string,string>")
    def always_down(url, params):
        return 503, None

    rows = fetch.fetch_pages(requests, always_down, max_attempts=3, backoff_seconds=0.0).collect()
    assert [(r.page_no, r.attempt, r.http_status) for r in rows] == [(0, 0, 503), (0, 1, 503), (0, 2, 503)]
    not_found = fetch.fetch_pages(requests, lambda url, params: (404, "{}"), backoff_seconds=0.0).collect()
    assert [(r.attempt, r.http_status) for r in not_found] == [(0, 404)]
    with pytest.raises(RuntimeError, match="k .status 503"):
        fetch.require_complete(fetch.fetch_pages(requests, always_down, max_attempts=2, backoff_seconds=0.0))


class CodeService:
    """Serves two stations over two pages and one row of each code table."""

    def __call__(self, url, params):
        if "monitoring-locations" in url:
            if params is not None:
                feats = [{"type": "Feature", "id": "A-1", "properties": {"id": "A-1", "monitoring_location_name": "ONE, NM"},
                          "geometry": {"type": "Point", "coordinates": [-106.0, 35.0]}}]
                return 200, json.dumps({"features": feats, "links": [{"rel": "next", "href": url + "?offset=1"}]})
            feats = [{"type": "Feature", "id": "A-2", "properties": {"id": "A-2", "monitoring_location_name": "TWO"},
                      "geometry": None}]
            return 200, json.dumps({"features": feats, "links": []})
        if "parameter-codes" in url:
            return 200, json.dumps({"features": [{"type": "Feature", "id": "00060", "properties": {
                "parameter_name": "Discharge", "parameter_group": "Physical"}}]})
        return 200, json.dumps({"features": [{"type": "Feature", "id": "00003", "properties": {
            "id": "00003", "statistic_name": "MEAN", "statistic_description": "Mean"}}]})


def test_fetch_dimensions_parses_and_reuses_the_stored_copy(spark):
    out = tempfile.mkdtemp(prefix="dims-test-")
    first = fetching.fetch_dimensions(spark, "unused-root", base_url=SERVICE, transport=CodeService(),
                                      backoff_seconds=0.0, output_dir=out)
    want = {("stations", "A-1", "ONE, NM"), ("stations", "A-2", "TWO"), ("parameters", "00060", "Discharge"),
            ("statistics", "00003", "Mean")}
    assert {tuple(r) for r in first.collect()} == want
    # a service that is down changes nothing while the stored copy is complete
    again = fetching.fetch_dimensions(spark, "unused-root", base_url=SERVICE,
                                      transport=lambda url, params: (503, None), backoff_seconds=0.0, output_dir=out)
    assert {tuple(r) for r in again.collect()} == want
    stations = spark.read.parquet(f"{out}/dimensions/stations")
    assert stations.where(F.col("geometry").isNotNull()).count() == 1


def test_more_requests_get_more_tasks(spark):
    requests = spark.range(400).select(F.col("id").cast("string").alias("request_key"), F.lit("u").alias("url"),
                                       F.lit(None).cast("map<string,string>").alias("params"))
    assert fetch.fetch_pages(requests, lambda url, params: (200, "{}")).rdd.getNumPartitions() == 400 // fetch.REQUESTS_PER_TASK + 1
