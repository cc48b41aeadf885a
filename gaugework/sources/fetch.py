"""Fetching pages from the remote feature service on the executors.

A fetch is planned as a table of requests, one row per request, and run with
``mapInPandas``: the request table is hash-partitioned on its key so requests
spread over the executors and each runs in exactly one task.  A request
follows the ``next`` links of its pages one after another.  Every attempt is
kept as a row, so the stored responses show failures as well as successes: an
attempt that gets HTTP 429 or a 5xx status, or no answer at all (status 0), is
retried after an exponentially growing pause, up to ``max_attempts`` attempts;
any other status ends the request.

The transport is a plain callable ``(url, params) -> (status, body)``, so the
same code runs against the live service (``HttpTransport``) or a recorded one.
It must be picklable, since it travels to the executors with the task.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Transport = Callable[[str, "Mapping[str, str] | None"], "tuple[int, str | None]"]

RESPONSES = T.StructType([
    T.StructField("request_key", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

REQUESTS_PER_TASK = 20
RETRY_STATUSES = frozenset({0, 429, 500, 502, 503, 504})


class HttpTransport:
    """GET with query parameters over HTTP(S); status 0 and no body when nothing answers."""

    def __init__(self, timeout_seconds: float = 60.0, headers: Mapping[str, str] | None = None):
        self.timeout_seconds = timeout_seconds
        self.headers = dict(headers or {"Accept": "application/geo+json"})

    def __call__(self, url: str, params: Mapping[str, str] | None) -> tuple[int, str | None]:
        full = f"{url}?{urllib.parse.urlencode(params)}" if params else url
        request = urllib.request.Request(full, headers=self.headers)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return 0, None


def next_link(body: str | None) -> str | None:
    """The ``href`` of the first ``next`` link of a page, or None (also for unreadable bodies)."""
    if not body:
        return None
    try:
        links = json.loads(body).get("links") or []
    except (ValueError, AttributeError):
        return None
    for link in links:
        if isinstance(link, dict) and link.get("rel") == "next" and link.get("href"):
            return link["href"]
    return None


def _run_requests(transport: Transport, max_attempts: int, backoff_seconds: float):
    def attempts(key: str, url: str, params: dict | None) -> Iterator[tuple]:
        """Every attempt for every page of one request, until no ``next`` link follows."""
        seen, page = set(), 0
        while url:
            if url in seen and params is None:
                raise RuntimeError(f"request {key}: the service links back to {url}")
            seen.add(url)
            for attempt in range(max_attempts):
                status, body = transport(url, params)
                yield (key, page, attempt, url, dt.datetime.now(dt.timezone.utc), int(status), body)
                if status not in RETRY_STATUSES:
                    break
                if attempt + 1 < max_attempts:
                    time.sleep(backoff_seconds * (2 ** attempt))
            if status != 200:
                return
            url, params, page = next_link(body), None, page + 1

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for key, url, params in zip(frame["request_key"], frame["url"], frame["params"]):
                for row in attempts(key, url, dict(params) if params is not None else None):
                    yield pd.DataFrame([row], columns=RESPONSES.fieldNames())
    return run


def fetch_pages(requests: DataFrame, transport: Transport, max_attempts: int = 4, backoff_seconds: float = 1.0,
                partitions: int | None = None) -> DataFrame:
    """Every page attempt of every request in ``requests`` (``request_key``, ``url``, ``params``).

    ``params`` is a ``map<string,string>`` of query parameters for the first page;
    later pages use the ``next`` link as given.  The result is lazy: the requests
    run when it is written, which should be once.  Check the stored attempts with
    ``require_complete``.  Unless ``partitions`` is given, a task gets about ``REQUESTS_PER_TASK``
    requests, so that tasks stay short however many requests there are.
    """
    n = partitions or max(requests.sparkSession.sparkContext.defaultParallelism, requests.count() // REQUESTS_PER_TASK + 1)
    dealt = requests.select("request_key", "url", "params").repartition(n, "request_key")
    return dealt.mapInPandas(_run_requests(transport, max_attempts, backoff_seconds), RESPONSES)


def require_complete(attempts: DataFrame, key: str = "request_key", order: tuple[str, ...] = ("page_no", "attempt")) -> None:
    """Raises if a request ended without an answer, naming up to twenty such requests."""
    last = attempts.groupBy(key).agg(F.max_by("http_status", F.struct(*order)).alias("status"))
    failed = last.where("status != 200").orderBy(key).limit(20).collect()
    if failed:
        raise RuntimeError("requests without an answer: " + ", ".join(f"{r[0]} (status {r[1]})" for r in failed))


def reading_requests(plan: DataFrame, base_url: str, limit: int = 10_000,
                     filters: Mapping[str, str] | None = None) -> DataFrame:
    """One daily-values request per planned batch: its station ids and shared time range.

    ``filters`` are further query parameters, such as ``{"parameter_code": "00060"}``.
    """
    batches = plan.select("batch_no", "batch_sites", "time_range").distinct()
    params = F.create_map(F.lit("monitoring_location_id"), F.col("batch_sites"), F.lit("time"), F.col("time_range"),
                          F.lit("limit"), F.lit(str(limit)), F.lit("f"), F.lit("json"),
                          *[F.lit(x) for item in (filters or {}).items() for x in item])
    return batches.select(F.col("batch_no").cast("string").alias("request_key"), "batch_no", "batch_sites",
                          "time_range", F.lit(base_url).alias("url"), params.alias("params"))


def as_reading_pages(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Responses in the stored page layout: page id, batch, page, request ids and range, status, body."""
    req = requests.select("request_key", F.col("batch_no").cast("int").alias("batch_no"),
                          F.col("batch_sites").alias("request_sites"), "time_range")
    joined = responses.join(req, "request_key")
    page_id = (F.col("batch_no").cast("long") * 1_000_000 + F.col("page_no") * 100 + F.col("attempt"))
    return joined.select(page_id.alias("page_id"), "batch_no", "page_no", "request_sites", "time_range",
                         "fetched_at", "http_status", "body")


def page_features(responses: DataFrame, feature_schema: T.StructType) -> DataFrame:
    """The features of every successful page, parsed with ``feature_schema``, keyed by request.

    A page that is not JSON, or has no feature list, contributes nothing.
    """
    env = F.from_json("body", T.StructType([T.StructField("features", T.ArrayType(T.StringType()))]))
    ok = responses.where(F.col("http_status") == 200).select("request_key", env.alias("_e"))
    features = ok.select("request_key", F.explode("_e.features").alias("_f"))
    return features.select("request_key", F.from_json("_f", feature_schema).alias("feature"))
