"""Jobs that request data from the remote feature service and store the raw responses.

The service's address is a parameter; the transport defaults to plain HTTP(S)
and can be replaced, for example by one that answers from recorded responses.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugework.operators import batches
from gaugework.schemas import READING_PAGES
from gaugework.sources import dimensions, fetch, tables
from gaugework.workspace import cut_lineage, job_dir


def _transport(base_url: str | None, transport: fetch.Transport | None) -> fetch.Transport:
    if base_url is None:
        raise ValueError("base_url of the feature service is required")
    return transport or fetch.HttpTransport()


def fetch_batches(spark: SparkSession, plan: DataFrame, path: str, base_url: str, transport: fetch.Transport,
                  limit: int = 10_000, backoff_seconds: float = 1.0,
                  filters: Mapping[str, str] | None = None) -> DataFrame:
    """Request every batch of ``plan`` (``batch_no``, ``batch_sites``, ``time_range``) and store
    every page attempt at ``path`` (overwriting) in the stored page layout; return it from storage.

    Fails, after the attempts are stored, if a batch ended without an answer.
    """
    requests = cut_lineage(fetch.reading_requests(plan, f"{base_url.rstrip('/')}/collections/daily/items", limit, filters))
    pages = fetch.as_reading_pages(fetch.fetch_pages(requests, transport, backoff_seconds=backoff_seconds), requests)
    pages.write.mode("overwrite").parquet(path)
    stored = spark.read.schema(READING_PAGES).parquet(path)
    fetch.require_complete(stored, "batch_no", ("page_id",))
    return stored


def fetch_readings(spark: SparkSession, root: str, base_url: str | None = None,
                   transport: fetch.Transport | None = None, as_of: str = "2025-10-01T00:00:00Z", days: int = 90,
                   batch_size: int = 25, limit: int = 10_000, backoff_seconds: float = 1.0,
                   output_dir: str | None = None, filters: Mapping[str, str] | None = None) -> DataFrame:
    """Daily values of every station batch over the trailing ``days`` before ``as_of``.

    The batches come from the station table of ``root``; every page attempt is
    stored (overwriting) in the stored page layout and returned from storage, ready
    for ``ingest_reading_pages``.
    """
    transport = _transport(base_url, transport)
    plan = batches.plan_fetch_batches(tables.stations(spark, root), batch_size, days, as_of)
    return fetch_batches(spark, plan, job_dir(spark, "fetched_pages", output_dir, root), base_url, transport,
                         limit, backoff_seconds, filters)


def fetch_dimensions(spark: SparkSession, root: str, base_url: str | None = None,
                     transport: fetch.Transport | None = None, refresh: bool = False,
                     filters: Mapping[str, Mapping[str, str]] | None = None, limit: int = 10_000,
                     backoff_seconds: float = 1.0, output_dir: str | None = None) -> DataFrame:
    """The station list and both code tables, fetched unless a complete stored copy exists.

    Returns one row per fetched record: its dimension, id and label (station name,
    parameter name or statistic description).
    """
    transport = _transport(base_url, transport)
    base = job_dir(spark, "dimensions", output_dir, root)
    stored = dimensions.fetch_dimensions(spark, base, transport, base_url, refresh, filters, limit, backoff_seconds)
    return (stored["stations"].select(F.lit("stations").alias("dimension"), F.col("properties.id").alias("id"),
                                      F.col("properties.monitoring_location_name").alias("label"))
            .unionByName(stored["parameters"].select(F.lit("parameters").alias("dimension"), "id",
                                                     F.col("parameter_name").alias("label")))
            .unionByName(stored["statistics"].select(F.lit("statistics").alias("dimension"), "id",
                                                     F.col("statistic_description").alias("label"))))
