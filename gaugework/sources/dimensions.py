"""The station list and both code tables, fetched from the feature service and cached.

Each dimension is one request (paged through its ``next`` links) against its
collection.  The raw responses are stored, the features are parsed into the
same layout as the stored input tables, and each table is kept until a refresh
is asked for: a dimension whose stored copy is complete is not requested again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugework.schemas import PARAMETER_CATALOG, POINT, STATION_FEATURES, STATION_PROPERTIES, STATISTIC_CATALOG
from gaugework.sources import fetch
from gaugework.sources.stations import is_complete

# Dimension name -> collection of the feature service that holds it.
COLLECTIONS = {"stations": "monitoring-locations", "parameters": "parameter-codes", "statistics": "statistic-codes"}

TABLE_LAYOUTS = {"stations": STATION_FEATURES, "parameters": PARAMETER_CATALOG, "statistics": STATISTIC_CATALOG}


def _feature_schema(name: str) -> T.StructType:
    if name == "stations":
        props = STATION_PROPERTIES
    else:
        props = T.StructType([f for f in TABLE_LAYOUTS[name].fields])
    return T.StructType([T.StructField("id", T.StringType()), T.StructField("properties", props),
                         T.StructField("geometry", POINT)])


def dimension_requests(spark: SparkSession, base_url: str, names: list[str],
                       filters: Mapping[str, Mapping[str, str]] | None = None, limit: int = 10_000) -> DataFrame:
    """One request per dimension: ``{base_url}/collections/{collection}/items`` with its filters."""
    filters = filters or {}
    rows = [(name, f"{base_url.rstrip('/')}/collections/{COLLECTIONS[name]}/items",
             {"limit": str(limit), "f": "json", **dict(filters.get(name, {}))}) for name in names]
    return spark.createDataFrame(rows, "request_key string, url string, params map<string,string>")


def dimension_table(responses: DataFrame, name: str) -> DataFrame:
    """The features of one dimension's responses in the stored table layout."""
    features = fetch.page_features(responses.where(F.col("request_key") == name), _feature_schema(name))
    if name == "stations":
        return features.select(F.col("feature.id").alias("feature_id"), F.col("feature.properties").alias("properties"),
                               F.col("feature.geometry").alias("geometry"))
    layout = TABLE_LAYOUTS[name]
    code = F.coalesce(F.col("feature.properties.id"), F.col("feature.id")).alias("id")
    return features.select(code, *[F.col(f"feature.properties.{f.name}").alias(f.name)
                                   for f in layout.fields if f.name != "id"])


def fetch_dimensions(spark: SparkSession, base: str, transport: fetch.Transport, base_url: str,
                     refresh: bool = False, filters: Mapping[str, Mapping[str, str]] | None = None,
                     limit: int = 10_000, backoff_seconds: float = 1.0) -> dict[str, DataFrame]:
    """Fetch the dimensions not yet stored under ``base`` (all of them on ``refresh``);
    return every dimension table read from storage."""
    wanted = [n for n in COLLECTIONS if refresh or not is_complete(spark, f"{base}/{n}")]
    if wanted:
        requests = dimension_requests(spark, base_url, wanted, filters, limit)
        fetch.fetch_pages(requests, transport, backoff_seconds=backoff_seconds).write.mode("overwrite").parquet(f"{base}/responses")
        stored = spark.read.schema(fetch.RESPONSES).parquet(f"{base}/responses")
        fetch.require_complete(stored)
        for name in wanted:
            dimension_table(stored, name).write.mode("overwrite").parquet(f"{base}/{name}")
    return {n: spark.read.schema(TABLE_LAYOUTS[n]).parquet(f"{base}/{n}") for n in COLLECTIONS}
