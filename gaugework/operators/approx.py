"""Counters for very large readings tables: distinct stations and hot stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugework.workspace import cut_lineage


def approx_distinct_sites(readings: DataFrame, log_size: int = 14) -> DataFrame:
    """Per parameter code: estimated distinct stations and exact row count, in one pass.

    A theta sketch is exact until it holds ``2 ** log_size`` stations and stays within about
    one percent beyond.
    """
    sketch = F.expr(f"theta_sketch_agg(monitoring_location_id, {log_size})")
    return (readings.groupBy("parameter_code").agg(sketch.alias("_sketch"), F.count(F.lit(1)).alias("rows"))
            .select("parameter_code", F.expr("theta_sketch_estimate(_sketch)").cast("long").alias("stations_estimate"), "rows"))


def approx_busiest_sites(readings: DataFrame, min_share: float = 0.0095) -> DataFrame:
    """Stations holding at least ``min_share`` of all readings, from one count per station."""
    counts = cut_lineage(readings.groupBy("monitoring_location_id").agg(F.count(F.lit(1)).alias("n")))
    rows = counts.agg(F.sum("n")).first()[0] or 1
    return (counts.select("monitoring_location_id", (F.col("n") / F.lit(rows)).alias("share_estimate"))
            .where(F.col("share_estimate") >= min_share))
