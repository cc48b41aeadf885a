"""How much data jobs move: plans and files that keep large tables within bounds."""

from __future__ import annotations

import glob
import gzip

import pytest
from pyspark.sql import functions as F
from gaugework.plans import jobs
from gaugework.schemas import  TABLE_SCHEMAS
from gaugework.streaming import jobs as stream_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _readings(spark, rows: int):
    """Made-up readings of one station and parameter, one a day."""
    day = F.date_format(F.date_add(F.lit("2024-01-01"), F.col("id").cast("int")), "yyyy-MM-dd")
    return spark.range(rows).select(
        F.concat(F.lit("r"), "id").alias("id"), F.lit("S-1").alias("monitoring_location_id"), F.lit("00071").alias("parameter_code"),
        F.lit("10003").alias("statistic_id"), day.alias("time"), F.lit("1.5").alias("value"), F.lit("m").alias("unit_of_measure"),
        F.lit("Approved").alias("approval_status"), F.lit(None).cast("array<string>").alias("qualifier"),
        F.lit("2025-01-01T00:00:00Z").alias("last_modified"))


def _stored(spark, root: str, readings) -> None:
    readings.write.parquet(f"{root}/daily_readings.parquet")
    for name in ("station_features", "parameter_catalog", "statistic_catalog", "reading_pages"):
        spark.createDataFrame([], TABLE_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")


def test_stream_merges_the_stored_readings_once(spark, out_dir):
    _stored(spark, out_dir, _readings(spark, 40))
    # One made-up page that revises a reading.
    body = '{"features": [{"id": "r0", "properties": {"id": "r0", "value": "2", "last_modified": "2025-02-01T00:00:00Z"}}]}'
    spark.createDataFrame([(1, body)], "page_id long, body string").select(*[
        F.col(f.name) if f.name in ("page_id", "body") else F.lit({"http_status": 200}.get(f.name)).cast(f.dataType).alias(f.name)
        for f in TABLE_SCHEMAS["reading_pages"]]).write.mode("overwrite").parquet(f"{out_dir}/reading_pages.parquet")
    merged = stream_jobs.stream_merge_revisions(spark, out_dir, output_dir=f"{out_dir}/out")
    assert {r["id"]: r["value"] for r in merged.collect()} == {"r0": "2"} | {f"r{i}": "1.5" for i in range(1, 40)}
    assert len(glob.glob(f"{out_dir}/out/stream_merge_revisions/output/version=*")) == 1
