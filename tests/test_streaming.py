"""Streaming jobs: several micro-batches, a stop midway and a restart give the batch result."""

from __future__ import annotations

import tempfile

import pytest

from gaugework.plans import jobs
from gaugework.streaming import jobs as stream_jobs
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir


def split_table(spark, root: str, name: str, parts: int, order: str | None = None) -> tuple[str, list[str]]:
    """Copy a stored table into ``parts`` files in a fresh folder; returns the folder and files."""
    src = spark.read.parquet(f"{root}/{name}.parquet")
    if order:
        src = src.repartitionByRange(parts, order).sortWithinPartitions(order)
    else:
        src = src.repartition(parts)
    staging = tempfile.mkdtemp(prefix="gaugework-test-split-")
    src.write.mode("overwrite").parquet(staging)
    import glob
    files = sorted(glob.glob(f"{staging}/part-*.parquet"))
    return staging, files


def feed(files: list[str], target: str) -> None:
    """Make ``files`` appear in ``target`` one by one (hard links keep it cheap)."""
    import os

    for f in files:
        os.link(f, os.path.join(target, os.path.basename(f)))


CASES = [
    ("stream_site_quality", "daily_readings", None, lambda s, r, o: jobs.profile_observations(s, r, output_dir=o)),
    ("stream_latest_per_series", "daily_readings", None, lambda s, r, o: jobs.latest_per_series(s, r)),
    ("stream_daily_counts", "daily_readings", None, None),
    ("stream_ingest_pages", "reading_pages", "fetched_at", lambda s, r, o: jobs.ingest_reading_pages(s, r, output_dir=o)),
    ("stream_merge_revisions", "reading_pages", "fetched_at", lambda s, r, o: jobs.merge_revisions(s, r)),
]


@pytest.mark.parametrize("name,table,order,batch_job", CASES)
def test_stream_with_restart_equals_batch(spark, name, table, order, batch_job):
    root = data_dir("sf0.01")
    _, files = split_table(spark, root, table, 4, order)
    source = tempfile.mkdtemp(prefix="gaugework-test-source-")
    out = tempfile.mkdtemp(prefix="gaugework-test-stream-")
    job = getattr(stream_jobs, name)
    feed(files[:2], source)
    job(spark, root, source=source, output_dir=out)
    feed(files[2:], source)
    result = spark_rows(job(spark, root, source=source, output_dir=out))
    once = spark_rows(getattr(stream_jobs, name)(spark, root, output_dir=tempfile.mkdtemp()))
    assert_same(result, once)
    if batch_job is not None:
        assert_same(result, spark_rows(batch_job(spark, root, tempfile.mkdtemp())))
