"""Streaming jobs over the stored tables of a data folder.

Every job takes ``(spark, root)`` like the batch jobs, streams the input table
to the end (``availableNow``), and returns the result read from its output
folder.  Running a job again with the same folders resumes from its checkpoint:
files already seen are skipped and the returned result is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugework.functions import parse_time, parse_value, percentage, round2
from gaugework.operators import clean, quality, revisions
from gaugework.operators.joins import lookup_side
from gaugework.schemas import RAW_READING_COLUMNS, RAW_READINGS, READING_PAGES
from gaugework.sources import pages as page_io
from gaugework.sources import tables
from gaugework.sources.versions import current_table, replace_table
from gaugework.streaming.io import file_stream, read_batches, replace_rows, run_to_end, write_batch
from gaugework.workspace import job_dir

SITE_ID = "monitoring_location_id"


def _dirs(spark: SparkSession, job: str, root: str, output_dir: str | None) -> tuple[str, str]:
    base = job_dir(spark, job, output_dir, root)
    return f"{base}/checkpoint", f"{base}/output"


# --- readings and reporting stations per parameter and day ----------------------------

DAILY_COUNT_STATE = T.StructType([
    T.StructField("parameter_code", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField(SITE_ID, T.StringType()), T.StructField("rows", T.LongType()),
])


def stream_daily_counts(spark: SparkSession, root: str, source: str | None = None,
                        output_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings and distinct reporting stations per parameter code and day, kept current.

    The stream keeps a running count per (code, day, station) in its state store;
    the result sums those counts per (code, day) and counts their stations.
    """
    checkpoint, out = _dirs(spark, "stream_daily_counts", root, output_dir)
    stream = file_stream(spark, source or tables.table_path(root, "daily_readings"), RAW_READINGS,
                         max_files_per_trigger)
    counts = (stream.select("parameter_code", F.to_date(parse_time("time")).alias("day"), SITE_ID)
              .where(F.col("day").isNotNull())
              .groupBy("parameter_code", "day", SITE_ID).agg(F.count(F.lit(1)).alias("rows")))
    run_to_end(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
               .foreachBatch(lambda df, _: replace_rows(df, out, ["parameter_code", "day", SITE_ID])))
    state = current_table(spark, out, DAILY_COUNT_STATE)
    return state.groupBy("parameter_code", "day").agg(
        F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("stations"))


# --- running data-quality counts per station ------------------------------------------

SITE_QUALITY_STATE = T.StructType([
    T.StructField(SITE_ID, T.StringType()), T.StructField("_rows", T.LongType()),
    T.StructField("_nonnull", T.LongType()), T.StructField("_zeros", T.LongType()),
])


def stream_site_quality(spark: SparkSession, root: str, source: str | None = None,
                        output_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-station quality counts; the result equals the batch quality profile."""
    checkpoint, out = _dirs(spark, "stream_site_quality", root, output_dir)
    stream = file_stream(spark, source or tables.table_path(root, "daily_readings"), RAW_READINGS,
                         max_files_per_trigger)
    value = parse_value("value")
    counts = stream.groupBy(SITE_ID).agg(
        F.count(F.lit(1)).alias("_rows"), F.count(value).alias("_nonnull"), F.count_if(value == 0).alias("_zeros"))
    run_to_end(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
               .foreachBatch(lambda df, _: replace_rows(df, out, [SITE_ID])))
    per_site = current_table(spark, out, SITE_QUALITY_STATE)
    side = lookup_side(quality.station_multiplicity(tables.stations(spark, root)))
    j = per_site.join(side, per_site[SITE_ID].eqNullSafe(side["_sid"]), "left")
    k = F.coalesce(F.col("_k"), F.lit(1))
    out_df = j.select(
        SITE_ID, (F.col("_rows") * k).alias("total_rows"), (F.col("_nonnull") * k).alias("total_non_null_obs"),
        ((F.col("_rows") - F.col("_nonnull")) * k).alias("missing_value_count"),
        (F.col("_zeros") * k).alias("zero_value_count"))
    return out_df.withColumns({
        "missing_pct": round2(percentage(F.col("missing_value_count"), F.col("total_rows"))),
        "zero_pct": round2(percentage(F.col("zero_value_count"), F.col("total_non_null_obs"))),
    })


# --- latest cleaned reading per site and parameter ------------------------------------

LATEST_STATE = T.StructType([
    T.StructField("site", T.StringType()), T.StructField("parameter", T.StringType()),
    T.StructField("_r", T.StructType([
        T.StructField("id", T.StringType()), T.StructField("time", T.TimestampNTZType()),
        T.StructField("value", T.DoubleType()), T.StructField("unit_of_measure", T.StringType()),
        T.StructField("statistic_id", T.StringType())])),
    T.StructField("_o", T.StructType([
        T.StructField("undated", T.BooleanType()), T.StructField("time", T.TimestampNTZType()),
        T.StructField("id", T.StringType()), T.StructField("last_modified", T.TimestampType()),
        T.StructField("value", T.DoubleType()), T.StructField("unit_of_measure", T.StringType()),
        T.StructField("statistic_id", T.StringType())])),
])


def stream_latest_per_series(spark: SparkSession, root: str, source: str | None = None,
                             output_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The latest cleaned reading per site and parameter, kept current as readings arrive.

    Readings are cleaned against the fixed station and code tables inside the
    stream; state keeps, per site and parameter, the row that is latest so far and
    its ordering key, so a late row that is latest still wins.
    """
    checkpoint, out = _dirs(spark, "stream_latest_per_series", root, output_dir)
    stream = file_stream(spark, source or tables.table_path(root, "daily_readings"), RAW_READINGS,
                         max_files_per_trigger)
    cleaned = clean.clean_readings(stream, tables.stations(spark, root), tables.parameter_catalog(spark, root),
                                   tables.statistic_catalog(spark, root))
    order = F.struct(F.col("time").isNull().alias("undated"), "time", "id", "last_modified", "value",
                     "unit_of_measure", "statistic_id")
    row = F.struct("id", "time", "value", "unit_of_measure", "statistic_id")
    latest = (cleaned.where(F.col("monitoring_location_name").isNotNull() & F.col("parameter_name").isNotNull())
              .groupBy(F.col("monitoring_location_name").alias("site"), F.col("parameter_name").alias("parameter"))
              .agg(F.max_by(row, order).alias("_r"), F.max(order).alias("_o")))
    run_to_end(latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
               .foreachBatch(lambda df, _: replace_rows(df, out, ["site", "parameter"])))
    return latest_result(spark, out)


def latest_result(spark: SparkSession, out: str) -> DataFrame:
    """The current result table of ``stream_latest_per_series``."""
    return current_table(spark, out, LATEST_STATE).select("site", "parameter", "_r.id", "_r.time", "_r.value", "_r.unit_of_measure", "_r.statistic_id")


# --- ingesting response pages exactly once ---------------------------------------------

def _ingest_batch(out: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(page_io.ingest_reading_pages(batch), f"{out}/readings", batch_id)
        write_batch(page_io.page_problems(batch), f"{out}/quarantined_pages", batch_id)
    return run


PAGE_READING_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("pos", T.IntegerType()),
    T.StructField("feature_id", T.StringType()), *RAW_READINGS.fields,
])


def stream_ingest_pages(spark: SparkSession, root: str, source: str | None = None,
                        output_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parsed raw readings of arriving pages, appended exactly once per page.

    Unusable pages go to a quarantine table as they arrive.  Each micro-batch
    writes to its own batch folder, so a replayed batch replaces its earlier
    attempt instead of appending again.
    """
    checkpoint, out = _dirs(spark, "stream_ingest_pages", root, output_dir)
    stream = file_stream(spark, source or tables.table_path(root, "reading_pages"), READING_PAGES,
                         max_files_per_trigger)
    run_to_end(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_ingest_batch(out)))
    return read_batches(spark, f"{out}/readings", PAGE_READING_SCHEMA).drop("batch_id")


# --- upserting page versions into the stored readings --------------------------------

MERGE_CANDIDATES = T.StructType([
    *RAW_READINGS.fields, T.StructField("source", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page_id", T.LongType()), T.StructField("pos", T.IntegerType()),
])


def stream_merge_revisions(spark: SparkSession, root: str, source: str | None = None,
                           output_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored readings kept current by upserting each arriving page's versions by id.

    Every micro-batch replaces the stored table by its merge with the batch.  The merge keeps
    what decided for a version, so batch boundaries, replays and restarts do not change it.
    """
    checkpoint, out = _dirs(spark, "stream_merge_revisions", root, output_dir)

    def merged_so_far(session: SparkSession) -> DataFrame | None:
        stored = current_table(session, out, MERGE_CANDIDATES)
        return stored if stored.limit(1).count() else None

    def upsert(batch: DataFrame, _: int) -> None:
        session = batch.sparkSession
        arriving = revisions.page_candidates(page_io.page_readings_with_fetch(batch))
        # The first batch is merged with the readings as they are, which saves a merge of their own.
        before = merged_so_far(session) or revisions.stored_candidates(tables.readings(session, root))
        replace_table(revisions.current_versions(before.unionByName(arriving)), out)

    stream = file_stream(spark, source or tables.table_path(root, "reading_pages"), READING_PAGES,
                         max_files_per_trigger)
    run_to_end(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert))
    if merged_so_far(spark) is None:  # no page has arrived yet
        replace_table(revisions.current_versions(revisions.stored_candidates(tables.readings(spark, root))), out)
    return current_table(spark, out, MERGE_CANDIDATES).select(*RAW_READING_COLUMNS, "source")
