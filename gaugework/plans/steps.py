"""Jobs for the single steps of the pipeline, each run over a data folder on its own.

The composite jobs in ``gaugework.plans.jobs`` chain these steps; here every
loader, projection, sort and column function is exposed as a job of
``(spark, root)`` over the stored tables, so each can be run, inspected and
tested in isolation.  All of them are narrow over the readings except where a
docstring names the aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugework.functions import (format_day, is_missing, is_zero, parse_instant, parse_time, parse_value,
                                 percentage, remove_token, round2, strip_space, time_range_string)
from gaugework.operators import batches, clean, quality, shape, summary
from gaugework.plans.inputs import cleaned, joined
from gaugework.plans.jobs import DEFAULT_TOKEN
from gaugework.schemas import RAW_READING_COLUMNS
from gaugework.sources import stations as station_io
from gaugework.sources import tables

TEXT_COLUMNS = tuple(c for c in RAW_READING_COLUMNS if c != "qualifier")


# --- loading -----------------------------------------------------------------------------

def load_observations_locations(spark: SparkSession, root: str) -> DataFrame:
    """The readings and the sites under their declared schemas, one above the other, with ``table`` naming the source."""
    readings = tables.readings(spark, root).withColumn("table", F.lit("readings"))
    sites = tables.stations(spark, root).withColumn("table", F.lit("stations"))
    return readings.unionByName(sites, allowMissingColumns=True)


def load_code_tables(spark: SparkSession, root: str) -> DataFrame:
    """Both code tables as stored, one above the other, with ``table`` naming the source."""
    params = tables.parameter_catalog(spark, root).withColumn("table", F.lit("parameter"))
    stats = tables.statistic_catalog(spark, root).withColumn("table", F.lit("statistic"))
    return params.unionByName(stats, allowMissingColumns=True)


def select_properties(spark: SparkSession, root: str) -> DataFrame:
    """Station attributes without the ``properties`` prefix; feature id and geometry dropped."""
    return station_io.flat_stations(tables.stations(spark, root))


# --- projections ---------------------------------------------------------------------------

SITE_SERIES_COLUMNS = ("id", "monitoring_location_id", "monitoring_location_name", "state_name",
                       "parameter_code", "time", "value")


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """The station-joined readings cut to the site-series columns, in that order."""
    return shape.project_columns(joined(spark, root), SITE_SERIES_COLUMNS)


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    """Parsed readings without ``qualifier``."""
    return shape.drop_columns(clean.parse_readings(tables.readings(spark, root)), ["qualifier"])


def rename_columns(spark: SparkSession, root: str, token: str = DEFAULT_TOKEN) -> DataFrame:
    """The site summary under its printed headers."""
    return shape.rename_columns(summary.site_summary(cleaned(spark, root), token), summary.DISPLAY_HEADERS)


# --- joins and group statistics ------------------------------------------------------------

def join_locations(spark: SparkSession, root: str) -> DataFrame:
    """Readings with six station attributes, unmatched readings kept (nothing written)."""
    return joined(spark, root)


def attach_latest(spark: SparkSession, root: str) -> DataFrame:
    """Per site and parameter name: unrounded statistics with the latest value and unit joined on."""
    clean_df = cleaned(spark, root)
    latest = summary.latest_per_series(clean_df).select(
        "site", "parameter", F.col("value").alias("most_recent_value"), "unit_of_measure")
    return summary.attach_latest(summary.series_summary_stats(clean_df), latest, ["site", "parameter"])


def site_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per station id: joined rows, parsed non-null, missing and zero counts."""
    return quality.site_quality_counts(tables.readings(spark, root), tables.stations(spark, root))


def site_quality_rates(spark: SparkSession, root: str) -> DataFrame:
    """The per-station counts with missing and zero percentages."""
    return quality.site_quality_rates(site_quality_counts(spark, root))


def distinct_codes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (code, label) pairs of both code tables, tagged by ``kind``."""
    params = clean.code_labels(tables.parameter_catalog(spark, root), "parameter_name")
    stats = clean.code_labels(tables.statistic_catalog(spark, root), "statistic_description")
    return (params.select(F.lit("parameter").alias("kind"), "id", F.col("parameter_name").alias("label"))
            .unionByName(stats.select(F.lit("statistic").alias("kind"), "id",
                                      F.col("statistic_description").alias("label"))))


# --- sorts ---------------------------------------------------------------------------------

def sort_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """The column null profile, most missing first, ties by column name."""
    profile = quality.null_profile(tables.readings(spark, root), tables.stations(spark, root))
    return profile.orderBy(F.desc("missing_count"), "column_name")


def sort_summary(spark: SparkSession, root: str, token: str = DEFAULT_TOKEN) -> DataFrame:
    """The site summary by full site name, then parameter."""
    return summary.site_summary(cleaned(spark, root), token).orderBy("rank")


def sort_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned readings in time order, undated last, ties by record id."""
    return shape.sort_by_time(cleaned(spark, root))


# --- column functions over the stored columns ------------------------------------------------

def to_trimmed_string(spark: SparkSession, root: str) -> DataFrame:
    """Every text column of the readings with surrounding white space removed."""
    return tables.readings(spark, root).select(*[strip_space(F.col(c).cast("string")).alias(c) for c in TEXT_COLUMNS])


def parse_time_column(spark: SparkSession, root: str) -> DataFrame:
    """Reading days as text and as a zone-free timestamp (null when unreadable)."""
    return tables.readings(spark, root).select(
        "id", F.col("time").alias("time_text"), parse_time("time").alias("time"))


def parse_utc_column(spark: SparkSession, root: str) -> DataFrame:
    """Modification instants as text and as a UTC timestamp (null when unreadable)."""
    return tables.readings(spark, root).select(
        "id", F.col("last_modified").alias("last_modified_text"), parse_instant("last_modified").alias("last_modified"))


def parse_number_column(spark: SparkSession, root: str) -> DataFrame:
    """Reading values as text and as a double (null when not a plain number)."""
    return tables.readings(spark, root).select(
        "id", F.col("value").alias("value_text"), parse_value("value").alias("value"))


def round_half_even(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned values next to their two-place half-to-even rounding."""
    return cleaned(spark, root).select("id", "value", round2(F.col("value")).alias("value_2dp"))


def parameter_share(spark: SparkSession, root: str) -> DataFrame:
    """Per parameter code: readings and their percentage of all readings.

    The readings collapse to one row per code first (map-side combined); the
    grand total is then a window sum over those few rows, not over the readings.
    """
    per_code = tables.readings(spark, root).groupBy("parameter_code").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return per_code.select("parameter_code", "rows", percentage(F.col("rows"), total).alias("pct_of_rows"))


def null_zero_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per reading: whether the parsed value is missing and whether it is zero."""
    value = parse_value("value")
    return tables.readings(spark, root).select(
        "id", "value", is_missing(value).alias("is_missing"), is_zero(value).alias("is_zero"))


def format_date(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned reading days formatted as ``yyyy-MM-dd``."""
    return cleaned(spark, root).select("id", "time", format_day(F.col("time")).alias("day"))


def shorten_site_name(spark: SparkSession, root: str, token: str = DEFAULT_TOKEN) -> DataFrame:
    """Station names with every literal ``token`` removed."""
    flat = station_io.flat_stations(tables.stations(spark, root))
    return flat.select("id", "monitoring_location_name",
                       remove_token(F.col("monitoring_location_name"), token).alias("short_name"))


def time_range_string_of_data(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    """The request range ``start/end`` ending at the newest modification instant in the readings."""
    newest = tables.readings(spark, root).agg(F.max(parse_instant("last_modified")).alias("as_of"))
    return newest.select("as_of", time_range_string(F.col("as_of"), days).alias("time_range"))


def join_ids(spark: SparkSession, root: str, batch_size: int = 25) -> DataFrame:
    """Per request batch: its station ids comma-joined in first-seen order."""
    ids = batches.dedupe_keep_first(batches.extract_location_ids(tables.stations(spark, root)))
    with_batch = ids.withColumn("batch_no", F.floor(F.col("seq") / F.lit(batch_size)).cast("long"))
    return batches.batch_id_lists(with_batch)


# --- composites ----------------------------------------------------------------------------

def clean_observations(spark: SparkSession, root: str) -> DataFrame:
    """The sixteen-column cleaned table as a plan, without storing it."""
    return cleaned(spark, root)
