"""Batch jobs over a data folder holding the stored tables.

Each job takes ``(spark, root)`` where ``root`` is the folder of the stored
Parquet tables, plus keyword parameters whose defaults are the documented run's.
Jobs that must leave outputs behind write them under ``output_dir`` (default: a
folder beside the session's shared checkpoint folder) and return what they wrote,
read back, so that the returned plan starts from the stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugework.operators import (approx, batches, clean, compare, identity, quality, revisions, series,
                                 summary)
from gaugework.operators.joins import fits_broadcast
from gaugework.plans.inputs import cleaned, joined
from gaugework.plans.layers import store_clean
from gaugework.schemas import CLEAN_READINGS, RAW_READING_COLUMNS
from gaugework.sources import pages as page_io
from gaugework.sources import sinks, stations as station_io, tables, versions
from gaugework.workspace import job_dir

DEFAULT_TOKEN = ", NM"
DEFAULT_PARAM1 = "Discharge"
DEFAULT_PARAM2 = "Temperature, water"


# --- joining and cleaning -----------------------------------------------------------

def join_stations(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Readings with six station attributes, also written as CSV with a header."""
    out = joined(spark, root)
    sinks.write_csv(out, job_dir(spark, "joined_csv", output_dir, root))
    return out


def parse_readings(spark: SparkSession, root: str) -> DataFrame:
    return clean.parse_readings(tables.readings(spark, root))


def drop_null_values(spark: SparkSession, root: str) -> DataFrame:
    return clean.drop_null_values(clean.parse_readings(tables.readings(spark, root)))


def join_parameter_names(spark: SparkSession, root: str) -> DataFrame:
    return clean.join_parameter_names(tables.readings(spark, root), tables.parameter_catalog(spark, root))


def join_statistic_names(spark: SparkSession, root: str) -> DataFrame:
    return clean.join_statistic_names(tables.readings(spark, root), tables.statistic_catalog(spark, root))


def clean_readings(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """The cleaned table, validated, stored by month and as CSV, returned from storage."""
    readings, stations = tables.readings(spark, root), tables.stations(spark, root)
    # Readings are dealt out before they get their labels if no join moves them again.
    early = fits_broadcast(stations)
    typed = clean.typed_readings(readings)
    labelled = clean.label_readings(sinks.dealt_by_time(typed, readings.count()) if early else typed, stations,
                                    tables.parameter_catalog(spark, root), tables.statistic_catalog(spark, root))
    return store_clean(labelled if early else sinks.dealt_by_time(labelled, readings.count()),
                       job_dir(spark, "clean_readings", output_dir, root),
                       job_dir(spark, "clean_readings_csv", output_dir, root))


# --- summaries -----------------------------------------------------------------------

def site_summary(spark: SparkSession, root: str, token: str = DEFAULT_TOKEN) -> DataFrame:
    return summary.site_summary(cleaned(spark, root), token)


def report_totals(spark: SparkSession, root: str, token: str = DEFAULT_TOKEN) -> DataFrame:
    return summary.report_totals(summary.site_summary(cleaned(spark, root), token))


def latest_per_series(spark: SparkSession, root: str) -> DataFrame:
    return summary.latest_per_series(cleaned(spark, root))


def series_unit(spark: SparkSession, root: str) -> DataFrame:
    return summary.series_unit(cleaned(spark, root))


def series_statistics(spark: SparkSession, root: str) -> DataFrame:
    return summary.series_statistics(cleaned(spark, root))


def monthly_rollup(spark: SparkSession, root: str) -> DataFrame:
    return summary.monthly_rollup(cleaned(spark, root))


def state_parameter_summary(spark: SparkSession, root: str) -> DataFrame:
    return summary.state_parameter_summary(cleaned(spark, root))


def trailing_window(spark: SparkSession, root: str, as_of: str = "2025-09-30 00:00:00", days: int = 90) -> DataFrame:
    return clean.trailing_window(cleaned(spark, root), as_of, days)


def trailing_summary(spark: SparkSession, root: str, as_of: str = "2025-09-30 00:00:00", days: int = 90,
                     token: str = DEFAULT_TOKEN) -> DataFrame:
    """The site summary of the trailing window only, as the documented run reports it."""
    return summary.site_summary(clean.trailing_window(cleaned(spark, root), as_of, days), token)


def current_summary(spark: SparkSession, root: str, token: str = DEFAULT_TOKEN) -> DataFrame:
    """The site summary over the current version of every record."""
    current = revisions.latest_revision(tables.readings(spark, root)).select(*RAW_READING_COLUMNS)
    return summary.site_summary(cleaned(spark, root, current), token)


def value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return series.value_quantiles(cleaned(spark, root))


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return series.approx_value_quantiles(cleaned(spark, root))


# --- quality --------------------------------------------------------------------------

def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_profile(tables.readings(spark, root), tables.stations(spark, root))


def count_sites(spark: SparkSession, root: str) -> DataFrame:
    return quality.count_sites(tables.readings(spark, root))


def profile_observations(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Per-station quality profile; the column profile, distinct station count and the
    twenty stations with most zeros are written beside it."""
    readings, stations = tables.readings(spark, root), tables.stations(spark, root)
    profile = quality.profile_observations(readings, stations)
    base = job_dir(spark, "profile", output_dir, root)
    sinks.write_parquet(profile, f"{base}/site_profile")
    stored = spark.read.parquet(f"{base}/site_profile")
    sinks.write_parquet(quality.null_profile(readings, stations), f"{base}/null_profile")
    sinks.write_parquet(quality.count_sites(readings), f"{base}/count_sites")
    sinks.write_parquet(quality.top_zero_sites(stored), f"{base}/top_zero_sites")
    return stored


def top_zero_sites(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return quality.top_zero_sites(
        quality.profile_observations(tables.readings(spark, root), tables.stations(spark, root)), n)


def unit_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.unit_conflicts(tables.readings(spark, root))


def unmatched_sites(spark: SparkSession, root: str) -> DataFrame:
    return quality.unmatched_sites(tables.readings(spark, root), tables.stations(spark, root))


def unmatched_codes(spark: SparkSession, root: str) -> DataFrame:
    return quality.unmatched_codes(tables.readings(spark, root), tables.parameter_catalog(spark, root),
                                   tables.statistic_catalog(spark, root))


def duplicate_station_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_station_ids(tables.stations(spark, root))


def qualifier_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.qualifier_profile(tables.readings(spark, root))


def approval_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return quality.approval_breakdown(cleaned(spark, root))


def site_parameter_matrix(spark: SparkSession, root: str) -> DataFrame:
    return quality.site_parameter_matrix(tables.readings(spark, root))


def stations_by_area(spark: SparkSession, root: str) -> DataFrame:
    return quality.stations_by_area(station_io.flat_stations(tables.stations(spark, root)))


def quarantine_unparseable(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Readings with a missing or unreadable value or day, written to their own table;
    the readable rows are written as the table that goes on to cleaning."""
    readings = tables.readings(spark, root)
    base = job_dir(spark, "quarantine", output_dir, root)
    sinks.write_parquet(clean.quarantine_unparseable(readings), f"{base}/quarantined")
    sinks.write_parquet(clean.readable_readings(readings), f"{base}/readable")
    return spark.read.parquet(f"{base}/quarantined")


def range_validation(spark: SparkSession, root: str, bounds: dict | None = None,
                     output_dir: str | None = None) -> DataFrame:
    """Cleaned readings outside physical bounds, written to a quarantine table; the rest
    are written as the validated table."""
    bounds = bounds if bounds is not None else DEFAULT_BOUNDS
    flags = clean.range_flags(cleaned(spark, root), bounds)
    base = job_dir(spark, "range_validation", output_dir, root)
    sinks.write_parquet(flags.where(F.col("reason").isNotNull())
                        .select("id", "monitoring_location_id", "parameter_code", "time", "value", "reason"),
                        f"{base}/flagged")
    sinks.write_parquet(flags.where(F.col("reason").isNull()).drop("reason"), f"{base}/validated")
    return spark.read.parquet(f"{base}/flagged")


# Physical bounds per parameter code: discharge is never negative, water temperature
# stays within -5 and 50 degrees Celsius.
DEFAULT_BOUNDS = {"00071": (0.0, None), "00012": (-5.0, 50.0)}


def filter_by_attributes(spark: SparkSession, root: str, allowed: dict | None = None) -> DataFrame:
    allowed = allowed if allowed is not None else {"state_name": ["New Mexico"], "parameter_code": ["00071", "00012"]}
    return clean.filter_by_attributes(cleaned(spark, root), allowed)


def filter_series(spark: SparkSession, root: str, site: str | None = None,
                  parameter: str = DEFAULT_PARAM1, station_id: str = "HWB-00000001") -> DataFrame:
    """One site's readings of one parameter; without ``site`` the name of the first stored
    feature of ``station_id`` is used."""
    if site is None:
        ordered = batches.with_stored_order(tables.stations(spark, root))
        first = (ordered.where(F.col("properties.id") == station_id)
                 .orderBy("_file", "_row").select("properties.monitoring_location_name").limit(1).collect())
        site = first[0][0] if first else None
    if site is None:
        return cleaned(spark, root).limit(0)
    return clean.filter_series(cleaned(spark, root), site, parameter)


# --- comparisons ----------------------------------------------------------------------

def sites_for_parameter(spark: SparkSession, root: str, parameter: str = DEFAULT_PARAM1) -> DataFrame:
    return compare.sites_for_parameter(cleaned(spark, root), parameter)


def sites_with_both(spark: SparkSession, root: str, param1: str = DEFAULT_PARAM1,
                    param2: str = DEFAULT_PARAM2) -> DataFrame:
    return compare.sites_with_both(cleaned(spark, root), param1, param2)


def first_site(spark: SparkSession, root: str, param1: str = DEFAULT_PARAM1, param2: str = DEFAULT_PARAM2) -> DataFrame:
    return compare.first_site(compare.sites_with_both(cleaned(spark, root), param1, param2))


def dual_series(spark: SparkSession, root: str, param1: str = DEFAULT_PARAM1, param2: str = DEFAULT_PARAM2) -> DataFrame:
    return compare.dual_series(cleaned(spark, root), param1, param2)


def paired_series(spark: SparkSession, root: str, param1: str = DEFAULT_PARAM1,
                  param2: str = DEFAULT_PARAM2) -> DataFrame:
    return compare.paired_series(cleaned(spark, root), param1, param2)


def pair_on_time(spark: SparkSession, root: str, param1: str = DEFAULT_PARAM1, param2: str = DEFAULT_PARAM2) -> DataFrame:
    return compare.pair_on_time(cleaned(spark, root), param1, param2)


def paired_correlation(spark: SparkSession, root: str, param1: str = DEFAULT_PARAM1,
                       param2: str = DEFAULT_PARAM2) -> DataFrame:
    return compare.paired_correlation(cleaned(spark, root), param1, param2)


# --- revisions ------------------------------------------------------------------------

def dedupe_exact_rows(spark: SparkSession, root: str) -> DataFrame:
    return revisions.dedupe_exact_rows(tables.readings(spark, root))


def latest_revision(spark: SparkSession, root: str) -> DataFrame:
    return revisions.latest_revision(tables.readings(spark, root))


def revision_history(spark: SparkSession, root: str) -> DataFrame:
    return revisions.revision_history(tables.readings(spark, root))


def late_revisions(spark: SparkSession, root: str, threshold_days: int = 14) -> DataFrame:
    return revisions.late_revisions(clean.parse_readings(tables.readings(spark, root)), threshold_days)


# --- series ---------------------------------------------------------------------------

def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    return series.series_coverage(cleaned(spark, root))


def series_gaps(spark: SparkSession, root: str) -> DataFrame:
    return series.series_gaps(cleaned(spark, root))


def fill_gaps_linear(spark: SparkSession, root: str) -> DataFrame:
    return series.fill_gaps_linear(cleaned(spark, root))


def iterative_outlier_clip(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    return series.iterative_outlier_clip(cleaned(spark, root), k)


# --- approximate counters -------------------------------------------------------------

def approx_distinct_sites(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_sites(tables.readings(spark, root))


def approx_busiest_sites(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_busiest_sites(tables.readings(spark, root))


# --- stations -------------------------------------------------------------------------

def flatten_structs(spark: SparkSession, root: str) -> DataFrame:
    return station_io.flatten_structs(tables.stations(spark, root))


def ingest_stations(spark: SparkSession, root: str, refresh: bool = False, output_dir: str | None = None) -> DataFrame:
    """The flat station table, stored and reused until ``refresh`` is asked."""
    build = station_io.flat_stations(tables.stations(spark, root))
    return station_io.snapshot_table(spark, build, job_dir(spark, "stations", output_dir, root), refresh)


def snapshot_table(spark: SparkSession, root: str, target: str | None = None, refresh: bool = False) -> DataFrame:
    """A stored copy of the flat station table at ``target``, reused until refreshed."""
    target = target or job_dir(spark, "station_snapshot", None, root)
    return station_io.snapshot_table(spark, station_io.flat_stations(tables.stations(spark, root)), target, refresh)


def station_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    return identity.station_identity_groups(station_io.flat_stations(tables.stations(spark, root)))


def ingest_code_tables(spark: SparkSession, root: str, refresh: bool = False, output_dir: str | None = None) -> DataFrame:
    """Distinct (kind, code, label) lookups; both lookup tables are stored and reused."""
    base = job_dir(spark, "code_tables", output_dir, root)
    params = station_io.snapshot_table(
        spark, clean.code_labels(tables.parameter_catalog(spark, root), "parameter_name"), f"{base}/parameters", refresh)
    stats = station_io.snapshot_table(
        spark, clean.code_labels(tables.statistic_catalog(spark, root), "statistic_description"),
        f"{base}/statistics", refresh)
    return (params.select(F.lit("parameter").alias("kind"), F.col("id").alias("code"),
                          F.col("parameter_name").alias("label"))
            .unionByName(stats.select(F.lit("statistic").alias("kind"), F.col("id").alias("code"),
                                      F.col("statistic_description").alias("label"))))


# --- request planning -----------------------------------------------------------------

def extract_location_ids(spark: SparkSession, root: str) -> DataFrame:
    return batches.extract_location_ids(tables.stations(spark, root))


def dedupe_keep_first(spark: SparkSession, root: str) -> DataFrame:
    return batches.dedupe_keep_first(batches.extract_location_ids(tables.stations(spark, root)))


def assign_batches(spark: SparkSession, root: str, batch_size: int = 25) -> DataFrame:
    return batches.assign_batches(batches.request_ids(tables.stations(spark, root)).distinct(), batch_size)


def plan_fetch_batches(spark: SparkSession, root: str, batch_size: int = 25, days: int = 90,
                       as_of: str = "2025-10-01T00:00:00Z") -> DataFrame:
    return batches.plan_fetch_batches(tables.stations(spark, root), batch_size, days, as_of)


def semi_join_sites(spark: SparkSession, root: str) -> DataFrame:
    plan = batches.plan_fetch_batches(tables.stations(spark, root))
    return batches.semi_join_sites(tables.readings(spark, root), plan)


# --- response pages -------------------------------------------------------------------

def parse_payloads(spark: SparkSession, root: str) -> DataFrame:
    return page_io.parse_payloads(tables.pages(spark, root))


def scan_features(spark: SparkSession, root: str) -> DataFrame:
    return page_io.scan_features(tables.pages(spark, root))


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    return page_io.union_batches(tables.pages(spark, root))


def ingest_manifest(spark: SparkSession, root: str, batch_size: int = 25) -> DataFrame:
    return page_io.ingest_manifest(tables.pages(spark, root), batch_size)


def ingest_reading_pages(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Flat raw readings of every usable page, written (overwriting) with the unusable
    pages set aside in a quarantine table; returned from storage."""
    pages = tables.pages(spark, root)
    base = job_dir(spark, "page_readings", output_dir, root)
    sinks.write_parquet(page_io.page_problems(pages), f"{base}/quarantined_pages")
    sinks.write_parquet(page_io.ingest_reading_pages(pages), f"{base}/readings")
    return spark.read.parquet(f"{base}/readings")


def write_features(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """One FeatureCollection per request batch, stored one collection per line, read back."""
    path = job_dir(spark, "batch_collections", output_dir, root)
    page_io.batch_collections(tables.pages(spark, root)).write.mode("overwrite").json(path)
    return spark.read.schema("batch_no int, request_sites string, time_range string, feature_count long, collection string").json(path)


def write_csv(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """The cleaned table written as CSV and read back with the cleaned schema."""
    path = job_dir(spark, "clean_csv", output_dir, root)
    sinks.write_csv(cleaned(spark, root), path)
    return sinks.read_csv(spark, path, CLEAN_READINGS)


def merge_revisions(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Stored readings upserted with the parsed pages, one current version per id.

    The merged table replaces the one stored before in a single step and is returned from storage.
    """
    base = job_dir(spark, "merged_readings", output_dir, root)
    merged = revisions.merge_revisions(tables.readings(spark, root), page_io.page_readings_with_fetch(tables.pages(spark, root)))
    versions.replace_table(merged, base)
    return versions.current_table(spark, base, merged.schema)
