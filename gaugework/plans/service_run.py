"""The end-to-end run from the feature service's recorded answers to the site summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugework.operators import summary
from gaugework.plans.jobs import DEFAULT_TOKEN
from gaugework.plans.layers import store_layers, stored_copy
from gaugework.sources import answers, sinks, tables
from gaugework.sources import stations as station_io
from gaugework.workspace import job_dir

# Discharge, and water temperature in degrees Celsius and Fahrenheit.
PARAMETER_CODES = ("00071", "00012", "00013")


def run_from_service(spark: SparkSession, root: str, parameter_codes: Sequence[str] = PARAMETER_CODES, token: str = DEFAULT_TOKEN,
                     output_dir: str | None = None) -> DataFrame:
    """Rebuild stations, code tables and readings from ``service_log``, store every layer and report.

    The stored layers are the four fetched tables, readings and stations as CSV, the joined and the
    cleaned readings (Parquet and CSV), and the site summary, which is returned from storage.  The run
    fails if a request it needs was never answered.  A rerun replaces every layer.
    """
    base = job_dir(spark, "service_run", output_dir, root)
    log = tables.read_table(spark, root, "service_log")
    used = stored_copy(spark, answers.requested_answers(log, parameter_codes), f"{base}/answers")
    fetched = {name: stored_copy(spark, answers.fetched_table(used, name), f"{base}/{name}") for name in answers.PROPERTIES}
    sinks.write_csv(fetched["daily_readings"], f"{base}/daily_readings_csv")
    sinks.write_csv(station_io.flat_stations(fetched["station_features"]), f"{base}/stations_csv")
    cleaned = store_layers(spark, base, *(fetched[name] for name in (
        "daily_readings", "station_features", "parameter_catalog", "statistic_catalog")))
    return stored_copy(spark, summary.site_summary(cleaned, token), f"{base}/site_summary")
