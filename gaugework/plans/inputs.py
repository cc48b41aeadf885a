"""Shared inputs of the jobs: the stored tables and the derived tables most jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugework.operators import clean
from gaugework.sources import tables


def joined(spark: SparkSession, root: str) -> DataFrame:
    return clean.join_stations(tables.readings(spark, root), tables.stations(spark, root))


def cleaned(spark: SparkSession, root: str, readings: DataFrame | None = None) -> DataFrame:
    raw = readings if readings is not None else tables.readings(spark, root)
    return clean.clean_readings(
        raw, tables.stations(spark, root), tables.parameter_catalog(spark, root),
        tables.statistic_catalog(spark, root),
    )
