"""Loading the stored input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugework.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; the declared schema is applied where one exists.

    Parquet files carry their own schema, so the declared one only pins column
    order and types and lets Spark skip footer-based schema merging.
    """
    path = table_path(root, name)
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_features")


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_readings")


def pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reading_pages")


def parameter_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "parameter_catalog")


def statistic_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "statistic_catalog")
