"""Stored tables that are replaced as a whole."""

from __future__ import annotations

import os

from gaugework.functions.numeric import exact_mean_parts, mean_from_parts
from pyspark.sql import functions as F


def test_mean_of_tiny_values(spark):
    df = spark.createDataFrame([(1.5e-11,), (2.5e-11,)], "v double")
    total, fitting, mean = exact_mean_parts(F.col("v"))
    parts = df.agg(total.alias("total"), fitting.alias("fitting"), mean.alias("mean"), F.count("v").alias("n"))
    got = parts.select(mean_from_parts(F.col("total"), F.col("fitting"), F.col("n"), F.col("mean"))).first()[0]
    assert abs(got - 2e-11) < 1e-24
