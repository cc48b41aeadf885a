"""Scores for how unusual each cleaned reading is within its series.

Each series (station id, parameter code, statistic code) learns a robust centre
and spread from its own readings: the median, and the median absolute
deviation (MAD) around it.  A reading's score is its distance from the median in
units of ``1.4826 * MAD``, which equals one standard deviation for normally
distributed values but is not dragged along by the outliers it should find.
Where the MAD is zero (more than half the values equal), the mean absolute
deviation times ``sqrt(pi / 2)`` stands in; a series of one repeated value
scores every reading zero.  Scores above ``threshold`` (3.5 by default, the
usual cut for this modified z-score) are flagged as suspect.

Medians come from ``percentile_approx``, a mergeable quantile sketch with
map-side partial aggregation, so a series holding a large share of all rows is
summarised across many tasks rather than collected into one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugework.operators.joins import derived_side, join_on_keys
from gaugework.operators.series import SERIES
from gaugework.workspace import stored_table

# Factors that turn the MAD and the mean absolute deviation into a standard deviation
# for normally distributed values.
MAD_TO_SD = 1.4826
MEAN_AD_TO_SD = math.sqrt(math.pi / 2)
SUSPECT_THRESHOLD = 3.5


def series_center_scale(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per series: rows, median, MAD, mean absolute deviation and the resulting scale."""
    medians = derived_side(clean.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", 0.5, accuracy).alias("median")))
    deviations = join_on_keys(clean, medians, list(SERIES)).select(
        *SERIES, F.abs(F.col("value") - F.col("median")).alias("_ad"))
    spread = deviations.groupBy(*SERIES).agg(
        F.percentile_approx("_ad", 0.5, accuracy).alias("mad"),
        F.avg("_ad").alias("mean_abs_dev"))
    scale = (F.when(F.col("mad") > 0, F.col("mad") * MAD_TO_SD)
             .when(F.col("mean_abs_dev") > 0, F.col("mean_abs_dev") * MEAN_AD_TO_SD))
    return join_on_keys(medians, spread, list(SERIES)).withColumn("scale", scale)


def anomaly_scores(clean: DataFrame, threshold: float = SUSPECT_THRESHOLD, accuracy: int = 10_000) -> DataFrame:
    """Every cleaned reading with its series median and MAD, its score and a suspect flag.

    The readings are read three times (medians, deviations, scores), so the five
    columns used are stored once rather than parsed and joined three times.
    """
    values = stored_table(clean.select("id", *SERIES, "time", "value"), "values")
    params = derived_side(series_center_scale(values, accuracy))
    scored = join_on_keys(values, params, list(SERIES), "left")
    score = F.coalesce(F.abs(F.col("value") - F.col("median")) / F.col("scale"), F.lit(0.0))
    return scored.select(
        "id", *SERIES, "time", "value", "median", "mad", score.alias("score"),
        (score > F.lit(float(threshold))).alias("suspect"),
    )
