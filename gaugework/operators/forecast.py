"""Next-day forecasts per series from a first-order autoregressive model.

Each series (station id, parameter code, statistic code) is reduced to daily
means first, so a series holds at most one row per calendar day however many
readings it has.  The model ``x[t] = a + b * x[t-1]`` is fitted by least squares
over pairs of consecutive days: one window ``lag`` pairs each day with the one
before, and one aggregation gathers the means, variance and covariance the fit
needs, plus the last observed day.  Both steps run on the same hash
partitioning of the series keys, so the fit costs one shuffle of the daily
table.  A series with fewer than ``min_pairs`` consecutive-day pairs, or whose
previous-day values do not vary, carries its last value forward instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugework.operators.joins import join_on_keys
from gaugework.operators.series import SERIES, daily_means

MIN_PAIRS = 3


def fit_next_day(daily: DataFrame, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Per series: fitted intercept and slope, pair count, last day and value, and the forecast."""
    w = Window.partitionBy(*SERIES).orderBy("day")
    lagged = daily.select(*SERIES, "day", "value",
                          F.lag("value").over(w).alias("_pv"), F.lag("day").over(w).alias("_pd"))
    consecutive = F.datediff("day", "_pd") == 1
    x = F.when(consecutive, F.col("_pv"))
    y = F.when(consecutive, F.col("value"))
    fit = lagged.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("days"),
        F.count(x).alias("pairs"),
        F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
        F.var_pop(x).alias("_vx"), F.covar_pop(x, y).alias("_cxy"),
        F.max("day").alias("last_day"),
        F.max_by("value", "day").alias("last_value"),
    )
    fitted = (F.col("pairs") >= F.lit(min_pairs)) & (F.col("_vx") > F.lit(1e-12))
    slope = F.when(fitted, F.col("_cxy") / F.col("_vx")).otherwise(F.lit(1.0))
    intercept = F.when(fitted, F.col("_my") - slope * F.col("_mx")).otherwise(F.lit(0.0))
    return fit.select(
        *SERIES, "days", "pairs", "last_day", "last_value",
        intercept.alias("intercept"), slope.alias("slope"),
        F.when(fitted, F.lit("ar1")).otherwise(F.lit("persistence")).alias("model"),
        F.date_add("last_day", 1).alias("forecast_day"),
        (intercept + slope * F.col("last_value")).alias("forecast"),
    )


def forecast_next_day(clean: DataFrame, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """The forecast for the day after each series' last observed day."""
    return fit_next_day(daily_means(clean), min_pairs)


def forecast_backtest(clean: DataFrame, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Held-out check: each series' last day is hidden, the model is fitted on the days
    before it, and where the hidden day directly follows the training days its
    value is compared with the forecast and with the last value carried forward."""
    daily = daily_means(clean)
    last = F.max("day").over(Window.partitionBy(*SERIES))
    marked = daily.withColumn("_held", last)
    train = marked.where(F.col("day") < F.col("_held")).drop("_held")
    held = marked.where(F.col("day") == F.col("_held")).select(
        *SERIES, F.col("day").alias("held_day"), F.col("value").alias("actual"))
    fit = fit_next_day(train, min_pairs)
    joined = join_on_keys(fit, held, list(SERIES)).where(F.col("held_day") == F.col("forecast_day"))
    return joined.select(
        *SERIES, "held_day", "actual", "forecast", "model", "pairs",
        F.col("last_value").alias("persistence"),
        F.abs(F.col("forecast") - F.col("actual")).alias("abs_error"),
        F.abs(F.col("last_value") - F.col("actual")).alias("persistence_abs_error"),
    )
