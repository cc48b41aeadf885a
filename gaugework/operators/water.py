"""Daily discharge and water temperature per station in one unit each, and spells of high flow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugework.functions import parse_time, parse_value
from gaugework.functions.numeric import exact_mean_parts, mean_from_parts

# The columns of a reading that the daily table depends on.
READING_COLUMNS = ("id", "monitoring_location_id", "parameter_code", "statistic_id", "time", "value", "approval_status", "last_modified")
MEAN = "10003"
DISCHARGE, CELSIUS, FAHRENHEIT = "00071", "00012", "00013"
# Lowest and highest possible discharge and water temperature (degrees Celsius).
LIMITS = {"discharge": (0.0, None), "water_temperature": (-5.0, 50.0)}


def judged_readings(current: DataFrame) -> DataFrame:
    """Daily means of discharge and water temperature among current versions: station, day, ``measure``, ``value``
    in one unit, status, and the ``reason`` why a value can't be right (infinite, below or above), else null."""
    code, value = F.col("parameter_code"), parse_value("value")
    measure = F.when(code == DISCHARGE, "discharge").when(code.isin(CELSIUS, FAHRENHEIT), "water_temperature")
    typed = (current.where(F.col("statistic_id") == MEAN)
             .select("id", "monitoring_location_id", F.to_date(parse_time("time")).alias("day"), measure.alias("measure"),
                     F.when(code == FAHRENHEIT, (value - 32) * 5 / 9).otherwise(value).alias("value"), "approval_status")
             .where("day is not null and value is not null and measure is not null"))
    reason = F.when(F.abs("value") == float("inf"), "infinite")
    for name, (lowest, highest) in LIMITS.items():
        mine = F.col("measure") == name
        reason = reason.when(mine & (F.col("value") < lowest), "below") if lowest is not None else reason
        reason = reason.when(mine & (F.col("value") > highest), "above") if highest is not None else reason
    return typed.withColumn("reason", reason)


def daily_water_table(judged: DataFrame) -> DataFrame:
    """Per station and day with a possible value: mean discharge, mean water temperature, and whether all is approved."""
    def mean(name: str) -> tuple[list[Column], Column]:
        own = F.when(F.col("measure") == name, F.col("value"))
        parts = exact_mean_parts(own)
        labels = [f"_{name}_{part}" for part in ("sum", "rows", "mean")]
        aggs = [part.alias(label) for part, label in zip(parts, labels)] + [F.count(own).alias(f"_{name}_n")]
        return aggs, mean_from_parts(F.col(labels[0]), F.col(labels[1]), F.col(f"_{name}_n"), F.col(labels[2])).alias(name)

    means = [mean(name) for name in LIMITS]
    approved = F.bool_and(F.coalesce(F.col("approval_status") == "Approved", F.lit(False)))
    # Few readings share a station and day, so sums before the shuffle would only be wider than the readings.
    dealt = (judged.where("reason is null").select("monitoring_location_id", "day", "measure", "value", "approval_status")
             .repartition("monitoring_location_id", "day"))
    days = dealt.groupBy("monitoring_location_id", "day").agg(*[a for aggs, _ in means for a in aggs], approved.alias("approved"))
    return days.select("monitoring_location_id", "day", *[value for _, value in means], "approved")


def high_flow_events(daily: DataFrame, percent: int = 90) -> DataFrame:
    """Every run of days on which a station's discharge exceeds the level that ``percent`` of its days don't.

    A station has one row a day, so its windows stay small however many readings it has.
    """
    station = Window.partitionBy("monitoring_location_id")
    flow = daily.where("discharge is not null").select("monitoring_location_id", "day", F.round("discharge", 6).alias("discharge"))
    not_above = F.count(F.lit(1)).over(station.orderBy("discharge").rangeBetween(Window.unboundedPreceding, 0))
    ranked = flow.withColumns({"_upto": not_above, "_days": F.count(F.lit(1)).over(station)})
    level = F.min(F.when(F.col("_upto") * 100 >= F.col("_days") * percent, F.col("discharge"))).over(station)
    high = ranked.withColumn("threshold", level).where("discharge > threshold")
    # Day and position rise together within a run, so their difference names it.
    run = F.date_sub("day", F.row_number().over(station.orderBy("day")))
    return (high.withColumn("_run", run).groupBy("monitoring_location_id", "_run").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.count(F.lit(1)).cast("int").alias("days"),
        F.max("discharge").alias("peak_discharge"), F.min_by("day", F.struct(-F.col("discharge"), F.col("day"))).alias("peak_day"),
        F.first("threshold").alias("threshold")).drop("_run"))
