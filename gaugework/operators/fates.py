"""What became of every delivered reading: summarised, or why not."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugework.functions import parse_instant, parse_value
from gaugework.operators.clean import code_labels
from gaugework.operators.joins import lookup_side


def reading_fates(readings: DataFrame, stations: DataFrame, parameter_catalog: DataFrame, statistic_catalog: DataFrame) -> DataFrame:
    """Per station id and fate: ``readings``, and the ``observations`` they add to the summary of current versions.

    The first of these that fits is a reading's fate: repeat, superseded, missing, unreadable, unnamed station,
    unnamed parameter, summarised.  A summarised reading counts once for every named feature of its station
    and every label of its codes, as it does in the summary.
    """
    versions = readings.groupBy("id", "last_modified").agg(
        F.count(F.lit(1)).alias("copies"), F.first(F.struct("monitoring_location_id", "parameter_code", "statistic_id", "value")).alias("_r"))
    newest = Window.partitionBy("id").orderBy(parse_instant("last_modified").desc_nulls_last(), F.col("last_modified").desc())
    versions = versions.select("copies", "_r.*", (F.row_number().over(newest) > 1).alias("old"))

    names = stations.where("properties.monitoring_location_name is not null").groupBy(F.col("properties.id").alias("monitoring_location_id")).agg(F.count(F.lit(1)).alias("_sites"))
    parameters = (code_labels(parameter_catalog, "parameter_name").where("parameter_name is not null")
                  .groupBy(F.col("id").alias("parameter_code")).agg(F.count(F.lit(1)).alias("_parameters")))
    statistics = code_labels(statistic_catalog, "statistic_description").groupBy(F.col("id").alias("statistic_id")).agg(F.count(F.lit(1)).alias("_statistics"))
    named = (versions.join(lookup_side(names), "monitoring_location_id", "left").join(lookup_side(parameters), "parameter_code", "left")
             .join(lookup_side(statistics), "statistic_id", "left"))

    fate = (F.when(F.col("old"), "superseded").when(F.col("value").isNull(), "missing").when(parse_value("value").isNull(), "unreadable")
            .when(F.col("_sites").isNull(), "unnamed station").when(F.col("_parameters").isNull(), "unnamed parameter").otherwise("summarised"))
    counted = F.when(fate == "summarised", F.col("_sites") * F.col("_parameters") * F.coalesce("_statistics", F.lit(1))).otherwise(0)
    both = F.filter(F.array(F.struct(fate.alias("fate"), F.lit(1).cast("long").alias("n"), counted.cast("long").alias("observations")),
                            F.struct(F.lit("repeat").alias("fate"), (F.col("copies") - 1).alias("n"), F.lit(0).cast("long").alias("observations"))),
                    lambda x: x["n"] > 0)
    return (named.select("monitoring_location_id", F.inline(both)).groupBy("monitoring_location_id", "fate")
            .agg(F.sum("n").alias("readings"), F.sum("observations").alias("observations")))
