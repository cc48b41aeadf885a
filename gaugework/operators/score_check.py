"""How well anomaly scores single out readings that were corrected later.

A record's own revisions are the judge: its first version is scored, and it counts as wrong if the
current version has another value.  The measure is the chance that a corrected reading scores higher than
one left alone.  It follows from how many readings have each score, so no pairs are formed, and the
running counts spread a parameter's scores over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugework.functions import parse_instant, parse_value
from gaugework.operators.ranking import running_sums
from gaugework.operators.revisions import dealt_by_id
from gaugework.schemas import RAW_READING_COLUMNS


def first_versions(readings: DataFrame) -> DataFrame:
    """Per id: its oldest version as delivered, and whether the current one has another value (``corrected``).

    ``corrected`` is null where the first value can't be read.
    """
    order = F.struct(parse_instant("last_modified").alias("instant"), "last_modified")
    ends = dealt_by_id(readings.select(*RAW_READING_COLUMNS)).groupBy("id").agg(F.min_by(F.struct(*RAW_READING_COLUMNS), order).alias("first"), F.max_by(F.struct("value"), order).alias("now"))
    before, after = parse_value(F.col("first.value")), parse_value(F.col("now.value"))
    return ends.select("first.*", F.when(before.isNotNull(), ~before.eqNullSafe(after)).alias("corrected"))


def anomaly_score_check(versions: DataFrame, scores: DataFrame) -> DataFrame:
    """Per parameter code: readings, corrected ones, suspects, both, and ``auc``.

    ``versions`` come from ``first_versions``, ``scores`` from scoring them; a reading that joins repeat
    there counts once.  ``auc`` is null where no reading, or every reading, was corrected.
    """
    # Ids are close to unique, so the plain rows are dealt out before they are grouped.
    once = scores.select("id", "score", "suspect").repartition("id").groupBy("id").agg(F.round(F.max("score"), 6).alias("score"), F.bool_or("suspect").alias("suspect"))
    judged = versions.where("corrected is not null").select("id", "parameter_code", "corrected").join(once, "id")
    tallies = judged.groupBy("parameter_code", "score").agg(
        F.count_if("corrected").alias("bad"), F.count_if(~F.col("corrected")).alias("good"),
        F.count_if("suspect").alias("suspects"), F.count_if(F.col("suspect") & F.col("corrected")).alias("hits"))
    ranked = running_sums(tallies, ["score"], ["parameter_code"], "good", "good_so_far")
    # Twice the pairs won: uncorrected readings below, and half of those with the same score.
    won = (F.col("bad") * (2 * F.col("good_so_far") - F.col("good"))).cast("decimal(38,0)")
    per_code = ranked.groupBy("parameter_code").agg(
        F.sum(F.col("bad") + F.col("good")).alias("readings"), F.sum("bad").alias("corrected"), F.sum("suspects").alias("suspects"),
        F.sum("hits").alias("corrected_suspects"), F.sum(won).cast("double").alias("_won"), F.sum("good").alias("_good"))
    pairs = F.col("corrected").cast("double") * F.col("_good")
    return per_code.select("parameter_code", "readings", "corrected", "suspects", "corrected_suspects",
                           F.try_divide(F.col("_won"), 2 * pairs).alias("auc"))
