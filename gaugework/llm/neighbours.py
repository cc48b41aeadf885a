"""Each document beside the next one in order of id, with a single shuffle of the texts.

Documents are dealt into ranges of ids.  Within a range the next document is the next row; the largest
document of each range also visits the range above, whose smallest one needs it.  There are about as many
ranges as each has rows, so neither the list of ranges nor a single range grows in step with the table.

Edge cases: with one document, it is its own neighbour.  A null text stays null.  Documents without an id
are left out.  Rows that repeat an id follow each other.  An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugework.llm.ranges import range_number, sampled_splitters
from gaugework.operators.joins import lookup_side


def with_next_text(docs: DataFrame) -> DataFrame:
    """``docs`` with ``next_text``, the text of the next smaller id; the smallest id gets the largest's."""
    known = docs.where("doc_id is not null")
    n = known.count()
    find = range_number(sampled_splitters(known.select("doc_id"), "doc_id", F.lit(1), float(n), math.isqrt(n) + 1))
    ranged = known.withColumn("_range", find(F.col("doc_id")))
    upward = Window.orderBy("_range")  # one row a range
    visits = (ranged.groupBy("_range").agg(F.max("doc_id").alias("doc_id"))
              .select("doc_id", F.coalesce(F.lead("_range").over(upward), F.min("_range").over(Window.partitionBy())).alias("_also")))
    placed = ranged.join(lookup_side(visits), "doc_id", "left").withColumn("_at", F.explode(F.filter(F.array(
        F.struct(F.col("_range").alias("range"), F.lit(False).alias("visitor")),
        F.struct(F.col("_also").alias("range"), F.lit(True).alias("visitor"))), lambda x: x["range"].isNotNull())))
    down = Window.partitionBy("_at.range").orderBy(F.col("_at.visitor"), F.col("doc_id").desc())
    return (placed.withColumn("next_text", F.lead("text").over(down)).where(~F.col("_at.visitor"))
            .select(*docs.columns, "next_text"))
