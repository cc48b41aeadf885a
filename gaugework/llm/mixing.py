"""Sampling documents so that sources, languages and topics reach target shares of the tokens.

Token counts are added up per cell, a combination of source, language and topic.  Iterative
proportional fitting then rakes the cells: they are scaled to the source targets, to the
language targets and to the topic targets, over and over, until all three hold.  A cell's
final weight over its actual tokens gives the chance with which its documents are taken; the
chances are scaled so that the largest is 1, since no document is taken twice.

By default a target is the group's own share raised to a power below 1, which lifts small
groups at the expense of large ones.

Everything runs as DataFrame expressions; only the cell table is shuffled.

Edge cases: null groups form a group of their own, apart from empty names.  Targets that the filled cells cannot reach
are approached until a pass brings no more gain.  Null and empty texts count one token.  The
draw depends on doc_id alone, so repeated rows share their fate; rows without an id draw alike.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugework.operators.joins import lookup_side
from gaugework.workspace import cut_lineage

GROUPS = ("source", "lang", "topic")
EVENNESS = 0.8
CLOSE_ENOUGH = 1e-3
BYTES_PER_TOKEN = 4

# What tells a topic; a text belongs to the topic with most matches, else to "general".
TOPICS = {
    "legal": r"(?i)\b(?:licen[sc]ed?|copyright|warranty|liability)\b",
    "contact": r"[\w.+-]+@[\w-]+\.\w+|\+?\d[\d ()-]{7,}\d",
    "technical": r"[{}=;<>|]|\w_\w",
}


def topic_of(text: Column) -> Column:
    """The topic with the most matches in the whole text; the first one if several tie."""
    scored = F.array(*[F.struct(F.regexp_count(text, F.lit(pattern)).alias("n"), F.lit(-i).alias("order"),
                                F.lit(name).alias("name")) for i, (name, pattern) in enumerate(TOPICS.items())])
    return F.transform(F.array(F.array_max(scored)), lambda best: F.when(best["n"] > 0, best["name"])
                       .otherwise(F.lit("general")))[0]


def rake(cells: DataFrame, groups: tuple[str, ...] = GROUPS) -> DataFrame:
    """``cells`` with ``weight``: ``tokens`` scaled until each group's sum is its ``target_<group>``.

    Targets are shares of the whole.
    """
    whole = F.sum("tokens").over(Window.partitionBy())
    now = cut_lineage(cells.withColumn("weight", F.col("tokens") / whole))
    before = None
    while True:
        for group in groups:
            now = now.withColumn("weight", F.col("weight") * F.col(f"target_{group}")
                                 / F.sum("weight").over(Window.partitionBy(group)))
        now = cut_lineage(now)
        gaps = [F.abs(F.sum("weight").over(Window.partitionBy(g)) / F.col(f"target_{g}") - 1) for g in groups]
        gap = now.select(F.greatest(*gaps).alias("gap")).agg(F.max("gap")).first()[0] or 0.0
        if gap <= CLOSE_ENOUGH or before is not None and gap > 0.99 * before:
            return now
        before = gap


def sampling_chances(docs: DataFrame, evenness: float = EVENNESS) -> DataFrame:
    """``docs`` (with ``tokens`` and the group columns) with ``chance``, the calibrated probability."""
    keyed = docs.withColumns({f"_{g}": F.coalesce(F.concat(F.lit("="), F.col(g).cast("string")), F.lit("")) for g in GROUPS})
    cells = keyed.groupBy(*[F.col(f"_{g}").alias(g) for g in GROUPS]).agg(F.sum("tokens").alias("tokens"))
    for group in GROUPS:
        sums = F.sum("tokens").over(Window.partitionBy(group))
        cells = cells.withColumn(f"lifted_{group}", F.pow(sums, F.lit(evenness)) * F.col("tokens") / sums)
    everything = Window.partitionBy()
    targets = {f"target_{g}": F.sum(f"lifted_{g}").over(Window.partitionBy(g)) / F.sum(f"lifted_{g}").over(everything)
               for g in GROUPS}
    raked = rake(cells.select("*", *[c.alias(n) for n, c in targets.items()]))
    factor = F.col("weight") / F.col("tokens")
    chances = cut_lineage(raked.select(*[F.col(g).alias(f"_{g}") for g in GROUPS],
                                       (factor / F.max(factor).over(everything)).alias("chance")))
    return keyed.join(lookup_side(chances), [f"_{g}" for g in GROUPS]).select(*docs.columns, "chance")


def mix_sources(docs: DataFrame, evenness: float = EVENNESS, seed: int = 7) -> DataFrame:
    """``doc_id``, the groups, ``tokens``, ``chance`` and ``taken`` of every document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    facts = cut_lineage(docs.select("doc_id", "source", "lang", topic_of(text).alias("topic"),
                                    F.greatest(F.ceil(F.octet_length(text) / BYTES_PER_TOKEN), F.lit(1)).alias("tokens")))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return sampling_chances(facts, evenness).withColumn("taken", draw < F.col("chance"))
