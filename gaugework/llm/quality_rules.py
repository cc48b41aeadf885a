"""Quality rules whose cutoffs are chosen under a guaranteed limit on false rejection.

Every document gets simple counts (words, symbols, repeated lines and phrases).
Each rule compares one ratio of those counts with a cutoff.  Cutoffs are not set by
hand: labelled documents known to be good are the holdout, and for every stratum,
rule and candidate cutoff the exact binomial tail tells whether the share of good
documents the rule would reject is below its limit.  The candidates are fixed in
advance and the confidence is divided by the number of tests made, so all chosen
cutoffs hold together with the stated confidence.  The strictest proven cutoff wins;
a rule without one stays off in that stratum, as happens with few labels.

Everything runs as DataFrame expressions.  The counts of a text are computed inside
its own row, so no text is shuffled.

Edge cases: a null or empty text has no words and fails the base check.  A null
stratum is a stratum of its own.  A document labelled more than once counts as good
only if every label says so.  Repeated rows are scored alike, each on its own.
Further columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugework.operators.joins import lookup_side
from gaugework.workspace import cut_lineage

SPACE = r"[ \t-\r]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Candidate cutoffs of each rule, fixed before any label is seen.
CANDIDATES = {
    "symbols_per_word": [0.02, 0.05, 0.1, 0.2, 0.4],
    "capitals_per_char": [0.1, 0.2, 0.3, 0.5],
    "repeated_line_share": [0.1, 0.2, 0.3, 0.5],
    "repeated_word_share": [0.05, 0.1, 0.15],
}


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_window_words(hashes: Column) -> Column:
    """Words covered by windows whose hash occurs at least twice among ``hashes``."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(rows: Column) -> Column:
        # In hash order a window that repeats has a neighbour with the same hash.
        return F.filter(rows, lambda x, i: F.coalesce(x["h"] == F.get(rows, i - 1)["h"], F.lit(False))
                        | F.coalesce(x["h"] == F.get(rows, i + 1)["h"], F.lit(False)))

    places = F.sort_array(F.transform(bind(ordered, repeated), lambda x: x["i"]))
    return F.aggregate(
        places,
        F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(WINDOW_WORDS), i - acc["last"])).alias("n")),
        lambda acc: acc["n"])


def text_counts(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns and the counts of every whole text that the rules use."""
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(*keep, body.alias("_text"))
    trimmed = F.btrim("_text", F.lit(" \t\n\v\f\r"))
    rows = rows.select("*", F.when(trimmed == "", F.array().cast("array<string>"))
                       .otherwise(F.split(trimmed, SPACE + "+")).alias("_words"),
                       F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^ \t-\r]")).alias("_lines"))
    n_words = F.size("_words")
    windows = F.when(n_words >= WINDOW_WORDS, bind(
        F.transform("_words", lambda w: F.xxhash64(w)),
        lambda hashes: F.transform(F.sequence(F.lit(1), F.size(hashes) - (WINDOW_WORDS - 1)),
                                   lambda i: F.xxhash64(F.slice(hashes, i, WINDOW_WORDS))))
    ).otherwise(F.array().cast("array<long>"))
    rows = rows.select(
        *keep, n_words.cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("_text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("_windows"))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    return rows.withColumn("n_repeat_words", F.when(repeats, _repeated_window_words(F.col("_windows")))
                           .otherwise(F.lit(0).cast("long"))).drop("_windows")


def base_failed() -> Column:
    """Too few words, or too many of them inside repeated phrases."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def rule_values() -> dict[str, Column]:
    """The ratio each rule looks at; a larger one is worse."""
    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return {
        "symbols_per_word": share("n_symbols", "n_words"),
        "capitals_per_char": share("n_capitals", "word_chars"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
    }


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed term by term from logarithms."""
    first = n * F.log1p(F.lit(-p))
    step = F.log(F.lit(p / (1 - p)))
    summed = F.aggregate(
        F.sequence(F.lit(1).cast("long"), k),
        F.struct(first.alias("term"), F.exp(first).alias("total")),
        lambda acc, i: F.struct(
            (acc["term"] + F.log((n - i + 1) / i) + step).alias("term"),
            (acc["total"] + F.exp(acc["term"] + F.log((n - i + 1) / i) + step)).alias("total")),
        lambda acc: acc["total"])
    return F.when(k < 1, F.exp(first)).otherwise(summed)


def certified_cutoffs(holdout: DataFrame, stratum: str, max_false_rejection: float = 0.05,
                      error: float = 0.05, candidates: dict[str, list[float]] | None = None) -> DataFrame:
    """One row per stratum with the strictest proven cutoff of each rule, null where none is.

    ``holdout`` holds counts of documents known to be good.  The rules share
    ``max_false_rejection`` equally, so their union stays below it; ``error`` is the chance
    that any of the returned cutoffs breaks its limit, over all strata together.
    """
    grid = candidates or CANDIDATES
    values = rule_values()
    limit = max_false_rejection / len(grid)
    rejected = [F.count_if(values[rule] > cut).alias(f"{rule}_{i}")
                for rule, cuts in grid.items() for i, cut in enumerate(cuts)]
    counted = cut_lineage(holdout.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"), *rejected))
    tests = sum(map(len, grid.values())) * max(1, counted.count())
    best = []
    for rule, cuts in grid.items():
        proven = [F.when((F.col(f"{rule}_{i}") < limit * F.col("_n"))
                         & (binomial_tail(F.col(f"{rule}_{i}"), F.col("_n"), limit) <= error / tests), F.lit(cut))
                  for i, cut in enumerate(cuts)]
        best.append(F.array_min(F.array(*proven)).alias(f"cut_{rule}"))
    return counted.select(stratum, *best)


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang",
                        max_false_rejection: float = 0.05, error: float = 0.05) -> DataFrame:
    """Every document with its counts, ``base_failed``, the rules it broke and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good).
    """
    counts = cut_lineage(text_counts(docs.select("doc_id", F.col(stratum).alias("_stratum"), "text"),
                                     ["doc_id", "_stratum"]).withColumn("base_failed", base_failed()))
    good = (labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id")
            .agg(F.min(F.coalesce("quality", F.lit(0))).alias("_quality")).where("_quality = 1").select("doc_id"))
    holdout = counts.where(~F.col("base_failed")).join(good, "doc_id", "left_semi")
    cutoffs = cut_lineage(certified_cutoffs(holdout, "_stratum", max_false_rejection, error)
                          .withColumnRenamed("_stratum", "_cut_stratum"))
    judged = counts.join(lookup_side(cutoffs), F.col("_stratum").eqNullSafe(F.col("_cut_stratum")), "left")
    broken = F.array_compact(F.array(*[F.when(value > F.col(f"cut_{rule}"), F.lit(rule))
                                       for rule, value in rule_values().items()]))
    return (judged.withColumn("broken_rules", broken)
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "broken_rules"))
