"""Per-series day coverage, gaps, gap filling, quantiles and outlier clipping.

Day-level operators first reduce rows to distinct (series, day) pairs, so a
window over a series holds at most one row per calendar day however many
readings the series has.  Exact quantiles use the distributed running sums of
``ranking.running_sums`` instead of collecting a group's values in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugework.functions import percentage, round2
from gaugework.functions.numeric import exact_mean_parts, mean_from_parts
from gaugework.operators.joins import join_on_keys, lookup_side
from gaugework.operators.ranking import running_sums
from gaugework.workspace import cut_lineage, stored_table

SERIES = ("monitoring_location_id", "parameter_code", "statistic_id")


def series_days(clean: DataFrame) -> DataFrame:
    """Distinct (series, day) pairs of the dated cleaned rows."""
    return (clean.where(F.col("time").isNotNull())
            .select(*SERIES, F.to_date("time").alias("day")).distinct())


def series_coverage(clean: DataFrame) -> DataFrame:
    """Per series: first and last day, span, days with data and their share of the span."""
    agg = series_days(clean).groupBy(*SERIES).agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days_with_data"))
    span = (F.datediff("last_day", "first_day") + 1).cast("int")
    return agg.select(*SERIES, "first_day", "last_day", span.alias("span_days"), "days_with_data",
                      round2(percentage(F.col("days_with_data"), span)).alias("coverage_pct"))


def series_gaps(clean: DataFrame) -> DataFrame:
    """Every maximal run of missing days strictly inside each series' first and last day."""
    days = series_days(clean)
    prev = F.lag("day").over(Window.partitionBy(*SERIES).orderBy("day"))
    with_prev = days.withColumn("_prev", prev)
    gaps = with_prev.where(F.datediff("day", "_prev") > 1)
    return gaps.select(*SERIES, F.date_add("_prev", 1).alias("gap_start"), F.date_sub("day", 1).alias("gap_end"),
                       (F.datediff("day", "_prev") - 1).cast("int").alias("gap_days"))


def daily_means(clean: DataFrame) -> DataFrame:
    """Per series and day: the exact mean of that day's values."""
    dsum, drows, dmean = exact_mean_parts(F.col("value"))
    agg = (clean.where(F.col("time").isNotNull())
           .groupBy(*SERIES, F.to_date("time").alias("day"))
           .agg(F.count(F.lit(1)).alias("_n"), dsum.alias("_s"), drows.alias("_d"), dmean.alias("_m")))
    return agg.select(*SERIES, "day", mean_from_parts(F.col("_s"), F.col("_d"), F.col("_n"), F.col("_m")).alias("value"))


def fill_gaps_linear(clean: DataFrame) -> DataFrame:
    """Daily series from first to last day; a missing day between observed days a and b
    gets ``v_a + (v_b - v_a) * (day - a) / (b - a)`` and ``filled`` true."""
    obs = daily_means(clean)
    w = Window.partitionBy(*SERIES).orderBy("day")
    nxt = obs.withColumn("_next_day", F.lead("day").over(w)).withColumn("_next_value", F.lead("value").over(w))
    observed = nxt.select(*SERIES, "day", "value", F.lit(False).alias("filled"))
    gaps = nxt.where(F.datediff("_next_day", "day") > 1)
    filled = gaps.select(
        *SERIES, "day", "value", "_next_day", "_next_value",
        F.explode(F.sequence(F.date_add("day", 1), F.date_sub("_next_day", 1))).alias("_d"))
    frac = F.datediff("_d", "day").cast("double") / F.datediff("_next_day", "day").cast("double")
    interpolated = filled.select(
        *SERIES, F.col("_d").alias("day"),
        (F.col("value") + (F.col("_next_value") - F.col("value")) * frac).alias("value"),
        F.lit(True).alias("filled"))
    return observed.unionByName(interpolated)


QUANTILES = (("p10", 0.1), ("p50", 0.5), ("p90", 0.9))


def value_quantiles(clean: DataFrame, keys=("monitoring_location_name", "parameter_name"),
                    names=("site", "parameter")) -> DataFrame:
    """Exact 10th, 50th and 90th percentiles per group by linear interpolation at q*(n-1).

    Each distinct value is counted first, so one that fills most of a group is a single row from then on.
    """
    counts = (clean.where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull())
              .groupBy(F.col(keys[0]).alias(names[0]), F.col(keys[1]).alias(names[1]), "value").agg(F.count(F.lit(1)).alias("_rows")))
    ranked = running_sums(counts, ["value"], list(names), "_rows", "_upto", "n")

    def holds(index: Column) -> Column:
        """Whether the sorted values have this one at ``index``, from 0."""
        return (index < F.col("_upto")) & (index >= F.col("_upto") - F.col("_rows"))

    wanted, aggs = F.lit(False), []
    for label, q in QUANTILES:
        pos = F.lit(q) * (F.col("n") - 1)
        lo = F.floor(pos)
        hi = F.least(lo + 1, F.col("n") - 1)
        wanted = wanted | holds(lo) | holds(hi)
        aggs += [F.max(F.when(holds(lo), F.col("value"))).alias(f"_{label}_lo"),
                 F.max(F.when(holds(hi), F.col("value"))).alias(f"_{label}_hi"),
                 F.first(pos - lo).alias(f"_{label}_f")]
    picked = ranked.where(wanted).groupBy(*names).agg(F.first("n").alias("n"), *aggs)
    out = [F.col(names[0]), F.col(names[1]), F.col("n").cast("long").alias("n")]
    for label, _ in QUANTILES:
        lo_v, hi_v, frac = F.col(f"_{label}_lo"), F.col(f"_{label}_hi"), F.col(f"_{label}_f")
        out.append(F.when(frac == 0, lo_v).otherwise(lo_v + (hi_v - lo_v) * frac).alias(label))
    return picked.select(*out)


def approx_value_quantiles(clean: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per station and parameter code.

    A mergeable quantile sketch per group: each reported value is an actual value
    whose rank is within ``n / accuracy`` of the exact rank.
    """
    qs = F.percentile_approx("value", [q for _, q in QUANTILES], accuracy)
    agg = clean.groupBy("monitoring_location_id", "parameter_code").agg(
        F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return agg.select("monitoring_location_id", "parameter_code", "n",
                      *[F.col("_q")[i].alias(label) for i, (label, _) in enumerate(QUANTILES)])


def iterative_outlier_clip(clean: DataFrame, k: float = 3.0) -> DataFrame:
    """Per series, drop values farther than ``k`` population standard deviations from the
    mean of what remains, round after round, until a round drops nothing or s is 0.

    What remains of a series always lies between two of its values, so a round only moves these two
    bounds.  The readings are stored once and read again for the series that still change.
    """
    values = cut_lineage(clean.select(*SERIES, "value"))
    state = stored_table(values.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("total"), F.count(F.lit(1)).alias("kept"), F.min("value").alias("low"), F.max("value").alias("high"))
        .withColumns({"mean_value": F.lit(None).cast("double"), "std_value": F.lit(None).cast("double"),
                      "rounds": F.lit(0), "moving": F.lit(True)}), "clip")
    while state.where("moving").limit(1).count():
        bounds = state.where("moving").select(*SERIES, "low", "high")
        inside = join_on_keys(values, lookup_side(bounds), list(SERIES)).where("value between low and high")
        stats = stored_table(inside.groupBy(*SERIES).agg(F.avg("value").alias("_m"), F.stddev_pop("value").alias("_s")), "clip")
        far = (F.col("_s") > 0) & (F.abs(F.col("value") - F.col("_m")) > F.lit(float(k)) * F.col("_s"))
        near = join_on_keys(inside, lookup_side(stats), list(SERIES)).where(~far).groupBy(*SERIES).agg(
            F.min("value").alias("_low"), F.max("value").alias("_high"), F.count(F.lit(1)).alias("_kept"))
        found = join_on_keys(join_on_keys(state, stats, list(SERIES), "left"), near, list(SERIES), "left")
        kept = F.coalesce("_kept", F.lit(0))
        dropped = F.col("moving") & (kept < F.col("kept"))
        state = stored_table(found.select(
            *SERIES, "total", F.when(F.col("moving"), kept).otherwise(F.col("kept")).alias("kept"),
            F.when(F.col("moving"), F.col("_low")).otherwise(F.col("low")).alias("low"),
            F.when(F.col("moving"), F.col("_high")).otherwise(F.col("high")).alias("high"),
            *[F.when(~F.col("moving"), F.col(name)).when(kept > 0, F.col(new)).alias(name) for name, new in (("mean_value", "_m"), ("std_value", "_s"))],
            (F.col("rounds") + dropped.cast("int")).alias("rounds"), (dropped & (kept > 0)).alias("moving")), "clip")
    return state.select(*SERIES, "kept", (F.col("total") - F.col("kept")).alias("removed"), "mean_value", "std_value", "rounds")
