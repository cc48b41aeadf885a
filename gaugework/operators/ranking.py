"""Distributed row numbering, globally or within groups, that tolerates hot groups.

A window partitioned by the group would send every row of a group to one task,
and one station may hold a large share of all readings.  Instead the rows are
range-partitioned on ``group + order`` (which splits a hot group over several
partitions), numbered inside each partition, and shifted by the number of rows
of the same group in earlier partitions.  The per-(partition, group) counts are
small: at most one row per group plus one per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugework.operators.joins import join_on_keys, lookup_side
from gaugework.workspace import cut_lineage

_P, _M = "_part", "_mono"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    group: Sequence[str] = (),
    name: str = "seq",
    size_name: str | None = None,
    carry_first: dict[str, str] | None = None,
) -> DataFrame:
    """``df`` plus ``name``: the 1-based position of each row within its group in ``order``.

    ``order`` entries may carry a direction and null placement (``F.col(x).desc()``).
    With ``size_name`` the group's row count is added too.  ``carry_first`` maps a
    column to a new name holding that column's value on the group's first row.
    Ties in ``order`` get distinct, arbitrary positions.
    """
    carry_first = carry_first or {}
    keys = [F.col(g).asc_nulls_first() for g in group] + [_as_col(o) for o in order]
    ordered = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
               .withColumn(_P, F.spark_partition_id())
               .withColumn(_M, F.monotonically_increasing_id()))
    # Fix partition ids and positions once, so both uses below see the same numbering.
    ordered = cut_lineage(ordered)

    pieces = ordered.groupBy(_P, *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_M).alias("_m0"),
        *[F.min_by(src, _M).alias(f"_first_{dst}") for src, dst in carry_first.items()],
    )
    by_group = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    pieces = pieces.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(by_group.orderBy(_P).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    if size_name:
        pieces = pieces.withColumn(size_name, F.sum("_n").over(by_group))
    for dst in carry_first.values():
        pieces = pieces.withColumn(dst, F.min_by(f"_first_{dst}", _P).over(by_group)).drop(f"_first_{dst}")
    pieces = pieces.drop("_n")

    renamed = {c: f"_k{i}" for i, c in enumerate([_P, *group])}
    side = lookup_side(pieces.withColumnsRenamed(renamed))
    cond = [ordered[c].eqNullSafe(side[renamed[c]]) for c in [_P, *group]]
    joined = ordered.join(side, cond, "inner")
    extra = ([F.col(size_name)] if size_name else []) + [F.col(d) for d in carry_first.values()]
    out = joined.select(
        *[ordered[c] for c in df.columns],
        (F.col("_before") + (ordered[_M] - F.col("_m0")) + 1).alias(name),
        *extra,
    )
    return out


def running_sums(df: DataFrame, order: Sequence[Column | str], group: Sequence[str], value: str, name: str,
                 total_name: str | None = None) -> DataFrame:
    """``df`` plus ``name``: the sum of ``value`` over a row and all before it within its group in ``order``.

    With ``total_name`` the group's whole sum is added too.  ``order`` has to tell all rows of a group
    apart.  A group's rows spread over as many tasks as their number asks for, as in ``number_rows``.
    """
    keys = [*group, *order]
    placed = cut_lineage(cut_lineage(df).repartitionByRange(*keys).withColumn(_P, F.spark_partition_id()))
    pieces = placed.groupBy(_P, *group).agg(F.sum(value).alias("_sum"))
    by_group = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    before = F.sum("_sum").over(by_group.orderBy(_P).rowsBetween(Window.unboundedPreceding, -1))
    offsets = pieces.select(_P, *group, F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_sum").over(by_group).alias("_total"))
    own = F.sum(value).over(Window.partitionBy(_P, *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    joined = join_on_keys(placed.withColumn("_own", own), lookup_side(offsets), [_P, *group])
    totals = [F.col("_total").alias(total_name)] if total_name else []
    return joined.select(*df.columns, (F.col("_before") + F.col("_own")).alias(name), *totals)
