"""Join helpers that broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugework.workspace import cut_lineage

# Default row bound for broadcasting a lookup side.  A few hundred thousand short
# rows stay well under the broadcast size limits of a typical executor.
BROADCAST_MAX_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap on a large
    side that then takes the shuffle path instead.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its size is proven small, else unchanged.

    Unmarked, the join shuffles on its keys; adaptive execution then splits a
    key that holds a large share of the rows.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def derived_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``lookup_side`` for a side computed from a large table (an aggregate of the readings).

    The side is checkpointed first, so the size check and the join both read the
    stored result instead of each recomputing it from the large table.
    """
    return lookup_side(cut_lineage(df), max_rows)


def null_safe_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    """Equality of column pairs where a null key matches only a null key."""
    cond = None
    for lname, rname in pairs:
        c = left[lname].eqNullSafe(right[rname])
        cond = c if cond is None else cond & c
    return cond


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on same-named key columns where a null key matches a null key; one copy of the keys kept."""
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    joined = left.join(renamed, null_safe_on(left, renamed, [(k, f"_r_{k}") for k in keys]), how)
    return joined.drop(*[f"_r_{k}" for k in keys])
