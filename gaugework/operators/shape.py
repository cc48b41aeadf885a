"""Column shaping: ordered projection, tolerant drops, renames and time ordering.

All of these are narrow projections (or, for the sort, one range-partitioned
sort), so they add no shuffle to a plan and Catalyst prunes the columns they
leave out all the way down to the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The named columns in the given order; a missing name raises ``KeyError`` naming it."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise KeyError(f"columns not present: {', '.join(missing)}")
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The frame without the named columns; names that are absent are ignored."""
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Columns renamed by ``old -> new``; names that are absent are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """All columns renamed in order; the number of names must match the columns."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def sort_by_time(df: DataFrame, time_col: str = "time", tie_col: str = "id") -> DataFrame:
    """Rows in time order, undated rows last; ``tie_col`` fixes the order of equal times."""
    return df.orderBy(F.col(time_col).asc_nulls_last(), F.col(tie_col).asc_nulls_last())
