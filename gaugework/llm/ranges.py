"""Splitting rows into key ranges by sampled boundaries."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 64


def sampled_splitters(rows: DataFrame, key: str, weight: Column, total: float, n_ranges: int) -> list[int]:
    """At most ``n_ranges - 1`` ascending key values that cut the rows into ranges of like weight.

    A row enters the sample with a chance that grows with its ``weight`` (``total`` over all
    rows), so the sample has about ``SAMPLES_PER_RANGE`` keys a range whatever the table's
    size, and its plain quantiles are weighted quantiles of the whole.  The draw hashes the
    row and comes out the same when a task runs again.
    """
    if n_ranges < 2 or not total:
        return []
    chance = weight * F.lit(float(SAMPLES_PER_RANGE * n_ranges) / total)
    drawn = F.pmod(F.xxhash64(F.col(key), weight), F.lit(1 << 40)) / float(1 << 40) < chance
    cuts = [i / n_ranges for i in range(1, n_ranges)]
    found = rows.where(F.col(key).isNotNull() & drawn).agg(
        F.percentile_approx(key, cuts, 20 * n_ranges)).first()[0]
    return sorted(set(found or []))


def range_number(splitters: list[int]) -> Callable[[Column], Column]:
    """A column function giving the range, from 0, that a long key falls into; null goes to range 0."""
    edges = np.array(splitters, dtype=np.int64)

    @F.pandas_udf("int")
    def number(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, keys.to_numpy(dtype=np.int64), side="left").astype(np.int32))

    return lambda key: number(F.coalesce(key.cast("long"), F.lit(-(1 << 63)).cast("long")))
