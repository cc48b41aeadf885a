"""Near-duplicate documents by SimHash fingerprints, paired exactly with vantage-point trees.

A document's 64-bit fingerprint sums the hashes of its word shingles bit by bit.  Two
fingerprints that differ in few bits differ in even fewer in one of their halves, so each
half gets a tree of its own with a smaller radius.  At every level of a tree the points
within the median distance of a vantage point go to one side and the others to the other;
by the triangle inequality only points close to the border can have partners across it, and
these go to both.  The leaves are the shards in which pairs are sought.  Inside a shard the
distance to one more vantage point bounds which points are compared.

The depth follows the number of distinct fingerprints, so shards keep their size.  A shard
that is still too full, because many fingerprints lie close together, is dealt out to tasks
in pairs of blocks.  A shard returns links that span its groups, never all their pairs.

Edge cases: texts with fewer words than a shingle hash all their words at once; null and
empty texts have fingerprint zero and are linked like any other.  Equal fingerprints are
linked whatever the doc_id; a component is named after its smallest doc_id that isn't null.
An empty table gives an empty result.  Further columns of the input are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugework.llm.components import connected_components
from gaugework.operators.joins import lookup_side
from gaugework.workspace import cut_lineage

HASH_SEED = 42
SHARD_POINTS = 4096
HALF_BITS = 32
BLOCK = 256
CHUNK = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a whole text as a signed 64-bit number."""
    words = text.encode().lower().split()  # lower-cases and splits at ASCII characters only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = [0, *(ends[:len(words) - width] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[width - 1:].tolist())], dtype="<u8")
    ones = sum(np.unpackbits(hashes[i:i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
               .sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), CHUNK))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def document_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", simhash(F.coalesce("text", F.lit(""))).alias("fingerprint"))


def _tree_paths(half: Column, depth: int, radius: int, seed: int) -> Column:
    """The leaves a half fingerprint belongs to: one, and those across borders closer than ``radius``."""
    vantages = np.random.default_rng(seed).integers(0, 1 << HALF_BITS, depth).tolist()
    middle = HALF_BITS // 2

    def descend(paths: Column, vantage: Column) -> Column:
        away = F.bit_count(half.bitwiseXOR(vantage))
        near, far = F.transform(paths, lambda p: 2 * p), F.transform(paths, lambda p: 2 * p + 1)
        return F.when(away > middle, far).when(away <= middle - radius, near).otherwise(F.concat(near, far))

    return F.aggregate(F.array(*map(F.lit, vantages)).cast("array<long>"), F.array(F.lit(0).cast("long")), descend)


def _merge(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``labels`` after linking the pairs: every point carries the smallest index of its group."""
    while True:
        a, b = labels[left], labels[right]
        if (a == b).all():
            return labels
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != (onward := labels[labels])).any():
            labels = onward


def spanning_links(points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect exactly the points which chains of close pairs connect."""
    away = np.bitwise_count(points ^ points[0]).astype(np.int64)
    order = np.argsort(away, kind="stable")
    points, away = points[order], away[order]
    labels = np.arange(len(points))
    for i in range(0, len(points), BLOCK):
        # A partner's distance to the vantage point differs by no more than max_bits.
        stop = np.searchsorted(away, away[min(i + BLOCK, len(points)) - 1] + max_bits, side="right")
        close = np.bitwise_count(points[i:i + BLOCK, None] ^ points[None, i:stop]) <= max_bits
        left, right = np.nonzero(close)
        apart = left < right
        if apart.any():
            labels = _merge(labels, left[apart] + i, right[apart] + i)
    linked = np.flatnonzero(labels != np.arange(len(points)))
    return points[linked], points[labels[linked]]


def close_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (``a``, ``b``) between distinct values of ``fingerprint`` that span all close pairs."""
    n = prints.count()
    radius = max_bits // 2
    share = 0.5 + 0.14 * radius / 2  # of the points of a node that each of its sides gets
    depth = max(0, math.ceil(math.log(max(1, n) / SHARD_POINTS) / -math.log(share)))
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << HALF_BITS) - 1))
    high = F.shiftrightunsigned("fingerprint", HALF_BITS)
    leaves = (prints.select("fingerprint", F.posexplode(F.array(
                  _tree_paths(low, depth, radius, 1), _tree_paths(high, depth, radius, 2))).alias("half", "_paths"))
              .select("fingerprint", "half", F.explode("_paths").alias("leaf")))
    full = (leaves.groupBy("half", "leaf").count().where(F.col("count") > 4 * SHARD_POINTS)
            .select("half", "leaf", F.ceil(F.col("count") / SHARD_POINTS).cast("int").alias("blocks")))
    dealt = (leaves.join(lookup_side(cut_lineage(full)), ["half", "leaf"], "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("fingerprint", "half", "leaf", F.least("own", "other").alias("first"),
                     F.greatest("own", "other").alias("second")))

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        a, b = spanning_links(shard["fingerprint"].to_numpy().view(np.uint64), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.groupBy("half", "leaf", "first", "second").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document."""
    prints = cut_lineage(document_fingerprints(docs, shingle_words))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(close_fingerprints(distinct.select("fingerprint"), max_bits), "a", "b")
    members = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    named = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = cut_lineage(members.join(named, "component").select("fingerprint", "component_id"))
    return prints.join(found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
