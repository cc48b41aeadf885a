"""Shards of near equal byte size that follow the order of a key.

Boundaries come from a size-weighted sample of the keys: its quantiles cut the table into
many more ranges than shards.  The exact size of every range is then measured, ranges
that turned out overfull (a repeated key, say) are subdivided, and each record's place in
the running byte total decides its shard.  A shard therefore differs from the mean by at
most one record's size, whatever the sample was.

Only the key, the size and a row number travel; texts stay where they are.

Edge cases: null keys come first and are spread like any repeated key.  Repeated rows take
places of their own.  With fewer records than shards some shards stay empty.  An empty table
gives an empty result.  Further columns are kept, but columns named ``shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugework.llm.ranges import range_number, sampled_splitters
from gaugework.workspace import cut_lineage

ROWS_PER_RANGE = 500_000
RANGES_PER_SHARD = 4
RECORD_OVERHEAD = 16


def shard_by_size(records: DataFrame, shards: int, key: str = "doc_id", size: str = "size") -> DataFrame:
    """``records`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its gapless place in the shard."""
    rows = cut_lineage(records.withColumn("_row", F.monotonically_increasing_id()))
    n, total = rows.agg(F.count(F.lit(1)), F.sum(size)).first()
    n_ranges = max(RANGES_PER_SHARD * shards, -(-n // ROWS_PER_RANGE))
    find = range_number(sampled_splitters(rows, key, F.col(size), float(total or 0), n_ranges))
    ranged = rows.withColumn("_range", find(F.col(key)))

    # Range tables have one row per range, a number fixed by the rows per range.
    full = ranged.groupBy("_range").agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_RANGE).cast("int").alias("_parts"))
    parted = cut_lineage(ranged.join(F.broadcast(full), "_range")
                         .withColumn("_part", F.pmod(F.xxhash64("_row"), F.col("_parts")).cast("int")).drop("_parts"))
    in_order = Window.orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (parted.groupBy("_range", "_part").agg(F.sum(size).alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
              .select("_range", "_part", F.coalesce(F.sum("_bytes").over(in_order), F.lit(0)).alias("_bytes_before"),
                      F.coalesce(F.sum("_rows").over(in_order), F.lit(0)).alias("_rows_before")))
    within = Window.partitionBy("_range", "_part").orderBy(F.col(key).asc_nulls_first(), "_row")
    middle = F.col("_bytes_before") + F.sum(size).over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size) / 2
    placed = (parted.join(F.broadcast(pieces), ["_range", "_part"])
              .withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / F.lit(total))).cast("int"))
              .withColumn("_place", F.col("_rows_before") + F.row_number().over(within) - 1))
    placed = cut_lineage(placed)
    starts = placed.groupBy("shard").agg(F.min("_place").alias("_start"))
    return (placed.join(F.broadcast(starts), "shard").withColumn("slot", (F.col("_place") - F.col("_start")).cast("long"))
            .select(*[c for c in records.columns if c not in ("shard", "slot")], "shard", "slot"))


def document_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Every document with its size, text checksum, shard and slot, under the law of equal bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    records = docs.select("doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
                          F.crc32(text).cast("long").alias("text_crc32"))
    return shard_by_size(records, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
