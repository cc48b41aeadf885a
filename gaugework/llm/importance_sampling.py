"""Sampling documents so that their wording resembles a target collection.

Runs of words are hashed into buckets and counted in the corpus and in the target.  A bucket's gain
is the logarithm of how much more common it is in the target, in thousandths; a document's weight
is the sum of its gains.  Adding Gumbel noise to the weights and taking the highest sums draws without
replacement in proportion to the weights' exponentials.

Every document is read once per pass.  While its words go by, the CRC of all text so far is kept at
each word's start and end.  The CRC of any run of words then follows from two of these: shifting the
earlier one by the run's length and taking it out of the later one leaves that of the run itself.  Long
runs thus cost as much as single words.

What travels through Spark is one number for each bucket and a few for each document.  The table of
gains has as many entries as there are buckets, so its size doesn't depend on the data.

Edge cases: null and empty texts have no words, weight 0 and no rank.  Equal scores are ranked by
smaller id.  Documents without an id have no score and aren't drawn.  Repeated rows count and are drawn
each by itself.  An empty corpus gives an empty result, and an empty target makes rare wording the most
sought.  Columns other than the id and the text are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugework.operators.ranking import number_rows
from gaugework.workspace import cut_lineage

# Everything but 0-9, A-Z, a-z and bytes beyond ASCII separates words; A-Z become lower case.
SEPARATED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
SLICE_CHARS = 4_000_000


@dataclass(frozen=True)
class Draw:
    """Run lengths in words, number of buckets, share to draw in percent, fewest words of a drawn document, and seed."""

    shortest: int = 1
    longest: int = 1
    buckets: int = 10_000
    percent: int = 10
    min_words: int = 20
    seed: int = 2024


class CrcShift:
    """Moves CRC-32 values past any number of further zero bytes, many values at once.

    The move by one byte is linear over GF(2), so a table for each of a value's four bytes describes
    it.  Doing a move twice gives the tables for double the length.
    """

    def __init__(self):
        origin = zlib.crc32(b"\0")
        self.powers = [np.array([[zlib.crc32(b"\0", v << 8 * byte) ^ origin for v in range(256)] for byte in range(4)], np.uint32)]

    @staticmethod
    def _moved(table: np.ndarray, values: np.ndarray) -> np.ndarray:
        return (table[0][values & 255] ^ table[1][values >> 8 & 255] ^ table[2][values >> 16 & 255] ^ table[3][values >> 24])

    def __call__(self, values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        values = values.astype(np.uint32)
        for bit in range(int(lengths.max(initial=0)).bit_length()):
            if bit == len(self.powers):
                self.powers.append(self._moved(self.powers[-1], self.powers[-1]))
            far = (lengths >> bit & 1).astype(bool)
            values[far] = self._moved(self.powers[bit], values[far])
        return values


def prefix_crcs(text: str) -> tuple[list[int], list[int], list[int], list[int]]:
    """Places and running CRCs at the start of each word, then at its end, in the text with single separators."""
    starts, ends, crc_starts, crc_ends = [], [], [], []
    crc = at = 0
    for word in text.encode().translate(SEPARATED).split(b" "):
        if word:
            starts.append(at)
            crc_starts.append(crc)
            crc = zlib.crc32(word, crc)
            at += len(word)
            ends.append(at)
            crc_ends.append(crc)
            crc = zlib.crc32(b" ", crc)
            at += 1
    return starts, crc_starts, ends, crc_ends


def run_crcs(texts: list[str], draw: Draw, shift: CrcShift) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The CRC of every run of words, the number of the text it stands in, and each text's number of words."""
    scans = [prefix_crcs(t) for t in texts]
    n_words = np.array([len(s[0]) for s in scans], dtype=np.int64)
    starts, crc_starts, ends, crc_ends = (np.fromiter((x for s in scans for x in s[i]), np.int64, n_words.sum()) for i in range(4))
    owner = np.repeat(np.arange(len(texts)), n_words)
    crcs, owners = [], []
    for n in range(draw.shortest, draw.longest + 1):
        first = np.flatnonzero(owner[:len(owner) - n + 1] == owner[n - 1:]) if len(owner) >= n else np.empty(0, np.int64)
        last = first + n - 1
        crcs.append(crc_ends[last].astype(np.uint32) ^ shift(crc_starts[first], ends[last] - starts[first]))
        owners.append(owner[first])
    return np.concatenate(crcs), np.concatenate(owners), n_words


def _slices(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in order, in lists of bounded length, as words take more memory than their text."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= SLICE_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def bucket_counts(docs: DataFrame, draw: Draw) -> DataFrame:
    """``bucket`` and ``n``, how many runs of words of all texts fall into it; empty buckets are left out."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shift, seen = CrcShift(), np.zeros(draw.buckets, np.int64)
        for batch in batches:
            for texts in _slices(batch["text"]):
                seen += np.bincount(run_crcs(texts, draw, shift)[0] % draw.buckets, minlength=draw.buckets)
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": found.astype(np.int32), "n": seen[found]})

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, draw: Draw) -> np.ndarray:
    """For every bucket: a thousand times the logarithm of its share in the target over that in ``docs``, rounded down.

    Each count is raised by one, so that no bucket is empty.
    """
    both = bucket_counts(docs, draw).select("bucket", F.col("n").alias("s"), F.lit(0).cast("long").alias("t")).unionByName(
        bucket_counts(target, draw).select("bucket", F.lit(0).cast("long").alias("s"), F.col("n").alias("t")))
    rows = both.groupBy("bucket").agg(F.sum("s"), F.sum("t")).collect()  # as many rows as buckets at most
    s, t = np.zeros(draw.buckets), np.zeros(draw.buckets)
    for bucket, in_docs, in_target in rows:
        s[bucket], t[bucket] = in_docs, in_target
    ratio = (t + 1) * (s.sum() + draw.buckets) / ((s + 1) * (t.sum() + draw.buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def draw_like_target(docs: DataFrame, target: DataFrame, draw: Draw = Draw()) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document; those not drawn have no rank.

    Of the documents with enough words, the given share is drawn, rounded down.
    """
    gains = bucket_gains(docs, target, draw)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weighed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shift = CrcShift()
        for batch in batches:
            parts = [np.empty((0, 3), np.int64)]
            for texts in _slices(batch):
                crcs, owners, n_words = run_crcs(texts, draw, shift)
                order = np.argsort(owners, kind="stable")
                totals = np.concatenate([[0], np.cumsum(gains[crcs[order] % draw.buckets])])
                runs = np.bincount(owners, minlength=len(texts))
                ends = np.cumsum(runs)
                parts.append(np.stack([n_words, runs, totals[ends] - totals[ends - runs]], axis=1))
            yield pd.DataFrame(np.concatenate(parts), columns=["n_words", "n_features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{draw.seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance))).cast("long")
    found = docs.select("doc_id", weighed(F.coalesce("text", F.lit(""))).alias("_found"), noise.alias("_noise"))
    scored = cut_lineage(found.select("doc_id", "_found.*", (F.col("_found.weight") + F.col("_noise")).alias("score")))

    able = F.col("score").isNotNull() & (F.col("n_words") >= draw.min_words)
    n_drawn = scored.where(able).count() * draw.percent // 100
    ranked = number_rows(scored, [able.desc(), F.col("score").desc(), F.col("doc_id")], name="rank")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(able & (F.col("rank") <= n_drawn), F.col("rank")).alias("rank"))
