"""Document quality by the labels of its nearest labelled neighbours.

A text becomes counts of its byte pairs, hashed into a fixed number of terms, weighted by
how rare a term is and reduced to a few latent dimensions (latent semantic analysis).  The
labelled documents' vectors are shared with all tasks; every document is compared with each
of them by exact cosine products, block by block, and its nearest neighbours vote, weighted
by similarity.

The model is fitted on at most ``max_labelled`` labelled documents, drawn by a hash of
their id.  That bound fixes the size of what one task fits and all tasks share; the driver
only receives the finished model.  Scoring covers every document.

Edge cases: a null or empty text resembles nothing, so its score is the share of good labels.
Labels without a quality are left out, and a document with several counts as its worst one.
With no labels at all every score is 0.5.  Repeated rows score alike; an empty table gives an
empty result.  Further columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERMS = 2048
DIMENSIONS = 48
NEIGHBOURS = 15
MAX_LABELLED = 4000
BLOCK_BYTES = 2_000_000
BLOCK_TEXTS = 512
ACCEPTED = 0.3

# The term that each of the 65,536 byte pairs counts for.
_TERM_OF_PAIR = ((np.arange(1 << 16, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(53)).astype(np.int64)


def term_shares(texts: list[bytes]) -> np.ndarray:
    """Square roots of the share of each term in each text."""
    out = np.zeros((len(texts), TERMS), dtype=np.float32)
    for i, text in enumerate(texts):
        for a in range(0, len(text), BLOCK_BYTES):
            codes = np.frombuffer(text[a:a + BLOCK_BYTES + 1], dtype=np.uint8).astype(np.int64)
            out[i] += np.bincount(_TERM_OF_PAIR[codes[:-1] << 8 | codes[1:]], minlength=TERMS)
        out[i] = np.sqrt(out[i] / max(1, len(text) - 1))
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


@dataclass
class NeighbourModel:
    """Labelled latent vectors and the projection that leads to them."""

    projection: np.ndarray
    vectors: np.ndarray
    good: np.ndarray

    def score(self, shares: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of good labels among each text's nearest neighbours."""
        if not len(self.good):
            return np.full(len(shares), 0.5)
        alike = np.maximum(_unit(shares @ self.projection) @ self.vectors.T, 0)
        k = min(NEIGHBOURS, len(self.good))
        near = np.argpartition(-alike, k - 1, axis=1)[:, :k]
        weight = np.take_along_axis(alike, near, axis=1).astype(np.float64)
        total = weight.sum(axis=1)
        return np.where(total > 0, (weight * self.good[near]).sum(axis=1) / np.where(total > 0, total, 1), self.good.mean())


def _blocks(texts: pd.Series) -> Iterator[np.ndarray]:
    for i in range(0, len(texts), BLOCK_TEXTS):
        yield term_shares([t.encode() for t in texts.iloc[i:i + BLOCK_TEXTS]])


def _fitted(rows: pd.DataFrame) -> pd.DataFrame:
    """The parts of the model, in one row, fitted on ``doc_id``, ``quality`` and ``shares`` of the labelled documents."""
    rows = rows.sort_values("doc_id")
    good = (rows["quality"] == 1).to_numpy(dtype=np.float64)
    counts = np.frombuffer(b"".join(rows["shares"]), dtype=np.float32).reshape(-1, TERMS)
    rarity = np.log((1 + len(good)) / (1 + (counts > 0).sum(axis=0))) + 1
    weighted = counts * rarity.astype(np.float32)
    _, axes = np.linalg.eigh(weighted.T @ weighted)  # in ascending order of what they explain
    projection = (rarity[:, None] * axes[:, -DIMENSIONS:]).astype(np.float32)
    vectors = _unit(counts @ projection).astype(np.float32)
    return pd.DataFrame({"projection": [projection.tobytes()], "vectors": [vectors.tobytes()], "good": [good.tobytes()]})


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> NeighbourModel:
    """A model of at most ``max_labelled`` of the documents in ``labels`` (``doc_id``, ``quality``)."""
    @F.pandas_udf("binary")
    def shares(texts: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for block in _blocks(texts) for row in block], dtype=object)

    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", shares("text").alias("shares")).dropDuplicates(["doc_id"]))
    found = rows.groupBy().applyInPandas(_fitted, "projection binary, vectors binary, good binary").first()
    if not found:
        return NeighbourModel(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0))
    return NeighbourModel(np.frombuffer(found["projection"], np.float32).reshape(TERMS, -1),
                          np.frombuffer(found["vectors"], np.float32).reshape(-1, DIMENSIONS), np.frombuffer(found["good"]))


def quality_score(model: NeighbourModel, text: Column, spark) -> Column:
    """The score of each whole text under ``model``, from 0 to 1."""
    shared = spark.sparkContext.broadcast(model)  # at most MAX_LABELLED short vectors

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([shared.value.score(b) for b in _blocks(texts)] or [np.empty(0)]))

    return score(F.coalesce(text, F.lit("")))


def held_out() -> Column:
    """True for a fifth of all documents, chosen by id, whose labels are never learned from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 for good) of every document."""
    model = fit(docs, labels.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"),
                        quality_score(model, F.col("text"), docs.sparkSession).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score is accepted, with all their columns."""
    model = fit(docs, labels.where(~held_out()))
    return docs.where(quality_score(model, F.col("text"), docs.sparkSession) >= ACCEPTED)
