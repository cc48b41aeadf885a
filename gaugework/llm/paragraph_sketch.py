"""Fingerprints of document versions that tell which passages differ.

A text is cut into passages, and each passage's digest is added to three cells of a small
table: an invertible Bloom lookup table.  Subtracting the tables of two versions cancels
what they share.  Peeling then recovers the rest: a cell left with a single digest gives it
away, taking it out of its other cells frees more.  If peeling gets stuck, the difference was
too large for the table, and both versions are sketched again at twice the size.

The tables of some hundred texts at a time are built, subtracted and peeled together as arrays.  A text
that is compared with several others is sent to Python and cut into passages once.

Edge cases: a null text is empty, and two empty texts are alike in full.  A passage that
occurs twice in a text has two digests.  Equal texts have equal fingerprints.  An empty
table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# A sentence or line; wording without any end mark is cut every 200 characters.
PASSAGE = re.compile(r"[^\n.!?]{1,200}")
CELLS = 24
HASHES = 3
BATCH_TEXTS = 200
COMPARED = T.StructType([T.StructField("fingerprint", T.StringType()), T.StructField("likeness", T.DoubleType()),
                         T.StructField("removed", T.ArrayType(T.LongType())), T.StructField("added", T.ArrayType(T.LongType()))])


def passage_digests(text: str) -> np.ndarray:
    """One 64-bit digest for every passage of ``text``; a repeat is told apart by its number."""
    seen: dict[str, int] = {}
    out = []
    for passage in map(str.strip, PASSAGE.findall(text)):
        if passage:
            seen[passage] = at = seen.get(passage, -1) + 1
            out.append(xxhash.xxh64_intdigest(passage.encode(), at))
    return np.array(out, dtype=np.uint64)


def _mix(keys: np.ndarray, salt: int) -> np.ndarray:
    mixed = (keys ^ np.uint64(0x9E3779B97F4A7C15 * (salt + 1) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


class Sketches:
    """Tables of ``cells`` cells for ``n`` texts: counts, sums of digests and sums of check values."""

    def __init__(self, n: int, cells: int):
        self.n, self.cells = n, cells
        self.counts = np.zeros(n * cells, dtype=np.int64)
        self.keys, self.checks = np.zeros(n * cells, dtype=np.uint64), np.zeros(n * cells, dtype=np.uint64)

    def add(self, owners: np.ndarray, digests: np.ndarray, signs: np.ndarray | int = 1) -> None:
        part = self.cells // HASHES
        factor = np.broadcast_to(np.asarray(signs, dtype=np.int64), digests.shape)
        weight = factor.astype(np.uint64)  # -1 wraps around, so adding it subtracts
        for j in range(HASHES):
            at = owners * self.cells + j * part + ((_mix(digests, j) >> np.uint64(32)) % np.uint64(part)).astype(np.int64)
            np.add.at(self.counts, at, factor)
            np.add.at(self.keys, at, digests * weight)
            np.add.at(self.checks, at, _mix(digests, HASHES) * weight)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Owners, digests and signs of all that can be recovered, and which texts are fully resolved."""
        found = []
        while True:
            single = np.flatnonzero(np.abs(self.counts) == 1)
            signs = self.counts[single]
            digests = self.keys[single] * signs.astype(np.uint64)
            pure = self.checks[single] * signs.astype(np.uint64) == _mix(digests, HASHES)
            owners, digests, signs = single[pure] // self.cells, digests[pure], signs[pure]
            _, first = np.unique(digests ^ _mix(owners.astype(np.uint64), 9), return_index=True)
            if not len(first):
                break
            found.append((owners[first], digests[first], signs[first]))
            self.add(*found[-1][:2], -found[-1][2])
        left = (self.counts != 0) | (self.keys != 0)
        solved = ~left.reshape(self.n, self.cells).any(axis=1)
        parts = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, t) for t in (np.int64, np.uint64, np.int64)]
        return *parts, solved

    def rows(self) -> list[str]:
        """Each text's table as hex digits."""
        both = np.stack([self.counts.astype(np.uint64), self.keys, self.checks], axis=1).reshape(self.n, -1)
        return [row.tobytes().hex() for row in both]


def _flat(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    owners = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    return owners, np.concatenate(lists) if lists else np.empty(0, np.uint64)


def fingerprints(digests: list[np.ndarray]) -> list[str]:
    """The table of each text, given by its passage digests, as hex digits."""
    sketch = Sketches(len(digests), CELLS)
    sketch.add(*_flat(digests))
    return sketch.rows()


def differences(before: list[np.ndarray], after: list[np.ndarray]) -> pd.DataFrame:
    """``likeness`` of each two lists of passage digests, and the digests ``removed`` and ``added``."""
    removed: list[np.ndarray] = [np.empty(0, np.int64)] * len(before)
    added = list(removed)
    todo, cells = np.arange(len(before)), CELLS
    while len(todo):
        difference = Sketches(len(todo), cells)
        difference.add(*_flat([before[i] for i in todo]))
        difference.add(*_flat([after[i] for i in todo]), -1)
        owners, digests, signs, solved = difference.peel()
        for side, sign in ((removed, 1), (added, -1)):
            mine = signs == sign
            order = np.argsort(owners[mine], kind="stable")
            ends = np.cumsum(np.bincount(owners[mine], minlength=len(todo)))
            values = digests[mine][order].view(np.int64)
            for i in np.flatnonzero(solved):
                side[todo[i]] = values[ends[i - 1] if i else 0:ends[i]]
        todo, cells = todo[~solved], 2 * cells
    total = np.array([len(a) + len(b) for a, b in zip(before, after)], dtype=float)
    apart = np.array([len(a) + len(b) for a, b in zip(removed, added)], dtype=float)
    return pd.DataFrame({"likeness": 1 - apart / np.maximum(total, 1), "removed": removed, "added": added})


def compare_versions(rows: DataFrame, text: str, others: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns, the ``fingerprint`` of column ``text``, and a struct for each column of ``others``.

    The struct, named as its column, holds that version's ``fingerprint``, its ``likeness`` to ``text`` (0 to 1),
    and the passage digests ``removed`` from ``text`` and ``added`` to it.
    """
    schema = T.StructType([*[rows.schema[c] for c in keep], T.StructField("fingerprint", T.StringType()), *[T.StructField(c, COMPARED) for c in others]])
    target = to_arrow_schema(schema)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(start, BATCH_TEXTS)
                own, *versions = ([passage_digests(t or "") for t in part.column(c).to_pylist()] for c in (text, *others))
                columns = [part.column(c) for c in keep] + [pa.array(fingerprints(own))]
                for i, name in enumerate(others):
                    found = differences(own, versions[i])
                    fields = [fingerprints(versions[i]), *(found[c] for c in ("likeness", "removed", "added"))]
                    kind = target.field(name).type
                    columns.append(pa.StructArray.from_arrays([pa.array(list(values), type=f.type) for values, f in zip(fields, kind)], fields=list(kind)))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.select(*keep, text, *others).mapInArrow(compared, schema)
