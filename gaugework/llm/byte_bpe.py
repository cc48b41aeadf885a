"""Byte-level BPE: texts to token ids and back.

A text is split by the tokenizer's pattern, and each distinct piece is merged once.  The
pieces of like length form one padded matrix of token ids.  Every round, each row merges
its leftmost pair of lowest rank: ranks come from a hashed table of pairs, the row closes
the gap, and rows without a pair left are taken out, so the matrix shrinks.  A rank is the
id of the merged token, as in rank files of byte-level vocabularies.

Edge cases: a null text is encoded as an empty one, and null ids decode to no bytes.
Repeated rows are encoded alike.  Very long texts are read piece by piece; a single piece
too long for a matrix is merged with a queue, by the same rule.  Further columns are kept.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.int32(2**31 - 1)
WIDTHS = [2, 4, 6, 8, 12, 16, 24, 32, 64, 128, 256, 512]
MATRIX_CELLS = 1 << 21
KNOWN_PIECES = 200_000
BATCH_CHARS = 1_000_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in order of rank; each line holds a token in base64 and its rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class PairTable:
    """Ranks of token pairs in an open-addressing hash table held in two arrays."""

    def __init__(self, tokens: list[bytes]):
        ids = {token: i for i, token in enumerate(tokens)}
        pairs = [(ids[t[:cut]] << 32 | ids[t[cut:]], i) for i, t in enumerate(tokens)
                 for cut in range(1, len(t)) if t[:cut] in ids and t[cut:] in ids]
        keys, ranks = (np.array(x, dtype=np.int64) for x in zip(*pairs)) if pairs else (np.empty(0, np.int64),) * 2
        bits = max(4, int(4 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.ranks = np.full(1 << bits, -1, dtype=np.int64), np.full(1 << bits, NO_RANK, dtype=np.int32)
        slots = self._slots(keys)
        while len(keys):  # of the keys that want one free slot the first gets it, the others try the next
            free = self.keys[slots] == -1
            _, first = np.unique(slots[free], return_index=True)
            won = np.flatnonzero(free)[first]
            self.keys[slots[won]], self.ranks[slots[won]] = keys[won], ranks[won]
            left = np.ones(len(keys), dtype=bool)
            left[won] = False
            keys, ranks, slots = keys[left], ranks[left], (slots[left] + 1) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or ``NO_RANK``; a negative token stands for padding."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        out = np.full(keys.shape, NO_RANK, dtype=np.int32)
        todo = np.flatnonzero((left >= 0) & (right >= 0))
        keys, slots = keys[todo], self._slots(keys[todo])
        while len(todo):
            seen = self.keys[slots]
            hit = seen == keys
            out[todo[hit]] = self.ranks[slots[hit]]
            on = ~hit & (seen != -1)
            todo, keys, slots = todo[on], keys[on], (slots[on] + 1) & self.mask
        return out


class Encoder:
    """Merges pieces; remembers the pieces it has met, up to a limit on their number."""

    def __init__(self, tokens: list[bytes], table: PairTable, pattern: str = PATTERN):
        self.table, self.split = table, regex.compile(pattern).findall
        single = {token: i for i, token in enumerate(tokens) if len(token) == 1}
        self.byte_ids = np.array([single.get(bytes([b]), -1) for b in range(256)], dtype=np.int32)
        self.tokens, self.whole = tokens, {token: i for i, token in enumerate(tokens)}
        self._forget()

    def _forget(self) -> None:
        """Starts over: pieces by number, and where the ids of each lie in one array."""
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` one after the other, and how many each text has."""
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        pieces = [self.split(t) for t in texts]
        new = list({p for own in pieces for p in own} - self.known.keys())
        self._learn(new)
        at = np.fromiter((self.known[p] for own in pieces for p in own), dtype=np.int64, count=sum(map(len, pieces)))
        size = self.sizes[at]
        ends = np.cumsum(size)
        flat = self.ids[np.repeat(self.starts[at] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate([[0], ends])[np.cumsum([0, *map(len, pieces)])]
        return flat, np.diff(bounds)

    def _learn(self, pieces: list[str]) -> None:
        if not pieces:
            return
        raw = [p.encode() for p in pieces]
        found: list[np.ndarray | None] = [None] * len(raw)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(raw):
            if (token := self.whole.get(piece)) is not None:
                found[i] = np.array([token], dtype=np.int32)
            elif len(piece) > WIDTHS[-1]:
                found[i] = self._merge_long(piece)
            else:
                buckets.setdefault(next(w for w in WIDTHS if w >= len(piece)), []).append(i)
        for width, members in buckets.items():
            step = max(1, MATRIX_CELLS // width)
            for k in range(0, len(members), step):
                part = members[k:k + step]
                for i, ids in zip(part, self._merge([raw[i] for i in part], width)):
                    found[i] = ids
        size = np.array([len(x) for x in found], dtype=np.int64)
        base = len(self.ids)
        for i, p in enumerate(pieces, len(self.known)):
            self.known[p] = i
        self.ids = np.concatenate([self.ids, *found])
        self.starts = np.concatenate([self.starts, base + np.cumsum(size) - size])
        self.sizes = np.concatenate([self.sizes, size])

    def _merge(self, pieces: list[bytes], width: int) -> list[np.ndarray]:
        """Token ids of pieces no longer than ``width``, merged side by side."""
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8).reshape(-1, width)
        length = np.array([len(p) for p in pieces])
        columns = np.arange(width)
        tokens = np.where(columns < length[:, None], self.byte_ids[raw], np.int32(-1))
        ranks = np.full(tokens.shape, NO_RANK, dtype=np.int32)
        ranks[:, :-1] = self.table.of(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(-1, width - 1)
        rows, out = np.arange(len(pieces)), [None] * len(pieces)
        while len(rows):
            best = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), best]
            done = lowest == NO_RANK
            if done.any():
                for row, ids, n in zip(rows[done], tokens[done], length[done]):
                    out[row] = ids[:n].copy()
                go = ~done
                rows, tokens, ranks, length, best, lowest = (x[go] for x in (rows, tokens, ranks, length, best, lowest))
                if not len(rows):
                    break
            at = np.arange(len(rows))
            beyond = columns[:-1] > best[:, None]
            tokens[:, :-1] = np.where(beyond, tokens[:, 1:], tokens[:, :-1])
            ranks[:, :-1] = np.where(beyond, ranks[:, 1:], ranks[:, :-1])
            tokens[:, -1], ranks[:, -1] = -1, NO_RANK
            tokens[at, best] = lowest
            length = length - 1
            after = np.where(best + 1 < width, tokens[at, np.minimum(best + 1, width - 1)], -1)
            ranks[at, best] = self.table.of(lowest, after)
            inner = np.flatnonzero(best > 0)
            ranks[inner, best[inner] - 1] = self.table.of(tokens[inner, best[inner] - 1], lowest[inner])
        return out

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece: a queue holds its pairs by rank and place."""
        tokens = self.byte_ids[np.frombuffer(piece, dtype=np.uint8)].tolist()
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        first = self.table.of(np.array(tokens[:-1]), np.array(tokens[1:])).tolist()
        queue = [(rank, i, tokens[i], tokens[i + 1]) for i, rank in enumerate(first) if rank != NO_RANK]
        heapq.heapify(queue)

        def push(i: int, j: int) -> None:
            joined = self.tokens[tokens[i]] + self.tokens[tokens[j]]
            if (rank := self.whole.get(joined)) is not None:
                heapq.heappush(queue, (rank, i, tokens[i], tokens[j]))

        while queue:
            rank, i, left, right = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != left or j >= len(tokens) or tokens[j] != right:
                continue  # one of the two has been merged since
            tokens[i], tokens[j], after[i] = rank, -1, after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
                push(i, after[i])
            if before[i] >= 0:
                push(before[i], i)
        return np.array([t for t in tokens if t >= 0], dtype=np.int32)


def _slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts that hold about ``BATCH_CHARS`` characters each."""
    start = chars = 0
    for i, text in enumerate(texts):
        chars += len(text)
        if chars >= BATCH_CHARS:
            yield start, i + 1
            start, chars = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def encode(docs: DataFrame, tokens: list[bytes], text: str = "text", ids: str = "token_ids",
           pattern: str = PATTERN) -> DataFrame:
    """``docs`` with the token ids of each whole text in the place of the text.

    A column of ``docs`` that is already named ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokens, PairTable(tokens)))  # as large as the vocabulary
    others = [c for c in docs.columns if c not in (text, ids)]
    source = docs.select(*others, F.coalesce(F.col(text), F.lit("")).alias(text))
    schema = T.StructType([*source.select(*others).schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*shared.value, pattern)
        for batch in batches:
            texts = batch.column(len(others)).to_pylist()
            for a, b in _slices(texts):
                flat, counts = encoder.encode(texts[a:b])
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                made = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(a, b - a) for i in range(len(others))), made], names=[*others, ids])

    return source.mapInArrow(run, schema)


def decode(encoded: DataFrame, tokens: list[bytes], ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its token ids stand for in the column ``data``."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    @F.pandas_udf("binary")
    def joined(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = shared.value.__getitem__
        for column in columns:
            yield column.map(lambda own: b"".join(map(find, own.tolist())))

    empty = F.array().cast("array<int>")
    return encoded.withColumn(data, joined(F.coalesce(F.col(ids), empty)))


def token_digests(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Every document's token count, a digest of its ids, and one of the bytes they decode to."""
    back = decode(encode(docs.select("doc_id", "text"), tokens), tokens)
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return back.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
