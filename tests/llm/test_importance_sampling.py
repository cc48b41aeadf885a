"""Drawing documents like a target, against plain Python over the same texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from gaugework.llm.importance_sampling import Draw, draw_like_target

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})
SCHEMA = "doc_id long, text string, weight string"


def _buckets(text: str | None, draw: Draw) -> list[int]:
    words = WORD.findall((text or "").translate(LOWER))
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % draw.buckets
            for n in range(draw.shortest, draw.longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("draw", [Draw(), Draw(longest=3, buckets=97, percent=40, min_words=2)])
def test_weights_and_ranks_equal_plain_python(spark, draw):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["Ab", "ÄB", "c--d", "e1", "f", "gh'", "\n", "日本"], k=rng.randint(0, 90))) for _ in range(120)]
    texts += [None, "", "...", texts[3], "long " * 30_000]
    target = [texts[7], None, "ab ab e1"]
    found = {r["doc_id"]: r for r in draw_like_target(
        spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA),
        spark.createDataFrame([(t,) for t in target], "text string"), draw).collect()}
    assert len(found) == len(texts)

    in_docs, in_target = (Counter(b for t in side for b in _buckets(t, draw)) for side in (texts, target))
    all_docs, all_target = sum(in_docs.values()) + draw.buckets, sum(in_target.values()) + draw.buckets
    scores = []
    for i, text in enumerate(texts):
        runs = _buckets(text, draw)
        weight = sum(math.floor(1000 * math.log((in_target[b] + 1) * all_docs / ((in_docs[b] + 1) * all_target))) for b in runs)
        chance = (int(hashlib.sha256(f"{draw.seed}:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(chance)))
        assert (found[i]["n_features"], found[i]["weight"], found[i]["score"]) == (len(runs), weight, score)
        if len(WORD.findall((text or "").translate(LOWER))) >= draw.min_words:
            scores.append((-score, i))
    ranks = {i: rank for rank, (_, i) in enumerate(sorted(scores)[:len(scores) * draw.percent // 100], 1)}
    assert {i: r["rank"] for i, r in found.items()} == {i: ranks.get(i) for i in found}


def test_rows_without_id_and_empty_tables(spark):
    texts = [(None, "one two " * 20, ""), (1, "one two " * 20, ""), (2, "one two " * 20, "")]
    docs, target = spark.createDataFrame(texts, SCHEMA), spark.createDataFrame([("one",)], "text string")
    rows = draw_like_target(docs, target, Draw(percent=100)).collect()
    assert sorted((r["doc_id"] is None, r["rank"] is None) for r in rows) == [(False, False), (False, False), (True, True)]
    assert draw_like_target(docs.limit(0), target).count() == 0
    assert draw_like_target(docs, target.limit(0)).count() == 3
