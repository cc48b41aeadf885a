"""Personal data search against plain regular expressions, and the learned choice on held-out examples."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gaugework.llm import personal_data as pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made-up pieces of addresses and numbers, put together at random.
PIECES = ["a@b.c_d@e.f", "a@@b.com", "1.2.3.4.5.6.7.8", "300.1.1.1.5.6", "4316522678525456", " 4316 5226 7852 5456", "-", "+1 (743) 555-3824",
          "+", " ", ".", "é", "0", "255", "@x.y", "1234567890123456789012", "+49 30 1234567", "()", "𝒳", "ab", "\n", "001.2.3.0255", "5 ", "- 7"]


def _luhn(digits: str) -> bool:
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def _is_valid(kind: str, said: str) -> bool:
    digits = re.sub("[^0-9]", "", said)
    if kind == "ip":
        return all(int(part) <= 255 for part in said.split("."))
    return kind == "email" or (14 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 10 <= len(digits) <= 15)


def _expected(text: str) -> list[str]:
    found = [(m.start(), i, m.end(), kind) for i, (kind, pattern) in enumerate(PLAIN.items())
             for m in re.finditer(pattern, text) if _is_valid(kind, m.group())]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_span_model(pii.example_spans(spark))


def test_fixed_formats_equal_plain_search(spark, model):
    rng = random.Random(3)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 14))) for _ in range(1500)]
    texts += [None, "", texts[5], "12.34.56.78 " * 700, "a." * 20_000 + "@", "9" * 20_000, "a@" + "b." * 20_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r["doc_id"]: r for r in pii.span_digests(docs, model).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        expected, row = _expected(text or ""), found[i]
        counts = Counter(e.split(":")[0] for e in expected)
        assert [row[f"n_{kind}"] for kind in PLAIN] == [counts[kind] for kind in PLAIN]
        assert row["base_sha256"] == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(row["spans"].split(",")) or not expected


def test_trees_tell_personal_spans_from_lookalikes(spark, model):
    unseen = pii.example_spans(spark, 900, seed=77)
    seen = F.array(*pii.features(*map(F.col, ("kind", "said", "before", "after"))))
    least = F.get(F.array(*[F.lit(model.least.get(kind, 1e9)) for kind in pii.KINDS]), F.col("kind"))
    rows = unseen.select("personal", (model.score(seen) >= least).alias("taken")).groupBy("personal", "taken").count().collect()
    counts = {(r["personal"], r["taken"]): r["count"] for r in rows}
    assert counts.get((True, True), 0) >= 0.9 * (counts.get((True, True), 0) + counts.get((True, False), 0))
    assert counts.get((False, True), 0) <= 0.05 * (counts.get((False, True), 0) + counts.get((False, False), 0))


def test_redaction(spark, model):
    # A made-up message; none of its numbers, addresses or passwords exist.
    said = "call me on 555-1234 or write to jo at mail dot example. order 555-1234, password: hunter2hunter22x, mail a@b.cd"
    docs = spark.createDataFrame([(1, said), (2, None), (3, "none here")], "doc_id long, text string")
    spans = pii.personal_spans(docs, model, ("doc_id", "text"))
    assert [r[0] for r in spans.orderBy("doc_id").select(pii.redacted(F.col("text"), F.col("spans"))).collect()] == [
        "call me on [NUMBER] or write to [CONTACT]. order 555-1234, password: [SECRET], mail [EMAIL]", None, "none here"]
    assert pii.span_digests(docs.limit(0), model).count() == 0
