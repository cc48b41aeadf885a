"""Moving a text's middle to its end, against plain Python, and back again."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from gaugework.llm.fill_in_middle import FillSettings, LineSkipList, fill_digests, fill_in_middle

SCHEMA = "doc_id long, text string, form string, lang string"


def _units(text: str) -> list[str]:
    return re.findall(r"[^\n]*\n|[^\n]+", text)


def _draws(doc_id: int, settings: FillSettings) -> list[int]:
    digest = hashlib.sha256(f"{settings.seed}:{doc_id}".encode()).hexdigest()
    return [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]


def _texts() -> list[str | None]:
    rng = random.Random(5)
    texts = ["".join(rng.choices(["ab", "é", "𝒳", "\n", "\n\n", "<", "S>", "<S", "\r", " "], k=rng.randint(1, 60))) for _ in range(150)]
    return [*texts, None, "", "\n", "no line end", "has <M> in it\nand more", texts[4], "line\n" * 30_000]


@pytest.mark.parametrize("settings", [FillSettings(), FillSettings(seed=1, rearranged=60, suffix_first=20)])
def test_parts_and_round_trip(spark, settings):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "clash", "en") for i, t in enumerate(texts)], SCHEMA)
    made = fill_in_middle(docs, settings)
    assert made.columns == ["doc_id", "text", "lang", "lines", "form", "prefix_chars", "middle_chars", "output"]
    outputs = {r["doc_id"]: r["output"] for r in made.collect()}
    for row in fill_digests(docs, settings).collect():
        text, draws = texts[row["doc_id"]] or "", _draws(row["doc_id"], settings)
        units = _units(text)
        low, high = sorted(d % (len(units) + 1) for d in draws[:2])
        prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
        if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= settings.rearranged:
            expected = ("plain", None, None, text)
        elif draws[3] % 100 < settings.suffix_first:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"], outputs[row["doc_id"]]) == (len(units), *expected)
        assert row["output_sha256"] == hashlib.sha256(expected[3].encode()).hexdigest()
        assert row["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_skip_list_finds_every_line():
    for text in filter(None, _texts()[:-1]):
        index, units = LineSkipList(text), _units(text)
        assert [index.characters_before(i) for i in range(len(units) + 1)] == [len("".join(units[:i])) for i in range(len(units) + 1)]


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a\nb\nc", "", "")], SCHEMA)
    assert [(r["form"], r["output"]) for r in fill_in_middle(docs).collect()] == [("plain", "a\nb\nc")]
    assert fill_in_middle(docs.limit(0)).count() == 0
