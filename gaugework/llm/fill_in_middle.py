"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut at two line borders into prefix, middle and suffix, which are then put in an order
that ends with the middle, each part behind its marker.  The cuts are drawn as line numbers but
needed as character positions.  An indexable skip list turns one into the other: its express
lanes pass many lines at a time and know how many lines and how many characters they pass, so
either cut is found in a few steps, however long the text is.

All draws hash the seed and the document's id: a lost task repeats them exactly.

Edge cases: a null text is an empty one.  Empty texts and texts that contain a marker stay as they
are, in the form ``plain``, as the markers couldn't be told apart from the text afterwards.  So do
documents without an id, as nothing can be drawn for them.  Repeated rows are cut alike.  An empty
table gives an empty result.  Further columns are kept, but for those named like a new one.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAP = 8


@dataclass(frozen=True)
class FillSettings:
    """How many of a hundred documents are rearranged, how many of those start with the suffix, and the markers."""

    seed: int = 7
    rearranged: int = 100
    suffix_first: int = 50
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class LineSkipList:
    """The lines of a text under express lanes; a link of one lane spans ``LEAP`` links of the lane below.

    Every link is a pair: the lines it passes and the characters it passes.
    """

    def __init__(self, text: str):
        lines = text.split("\n")
        lane = [(1, len(line) + 1) for line in lines[:-1]] + [(1, len(line)) for line in lines[-1:] if line]
        self.lines, self.lanes = len(lane), [lane]
        while len(lane) > LEAP:
            spans = (lane[i:i + LEAP] for i in range(0, len(lane), LEAP))
            lane = [(sum(n for n, _ in span), sum(width for _, width in span)) for span in spans]
            self.lanes.append(lane)

    def characters_before(self, line: int) -> int:
        """Characters in front of the line with this number, from 0; all of them for the number of lines."""
        link = characters = 0
        for lane in reversed(self.lanes):
            link *= LEAP
            while link < len(lane) and lane[link][0] <= line:
                line -= lane[link][0]
                characters += lane[link][1]
                link += 1
        return characters


def _cuts(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    found = []
    for text, *draws in zip(texts, first, second):
        index = LineSkipList(text)
        low, high = sorted(int(draw) % (index.lines + 1) for draw in draws)
        found.append((index.lines, index.characters_before(low), index.characters_before(high)))
    return pd.DataFrame(found, columns=["lines", "prefix_end", "middle_end"])


CUTS = "lines long, prefix_end long, middle_end long"


def _draw(digest: Column, number: int) -> Column:
    """The given group of eight hexadecimal digits as a number."""
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, settings: FillSettings = FillSettings()) -> DataFrame:
    """``docs`` with ``lines``, ``form`` (plain, psm or spm), ``prefix_chars``, ``middle_chars`` and ``output``."""
    made = ("lines", "form", "prefix_chars", "middle_chars", "output")
    kept = [F.col(c) for c in docs.columns if c not in made]
    text, marks = F.coalesce("text", F.lit("")), (settings.prefix, settings.suffix, settings.middle)
    digest = F.sha2(F.concat(F.lit(f"{settings.seed}:"), F.col("doc_id").cast("string")), 256)
    draws = [F.coalesce(_draw(digest, i), F.lit(0)) for i in range(4)]
    plain = (text == "") | F.col("doc_id").isNull() | (draws[2] % 100 >= settings.rearranged)
    for mark in marks:
        plain = plain | F.contains(text, F.lit(mark))
    form = (F.when(plain, "plain").when(draws[3] % 100 < settings.suffix_first, "spm").otherwise("psm"))
    cut = docs.select(*kept, form.alias("_form"), F.pandas_udf(_cuts, CUTS)(text, draws[0], draws[1]).alias("_cut"))

    start, end = F.col("_cut.prefix_end").cast("int"), F.col("_cut.middle_end").cast("int")
    whole = F.coalesce("text", F.lit(""))
    prefix = F.concat(F.lit(settings.prefix), F.substring(whole, F.lit(1), start))
    middle = F.concat(F.lit(settings.middle), F.substring(whole, start + 1, end - start))
    suffix = F.concat(F.lit(settings.suffix), F.substring(whole, end + 1, F.char_length(whole)))
    output = (F.when(F.col("_form") == "plain", whole).when(F.col("_form") == "psm", F.concat(prefix, suffix, middle))
              .otherwise(F.concat(suffix, prefix, middle)))
    moved = F.col("_form") != "plain"
    return cut.select(*kept, F.col("_cut.lines").alias("lines"), F.col("_form").alias("form"),
                      F.when(moved, start.cast("long")).alias("prefix_chars"),
                      F.when(moved, (end - start).cast("long")).alias("middle_chars"), output.alias("output"))


def restored_text(output: Column, form: Column, settings: FillSettings = FillSettings()) -> Column:
    """The document's text, from its rearranged ``output`` and ``form`` alone."""
    def between(left: str, right: str | None) -> Column:
        rest = F.substring(output, F.locate(left, output) + len(left), F.char_length(output))
        return rest if right is None else F.substring_index(rest, right, 1)

    prefix, suffix, middle = settings.prefix, settings.suffix, settings.middle
    return (F.when(form == "psm", F.concat(between(prefix, suffix), between(middle, None), between(suffix, middle)))
            .when(form == "spm", F.concat(between(prefix, middle), between(middle, None), between(suffix, prefix)))
            .otherwise(output))


def fill_digests(docs: DataFrame, settings: FillSettings = FillSettings()) -> DataFrame:
    """Per document: lines, form, part lengths, and digests of the rearranged and of the restored text."""
    out = fill_in_middle(docs.select("doc_id", "text"), settings)
    return out.select("doc_id", F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored_text(F.col("output"), F.col("form"), settings), 256).alias("restored_sha256"))
