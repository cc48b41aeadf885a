"""Licence texts and notices found with marked-up templates.

A template is wording with two kinds of mark-up::

    [[optional words]]      may be left out as a whole
    <<5>>                   stands for up to five words of any kind

It is compiled into a token automaton: one state per word, skips over optional regions,
and wildcard states for replaceable ones.  A place in a text is accepted only if all
mandatory words follow each other exactly.  Case, punctuation and line breaks don't
matter, because texts and templates are compared as lower-cased words.

Edge cases: a null or empty text has no words and no matches.  Repeated rows are scanned
alike.  An empty table gives an empty result.  Columns beyond those asked for are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters a-z, digits, and every byte of a character beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
MARKUP = re.compile(r"\[\[|\]\]|<<\d+>>|[^\s\[\]<>]+")

# Short phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# How a version of a GNU licence is introduced, and what stands between a Creative Commons name and "License".
GNU = "[[as published by the Free Software Foundation]], [[either]]"
EDITION = "[[4.0]] [[3.0]] [[2.5]] [[2.0]] [[International]] [[Unported]] [[Generic]]"

# Longer wording, with the parts that projects change or leave out marked.
TEMPLATES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    " and associated documentation files [[(the \"Software\")]], to deal in the Software without restriction": "mit",
    "Permission to use, copy, modify, [[and]] [[or]] distribute this software for any purpose with or without fee"
    " is hereby granted": "isc",
    "Licensed under the Apache License, Version 2.0 [[(the \"License\")]]": "apache-2",
    f"GNU General Public License {GNU} version 3": "gpl-3",
    "GNU General Public License v3": "gpl-3",
    f"GNU General Public License {GNU} version 2": "gpl-2",
    "GNU General Public License v2": "gpl-2",
    f"GNU Lesser General Public License {GNU} version 3": "lgpl-3",
    "GNU Lesser General Public License v3": "lgpl-3",
    f"GNU Lesser General Public License {GNU} version 2.1": "lgpl-2.1",
    "GNU Lesser General Public License v2.1": "lgpl-2.1",
    f"GNU Affero General Public License {GNU} version 3": "agpl-3",
    "GNU Affero General Public License v3": "agpl-3",
    # The opening is common to many licences; what follows the second condition tells the variants apart.
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met": "bsd-style",
    "materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY <<12>> \"AS IS\"": "bsd-2",
    "materials provided with the distribution. [[3.]] Neither the name of <<12>> nor the names of its contributors"
    " may be used to endorse or promote products": "bsd-3",
    "All advertising materials mentioning features or use of this software must display the following"
    " acknowledgement": "bsd-4",
    f"Creative Commons Attribution {EDITION} License": "cc-by",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    f"Creative Commons Attribution-NonCommercial {EDITION} License": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa",
    "Creative Commons Attribution-NonCommercial-NoDerivatives": "cc-by-nc-nd",
    "CC0 1.0 Universal": "cc0",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "Copyright <<12>> All rights reserved": "all-rights-reserved",
}

FOUND = "array<struct<template:int,start:long,words:long>>"


class TokenAutomaton:
    """The automaton of one template; states are places between its words."""

    def __init__(self, template: str):
        self.words: list[bytes | None] = []  # None stands for any word
        self.skips: dict[int, list[int]] = {}
        self.done = [0]  # mandatory words before each state
        opened: list[int] = []
        for mark in MARKUP.findall(template):
            if mark == "[[":
                opened.append(len(self.words))
            elif mark == "]]":
                self.skips.setdefault(opened.pop(), []).append(len(self.words))
            elif mark.startswith("<<"):
                for _ in range(int(mark[2:-2])):
                    self.skips.setdefault(len(self.words), []).append(len(self.words) + 1)
                    self.words.append(None)
                    self.done.append(self.done[-1])
            else:
                for word in WORD.findall(mark.lower().encode()):
                    self.words.append(word)
                    self.done.append(self.done[-1] + (not opened))
        self.first = {self.words[i] for i in self._open({0}) if i < len(self.words)}

    def _open(self, states: set[int]) -> set[int]:
        """``states`` and all that skips lead to."""
        todo = list(states)
        while todo:
            for after in self.skips.get(todo.pop(), ()):
                if after not in states:
                    states.add(after)
                    todo.append(after)
        return states

    def match(self, words: list[bytes], start: int) -> tuple[int, float]:
        """Words taken when the template is accepted at ``start`` (0: not), and the part of its mandatory words seen."""
        states, end, reached = self._open({0}), len(self.words), 0
        for at in range(start, len(words)):
            word = words[at]
            states = self._open({s + 1 for s in states if s < end and self.words[s] in (None, word)})
            if end in states:
                return at - start + 1, 1.0
            if not states:
                break
            reached = max(reached, max(states))
        return 0, self.done[reached] / self.done[end]


def scan_licenses(docs: DataFrame, templates: list[str], keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns with ``n_words``, ``found`` (template number, start, words) and ``reached``.

    ``found`` has every place where a template is accepted.  ``reached`` is the largest part of
    a template's mandatory words seen in a row anywhere in the text, 1 once one is accepted.
    """
    automata = [TokenAutomaton(t) for t in templates]
    starts: dict[bytes, list[int]] = {}
    for i, automaton in enumerate(automata):
        for word in automaton.first:
            starts.setdefault(word, []).append(i)

    def scan(whole: str) -> tuple[int, list[dict], float]:
        words = WORD.findall(whole.encode().lower())
        found, reached = [], 0.0
        for at in [i for i, word in enumerate(words) if word in starts]:
            for i in starts[words[at]]:
                taken, part = automata[i].match(words, at)
                reached = max(reached, part)
                if taken:
                    found.append({"template": i, "start": at, "words": taken})
        return len(words), found, reached

    @F.pandas_udf(f"n_words long, found {FOUND}, reached double")
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([scan(t) for t in texts], columns=["n_words", "found", "reached"])

    return (docs.select(*keep, scanned(F.coalesce(F.col(text), F.lit(""))).alias("_scan"))
            .select(*keep, "_scan.n_words", "_scan.found", "_scan.reached"))


def document_licenses(docs: DataFrame) -> DataFrame:
    """Licences named in every document: the places of the plain phrases, and all labels found."""
    labels = [*PHRASES.values(), *TEMPLATES.values()]
    scanned = scan_licenses(docs, [*PHRASES, *TEMPLATES])
    names = F.array(*map(F.lit, labels))

    def joined(found):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: F.get(names, m["template"])))), ",")

    phrases = F.filter("found", lambda m: m["template"] < len(PHRASES))
    begun = F.transform(phrases, lambda m: m["start"])
    return scanned.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(begun).alias("first_word"), F.array_max(begun).alias("last_word"),
        joined(phrases).alias("base_labels"), joined(F.col("found")).alias("labels"), F.col("reached").alias("score"))
