"""Licence mentions found by matching marked-up licence templates word by word.

A template is licence wording with two kinds of marks. ``[[ ... ]]`` encloses optional
words and may be nested; ``{{1-12}}`` stands for a replaceable run of that many words,
such as a holder's name. All other words are mandatory and must stand exactly so, in this
order. Each template is compiled into an automaton over words, whose states are built on
demand and kept, so a text is read once from every word that can begin a template.
"""

from __future__ import annotations

import functools
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ragloom.llm.words import spaced, words_of
from ragloom.sources.shipping import ship_package
from ragloom.sources.tables import read_table

#: Phrases that name a licence, by label.
PHRASES = {
    "apache": ["apache license"],
    "cc-by": ["cc by"],
    "gpl": ["gnu general public license"],
    "mit": ["mit license"],
}

#: How the BSD and MIT texts end. Without it, or with other wording before it, a text isn't that licence.
BSD_DISCLAIMER = """this software is provided by {{1-8}} as is and any express or implied warranties including but not limited to
    the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {{1-8}} be liable
    for any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of
    substitute goods or services loss of use data or profits or business interruption however caused and on any theory of liability
    whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use of this software
    even if advised of the possibility of such damage"""
MIT_DISCLAIMER = """the software is provided as is without warranty of any kind express or implied including but not limited to the
    warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors or copyright
    holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of
    or in connection with the software or the use or other dealings in the software"""
BSD_CONDITIONS = """redistribution and use in source and binary forms with or without modification are permitted provided that the
    following conditions are met [[1]] redistributions of source code must retain the above copyright notice this list of conditions
    and the following disclaimer [[2]] redistributions in binary form must reproduce the above copyright notice this list of
    conditions and the following disclaimer in the documentation and or other materials provided with the distribution"""


def gnu_notices(license: str, version: str) -> list[str]:
    """The notice that the GNU licences recommend for source files, and its short form."""
    return [
        f"""[[this {{{{1-3}}}} is free software you can redistribute it and or modify it]] under the terms of the {license} as published by
        the free software foundation either version {version} of the license [[or at your option any later version]]""",
        f"""[[this {{{{1-3}}}} is free software you can redistribute it and or modify it]] under the terms of the {license} version {version} as
        published by the free software foundation""",
        f"""[[this {{{{1-3}}}} is]] licensed under the [[terms of the]] {license} [[as published by the free software foundation]] [[either]]
        version {version} [[of the license]] [[or at your option any later version]]"""]


def creative_commons_notices(code: str, name: str) -> list[str]:
    """Notices of a Creative Commons licence of version 4.0, by its short code or its full name."""
    begin = "[[this {{1-3}} is]] licensed under [[a]] [[the]]"
    return [f"{begin} [[creative commons {name}]] cc {code} 4 0 [[international]] [[license]]",
            f"{begin} creative commons {name} 4 0 [[international]] [[license]]"]


#: Notices and texts that grant a licence, by SPDX identifier; each label may have several templates.
NOTICES = {
    "AGPL-3.0": gnu_notices("gnu affero general public license", "3"),
    "Apache-2.0": ["""[[this {{1-3}} is]] licensed under the apache license version 2 0 [[the license you may not use
        this file except in compliance with the license]]""",
        "apache license version 2 0 january 2004 http www apache org licenses terms and conditions for use reproduction and distribution"],
    "BSD-2-Clause": [f"{BSD_CONDITIONS} {BSD_DISCLAIMER}"],
    "BSD-3-Clause": [f"""{BSD_CONDITIONS} [[3]] neither the name of {{{{1-12}}}} nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission {BSD_DISCLAIMER}"""],
    "CC-BY-4.0": creative_commons_notices("by", "attribution"),
    "CC-BY-NC-4.0": creative_commons_notices("by nc", "attribution noncommercial"),
    "CC-BY-ND-4.0": creative_commons_notices("by nd", "attribution noderivatives"),
    "CC-BY-SA-4.0": creative_commons_notices("by sa", "attribution sharealike"),
    "GPL-2.0": gnu_notices("gnu general public license", "2"),
    "GPL-3.0": gnu_notices("gnu general public license", "3"),
    "LGPL-2.1": gnu_notices("gnu lesser general public license", "2 1"),
    "LGPL-3.0": gnu_notices("gnu lesser general public license", "3"),
    "MIT": [f"""[[copyright [[c]] {{{{1-12}}}}]] permission is hereby granted free of charge to any person obtaining a copy of
        this software and associated documentation files the software to deal in the software without restriction
        including without limitation the rights to use copy modify merge publish distribute sublicense and or sell
        copies of the software and to permit persons to whom the software is furnished to do so subject to the
        following conditions the above copyright notice and this permission notice [[including the next paragraph]]
        shall be included in all copies or substantial portions of the software {MIT_DISCLAIMER}""",
        "[[this {{1-3}} is]] [[licensed]] [[released]] [[distributed]] under the [[terms of the]] mit license"],
    "MPL-2.0": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "Unlicense": ["this is free and unencumbered software released into the public domain"],
}

PLACES = "struct<n_words: bigint, places: array<struct<template: string, first: bigint, end: bigint>>>"


class WordAutomaton:
    """One template; ``longest_match`` reads words from a given start.

    Position ``p`` of the template waits for ``self.words[p]`` (None: any word), and
    ``self.skips[p]`` are positions reachable from it without reading one.
    """

    def __init__(self, markup: str):
        self.words: list[bytes | None] = []
        self.skips: dict[int, list[int]] = {}
        mandatory, opened = [], []
        for mark in re.findall(r"\[\[|\]\]|\{\{\d+-\d+\}\}|[^\s\[\]{}]+", markup):
            if mark == "[[":
                opened.append(len(self.words))
            elif mark == "]]":
                self.skips.setdefault(opened.pop(), []).append(len(self.words))
            elif mark.startswith("{{"):
                least, most = map(int, mark[2:-2].split("-"))
                end = len(self.words) + most
                for at in range(len(self.words) + least, end):
                    self.skips.setdefault(at, []).append(end)
                self.words += [None] * most
            else:
                self.words += words_of(mark.encode())
                mandatory += [] if opened else words_of(mark.encode())
        if opened or not mandatory:
            raise ValueError(f"a template needs closed marks and a mandatory word: {markup[:80]}")
        #: A word without which no text can match, to pass over most texts at once.
        self.needed = max(mandatory, key=len)
        self.start = self._reach({0})
        self.first_words = {self.words[p] for p in self.start if p < len(self.words)}
        self._next: dict[tuple[frozenset[int], bytes], frozenset[int]] = {}

    def _reach(self, positions: set[int]) -> frozenset[int]:
        found, new = set(positions), list(positions)
        while new:
            new = [q for p in new for q in self.skips.get(p, ()) if q not in found]
            found.update(new)
        return frozenset(found)

    def longest_match(self, words: list[bytes], first: int) -> int | None:
        """The end (exclusive) of the longest accepted run of words from ``first``, or None."""
        state, end, at = self.start, None, first
        while state and at < len(words):
            word = words[at]
            if None in (waits := [self.words[p] for p in state if p < len(self.words)]) or word in waits:
                key = (state, word if word in waits else b"")
                if (after := self._next.get(key)) is None:
                    after = self._reach({p + 1 for p in state if p < len(self.words) and self.words[p] in (None, word)})
                    self._next[key] = after
                state, at = after, at + 1
                if len(self.words) in state:
                    end = at
            else:
                break
        return end


@functools.lru_cache(maxsize=8)
def _compiled(templates: tuple[tuple[str, str], ...]) -> list[tuple[str, WordAutomaton]]:
    return [(name, WordAutomaton(markup)) for name, markup in templates]


def license_places(text: Column, templates: dict[str, list[str]]) -> Column:
    """The places where a text matches a template: ``{n_words, places: [{template, first, end}]}``.

    Words are counted from 0 and ``end`` is exclusive. Each match of a template begins at the first word that the match
    before it leaves free and is as long as possible. Places are ordered by first word, then template.
    The whole text is read. A null text is an empty one: no words, no places.
    """
    fixed = tuple((name, markup) for name in sorted(templates) for markup in templates[name])

    def scan(texts: pa.Array) -> pa.Array:
        automata, out = _compiled(fixed), []
        for value in texts:
            text = spaced(value.as_py() or b"")
            words, places = text.split(), []
            likely = [(name, a) for name, a in automata if a.needed in text]
            begins = set().union(*(a.first_words for _, a in likely))
            free = [0] * len(likely)
            for first, word in enumerate(words if likely else ()):
                if word in begins or None in begins:
                    for k, (name, a) in enumerate(likely):
                        if first >= free[k] and (end := a.longest_match(words, first)) is not None:
                            places.append({"template": name, "first": first, "end": end})
                            free[k] = end
            out.append({"n_words": len(words), "places": places})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("places", pa.list_(pa.struct(
            [("template", pa.string()), ("first", pa.int64()), ("end", pa.int64())])))]))

    return F.arrow_udf(scan, PLACES)(text.cast("binary"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Which licences each document names or grants, over the whole texts of ``documents``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover the phrases, ``labels`` the notices too.
    ``score`` is 1 where a whole notice stands, 0.5 where only a phrase does, else 0. ``notices`` lists the notices'
    places. A document without any has empty labels and null words; repeated rows are judged alike, one by one.
    """
    ship_package(spark)
    found = license_places(F.col("text"), PHRASES | NOTICES)
    docs = read_table(spark, root, "documents").select("doc_id", found.alias("found"))
    is_phrase = lambda place: place["template"].isin(*PHRASES)
    names = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["template"]))), ",")
    docs = docs.select("doc_id", F.col("found.n_words").alias("n_words"), F.col("found.places").alias("places"),
                       F.filter("found.places", is_phrase).alias("phrases"),
                       F.filter("found.places", lambda p: ~is_phrase(p)).alias("notices"))
    return docs.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.first").alias("first_word"), F.array_max("phrases.first").alias("last_word"),
        names("phrases").alias("base_labels"), names("places").alias("labels"),
        F.when(F.size("notices") > 0, 1.0).when(F.size("phrases") > 0, 0.5).otherwise(0.0).alias("score"), "notices")
