"""Licence texts, headers and notices in documents, by the Dice coefficient of word bigrams with known ones."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boxflow.llm.frames import keyed_text

MIN_DICE = 0.8
WINDOW_SIZES = 9
WORD = re.compile(r"\w+")

GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by "
    "the Free Software Foundation, either version {1} of the License, or (at your option) any later version. This program is distributed "
    "in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
    "PARTICULAR PURPOSE. See the GNU {0} for more details."
)
APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
    'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
    "either express or implied. See the License for the specific language governing permissions and limitations under the License."
)

# Headers and short wordings by which texts state their licence, by SPDX identifier where there is one. Full texts are in licence_texts/.
NOTICES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": (GNU_HEADER.format("Affero General Public License", 3), "This work is licensed under the GNU Affero General Public License, version 3"),
    "Apache-2.0": (APACHE_HEADER, "Licensed under the Apache License, Version 2.0", "This project is licensed under the terms of the Apache License 2.0"),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License",),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC0-1.0": ("Released under CC0 1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    "GPL-1.0": ("This work is licensed under the GNU General Public License, version 1",),
    "GPL-2.0": (GNU_HEADER.format("General Public License", 2), "This work is licensed under the GNU General Public License, version 2"),
    "GPL-3.0": (GNU_HEADER.format("General Public License", 3), "This work is licensed under the GNU General Public License, version 3"),
    "LGPL-2.1": (GNU_HEADER.format("Lesser General Public License", 2.1), "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": (GNU_HEADER.format("Lesser General Public License", 3), "This work is licensed under the GNU Lesser General Public License, version 3"),
    "MIT": ("Released under the MIT License", "This project is licensed under the terms of the MIT license"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "all-rights-reserved": ("All rights reserved",),
}


class Notice(NamedTuple):
    """Lines ``first`` to ``last`` (from 0) of a text that state ``licence``."""

    licence: str
    first: int
    last: int
    dice: float


def known_licences() -> dict[str, tuple[str, ...]]:
    """Full texts, headers and notices by licence name."""
    known = dict(NOTICES)
    for file in sorted(files("boxflow.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        name = file.name.removesuffix(".txt")
        known[name] = (*known.get(name, ()), file.read_text(encoding="utf-8"))
    return known


def normal_text(text: str) -> str:
    """The text in lower case and with one spelling of "licence"."""
    return text.lower().replace("licence", "license")


def normal_words(text: str) -> list[str]:
    """Words of the normalised text, without punctuation."""
    return WORD.findall(normal_text(text))


class Template(NamedTuple):
    """The bigrams of a licence text by number; one of ``version`` (if any) has to occur too."""

    licence: str
    counts: dict[int, int]
    size: int
    version: frozenset[int]


class Templates:
    """Known texts, with their words and bigrams numbered, so that documents are looked up in arrays."""

    def __init__(self, notices: Mapping[str, Sequence[str]], min_dice: float = MIN_DICE):
        self.min_dice = min_dice
        texts = [(name, normal_words(text)) for name, known in notices.items() for text in known]
        self.words = {word: i for i, word in enumerate(sorted({w for _, words in texts for w in words}))}
        coded = [(name, words, self.codes(np.array([self.words[w] for w in words], np.int64))) for name, words in texts if len(words) > 1]
        self.bigrams = np.unique(np.concatenate([np.empty(0, np.int64), *(codes for _, _, codes in coded)]))
        self.known = [self._template(name, words, np.searchsorted(self.bigrams, codes).tolist()) for name, words, codes in coded]
        self.member = np.zeros((len(self.known), len(self.bigrams)), bool)
        for row, template in zip(self.member, self.known):
            row[list(template.counts)] = True

    def codes(self, numbers: np.ndarray) -> np.ndarray:
        """One number for each two neighbouring words; negative if a word is unknown."""
        left, right = numbers[:-1], numbers[1:]
        return np.where((left < 0) | (right < 0), -1, left * len(self.words) + right)

    @staticmethod
    def _template(name: str, words: list[str], grams: list[int]) -> Template:
        """Versions of a licence share most of their text, so the number in its name must follow the same word as here."""
        release = re.search(r"-(\d+)\.\d+$", name)
        version = {g for g, left, right in zip(grams, words, words[1:]) if release and right == release[1] and not left.isdigit()}
        return Template(name, Counter(grams), len(grams), frozenset(version))

    def sizes(self, template: Template) -> list[int]:
        """Sizes of the windows to compare, evenly spread over those that can reach the threshold.

        Two sets of a and b bigrams share min(a, b) at most, so their Dice coefficient is at most 2 min(a, b) / (a + b).
        """
        slack = (2 - self.min_dice) / self.min_dice
        sizes = np.linspace(template.size / slack, template.size * slack, WINDOW_SIZES).round().clip(min=1)
        return sorted({*sizes.astype(int).tolist(), template.size})

    def matches(self, numbers: np.ndarray) -> Iterator[tuple[float, int, int, str, float]]:
        """Windows of a text like a known one: weight, first and last word, licence, dice."""
        codes = self.codes(numbers)
        spots = np.flatnonzero(codes >= 0)
        place = np.searchsorted(self.bigrams, codes[spots]).clip(max=max(0, len(self.bigrams) - 1))
        spots, place = (spots[same], place[same]) if len(spots) and (same := self.bigrams[place] == codes[spots]).any() else (spots[:0], place[:0])
        often = np.bincount(place, minlength=len(self.bigrams))
        for template, member in zip(self.known, self.member):
            # A text with too few bigrams of a template can't reach the threshold anywhere.
            if (shared := int(often @ member)) and 2 * shared / (shared + template.size) >= self.min_dice:
                inside = member[place]
                for size in self.sizes(template):
                    yield from self._windows(template, spots[inside], place[inside], size)

    def _windows(self, template: Template, spots: np.ndarray, grams: np.ndarray, size: int) -> Iterator[tuple[float, int, int, str, float]]:
        """Windows of at most ``size`` bigrams that start and end with one of the template."""
        ends = np.searchsorted(spots, spots + size)
        spans = spots[ends - 1] - spots + 1
        hopeful = 2 * (ends - np.arange(len(spots))) / (spans + template.size) >= self.min_dice
        if not hopeful.any():
            return
        found, shared, versions, upto = Counter(), 0, 0, 0
        grams = grams.tolist()
        for start, (end, span, hope) in enumerate(zip(ends.tolist(), spans.tolist(), hopeful.tolist())):
            for gram in grams[upto:end]:
                shared += found[gram] < template.counts[gram]
                versions += gram in template.version
                found[gram] += 1
            upto = end
            if hope and (versions or not template.version) and (dice := 2 * shared / (span + template.size)) >= self.min_dice:
                first = int(spots[start])
                yield shared * dice, first, first + span, template.licence, dice
            gram = grams[start]
            found[gram] -= 1
            versions -= gram in template.version
            shared -= found[gram] < template.counts[gram]


def find_notices(text: str | None, templates: Templates) -> list[Notice]:
    """Notices of a text in order, wherever they stand in it.

    Of matches that overlap, the one that shares most text with its template counts; among equals the first, then by name.
    """
    text = normal_text(text or "")
    number = templates.words.get
    numbers = np.fromiter((number(m[0], -1) for m in WORD.finditer(text)), np.int64)
    taken: list[tuple[int, int, str, float]] = []
    for _, first, last, licence, dice in sorted(templates.matches(numbers), key=lambda m: (-m[0], m[1], m[3], m[2])):
        at = bisect_left(taken, (first,))
        if (at == len(taken) or taken[at][0] > last) and (at == 0 or taken[at - 1][1] < first):
            taken.insert(at, (first, last, licence, dice))
    if not taken:
        return []
    starts = np.fromiter((m.start() for m in WORD.finditer(text)), np.int64, len(numbers))
    breaks = np.fromiter((m.start() for m in re.finditer("\n", text)), np.int64)
    line = np.searchsorted(breaks, starts)
    return [Notice(licence, int(line[first]), int(line[last]), dice) for first, last, licence, dice in taken]


def scan_licences(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    notices: Mapping[str, Sequence[str]] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """``id`` and ``notices`` (array of licence, first and last line, dice) of every whole text.

    Null and empty texts have none. ``notices`` are texts by licence name (by default all of :func:`known_licences`);
    one of a single word has no bigrams and is never found.
    """
    rows = keyed_text(docs, id_col, text_col)
    shared = rows.sparkSession.sparkContext.broadcast(Templates(known_licences() if notices is None else notices, min_dice))
    kind = pa.list_(pa.struct([("licence", pa.string()), ("first", pa.int32()), ("last", pa.int32()), ("dice", pa.float64())]))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = shared.value
        for batch in batches:
            found = pa.array([[n._asdict() for n in find_notices(t.as_py(), templates)] for t in batch.column("text")], kind)
            yield pa.RecordBatch.from_arrays([batch.column("id"), found], ["id", "notices"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(of_batches, f"id {id_type}, notices array<struct<licence: string, first: int, last: int, dice: double>>")
