"""License notices in texts, found by how well a template compresses them.

Words around a cue that compress much better with a license's wording as the
dictionary probably are that notice. Templates are compared with them word by word
in that order, since a single word or number can make it another license.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.llm.text import slices

# SPDX identifiers and the names that one-line notices use.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL v3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["ISC License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
}
PHRASES = ["Licensed under {}.", "Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.",
           "This software is distributed under the terms of the {}."]

# Opening paragraphs of longer notices, without the copyright line.
PARAGRAPHS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
           "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
           "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
           "following conditions:",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met:",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                  "in compliance with the License. You may obtain a copy of the License at",
    "GPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of "
                        "the GNU General Public License as published by the Free Software Foundation, either version 3 "
                        "of the License, or (at your option) any later version.",
    "GPL-2.0-or-later": "This program is free software; you can redistribute it and/or modify it under the terms of "
                        "the GNU General Public License as published by the Free Software Foundation; either version 2 "
                        "of the License, or (at your option) any later version.",
}

CUE = re.compile(r"licen[cs]e|permission (?:is hereby|to use)|redistribut|\bCC[ -]?(?:BY|0)\b|\bGPL", re.I)
WORD = re.compile(r"\w+(?:\.\d+)*")
# Words that make a notice another license if they differ; so do all with digits.
DECIDING = frozenset(
    "mit apache gnu gpl lgpl agpl general lesser affero mozilla bsd isc unlicense cc by sa nc nd attribution "
    "sharealike noncommercial noderivatives not".split())
# Share of a template's words that may differ otherwise.
MAX_DIFFERENT = 0.15


def price(word: str) -> float:
    """What a word left out or put in counts as a difference."""
    return float("inf") if word in DECIDING or any(c.isdigit() for c in word) else 1


@dataclass
class Template:
    license: str
    text: str

    def __post_init__(self) -> None:
        places = list(WORD.finditer(self.text))
        self.words = [m[0].lower() for m in places]
        self.prices = [price(w) for w in self.words]
        self.limit = MAX_DIFFERENT * len(self.words)
        # A cue of the text can be any cue of the template, moved by the words that differ.
        cues = [next(i for i, m in enumerate(places) if m.end() > cue.start()) for cue in CUE.finditer(self.text)]
        self.before = cues[-1] + int(self.limit)
        self.after = len(self.words) - cues[0] + int(self.limit)
        data = zstandard.ZstdCompressionDict(self.text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=data)

    def possible(self, words: set[str]) -> bool:
        """Whether a text of these words can follow the template."""
        return sum(p for w, p in zip(self.words, self.prices) if w not in words) <= self.limit

    def find(self, words: list[str]) -> tuple[int, int, list[str]] | None:
        """Where words follow the template best: the first one, the one behind the last, and the differences.

        Differences are words left out (-) or put in (+). None if it is another text.
        """
        if not self.possible(set(words)):
            return None
        best = None
        # For each beginning of the template, the cheapest way to end it at a word: price, first, end, differences.
        row = [(0, 0, 0, ())]
        for w, p in zip(self.words, self.prices):
            row.append((row[-1][0] + p, 0, 0, (row[-1][3], f"-{w}")))
        for at, word in enumerate(words, 1):
            above, row, put_in = row, [(0, at, at, ())], price(word)
            for i, (w, p) in enumerate(zip(self.words, self.prices)):
                cell = row[i][0] + p, *row[i][1:3], (row[i][3], f"-{w}")
                if above[i + 1][0] + put_in < cell[0]:
                    cell = above[i + 1][0] + put_in, *above[i + 1][1:3], (above[i + 1][3], f"+{word}")
                if w == word and above[i][0] <= cell[0]:
                    cell = above[i][0], above[i][1], at, above[i][3]
                row.append(cell)
            if row[-1][0] <= self.limit and (best is None or row[-1][0] < best[0]):
                best = row[-1]
        if best is None:
            return None
        _, first, end, rest = best
        found = []
        while rest:
            rest, difference = rest
            found.append(difference)
        return first, end, sorted(reversed(found), key=lambda d: d[0] == "+")

    def differences(self, text: str) -> list[str] | None:
        """Words left out (-) or put in (+) where the text follows the template; None if it is another text."""
        found = self.find(WORD.findall(text.lower()))
        return found and found[2]


def templates() -> list[Template]:
    notices = [Template(license, phrase.format(name))
               for license, names in NAMES.items() for name in names for phrase in PHRASES]
    return notices + [Template(license, text) for license, text in PARAGRAPHS.items()]


def words_around(text: str, place: int, lowest: int, before: int, after: int) -> tuple[list[re.Match], int]:
    """Words around a place, none from before ``lowest``, and which of them is there."""
    for doubled in count():
        start = max(lowest, place - (16 * before << doubled))
        words, at = [], None
        for word in WORD.finditer(text, start):
            if at is None and word.end() > place:
                at = len(words)
            if at is not None and len(words) >= at + after:
                break
            words.append(word)
        if start == lowest:
            return words, at
        if at > before:  # the first word can be cut
            return words[1:], at - 1


def notices(text: str, known: list[Template]) -> list[dict]:
    """The license notices of a text, with their place and wording differences."""
    plain = zstandard.ZstdCompressor(level=3)
    before, after = max(t.before for t in known), max(t.after for t in known)
    found, at, behind = [], 0, 0
    while cue := CUE.search(text, at):
        places, here = words_around(text, cue.start(), behind, before, after)
        words = [m[0].lower() for m in places]
        near = set(words)
        ranked, sizes = [], {}
        for template in known:
            if not template.possible(near):
                continue
            # About as many words as the template has.
            low, high = max(0, here - template.before), min(len(words), here + template.after)
            if (low, high) not in sizes:
                raw = text[places[low].start():places[high - 1].end()].lower().encode()
                sizes[low, high] = raw, len(plain.compress(raw))
            raw, size = sizes[low, high]
            saved = size - len(template.compressor.compress(raw))
            ranked.append((saved / len(template.text), saved, low, high, template))
        # By what each character of the template saves, so that a short notice beside a longer one counts.
        ranked.sort(key=lambda r: r[:2], reverse=True)
        at, notice = cue.end(), None
        for _, saved, low, high, template in ranked:
            match = template.find(words[low:high])
            if match and low + match[0] <= here < low + match[1] and (
                    notice is None or len(match[2]) < len(notice["differences"])):
                start = text.rfind("\n", 0, places[low + match[0]].start()) + 1
                end = text.find("\n", places[low + match[1] - 1].end())
                end = len(text) if end < 0 else end
                notice = {"license": template.license, "start": start, "end": end,
                          "saved_bytes": saved, "differences": match[2]}
                at = behind = places[low + match[1] - 1].end()
                if not match[2]:
                    break
        if notice:
            found.append(notice)
    return found


NOTICE = pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("saved_bytes", pa.int64()),
                    ("differences", pa.list_(pa.string()))])


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per license notice: ``id``, ``license``, its ``start`` and ``end`` and the ``differences``.

    ``license`` is an SPDX identifier where there is one. Places are in characters
    and cover whole lines. A text without a notice, or a null one, has no row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = templates()
        for whole in batches:
            for batch in slices(whole, 1):
                found = [notices(text or "", known) for text in batch.column(1).to_pylist()]
                rows = pa.array([i for i, own in enumerate(found) for _ in own], pa.int64())
                values = pa.array([notice for own in found for notice in own], NOTICE)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), *values.flatten()],
                                                 ["id", *(f.name for f in NOTICE)])

    pair = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return pair.mapInArrow(run, f"id {pair.schema['id'].dataType.simpleString()}, license string, start long, "
                                "end long, saved_bytes long, differences array<string>")
