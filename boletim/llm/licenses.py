"""Find licence notices in texts by their words and by conditional compression.

The surroundings of words that speak of licensing are blocks to look at, across line breaks.  Each
block is compressed with every notice as a raw dictionary, and each notice with the block as one.
Notices are ranked by the bytes they save, less those that the block cannot explain of them.  In
that order a notice is confirmed if its wording is there and no word that tells licences apart
differs; words that one notice has taken are not given to the next.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution.")
_BSD_NAMES = (" Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission.")
_GNU = ("{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public License "
        "as published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version.")
_GNU_ONLY = ("{0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}General Public License "
             "version {2} as published by the Free Software Foundation.")

# Customary notices of common public licences, in short and in full.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("ISC", "Released under the ISC License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + _BSD_NAMES),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    *[(f"{short}-{version}", text.format("This program" if short == "GPL" else "This library", name, version.removesuffix(".0")))
      for short, name, version in [("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3.0"),
                                   ("AGPL", "Affero ", "3.0")]
      for text in (_GNU, _GNU_ONLY)],
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
]
# Words of which one stands in every notice above; texts without any are not candidates.
CANDIDATE = r"(?i)licen[sc]e|permission|public\W+domain|redistribution"
# Words that tell licences apart and may not differ, besides numbers; the second kind only in notices with "cc".
DECISIVE = frozenset("mit apache bsd isc gnu lesser affero general mozilla cc cc0 unencumbered".split())
DECISIVE_CC = frozenset("by nc nd sa".split())
LEAST_WORDS = 0.7  # share of a notice's words that must be there, in order
INSERTED = 60  # words that may be put into a notice
CONTEXT = 400  # characters around a notice that are reported with it, in lines longer than that

LEVEL = 9  # of compression

FOUND = "doc_id long, license string, start long, block string, saved double, changes array<string>"
_WORDS = re.compile(r"\w+")


class Finding(NamedTuple):
    """One notice: its licence, the lines it is in, the share of bytes saved and the words that differ."""

    license: str
    start: int
    block: str
    saved: float
    changes: list[str]


class Match(NamedTuple):
    """Where a notice's words are in a text, first and end, how many of them, and the words that differ."""

    first: int
    end: int
    size: int
    changes: list[str]


def regions(text: str, reach: int) -> Iterator[tuple[int, int]]:
    """Spans of the text within ``reach`` characters of a word that speaks of licensing."""
    start = end = None
    for m in re.finditer(CANDIDATE, text):
        if end is None or m.start() - reach > end:
            if end is not None:
                yield start, end
            start = max(0, m.start() - reach)
        end = min(len(text), m.end() + reach)
    if end is not None:
        yield start, end


def knowing(data: bytes) -> zstandard.ZstdCompressor:
    """A compressor that has a text as its raw dictionary."""
    known = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, dict_data=known)


class Notice:
    """A notice's words, and a compressor that knows its text."""

    def __init__(self, name: str, text: str):
        self.name, self.words = name, _WORDS.findall(text.lower())
        self.counts, self.least = Counter(self.words), LEAST_WORDS * len(self.words)
        self.decisive = DECISIVE | DECISIVE_CC if "cc" in self.counts else DECISIVE
        self.numbered = any(map(_has_digit, self.words))
        self.data = text.encode()
        self.compressor = knowing(self.data)

    def find(self, words: list[str]) -> Iterator[Match]:
        """Every place of the notice among the words, in overlapping blocks that hold it whole."""
        step = len(self.words) + INSERTED
        for at in range(0, max(1, len(words) - step), step):
            yield from self._within(words, at, min(len(words), at + 2 * step))

    def _within(self, words: list[str], first: int, end: int) -> Iterator[Match]:
        parts = [(first, end)]
        while parts:
            first, end = parts.pop()
            block = words[first:end]
            if sum(min(n, self.counts[w]) for w, n in Counter(block).items() if w in self.counts) < self.least:
                continue
            same = [m for m in SequenceMatcher(None, self.words, block, autojunk=False).get_matching_blocks() if m.size]
            found = self._best(same, block)
            if found:
                yield Match(first + found.first, first + found.end, found.size, found.changes)
                parts += [(first, first + found.first), (first + found.end, end)]
            else:
                longest = first + max(same, key=lambda m: m.size).b
                parts += [(first, longest), (longest + 1, end)]

    def _best(self, same: list, block: list[str]) -> Match | None:
        """The run of equal parts with the fewest changes; stray words further off don't count."""
        best = None
        for i in range(len(same)):
            for j in range(len(same), i, -1):
                size = sum(m.size for m in same[i:j])
                if size < self.least:
                    break
                start, end = same[i].b, same[j - 1].b + same[j - 1].size
                inserted = end - start - size
                if inserted > INSERTED or best and inserted + len(self.words) - size >= len(best.changes):
                    continue
                changes = self._changes(same[i:j], block)
                if changes is not None:
                    best = Match(start, end, size, changes)
        return best

    def _changes(self, same: list, block: list[str]) -> list[str] | None:
        """Words missing from (``-word``) or put into (``+word``) the notice; None if one tells licences apart."""
        kept = {i for m in same for i in range(m.a, m.a + m.size)}
        within = {i for m in same for i in range(m.b, m.b + m.size)}
        changes = [f"-{w}" for i, w in enumerate(self.words) if i not in kept]
        changes += [f"+{block[i]}" for i in range(min(within), max(within)) if i not in within]
        return None if any(c[1:] in self.decisive or self.numbered and _has_digit(c) for c in changes) else changes


def set_of_places(matches: Iterator[Match]) -> list[Match]:
    """Matches without repeats; overlapping blocks may both hold one."""
    return list({(m.first, m.end): m for m in matches}.values())


def _has_digit(word: str) -> bool:
    return any(x.isdigit() for x in word)


class Scanner:
    """Words and compressors of all notices, made once for a task."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.plain = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
        self.notices = [Notice(*n) for n in notices]
        self.reach = 2 * max((len(text) for _, text in notices), default=0) + 10 * INSERTED

    def ranked(self, block: bytes) -> list[Notice]:
        """The notices that save bytes of a block, by how many more than the block leaves unexplained of them."""
        plain, explained = len(self.plain.compress(block)), knowing(block)
        gains = [(plain - len(n.compressor.compress(block)), len(explained.compress(n.data))) for n in self.notices]
        order = sorted((left - gain, i) for i, (gain, left) in enumerate(gains) if gain > 0)
        return [self.notices[i] for _, i in order]

    def scan(self, text: str | None) -> list[Finding]:
        """All notices in a text; one that directly follows its like on the same line is not told again."""
        text, out = text or "", []
        for start, end in regions(text, self.reach):
            places = [(m.start(), m.end()) for m in _WORDS.finditer(text, start, end)]
            words = [text[a:b].lower() for a, b in places]
            taken: list[tuple[Match, Finding]] = []
            for notice in self.ranked(text[start:end].encode()):
                for m in sorted(set_of_places(notice.find(words)), key=lambda m: (len(m.changes), m.first)):
                    if any(m.first < t.end and t.first < m.end for t, _ in taken):
                        continue
                    a, b = places[m.first][0], places[m.end - 1][1]
                    left = max(text.rfind("\n", 0, a) + 1, a - CONTEXT)
                    right = text.find("\n", b)
                    block = text[left:min(len(text) if right < 0 else right, b + CONTEXT)]
                    data = block.encode()
                    saved = 1 - len(notice.compressor.compress(data)) / len(self.plain.compress(data))
                    taken.append((m, Finding(notice.name, left, block, saved, m.changes)))
            taken.sort(key=lambda x: x[0].first)
            for i, (m, f) in enumerate(taken):
                before = taken[i - 1] if i else None
                if not (before and before[1].license == f.license and before[0].end == m.first
                        and "\n" not in text[places[m.first - 1][1]:places[m.first][0]]):
                    out.append(f)
        return out


def find_licenses(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per licence notice: ``doc_id, license, start, block, saved, changes``.

    ``block`` holds the lines that the notice is in, and ``start`` is where it begins, in characters;
    ``saved`` is the share of its compressed size that the notice explains; ``changes`` the words that differ.  A null or empty text has
    no notice; repeated rows give repeated results; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(notices)
        schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("start", pa.int64()), ("block", pa.string()),
                            ("saved", pa.float64()), ("changes", pa.list_(pa.string()))])
        for batch in batches:
            found = [{"doc_id": i, **f._asdict()} for i, t in zip(*map(pa.Array.to_pylist, batch.columns)) for f in scanner.scan(t)]
            yield pa.RecordBatch.from_pylist(found, schema)

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("text").rlike(CANDIDATE))
            .mapInArrow(run, FOUND))
