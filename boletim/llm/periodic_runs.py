"""Find stretches of text that repeat themselves, and cut them to one period.

A suffix automaton of the words gives a tree whose nodes are the strings met so far.  Appending a
word recolours the path from its prefix to the root with the word's number.  Link-cut access walks
that path one old colour at a time: a segment says where its longest string last ended, and if that
is no further back than the string is long, the string repeats at once.  Such squares are extended to
whole runs.  Only stretches in which every eight words occur twice can hold a run, so only they are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.llm.columns import mix, polynomial, slices, utf8, word_hashes, word_places

LEAST_WORDS = 24
LEAST_PERIODS = 3
# A run of 24 words and three periods has every gram of this many words twice.
GRAM = LEAST_WORDS // LEAST_PERIODS
_IN_WORD = np.ones(256, bool)
_IN_WORD[[*range(9, 14), 32]] = False
_BASE = 0xC2B2AE3D27D4EB4F

RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton of a sequence: each state's link and longest length, and the state of every prefix.

    State 1 is the root; its link is 0, which stands for no state.
    """
    links, lengths, steps = [0, 0], [0, 0], [{}, {}]
    prefixes, last = [], 1
    for word in words:
        state = len(links)
        links.append(1)
        lengths.append(lengths[last] + 1)
        steps.append({})
        at = last
        while at and word not in steps[at]:
            steps[at][word] = state
            at = links[at]
        if at:
            there = steps[at][word]
            if lengths[there] != lengths[at] + 1:
                clone = len(links)
                links.append(links[there])
                lengths.append(lengths[at] + 1)
                steps.append(steps[there].copy())
                while at and steps[at].get(word) == there:
                    steps[at][word] = clone
                    at = links[at]
                links[there] = there = clone
            links[state] = there
        prefixes.append(state)
        last = state
    return links, lengths, prefixes


class LastEnds:
    """Where each state's strings last ended, kept as coloured paths of a link-cut tree.

    Every path is a splay tree ordered by depth, whose root holds the colour.
    """

    def __init__(self, links: list[int]):
        self.up, self.higher, self.deeper = links[:], [0] * len(links), [0] * len(links)
        self.colour = [-1] * len(links)

    def _to_root(self, x: int) -> None:
        """Make a node the root of its path's splay tree."""
        up, higher, deeper = self.up, self.higher, self.deeper
        while (y := up[x]) and (higher[y] == x or deeper[y] == x):
            z = up[y]
            inner = z and (higher[z] == y or deeper[z] == y)
            for node in ((y, x) if (higher[y] == x) == (higher[z] == y) else (x, x)) if inner else (x,):
                # Rotate the node above its parent.
                parent = up[node]
                top = up[parent]
                if higher[parent] == node:
                    child = higher[parent] = deeper[node]
                    deeper[node] = parent
                else:
                    child = deeper[parent] = higher[node]
                    higher[node] = parent
                if child:
                    up[child] = parent
                up[parent], up[node] = node, top
                if higher[top] == parent:
                    higher[top] = node
                elif deeper[top] == parent:
                    deeper[top] = node
                else:
                    self.colour[node] = self.colour[parent]

    def append(self, state: int, end: int) -> Iterator[tuple[int, int]]:
        """Recolour a prefix's path; yields the deepest state of each old segment and where it last ended."""
        up, deeper, colour = self.up, self.deeper, self.colour
        below, at = 0, state
        while at:
            self._to_root(at)
            yield at, colour[at]
            if deeper[at]:
                colour[deeper[at]] = colour[at]
            deeper[at] = below
            below, at = at, up[at]
        colour[below] = end


def find_runs(words: list[int], least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every longest stretch that repeats itself often enough."""
    links, lengths, prefixes = suffix_links(words)
    tree, found = LastEnds(links), {}
    for end, state in enumerate(prefixes):
        for at, last in tree.append(state, end):
            period = end - last
            if last >= 0 and lengths[at] >= (least_periods - 1) * period:
                # The string cannot be extended to the left, or a deeper state would have ended there too.
                start = end + 1 - lengths[at] - period
                if (start, period) not in found:
                    stop = end + 1
                    while stop < len(words) and words[stop] == words[stop - period]:
                        stop += 1
                    found[start, period] = stop - start
    return [(start, length, period) for (start, period), length in sorted(found.items()) if length >= least_words]


def candidate_stretches(hashes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and end word of all stretches that may hold a run: each gram in them occurs there twice."""
    if len(hashes) < LEAST_WORDS:
        return
    grams = mix(polynomial(hashes, GRAM, _BASE))
    inside = rows[:len(grams)] == rows[GRAM - 1:]
    at, stretch = np.flatnonzero(inside), rows[:len(grams)][inside]
    while len(at):
        order = np.lexsort((grams[at], stretch))
        same = (grams[at][order][1:] == grams[at][order][:-1]) & (stretch[order][1:] == stretch[order][:-1])
        twice = np.zeros(len(at), bool)
        twice[order] = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        kept, before = at[twice], stretch[twice]
        new = np.concatenate([[True], (np.diff(kept) != 1) | (np.diff(before) != 0)])[:len(kept)]
        stretch = np.cumsum(new)
        long = (np.bincount(stretch)[stretch] >= LEAST_WORDS - GRAM + 1) if len(kept) else np.zeros(0, bool)
        settled = len(kept) == len(at) and long.all()
        at, stretch = kept[long], stretch[long]
        if settled:
            break
    edges = np.flatnonzero(np.diff(stretch, prepend=-1, append=-1)) if len(at) else []
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(at[a]), int(at[b - 1]) + GRAM


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, row: np.ndarray, n: int) -> pa.Array:
    """The given words of each row, joined by single spaces."""
    joined = np.append(row[1:] == row[:-1], np.zeros(min(1, len(row)), bool))  # another word follows in the row
    data = data.copy()
    data[ends[joined]] = ord(" ")
    edge = np.zeros(len(data) + 1, np.int8)
    edge[starts] = 1
    edge[ends + joined] -= 1
    sizes = np.bincount(row, ends - starts + joined, n).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), n, [
        None, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64).tobytes()),
        pa.py_buffer(data[np.cumsum(edge[:-1], dtype=np.int8) > 0].tobytes())]).cast(pa.string())


def periodic_runs(documents: DataFrame) -> DataFrame:
    """The runs of every text, and the text with each run cut to its first period.

    A run is a stretch of at least 24 words that repeats a shorter one three times or more, the last
    time perhaps in part, and that no neighbouring word prolongs.  Words are what ASCII white space
    separates; case and signs count.  Returns ``doc_id``, ``runs`` (start and length in words, smallest
    period; in order of start, then period) and ``collapsed``, the words outside repetitions joined by
    single spaces.  A null or empty text has no runs and an empty ``collapsed``.  Repeated rows give
    repeated results; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                data, offsets = utf8(piece.column("text"))
                starts, ends = word_places(data, offsets, _IN_WORD)
                hashes, first = word_hashes(data, starts, ends), np.searchsorted(starts, offsets)
                rows = np.repeat(np.arange(len(piece)), np.diff(first))
                kept, runs = np.ones(len(starts), bool), [[] for _ in range(len(piece))]
                for a, b in candidate_stretches(hashes, rows):
                    numbers = np.unique(hashes[a:b], return_inverse=True)[1].tolist()
                    for start, length, period in find_runs(numbers):
                        kept[a + start + period:a + start + length] = False
                        runs[rows[a]].append({"start": a + start - int(first[rows[a]]), "length": length, "period": period})
                yield pa.RecordBatch.from_arrays([
                    piece.column("doc_id"),
                    pa.array(runs, pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))),
                    _collapsed(data, starts[kept], ends[kept], rows[kept], len(piece))],
                    names=["doc_id", "runs", "collapsed"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, RUNS)
