"""Split texts into words as a lower-casing BPE tokenizer does, and look their ids up.

Texts are handled together as one array of code points, so splitting and hashing run
in numpy; only words not met before are encoded one by one, and their ids are kept.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable

import numpy as np
import regex

from boletim.llm.columns import GOLDEN, mix, powers_of_base

SPACE, LETTER, NUMBER, OTHER, SPECIAL = range(5)
# Lone surrogates cannot occur in valid text: one ends each text, the others stand for special tokens.
END, FIRST_SPECIAL = 0xD800, 0xD801
SENTENCE_ENDS = ".!?"
CLAUSE_ENDS = ",;:"
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]
# Distinct words whose ids a task keeps; beyond it the memory is started afresh.
KEPT_WORDS = 1_000_000


def vocabulary_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def special_tokens(path: str) -> dict[str, int]:
    """Strings that a text may hold and that stand for one id each."""
    with open(path, encoding="utf-8") as f:
        return {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}


def _classes() -> np.ndarray:
    """Class of every code point: white space, letter, number or other."""
    every = "".join(map(chr, range(0x110000)))
    out = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((SPACE, r"\p{White_Space}+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for m in regex.finditer(pattern, every):
            out[m.start():m.end()] = kind
    out[END] = SPACE
    out[FIRST_SPECIAL:FIRST_SPECIAL + 64] = SPECIAL
    return out


class WordEncoder:
    """Ids of whole texts, given a function that encodes words: all their ids in a row, and how many each has."""

    def __init__(self, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], special: dict[str, int],
                 breaks: str = SENTENCE_ENDS):
        self.encode_words = encode_words
        self.breaks = [ord(c) for c in breaks]
        self.special = special
        self.classes = _classes()
        self.codes = mix(np.arange(1, 0x110001, dtype=np.uint64) * GOLDEN)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # sorted word hashes, and where each word's ids lie
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _points(self, texts: list[str | None]) -> np.ndarray:
        joined = chr(END).join([t or "" for t in texts]) + chr(END)
        for k, token in enumerate(self.special):
            joined = joined.replace(token, chr(FIRST_SPECIAL + k))
        # A capital sigma is lower-cased without regard to its place in the word.
        joined = unicodedata.normalize("NFC", joined).replace("Σ", "σ").lower()
        return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)

    def _split(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word: letters, one number sign, or other signs; 's and its like stay whole."""
        kind = self.classes[points]
        new = np.ones(len(points) + 1, bool)
        new[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER) | (kind[1:] == SPECIAL)
        edges = np.flatnonzero(new)
        starts, ends = edges[:-1].copy(), edges[1:].copy()
        quote = np.flatnonzero((points[starts] == ord("'")) & (ends - starts == 1))
        quote = quote[quote + 1 < len(starts)]
        if len(quote):
            padded = np.concatenate([points, np.zeros(2, np.uint32)])
            after = starts[quote + 1]
            open_ = np.ones(len(quote), bool)
            for tail in CONTRACTIONS:
                hit = open_ & np.logical_and.reduce([padded[after + i] == ord(c) for i, c in enumerate(tail)])
                open_ &= ~hit
                ends[quote[hit]] += len(tail)
                starts[quote[hit] + 1] += len(tail)
        keep = (kind[np.minimum(starts, len(points) - 1)] != SPACE) & (ends > starts)
        return starts[keep], ends[keep]

    def _learn(self, points: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode words not met before and file their ids under their hashes."""
        if len(self.keys) > KEPT_WORDS:
            self._forget()
        token = points[starts].astype(np.int64) - FIRST_SPECIAL
        plain = np.flatnonzero((token < 0) | (token >= len(self.special)))
        sizes = np.ones(len(starts), np.int64)
        # The words' characters in a row, with a space after each.
        lengths = ends[plain] - starts[plain] + 1
        last = np.cumsum(lengths) - 1
        place = np.arange(lengths.sum()) + np.repeat(starts[plain] - (last + 1 - lengths), lengths)
        text = points[np.minimum(place, len(points) - 1)]
        text[last] = ord(" ")
        ids, sizes[plain] = self.encode_words(text[:-1].tobytes().decode("utf-32-le", "surrogatepass").split(" ") if len(plain) else [])
        flat = np.zeros(int(sizes.sum()), np.uint32)
        is_plain = np.ones(len(starts), bool)
        is_plain[(token >= 0) & (token < len(self.special))] = False
        flat[np.repeat(is_plain, sizes)] = ids
        flat[~np.repeat(is_plain, sizes)] = np.array([*self.special.values(), 0], np.uint32)[token[~is_plain]]
        where = np.searchsorted(self.keys, keys)
        first = len(self.ids) + np.cumsum(sizes) - sizes
        self.keys = np.insert(self.keys, where, keys)
        self.starts = np.insert(self.starts, where, first)
        self.sizes = np.insert(self.sizes, where, sizes)
        self.ids = np.concatenate([self.ids, flat])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in a row, the offsets of each text, and the offsets at which a sentence (or other break) ends."""
        points = self._points(texts)
        starts, ends = self._split(points)
        powers, inverses = powers_of_base(len(points) + 1)
        total = np.concatenate([[np.uint64(0)], np.cumsum(self.codes[points] * powers[:len(points)])])
        keys, first, which = np.unique(mix((total[ends] - total[starts]) * inverses[starts]),
                                       return_index=True, return_inverse=True)
        for _ in range(2):
            at = np.searchsorted(self.keys, keys)
            known = at < len(self.keys)
            known[known] = self.keys[at[known]] == keys[known]
            if known.all():
                break
            if len(self.keys) > KEPT_WORDS:  # everything is forgotten, so all words are encoded anew
                known[:] = False
            new = first[~known]
            self._learn(points, keys[~known], starts[new], ends[new])
        at = np.searchsorted(self.keys, keys)[which]
        sizes = self.sizes[at]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[at] - before[:-1], sizes) + np.arange(before[-1])]
        words_before = np.searchsorted(starts, np.concatenate([[0], np.flatnonzero(points == END)]))
        sentence = np.isin(points[ends - 1], self.breaks)
        return ids, before[words_before], before[1:][sentence]
