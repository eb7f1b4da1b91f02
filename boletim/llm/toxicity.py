"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton.

Texts are folded first: case, look-alike letters of other alphabets and digits written for
letters.  Lexicon entries are word beginnings with learned weights; a match inside an
exception phrase does not count.  The sum of weights is set against the text's length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters of the Cyrillic and Greek alphabets that look like Latin ones.
LOOKALIKES = {"а": "a", "в": "b", "с": "c", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o",
              "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
              "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x"}
# Digits and signs written in place of letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}
_FOLDED = str.maketrans(LOOKALIKES | SUBSTITUTES)
_GAPS = re.compile(r"[\W_]+")

# Labelled documents the lexicon is learned from, at most about this many.
TRAINING_DOCUMENTS = 5_000
SHORTEST_STEM, LONGEST_STEM = 4, 16
# A stem enters the lexicon from so many toxic training texts, if it follows as many different words
# there (a word of one copied passage doesn't), and from odds this many times higher in them.
LEAST_TEXTS, LEAST_ODDS = 5, 50.0


class Lexicon(NamedTuple):
    """Word beginnings with weights, harmless phrases, and the line that turns a density into odds."""

    terms: dict[str, float]
    exceptions: frozenset[str]
    slope: float
    offset: float


def fold(text: str | None) -> str:
    """The text as words of plain letters, each with one space before and after it."""
    return f" {_GAPS.sub(' ', (text or '').lower().translate(_FOLDED)).strip()} "


def _automaton(terms: dict[str, float], exceptions: frozenset[str]) -> ahocorasick.Automaton | None:
    found = ahocorasick.Automaton()
    for term, weight in terms.items():
        found.add_word(f" {term}", (len(term), weight))
    for phrase in exceptions:
        found.add_word(f" {phrase} ", (len(phrase) + 1, None))
    if not len(found):
        return None
    found.make_automaton()
    return found


def density(text: str | None, automaton: ahocorasick.Automaton | None) -> float:
    """Weight of all matches outside exception phrases, by the length of the text."""
    folded = fold(text)
    total, pending, safe_to = 0.0, [], -1
    for end, (size, weight) in automaton.iter(folded) if automaton else ():
        if weight is None:  # drop the matches that this phrase covers
            while pending and pending[-1][0] >= end - size:
                total -= pending.pop()[1]
            safe_to = end
        elif end > safe_to:
            total += weight
            pending.append((end - size, weight))
    return math.log1p(1000 * total / (folded.count(" ") + 20))


def learn(rows: list[tuple[str, int]], exceptions: frozenset[str] = frozenset()) -> Lexicon:
    """Learn terms, exception phrases and scale from texts labelled 1 (toxic) or 0.

    Terms are the word beginnings that set toxic texts apart, each as long as it can be
    without losing many texts.  Pairs of words that hold a term and stand only in clean texts
    become exceptions, besides those given.
    """
    texts = list(dict.fromkeys((fold(t), y) for t, y in rows))  # repeated texts count once
    stems = [set(w[:n] for w in set(t.split()) for n in range(SHORTEST_STEM, min(len(w), LONGEST_STEM) + 1))
             for t, y in texts if y]
    toxic = Counter(s for found in stems for s in found)
    toxic = Counter({s: n for s, n in toxic.items() if n >= LEAST_TEXTS})
    clean: Counter[str] = Counter()
    for text, y in texts:
        if not y:
            clean.update({s for w in set(text.split()) for n in range(SHORTEST_STEM, min(len(w), LONGEST_STEM) + 1)
                          if (s := w[:n]) in toxic})
    n_toxic, n_clean = len(stems), len(texts) - len(stems)
    odds = {s: (n + 0.5) / (n_toxic + 1) / ((clean[s] + 0.5) / (n_clean + 1)) for s, n in toxic.items()}
    contexts: dict[str, set[str]] = {s: set() for s, x in odds.items() if x >= LEAST_ODDS}
    for text, y in texts:
        words = text.split() if y else []
        for before, word in zip(["", *words], words):
            for n in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1):
                if word[:n] in contexts:
                    contexts[word[:n]].add(before)
    terms: dict[str, float] = {}
    for stem in sorted(contexts, key=lambda s: (len(s), s)):
        if len(contexts[stem]) < LEAST_TEXTS:
            continue
        shorter = next((stem[:n] for n in range(SHORTEST_STEM, len(stem)) if stem[:n] in terms), None)
        if shorter is None:
            terms[stem] = math.log(odds[stem])
        elif toxic[stem] >= 0.95 * toxic[shorter] or (  # as many texts, or most of them and few clean ones
                toxic[stem] >= 0.5 * toxic[shorter] and odds[stem] >= 2 * odds[shorter]):
            del terms[shorter]
            terms[stem] = math.log(odds[stem])
    pairs: Counter[tuple[str, int]] = Counter()
    for text, y in texts:
        words = text.split()
        hits = [i for i, w in enumerate(words) if any(w[:n] in terms for n in range(SHORTEST_STEM, len(w) + 1))]
        pairs.update({(" ".join(words[i + k:i + k + 2]), y) for i in hits for k in (-1, 0) if 0 <= i + k < len(words) - 1})
    learned = {p for (p, y), n in pairs.items() if not y and n >= 3 and not pairs[p, 1]}
    automaton = _automaton(terms, exceptions := frozenset(exceptions | learned))
    x = np.array([density(t, automaton) for t, _ in texts])
    y = np.array([y for _, y in texts], float)
    slope, offset = 1.0, -1.0
    for _ in range(2000 if 0 < n_toxic < len(texts) else 0):  # logistic regression on one number
        error = 1 / (1 + np.exp(-(slope * x + offset))) - y
        error *= np.where(y == 1, 0.5 / n_toxic, 0.5 / n_clean)  # both labels count alike
        slope, offset = slope - 2 * float(error @ x), offset - 2 * float(error.sum())
    return Lexicon(terms, exceptions, slope, offset)


def score(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """How likely each whole text is toxic (0 to 1), as ``doc_id, score``.

    A null or empty text scores as one without matches.  Other columns are ignored;
    repeated rows give repeated results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(lexicon.terms, lexicon.exceptions)
        for batch in batches:
            found = np.array([density(t.as_py(), automaton) for t in batch.column("text")], float)
            odds = 1 / (1 + np.exp(-(lexicon.slope * found + lexicon.offset)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(odds)], names=["doc_id", "score"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, score double"))
