"""Language identification by rank-order n-gram profiles.

A profile is a language's (or a document's) most frequent character n-grams in order of
frequency.  A document belongs to the language whose profile differs least from its own:
the sum, over its n-grams, of how far each lies out of place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
LONGEST = 3  # n-grams of one to three characters fill one 64-bit integer
PROFILE_SIZE = 400
# Documents per language that profiles are learned from, at most about this many.
TRAINING_DOCUMENTS = 4_000
# A text whose profile agrees less than this with every language's is in none of them.
LEAST_SCORE = 0.3
PIECE = 1_000_000  # characters of one text counted at a time

PREDICTIONS = "doc_id long, lang_pred string, score double"


@cache
def _letters() -> np.ndarray:
    """True for every code point that is a letter."""
    out = np.zeros(0x110000, bool)
    for m in regex.finditer(r"\p{L}+", "".join(map(chr, range(0x110000)))):
        out[m.start():m.end()] = True
    return out


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text's words as integers, and how often each occurs.

    Case is folded, and every run of other characters counts as one word boundary.
    """
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    text = text or ""
    for at in range(0, len(text), PIECE):
        points = np.frombuffer(text[at:at + PIECE].lower().encode("utf-32-le", "replace"), np.uint32)
        letters = _letters()[points]
        points = np.concatenate([[1], np.where(letters, points, 1), [1]]).astype(np.uint64)
        points = points[np.concatenate([[True], (points[1:] != 1) | (points[:-1] != 1)])]
        grams = [points[points != 1]]
        for n in range(2, LONGEST + 1):
            run = points[:len(points) - n + 1].copy()
            inside = np.ones(len(run), bool)
            for k in range(1, n):
                run = (run << np.uint64(21)) | points[k:len(points) - n + 1 + k]
                if k < n - 1:
                    inside &= points[k:len(points) - n + 1 + k] != 1  # no n-gram spans two words
            grams.append(run[inside])
        found, times = np.unique(np.concatenate([keys, *grams]), return_counts=True)
        times[np.searchsorted(found, keys)] += counts - 1
        keys, counts = found, times
    return keys, counts


def profile(keys: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties in ascending order of the n-gram."""
    return keys[np.lexsort((keys, -counts))[:size]]


def learn_profiles(training: DataFrame, per_language: int = TRAINING_DOCUMENTS,
                   size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Each language's profile from ``text`` and ``lang``; rows where either is null are ignored.

    Learns from about ``per_language`` distinct texts of each language, chosen by their hash, so a
    run over the same rows learns the same profiles.  The least hash is always among them, so that no
    language is left out; copies of a text count once.
    """
    training = training.select("text", "lang", F.pmod(F.xxhash64("text"), F.lit(1 << 50)).alias("place")).dropna()
    found = training.groupBy("lang").agg(F.approx_count_distinct("place", 0.02).alias("texts"), F.min("place").alias("least")).collect()
    if not found:
        return {}
    chosen = F.lit(False)
    for row in found:
        share = min(1.0, per_language / row.texts)
        chosen |= (F.col("lang") == row.lang) & (F.col("place") <= max(row.least, int(share * (1 << 50))))
    training = training.where(chosen).dropDuplicates(["lang", "place"]).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for text, language in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                keys, counts = ngram_counts(text)
                if language in totals:
                    keys, which = np.unique(np.concatenate([totals[language][0], keys]), return_inverse=True)
                    counts = np.bincount(which, np.concatenate([totals[language][1], counts])).astype(np.int64)
                totals[language] = keys, counts
        for language, (keys, counts) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(keys)), pa.array(keys.astype(np.int64)), pa.array(counts)],
                names=["lang", "gram", "n"])

    rank = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (training.mapInArrow(count, "lang string, gram long, n long")
           .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("place", F.row_number().over(rank)).where(F.col("place") <= size))
    out: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "place").collect():  # at most ``size`` rows a language
        out.setdefault(row.lang, []).append(row.gram)
    return out


def classifier(profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> Callable[[str | None], tuple[str, float]]:
    """A function that gives a text's nearest language and how near it is."""
    languages = sorted(profiles)
    grams = np.unique(np.array([g for v in profiles.values() for g in v], np.uint64))
    ranks = np.full((len(languages), len(grams) + 1), -1, np.int64)  # the last column: in no profile
    for i, language in enumerate(languages):
        ranks[i, np.searchsorted(grams, np.array(profiles[language], np.uint64))] = np.arange(len(profiles[language]))
    padded = np.append(grams, np.uint64(0))

    def nearest(text: str | None) -> tuple[str, float]:
        own = profile(*ngram_counts(text), size)
        if not len(own) or not languages:
            return UNDETERMINED, 0.0
        at = np.searchsorted(grams, own)
        there = ranks[:, np.where(padded[at] == own, at, len(grams))]
        apart = np.where(there < 0, size, np.minimum(abs(there - np.arange(len(own))), size)).sum(axis=1)
        best = int(apart.argmin())
        return languages[best], 1.0 - float(apart[best]) / (size * len(own))

    return nearest


def identify(documents: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """The nearest language of every whole text, and how near its profile is (0 to 1).

    The score is 1 for equal profiles and 0 if no n-gram is shared; ties go to the first
    language by name.  A text that is null or has no letter is ``und`` with score 0, and so
    is every text if there are no profiles.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = classifier(profiles)
        for batch in batches:
            found = [nearest(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PREDICTIONS)


def with_language(documents: DataFrame, profiles: dict[str, list[int]], least: float = LEAST_SCORE) -> DataFrame:
    """The documents, all columns unchanged, whose language is known with at least that score."""
    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = classifier(profiles)
        for batch in batches:
            found = [nearest(t.as_py()) for t in batch.column("text")]
            yield batch.filter(pa.array([x[0] != UNDETERMINED and x[1] >= least for x in found], pa.bool_()))

    return documents.mapInArrow(known, documents.schema)
