"""Text quality by supervised subword embeddings.

Every word and character n-gram hashes to a learned vector; a document is the average of
its vectors, and a softmax layer turns that average into the probability of each label.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.llm.columns import mix, polynomial, slices, utf8, words

BUCKETS = 1 << 17
DIMENSIONS = 8
NGRAMS = (2, 3, 4)
# Labelled documents the model is fitted on, at most about this many.
TRAINING_DOCUMENTS = 3_000
# Bytes of their texts; where texts are long, fewer documents are taken.
TRAINING_BYTES = 32_000_000
TRAINING_SLICE = 200_000  # text bytes whose features are counted at once, on the driver
EPOCHS = 5
RATE = 1.0
_BASE = 0x9FB21C651E98DF25
_REPEATED = np.uint64(1)  # the mark that stands beside a word equal to the one before it


class Model(NamedTuple):
    """Vectors of the hashed features and the weights of the two labels."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def features(column: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and character n-grams of each text, and the text each belongs to.

    N-grams are taken over UTF-8 bytes with case kept, since capitals and stray signs tell quality.
    """
    data, offsets = utf8(column)
    hashes, word_offsets = words(data, offsets)
    of_word = np.repeat(np.arange(len(column)), np.diff(word_offsets))
    again = (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])
    found = [hashes >> np.uint64(20), np.full(int(again.sum()), _REPEATED, np.uint64)]
    rows = [of_word, of_word[1:][again]]
    row = np.repeat(np.arange(len(column)), np.diff(offsets))
    codes = data.astype(np.uint64) + np.uint64(1)
    for n in NGRAMS:
        grams = mix(polynomial(codes, n, _BASE) + np.uint64(n))
        inside = row[:len(grams)] == row[n - 1:]
        found.append(grams[inside])
        rows.append(row[:len(grams)][inside])
    return (np.concatenate(found) % np.uint64(buckets)).astype(np.int64), np.concatenate(rows)


def training_rows(documents: DataFrame, labels: DataFrame, label: str,
                  most: int = TRAINING_DOCUMENTS) -> list[tuple[str, int]]:
    """Texts and labels of about ``most`` labelled documents, chosen by a hash of their id.

    Labels are thinned out before they meet the texts, and again if the texts hold more than about
    ``TRAINING_BYTES``, so what is collected stays bounded.  Null labels and documents without a row
    are left out.
    """
    labels = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    share = min(1.0, most / max(1, labels.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 50))
    labels = labels.where(place < int(share * (1 << 50)))
    rows = documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > TRAINING_BYTES:
        rows = rows.where(place < int(share * TRAINING_BYTES / size * (1 << 50)))
    rows = rows.orderBy("doc_id", "text").collect()
    return [(r.text or "", r.label) for r in rows]


def _shares(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct features of all texts in a row, each one's share of its text, and where texts begin and end."""
    found, shares, ends = [np.zeros(0, np.int32)], [np.zeros(0, np.float32)], [np.zeros(1, np.int64)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
    for piece in slices(batch, size=TRAINING_SLICE) if texts else ():
        buckets, rows = features(piece.column("text"))
        keys, times = np.unique(rows * BUCKETS + buckets, return_counts=True)
        totals = np.bincount(rows, minlength=len(piece))
        found.append((keys % BUCKETS).astype(np.int32))
        shares.append((times / totals[keys // BUCKETS]).astype(np.float32))
        ends.append(ends[-1][-1] + np.searchsorted(keys // BUCKETS, np.arange(1, len(piece) + 1)))
    return np.concatenate(found), np.concatenate(shares), np.concatenate(ends)


def fit(rows: list[tuple[str, int]], epochs: int = EPOCHS, rate: float = RATE, seed: int = 7) -> Model:
    """Train vectors and weights by stochastic gradient descent on the cross-entropy."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1.0 / DIMENSIONS, 1.0 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    every, every_share, ends = _shares([text for text, _ in rows])
    documents = [(slice(a, b), label) for a, b, (_, label) in zip(ends, ends[1:], rows, strict=False) if b > a]
    steps = max(1, epochs * len(documents))
    for done in range(epochs):
        for k, i in enumerate(random.permutation(len(documents))):
            place, label = documents[i]
            found, shares = every[place], every_share[place]
            step = rate * (1 - (done * len(documents) + k) / steps)
            average = shares @ vectors[found]
            odds = np.exp((z := average @ weights + bias) - z.max())
            error = odds / odds.sum() - np.eye(2, dtype=np.float32)[label]
            back = weights @ error
            weights -= step * np.outer(average, error)
            bias -= 0.1 * step * error
            vectors[found] -= step * len(found) ** 0.5 * shares[:, None] * back
    return Model(vectors, weights, bias)


def scorer(model: Model) -> Callable[[pa.Array], np.ndarray]:
    """A function that gives the probability of label 1 for a column of texts."""
    # The output layer is linear, so each feature counts by one number: its vector's pull to label 1.
    pull = model.vectors.astype(np.float64) @ (model.weights[:, 1] - model.weights[:, 0]).astype(np.float64)
    start = float(model.bias[1] - model.bias[0])

    def scores(texts: pa.Array) -> np.ndarray:
        found, rows = features(texts, len(pull))
        total = np.bincount(rows, pull[found], len(texts))
        return 1 / (1 + np.exp(-(start + total / np.maximum(np.bincount(rows, minlength=len(texts)), 1))))

    return scores


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Probability that each whole text has label 1, as ``doc_id, score``.

    An empty or null text gets the model's share for a text without features.
    Other columns are ignored; repeated rows give repeated results.
    """
    scores = scorer(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(scores(piece.column("text")))],
                                                 names=["doc_id", "score"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, score double"))


def of_quality(documents: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The documents, all columns unchanged, that reach a score."""
    scores = scorer(model)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                yield piece.filter(pa.array(scores(piece.column("text")) >= least))

    return documents.mapInArrow(good, documents.schema)
