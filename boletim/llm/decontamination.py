"""Find the passages of a benchmark that training documents hold.

Both sides are winnowed: the least hash among the five-word grams of a ten-word window is the
window's fingerprint.  Equal windows have equal fingerprints, so every shared span of ten words
is found.  A filter of fixed size holds the benchmark's fingerprints; document windows that pass
are extended to their full length and joined with the benchmark's.  Documents whose candidate
windows are alike (copies, or one passage in many texts) are judged once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.llm.columns import mix, polynomial, slices, sliding_minimum, utf8, words
from boletim.llm.workspace import Workspace

WINDOW = 10
GRAM = 5
# Bits of the filter that every task gets (2 MB); a large benchmark only lets more windows through to the join.
FILTER_BITS = 24
_BASE = 0xE7037ED1A0B428DB

INDEX = "item_id string, length int, fingerprint long, window long"
SCANNED = "doc_id long, n_words long, pattern binary, starts array<int>, places array<int>, windows array<long>"


def folded_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, with A-Z in lower case, and the word offsets of each row."""
    data, offsets = utf8(column)
    return words(data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8), offsets)


def winnow(hashes: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Every window of ``length`` words within a row: row, first word, fingerprint and hash of the whole window."""
    if len(hashes) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    gram = min(GRAM, length)
    grams = mix(polynomial(hashes, gram, _BASE) + np.uint64(length))
    least = sliding_minimum(grams, length - gram + 1)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.flatnonzero(row[:len(least)] == row[length - 1:])
    whole = mix(polynomial(hashes, length, _BASE) ^ np.uint64(length))
    return row[at], at - offsets[row[at]], least[at], whole[at]


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The windows of each item, with their fingerprints; an item of fewer words is one window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                hashes, offsets = folded_words(piece.column("text"))
                lengths = np.minimum(np.diff(offsets), window)
                for length in np.unique(lengths[lengths > 0]).tolist():
                    row, _, least, whole = winnow(hashes, offsets, length)
                    own = lengths[row] == length
                    yield pa.RecordBatch.from_arrays([
                        piece.column("item_id").take(pa.array(row[own])), pa.array(np.full(own.sum(), length, np.int32)),
                        pa.array(least[own].view(np.int64)), pa.array(whole[own].view(np.int64))],
                        names=["item_id", "length", "fingerprint", "window"])

    return benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(run, INDEX)


def window_filter(index: DataFrame) -> np.ndarray:
    """A bit for the leading digits of every fingerprint and whole window of the benchmark."""
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    found = (index.select(F.explode(F.array("fingerprint", "window")).alias("key"))
             .groupBy((place / 64).cast("int").alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) % 64 as int))")).alias("bits"))
             .toPandas())  # of bounded size
    bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bits[found["at"]] = found["bits"]
    return bits.view(np.uint64)


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _scan(bits: np.ndarray, lengths: list[int]) -> Callable:
    """Number of words of each document, and its windows that may lie in the benchmark.

    ``places`` has where they start; ``starts`` has the same with long gaps shortened, so that one
    passage gives one ``pattern`` wherever it stands.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                hashes, offsets = folded_words(piece.column("text"))
                found = []
                for length in lengths:
                    row, start, least, whole = winnow(hashes, offsets, length)
                    hit = np.flatnonzero(_passes(bits, least))
                    hit = hit[_passes(bits, whole[hit])]
                    found.append((row[hit], start[hit], whole[hit]))
                row, place, window = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
                order = np.lexsort((window, place, row))
                row, place, window = row[order], place[order], window[order].astype(np.uint64)
                gaps = np.minimum(np.diff(place, prepend=0), WINDOW)
                edges = np.searchsorted(row, np.arange(len(piece) + 1))
                gaps[edges[:-1][edges[:-1] < len(gaps)]] = 0
                total = np.cumsum(gaps)
                start = (total - total[edges[row]] if len(row) else total).astype(np.int32)
                patterns = [hashlib.md5(start[a:b].tobytes() + window[a:b].tobytes()).digest() if b > a else None
                            for a, b in zip(edges, edges[1:])]
                lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(v))
                         for v in (start, place.astype(np.int32), window.view(np.int64))]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(np.diff(offsets)), pa.array(patterns, pa.binary()), *lists],
                    names=["doc_id", "n_words", "pattern", "starts", "places", "windows"])
    return run


def contaminated_words(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which words of each document lie in a passage of ten words that a benchmark item also holds.

    Words are runs of letters, digits and non-ASCII characters; A-Z count as lower case.  An item of
    fewer than ten words must occur whole; a text without words, or null, neither hits nor is hit.
    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a shared passage), ``items`` (the
    ``item_id`` values found, as strings in order; null ids are left out) and ``passages``, the
    start and length of every shared window in words.  Items of one text are all named, repeated
    document rows come back as often as they occur, and other columns are ignored.
    """
    work = Workspace(documents.sparkSession, "decontamination")
    index = work.keep(benchmark_windows(benchmark))
    lengths = sorted(r.length for r in index.select("length").distinct().collect())  # at most ten
    scanned = work.keep(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                        .mapInArrow(_scan(window_filter(index), lengths), SCANNED))
    suspects = scanned.where("pattern is not null")
    owners = index.groupBy("window").agg(F.min("length").alias("length"), F.sort_array(F.collect_set("item_id")).alias("items"))
    candidates = (suspects.select("pattern", "starts", "windows").dropDuplicates(["pattern"])
                  .select("pattern", F.posexplode(F.arrays_zip("starts", "windows")).alias("at", "x"))
                  .select("pattern", "at", F.col("x.starts").alias("start"), F.col("x.windows").alias("window")))
    verdicts = work.keep(
        candidates.join(owners, "window").groupBy("pattern")
        .agg(F.sort_array(F.collect_list(F.struct("start", "length", "at"))).alias("found"),
             F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        # Windows are in order of their start, so each adds the words beyond the furthest end so far.
        .withColumn("n_hit", F.expr("""aggregate(found, struct(0L as total, 0 as reach), (a, w) -> struct(
            a.total + greatest(0, w.start + w.length - greatest(a.reach, w.start)) as total,
            greatest(a.reach, w.start + w.length) as reach), a -> a.total)""")))
    none = {"n_hit": "0L", "items": "cast(array() as array<string>)",
            "passages": "cast(array() as array<struct<start: int, length: int>>)"}
    shared = (suspects.join(verdicts, "pattern", "left")
              .withColumn("passages", F.expr("transform(found, w -> struct(places[w.at] as start, w.length as length))")))
    return (scanned.where("pattern is null").select("doc_id", "n_words", *[F.expr(v).alias(k) for k, v in none.items()])
            .unionAll(shared.select("doc_id", "n_words", *[F.coalesce(k, F.expr(v)).alias(k) for k, v in none.items()])))
