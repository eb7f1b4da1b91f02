"""Exact top-k search by inner product over norm buckets.

Vectors lie in buckets of similar length, longest first.  A query's k-th best score so far,
divided by its own length and the bucket's greatest, is the cosine a vector there must
reach.  A bucket that cannot reach it is skipped; otherwise its vectors are pruned by their
length, or by the query's largest coordinate if the cosine is high, and the rest verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from boletim.llm.workspace import Workspace

BUCKET_ROWS = 2048
QUERY_ROWS = 256
SLOTS = 256  # the blocks of queries are copied to at most so many groups of buckets
# From this local cosine on, a bucket is pruned by a coordinate instead of by length.
COORDINATE_COSINE = 0.5
EXACT = 2.0**53  # products of whole numbers below this are exact in floating point

BLOCK = "block long, longest double, ids binary, data binary, width int"
ASKED = ("query_ids binary, query_data binary, query_width int, query_longest double, "
         "floors binary, lowest double")


def whole_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and the whole numbers ``floor(scale * x)`` of each component, with the vector's length.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    x = F.col("embedding")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return (vectors.where(usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("v"))
            .withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, v: a + v * v))))


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Vectors of similar length packed together, each block with its greatest length."""
    parts = max(1, -(-rows.count() // size))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), size):
                piece = batch.slice(at, size)
                vectors = piece.column("v").to_pylist()
                width = max(1, *map(len, vectors))  # shorter vectors count as filled up with zeros
                data = np.array([v + [0.0] * (width - len(v)) for v in vectors])
                ids, lengths = piece.column("vec_id").to_numpy(), piece.column("length").to_numpy()
                yield pa.RecordBatch.from_arrays([
                    pa.array([int(ids[0])], pa.int64()), pa.array([lengths.max()]), pa.array([ids.tobytes()]),
                    pa.array([data.tobytes()]), pa.array([width], pa.int32())],
                    names=["block", "longest", "ids", "data", "width"])

    # Ranges over length and id: many vectors of one length spread over several blocks.
    return (rows.repartitionByRange(parts, F.desc("length"), "vec_id")
            .sortWithinPartitions(F.desc("length"), "vec_id").mapInArrow(pack, BLOCK))


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest < EXACT:
        return (queries @ vectors.T).astype(np.int64)
    if largest < 2.0**62:
        return queries.astype(np.int64) @ vectors.astype(np.int64).T
    exact = [[sum(int(a) * int(b) for a, b in zip(q, v)) for v in vectors] for q in queries]
    return np.array(exact, np.int64).reshape(len(queries), len(vectors))  # an OverflowError if a product needs more than 64 bits


def _unpacked(ids: bytes, data: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(data).reshape(-1, width)


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return np.pad(a, ((0, 0), (0, width - a.shape[1]))), np.pad(b, ((0, 0), (0, width - b.shape[1])))


def search_block(query_ids: np.ndarray, queries: np.ndarray, vectors: np.ndarray, floor: np.ndarray,
                 ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the ids and scores of its k best vectors of one bucket that reach its floor."""
    lengths = np.sqrt((vectors**2).sum(axis=1))  # descending within a bucket, but not relied on
    for i, query in enumerate(queries):
        own = float(np.sqrt(query @ query))
        reach = own * lengths.max()  # no score in this bucket is higher
        cosine = floor[i] / reach if reach else 0.0
        if floor[i] > reach * (1 + 1e-9):
            yield int(query_ids[i]), ids[:0], ids[:0]
            continue
        near = np.ones(len(ids), bool)
        if floor[i] > 0:
            near = lengths * own >= floor[i] * (1 - 1e-9)
        if cosine >= COORDINATE_COSINE:
            # A unit vector at cosine c to the query lies, in the query's largest coordinate q,
            # at q c - sqrt((1 - c^2)(1 - q^2)) or beyond.
            f = int(np.abs(query).argmax())
            q, c = min(1.0, abs(query[f]) / own), min(1.0, cosine)
            least = q * c - np.sqrt((1 - c * c) * (1 - q * q)) - 1e-6
            near &= vectors[:, f] * np.sign(query[f]) >= least * lengths
        near = np.flatnonzero(near)
        found = _scores(query[None], vectors[near])[0]
        keep = (found >= floor[i]) & (ids[near] != query_ids[i])
        near, found = near[keep], found[keep]
        if len(found) > k:  # ties with the k-th best stay until ids decide
            keep = found >= np.partition(found, -k)[-k]
            near, found = near[keep], found[keep]
        order = np.lexsort((ids[near], -found))[:k]
        yield int(query_ids[i]), ids[near][order], found[order]


def first_bucket(buckets: DataFrame) -> Row | None:
    """The bucket of the longest vectors; of the others no vector is read or sent to the driver."""
    first = buckets.select("longest", "block").orderBy(F.desc("longest"), "block").first()
    if not first:
        return None
    return buckets.where((F.col("longest") == first.longest) & (F.col("block") == first.block)).first()


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The k vectors with the greatest inner product for each query: ``query_id, rank, vec_id, score``.

    Both inputs come from :func:`whole_vectors`.  A query never finds the row with its own id;
    ties go to the smaller id; fewer than k rows come back only if there are fewer candidates.
    Empty inputs give no rows; a product beyond 64 bits is an error.  Ids should be unique.
    """
    spark = vectors.sparkSession
    # Of equal vectors only the k smallest ids beside the query's own can be among its best.
    equal = Window.partitionBy("v").orderBy("vec_id")
    vectors = vectors.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).drop("copy")
    work = Workspace(spark, "top-products")
    buckets, asked = work.keep(_blocks(vectors, BUCKET_ROWS)), work.keep(_blocks(queries, QUERY_ROWS))
    head = first_bucket(buckets)
    if not head:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    head_ids, head_vectors = _unpacked(head.ids, head.data, head.width)

    def set_floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k-th best score of each query in the bucket of the longest vectors."""
        for batch in batches:
            for row in batch.to_pylist():
                ids, data = _unpacked(row["ids"], row["data"], row["width"])
                floors = np.full(len(ids), -np.inf)
                found = search_block(ids, *_same_width(data, head_vectors), floors, head_ids, k)
                for i, (_, _, scores) in enumerate(found):
                    floors[i] = scores[-1] if len(scores) == k else -np.inf
                yield pa.RecordBatch.from_pylist(
                    [{"query_ids": row["ids"], "query_data": row["data"], "query_width": row["width"],
                      "query_longest": row["longest"], "floors": floors.tobytes(), "lowest": float(floors.min())}],
                    schema=pa.schema([("query_ids", pa.binary()), ("query_data", pa.binary()),
                                      ("query_width", pa.int32()), ("query_longest", pa.float64()),
                                      ("floors", pa.binary()), ("lowest", pa.float64())]))

    asked = work.keep(asked.mapInArrow(set_floors, ASKED))
    # Every block of queries meets every bucket that it may reach, spread over the buckets' slots.
    slots = max(1, min(buckets.count(), SLOTS))
    pairs = (asked.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
             .join(buckets.hint("merge").withColumn("slot", F.pmod(F.xxhash64("block"), F.lit(slots)).cast("int")), "slot")
             .where((F.col("lowest") <= 0) | (F.col("lowest") <= F.col("longest") * F.col("query_longest") * (1 + 1e-9))))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                query_ids, asked_for = _unpacked(row["query_ids"], row["query_data"], row["query_width"])
                ids, data = _unpacked(row["ids"], row["data"], row["width"])
                asked_for, data = _same_width(asked_for, data)
                for query, found, scores in search_block(query_ids, asked_for, data, np.frombuffer(row["floors"]), ids, k):
                    if len(found):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(found), query)), pa.array(found), pa.array(scores)],
                            names=["query_id", "vec_id", "score"])

    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.select("query_ids", "query_data", "query_width", "floors", "ids", "data", "width")
            .mapInArrow(scan, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
