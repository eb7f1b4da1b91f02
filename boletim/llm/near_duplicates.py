"""Groups of near-duplicate documents by weighted minwise signatures.

A document is the multiset of its five-word shingles.  Signatures are cut into bands;
documents that share a band are candidates, and their multisets are compared exactly.
Within a band, everyone is first compared with one leader and groups are merged, which settles
nearly all copies.  Members of a band that still belong to different groups are then compared
inside tasks, which return only the links that join two groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.llm.bagminhash import REGISTERS, signatures
from boletim.llm.columns import mix, shingles, slices, utf8, words
from boletim.llm.workspace import Workspace

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BAND_REGISTERS = 5  # 25 bands of 5: a pair at similarity 0.8 is missed once in 20,000 times
LEADER_ROUNDS = 2
# Text in a block of the last step, where two blocks of a band are compared at once.
BLOCK_BYTES = 4_000_000
# Pairs whose signatures agree less are not compared exactly (five standard errors below 0.8).
LEAST_AGREEMENT = 0.62
_BASE = 0xA0761D6478BD642F
_ELEMENT = np.uint64((1 << 48) - 1)

SIGNED = "doc_id long, copy_a long, copy_b long, bands array<long>"


def bags(column: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, as row number (16 bits) and hash (48), ascending, and their counts."""
    found, rows = shingles(*words(*utf8(column)), width)
    return np.unique(rows.astype(np.uint64) << np.uint64(48) | found >> np.uint64(16), return_counts=True)


def band_keys(column: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Signatures and band keys of a column of texts, one row each."""
    keys, counts = bags(column, width)
    signed = signatures((keys >> np.uint64(48)).astype(np.int64), keys & _ELEMENT, counts, len(column))
    rows = signed.reshape(len(column), -1, BAND_REGISTERS)
    bands = np.zeros(rows.shape[:2], np.uint64)
    for i in range(BAND_REGISTERS):
        bands = bands * np.uint64(_BASE) + rows[:, :, i]
    return signed, mix(bands + np.arange(1, bands.shape[1] + 1, dtype=np.uint64)).view(np.int64)


def sign(documents: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Band keys of each document, and two numbers that texts of equal words share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                n = len(piece)
                data, offsets = utf8(piece.column("text"))
                hashes, word_offsets = words(data, offsets)
                _, bands = band_keys(piece.column("text"), width)
                # Texts are copies if their words are; without words, if their bytes are.
                copies = np.zeros((2, n), np.uint64)
                for i in range(n):
                    own = hashes[word_offsets[i]:word_offsets[i + 1]]
                    own = own if len(own) else data[offsets[i]:offsets[i + 1]].astype(np.uint64)
                    copies[:, i] = _digest(own, _BASE), _digest(own, _BASE + 2)
                worded = np.diff(word_offsets) > 0  # texts without words have no bands, only copies
                ends = np.concatenate([[0], np.cumsum(worded) * bands.shape[1]]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    piece.column("doc_id"), *map(pa.array, copies.view(np.int64)),
                    pa.ListArray.from_arrays(ends, pa.array(bands[worded].reshape(-1)))],
                    names=["doc_id", "copy_a", "copy_b", "bands"])

    return documents.select("doc_id", "text").mapInArrow(run, SIGNED)


def _digest(values: np.ndarray, base: int) -> np.uint64:
    """Hash of a whole sequence."""
    places = mix(np.arange(1, len(values) + 1, dtype=np.uint64) * np.uint64(base))
    return np.bitwise_xor.reduce(mix(values ^ places), initial=np.uint64(len(values)))


def overlap(left: pa.Array, right: pa.Array, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle multisets of two columns, row by row."""
    (a, n), (b, m) = bags(left, width), bags(right, width)
    total = sum(np.bincount((k >> np.uint64(48)).astype(np.int64), c, len(left)) for k, c in ((a, n), (b, m)))
    at = np.minimum(np.searchsorted(b, a), max(0, len(b) - 1))
    same = b[at] == a if len(b) else np.zeros(len(a), bool)
    shared = np.bincount((a[same] >> np.uint64(48)).astype(np.int64), np.minimum(n[same], m[at[same]]), len(left))
    return shared / np.maximum(total - shared, 1)


def linked(pairs: DataFrame, texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs ``a, b`` of document ids whose texts reach the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "left", "right"):
                near = pa.array(overlap(piece.column("left"), piece.column("right")) >= similarity)
                yield piece.select(["a", "b"]).filter(near)

    sides = [texts.select(F.col("doc_id").alias(k), F.col("text").alias(name)) for k, name in (("a", "left"), ("b", "right"))]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def joining(similarity: float, width: int = SHINGLE_WORDS):
    """Compares the members of each band that have different labels; returns links that join two groups."""
    def compare(table: pa.Table) -> pa.Table:
        firsts = table.group_by("doc_id").aggregate([("text", "min"), ("label", "min")]).sort_by("doc_id")
        ids, labels = firsts.column("doc_id").to_numpy(), firsts.column("label_min").to_numpy()
        texts = pa.concat_arrays(firsts.column("text_min").chunks)
        parts = [(band_keys(texts[k:k + 500], width), bags(texts[k:k + 500], width)) for k in range(0, len(texts), 500)]
        signed, bands = (np.concatenate([part[0][i] for part in parts]) for i in (0, 1))
        shingle_bags = []
        for k, (_, (keys, counts)) in enumerate(parts):
            cuts = np.searchsorted(keys >> np.uint64(48), np.arange(len(texts[500 * k:500 * k + 500]) + 1).astype(np.uint64))
            shingle_bags += [(keys[a:b] & _ELEMENT, counts[a:b]) for a, b in zip(cuts, cuts[1:])]
        parent = {int(x): int(x) for x in labels}

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        order = table.select(["band", "block", "doc_id"]).sort_by([("band", "ascending"), ("block", "ascending")])
        band, block, doc = (c.to_numpy() for c in order.columns)
        edges = np.flatnonzero(np.concatenate([[True], (band[1:] != band[:-1]) | (block[1:] != block[:-1]), [True]]))
        found = []
        for a, b in zip(edges, edges[1:]):
            members = np.unique(np.searchsorted(ids, doc[a:b]))
            for at, x in enumerate(members[:-1]):
                others = members[at + 1:]
                others = others[labels[others] != labels[x]]
                others = others[(signed[others] == signed[x]).mean(axis=1) >= LEAST_AGREEMENT]
                shared = bands[others] == bands[x]
                others = others[bands[x][shared.argmax(axis=1)] == band[a]]  # in their first common band only
                for y in others:
                    if (i := root(int(labels[x]))) != (j := root(int(labels[y]))) and _similar(
                            shingle_bags[x], shingle_bags[y], similarity):
                        parent[max(i, j)] = min(i, j)
                        found.append((int(ids[x]), int(ids[y])))
        return pa.table({"a": pa.array([f[0] for f in found], pa.int64()), "b": pa.array([f[1] for f in found], pa.int64())})
    return compare


def _similar(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], similarity: float) -> bool:
    """True if two multisets, as ascending elements and counts, reach the similarity."""
    (a, n), (b, m) = one, other
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    same = b[at] == a
    shared = np.minimum(n[same], m[at[same]]).sum()
    return shared >= similarity * (n.sum() + m.sum() - shared)


def groups(links: DataFrame, work: Workspace) -> DataFrame:
    """The smallest document id that each linked document is connected to, as ``doc_id, label``."""
    edges = work.keep(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = work.keep(edges.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("label"))
                       .select("doc_id", F.least("doc_id", "label").alias("label")))
    while True:
        near = (edges.join(labels.withColumnRenamed("doc_id", "b"), "b").groupBy(F.col("a").alias("doc_id"))
                .agg(F.min("label").alias("near")))
        further = labels.select(F.col("doc_id").alias("label"), F.col("label").alias("next"))
        moved = work.keep(labels.join(near, "doc_id").join(further, "label").select(
            "doc_id", F.least("label", "near", "next").alias("label"),
            (F.least("near", "next") < F.col("label")).alias("changed")))
        labels = moved.select("doc_id", "label")
        if moved.where("changed").isEmpty():
            return labels


def _blocks(members: DataFrame) -> DataFrame:
    """Deal members of bands out to tasks, so that any two with different labels meet.

    The members of a band's largest group need no comparison with each other, so each goes to one
    block of that group; only the other members visit all blocks.  What a band sends thus follows
    its size where one group fills it, and grows with the square only of what is in other groups.
    """
    size = F.sum(F.octet_length("text"))
    sizes = (members.groupBy("band", "label").agg(size.alias("bytes")).groupBy("band")
             .agg(F.max(F.struct("bytes", "label")).alias("top"), F.sum("bytes").alias("bytes"))
             .select("band", F.col("top.label").alias("top"), F.col("top.bytes").alias("top_bytes"),
                     (F.col("bytes") - F.col("top.bytes")).alias("other_bytes"))
             .withColumn("tops", F.greatest(F.lit(1), F.ceil(F.col("top_bytes") / BLOCK_BYTES)))
             .withColumn("others", F.greatest(F.lit(1), F.ceil(F.col("other_bytes") / BLOCK_BYTES))))
    sent = F.col("top_bytes") * F.col("others") + F.col("other_bytes") * (F.col("others") - 1 + F.col("tops"))
    slots = 1 + (sizes.agg(F.sum(sent)).first()[0] or 0) // BLOCK_BYTES
    in_top = F.col("label") == F.col("top")
    # Blocks of other members are numbered first, then those of the largest group.
    own = F.when(in_top, F.col("others") + F.pmod(F.xxhash64("doc_id"), "tops")).otherwise(F.pmod(F.xxhash64("doc_id"), "others"))
    # Members of one block of others meet wherever that block meets one of the largest group.
    visited = F.filter(F.sequence(F.lit(0).cast("long"), F.col("others") - 1 + F.when(in_top, 0).otherwise(F.col("tops"))),
                       lambda i: i != F.col("own"))
    meets = F.transform(visited, lambda i: F.least(i, F.col("own")) * 1_000_000_000 + F.greatest(i, F.col("own")))
    return (members.join(sizes, "band").withColumn("own", own).withColumn("block", F.explode(meets))
            .select("doc_id", "band", "label", "text", "block", F.pmod(F.xxhash64("band", "block"), F.lit(slots)).alias("slot")))


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Every document's group: ``doc_id, class_id, class_size``; the class is its smallest document id.

    Two documents are linked if the multisets of their five-word shingles have a weighted
    Jaccard similarity of at least ``similarity``, and groups are what links connect.  Case and
    punctuation don't count.  A text of fewer words is one shingle; texts without words are
    linked only to equal ones, and a null text counts as empty.  Repeated rows come back as
    often as they occur; other columns are ignored.
    """
    work = Workspace(documents.sparkSession, "near-duplicates")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                                 F.lower(F.coalesce("text", F.lit(""))).alias("text"))
    signed = work.keep(sign(documents))
    copies = (signed.groupBy("copy_a", "copy_b")
              .agg(F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands")))
    banded = copies.select(F.col("first").alias("doc_id"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = work.keep(banded.join(shared, "band"))
    # The document that shares most bands with others is the likeliest origin of its copies.
    ties = members.groupBy("doc_id").agg(F.sum("size").alias("ties"))
    members = work.keep(members.join(ties, "doc_id").select("doc_id", "band", "ties"))
    texts = work.keep(documents.join(ties.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    links, labels = None, None
    for turn in range(LEADER_ROUNDS + 1):
        now = members.withColumn("label", F.col("doc_id"))
        if labels is not None:
            now = members.join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
        mixed = (now.groupBy("band").agg(F.max(F.struct("ties", -F.col("doc_id"), "label")).alias("leader"),
                                         F.min("label").alias("low"), F.max("label").alias("high"))
                 .where("low < high").select("band", (-F.col("leader.col2")).alias("head"), F.col("leader.label").alias("head_label")))
        now = work.keep(now.join(mixed, "band"))
        if turn < LEADER_ROUNDS:
            pairs = now.where("label <> head_label").select(F.least("doc_id", "head").alias("a"), F.greatest("doc_id", "head").alias("b"))
            members = now.where("doc_id <> head").select("doc_id", "band", "ties")  # the leader has met everyone
            found = work.keep(linked(pairs.distinct(), texts, similarity))
        else:
            found = work.keep(_blocks(now.select("doc_id", "band", "label").join(texts, "doc_id"))
                              .groupBy("slot").applyInArrow(joining(similarity), "a long, b long"))
        links = found if links is None else links.union(found)
        if not found.isEmpty():
            labels = groups(links, work)
    classes = signed.join(copies.select("copy_a", "copy_b", "first"), ["copy_a", "copy_b"])
    if labels is None:
        classes = classes.withColumn("label", F.col("first"))
    else:
        classes = classes.join(labels.withColumnRenamed("doc_id", "first"), "first", "left")
    classes = classes.select("doc_id", F.coalesce("label", "first").alias("class_id"))
    return classes.join(classes.groupBy("class_id").agg(F.count("*").alias("class_size")), "class_id").select(
        "doc_id", "class_id", "class_size")
