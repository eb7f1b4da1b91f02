"""Remove passages that an earlier document already holds, exact to the byte.

Every string of 50 bytes is filed under the least hash among its 20-byte parts.  Strings that
follow each other mostly share that least part, so a run of them is filed as one record, with
a hash of the run's bytes.  Equal strings have equal least parts: runs filed alone are unique,
runs with equal bytes are repeats as a whole, and only where different runs meet under one part
do their bytes follow, to be compared string by string.  Records travel packed, a bucket of them
at a time; of equal runs in one slice of texts only the earliest document's do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.llm.columns import mix, polynomial, sliding_minimum, slices, utf8
from boletim.llm.workspace import Workspace

LENGTH = 50
PART = 20
# Text bytes behind one bucket of records, and in one group of documents; their number follows the table.
BUCKET_BYTES, GROUP_BYTES = 12_000_000, 3_000_000
LONGEST_RUN = 60_000
_BASE = 0x8CB92BA72F3D8DD7

# Text bytes whose runs are filed together.
FILED_BYTES = 2_000_000

# Fields of a packed record and the bytes that each keeps, lowest byte first.
RUN = {"part": 5, "content": 8, "doc": 8, "start": 4, "count": 2}
OPEN_RUN = {"part": 5, "doc": 8, "start": 4, "count": 2}
SPAN = {"doc": 8, "start": 4, "count": 2}
PACKED = "target int, kind int, data binary, text binary"
FILED, REPEATED, OPEN = 0, 1, 2
_SCHEMA = pa.schema([("target", pa.int32()), ("kind", pa.int32()), ("data", pa.binary()), ("text", pa.binary())])


def pack(fields: dict[str, int], columns: dict[str, np.ndarray]) -> bytes:
    """Columns as compressed planes of bytes: equal high bytes lie together and take almost no room."""
    columns = columns | {"doc": np.diff(columns["doc"].astype("<u8"), prepend=np.uint64(0))}  # mostly 0 or small
    return zstandard.compress(b"".join(np.ascontiguousarray(
        columns[k].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes() for k, width in fields.items()), 1)


def unpack(fields: dict[str, int], blobs: list[bytes]) -> dict[str, np.ndarray]:
    """The columns of all packed records in a row."""
    parts: dict[str, list[np.ndarray]] = {k: [np.zeros(0, np.uint64)] for k in fields}
    for blob in blobs:
        planes = np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(sum(fields.values()), -1)
        at = 0
        for k, width in fields.items():
            wide = np.zeros((planes.shape[1], 8), np.uint8)
            wide[:, :width] = planes[at:at + width].T
            values = wide.view("<u8")[:, 0]
            parts[k].append(np.cumsum(values, dtype=np.uint64) if k == "doc" else values)
            at += width
    return {k: np.concatenate(v) for k, v in parts.items()}


def _deal(fields: dict[str, int], columns: dict[str, np.ndarray], targets: np.ndarray, kind: int,
          data: np.ndarray | None = None, first: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """One packed row for each target that records go to, with the bytes of ``data`` that each covers from ``first``."""
    order = np.argsort(targets, kind="stable")
    edges = np.flatnonzero(np.diff(targets[order], prepend=-1))
    for a, b in zip(edges, [*edges[1:], len(order)]):
        picked = order[a:b]
        text = None
        if data is not None:
            text = zstandard.compress(data[_within(first[picked], columns["count"][picked] + LENGTH - 1)].tobytes(), 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(targets[picked[0]])], pa.int32()), pa.array([kind], pa.int32()),
             pa.array([pack(fields, {k: columns[k][picked] for k in fields})]), pa.array([text], pa.binary())], schema=_SCHEMA)


def _within(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of several stretches, one after another."""
    return np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def runs(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, part: int = PART) -> tuple[np.ndarray, ...]:
    """Runs of consecutive strings of ``length`` bytes with one least part: part, bytes hash, row, start, count."""
    n, window = len(data) - length + 1, length - part + 1
    if n <= 0:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    codes = mix(data.astype(np.uint64) + np.uint64(1))
    least = sliding_minimum(mix(polynomial(codes, part, _BASE)), window)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = row[:n] == row[length - 1:]  # strings don't cross documents
    new = np.concatenate([[True], (least[1:] != least[:-1]) | (row[1:n] != row[:n - 1])]) & inside
    starts = np.flatnonzero(new)
    ends = np.flatnonzero(np.concatenate([new[1:] | ~inside[1:], [True]]) & inside) + 1
    if len(starts) and (ends - starts).max() > LONGEST_RUN:
        pieces = [np.arange(a, b, LONGEST_RUN) for a, b in zip(starts, ends)]
        ends = np.concatenate([np.append(p[1:], b) for p, b in zip(pieces, ends)])
        starts = np.concatenate(pieces)
    # Strings of a run overlap, so hashes of its first and last string and of steps between them cover its bytes.
    strings = polynomial(codes, length, _BASE)
    content = mix(strings[starts]) + mix(strings[ends - 1] + np.uint64(7)) + (ends - starts).astype(np.uint64)
    far = np.flatnonzero(ends - starts > length)  # only in repetitive text
    for i in far:
        content[i] ^= np.bitwise_xor.reduce(mix(strings[starts[i]:ends[i]:length] + np.arange(
            len(range(starts[i], ends[i], length)), dtype=np.uint64)))
    return least[starts], mix(content), row[starts], starts - offsets[row[starts]], ends - starts


def _bucket(part: np.ndarray, buckets: int) -> np.ndarray:
    """Where the records of a 40-bit part meet."""
    return ((part >> np.uint64(16)) * np.uint64(buckets) >> np.uint64(24)).astype(np.int64)


def _file_runs(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, size=FILED_BYTES):
                least, content, row, start, count = runs(*utf8(piece.column("text")))
                # Least hashes are small numbers, so they are spread again.  Parts only bring runs together,
                # so 40 bits will do; what makes runs equal is the whole content hash.
                columns = {"part": mix(least) >> np.uint64(24), "content": content, "doc": piece.column("doc_id").to_numpy()[row],
                           "start": start, "count": count}
                order = np.lexsort((columns["part"], content))
                equal, which = _groups(content[order], columns["part"][order])
                doc = columns["doc"][order]
                first = np.zeros(len(order), bool)
                first[order] = doc == np.minimum.reduceat(doc, equal)[which] if len(order) else True
                for kind, chosen in ((FILED, first), (REPEATED, ~first)):  # what repeats within the slice is settled
                    found = {k: v[chosen] for k, v in columns.items()}
                    yield from _deal(SPAN if kind else RUN, found, _bucket(found["part"], buckets), kind)
    return run


def _groups(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of rows with equal values starts, and which one each row is in."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for values in columns:
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new), np.cumsum(new) - 1


def _document_group(doc: np.ndarray, groups: int) -> np.ndarray:
    """The group that a document's text and the records about it meet in."""
    doc = doc.astype(np.int64)
    return (doc ^ doc >> 5 ^ doc >> 11 ^ doc >> 23) % groups


def _document_group_column(groups: int) -> Column:
    """The same as :func:`_document_group`, as a column."""
    return F.expr(f"cast(pmod(doc_id ^ shiftright(doc_id, 5) ^ shiftright(doc_id, 11) ^ shiftright(doc_id, 23), {groups}) as int)")


def _of_kind(table: pa.Table, kind: int) -> list[bytes]:
    return table.filter(pc.equal(table.column("kind"), kind)).column("data").to_pylist()


def _judge_runs(groups: int):
    """Runs that repeat an earlier document's as a whole, and runs whose strings must be compared."""
    def judge(table: pa.Table) -> pa.Table:
        settled = unpack(SPAN, _of_kind(table, REPEATED))
        out = [*_deal(SPAN, settled, _document_group(settled["doc"], groups), REPEATED)]
        found = unpack(RUN, _of_kind(table, FILED))
        if len(found["doc"]):
            order = np.lexsort((found["content"], found["part"]))
            found = {k: v[order] for k, v in found.items()}
            doc, content = found["doc"].astype(np.int64), found["content"]
            equal, in_equal = _groups(found["part"], content)
            first = np.minimum.reduceat(doc, equal)[in_equal]
            part, in_part = _groups(found["part"])
            several = (np.minimum.reduceat(doc, part) < np.maximum.reduceat(doc, part))[in_part]
            differ = (content[part] != np.maximum.reduceat(content, part))[in_part]
            for kind, fields, chosen in ((REPEATED, SPAN, doc > first), (OPEN, OPEN_RUN, several & differ & (doc == first))):
                chosen = np.flatnonzero(chosen)
                chosen = chosen[np.argsort(doc[chosen], kind="stable")]
                columns = {k: found[k][chosen] for k in fields}
                out += _deal(fields, columns, _document_group(columns["doc"], groups), kind)
        return pa.Table.from_batches(out, _SCHEMA)
    return judge


def _marked(texts: pa.Table, blobs: pa.Table, fields: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Bytes and offsets of a group's documents in ascending id order, their ids, and the records about them."""
    texts = texts.combine_chunks().sort_by("doc_id")
    column = texts.column("text").combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    return *utf8(column), texts.column("doc_id").to_numpy(), unpack(fields, blobs.column("data").to_pylist())


def _positions(ids: np.ndarray, offsets: np.ndarray, spans: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each record's strings start in the group's bytes, first and end, and the record; once for every row with its id."""
    doc = spans["doc"].astype(np.int64)
    left, right = np.searchsorted(ids, doc), np.searchsorted(ids, doc, "right")
    record, rows = np.repeat(np.arange(len(doc)), right - left), _within(left, right - left)
    start, count = (spans[k].astype(np.int64)[record] for k in ("start", "count"))
    last = np.maximum(offsets[rows + 1] - LENGTH + 1, offsets[rows])  # rows of one id may differ in length
    return np.minimum(offsets[rows] + start, last), np.minimum(offsets[rows] + start + count, last), record


def _file_strings(buckets: int):
    """The bytes of runs that must be compared string by string."""
    def run(texts: pa.Table, blobs: pa.Table) -> pa.Table:
        if not len(texts) or not len(blobs):
            return pa.Table.from_batches([], _SCHEMA)
        data, offsets, ids, spans = _marked(texts, blobs, OPEN_RUN)
        first, last, record = _positions(ids, offsets, spans)
        real = last > first
        first, last, record = first[real], last[real], record[real]
        row = np.searchsorted(offsets, first, "right") - 1
        columns = {"part": spans["part"][record], "doc": ids[row], "start": first - offsets[row], "count": last - first}
        return pa.Table.from_batches(list(_deal(OPEN_RUN, columns, _bucket(columns["part"], buckets), OPEN, data, first)), _SCHEMA)
    return run


def _judge_strings(groups: int):
    """The strings that an earlier document holds, as runs."""
    def judge(table: pa.Table) -> pa.Table:
        found = {k: v.astype(np.int64) for k, v in unpack(OPEN_RUN, table.column("data").to_pylist()).items()}
        data = np.frombuffer(b"".join(map(zstandard.decompress, table.column("text").to_pylist())), np.uint8)
        sizes = found["count"] + LENGTH - 1
        at = _within(np.cumsum(sizes) - sizes, found["count"])
        key = mix(polynomial(mix(data.astype(np.uint64) + np.uint64(1)), LENGTH, _BASE)[at])
        run = np.repeat(np.arange(len(sizes)), found["count"])
        order = np.argsort(key)
        equal, which = _groups(key[order])
        doc = found["doc"][run]
        repeated = np.zeros(len(key), bool)
        repeated[order] = doc[order] > np.minimum.reduceat(doc[order], equal)[which]
        chosen = np.flatnonzero(repeated)
        begins = np.flatnonzero(np.concatenate([[True], (np.diff(chosen) != 1) | (np.diff(run[chosen]) != 0)])[:len(chosen)])
        string = chosen[begins]
        place = np.arange(len(key)) - (np.cumsum(found["count"]) - found["count"])[run]
        columns = {"doc": doc[string], "start": found["start"][run[string]] + place[string],
                   "count": np.diff(np.append(begins, len(chosen)))}
        return pa.Table.from_batches(list(_deal(SPAN, columns, _document_group(columns["doc"], groups), REPEATED)), _SCHEMA)
    return judge


KEPT = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"


def _whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Every byte of each character that loses one."""
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    hit = np.zeros(len(data), bool)
    hit[character[gone]] = True
    return hit[character]


def _cut(characters: bool):
    """Each document without the bytes that a repeated string covers."""
    def cut(texts: pa.Table, blobs: pa.Table) -> pa.Table:
        schema = pa.schema([("doc_id", pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()),
                            ("n_removed", pa.int64()), ("n_spans", pa.int64())])
        if not len(texts):
            return pa.Table.from_batches([], schema)
        data, offsets, ids, spans = _marked(texts, blobs, SPAN)
        first, last, _ = _positions(ids, offsets, spans)
        edge = np.zeros(len(data) + 1, np.int32)
        real = last > first
        np.add.at(edge, first[real], 1)
        np.add.at(edge, last[real] + LENGTH - 1, -1)
        gone = np.cumsum(edge[:-1]) > 0
        gone = _whole_characters(data, gone) if characters else gone
        begins = gone & ~np.concatenate([[False], gone[:-1]])
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        begins[inner] = gone[inner]  # a run of removed bytes ends with its document
        removed, spans_before = (np.concatenate([[0], np.cumsum(x)]) for x in (gone, begins))
        kept = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer((offsets - removed[offsets]).astype(np.int64).tobytes()),
                                                                  pa.py_buffer(data[~gone].tobytes())])
        return pa.Table.from_arrays([pa.array(ids), kept.cast(pa.binary()), pa.array(np.diff(offsets)),
                                     pa.array(np.diff(removed[offsets])), pa.array(np.diff(spans_before[offsets]))], schema=schema)
    return cut


def without_repeats(documents: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Every document with the bytes removed that an earlier document already holds.

    A byte goes if a string of 50 bytes around it also starts in a document with a smaller id.
    Overlaps count, matches never cross documents, and strings are judged on the input, not on
    what is left.  Returns ``doc_id``, the ``kept`` bytes (which may hold parts of characters,
    unless ``whole_characters`` removes these too), ``n_bytes``, ``n_removed`` and ``n_spans``, the number of removed runs.  A null
    text counts as empty.  Rows repeated with one id and text each lose the same bytes; other
    columns are ignored.
    """
    work = Workspace(documents.sparkSession, "repeated-passages")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, groups = 1 + size // BUCKET_BYTES, 1 + size // GROUP_BYTES
    findings = work.keep(documents.mapInArrow(_file_runs(buckets), PACKED)
                         .groupBy("target").applyInArrow(_judge_runs(groups), PACKED))
    dealt = documents.withColumn("target", _document_group_column(groups)).groupBy("target")
    strings = (dealt.cogroup(findings.where(F.col("kind") == OPEN).groupBy("target")).applyInArrow(_file_strings(buckets), PACKED)
               .groupBy("target").applyInArrow(_judge_strings(groups), PACKED))
    spans = findings.where(F.col("kind") == REPEATED).union(strings)
    return dealt.cogroup(spans.groupBy("target")).applyInArrow(_cut(whole_characters), KEPT)
