"""Byte-pair encoding of texts by merge ranks, and decoding.

A word starts as a chain of byte symbols.  A priority queue holds every mergeable
neighbour pair by rank; the lowest rank merges first, and entries whose symbols have
changed since are skipped.  Decoding joins the vocabulary's strings.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boletim.llm.columns import slices
from boletim.llm.tokens import WordEncoder, special_tokens, vocabulary_path

ROUND_TRIP = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class BytePairEncoder:
    """Encodes single words with the vocabulary and merge ranks of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            model = json.load(f)
        self.word_end = model["model"].get("end_of_word_suffix") or ""
        self.vocabulary = model["model"]["vocab"]
        self.strings = {i: s for s, i in self.vocabulary.items()}
        self.strings |= {t["id"]: t["content"] for t in model["added_tokens"]}
        self.characters = byte_characters()
        # (left id, right id) -> (rank, merged id)
        self.merges = {}
        for rank, merge in enumerate(model["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[self.vocabulary[left], self.vocabulary[right]] = rank, self.vocabulary[left + right]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, its last symbol carrying the end-of-word mark."""
        symbols = [self.characters[b] for b in word.encode("utf-8")]
        symbols[-1] += self.word_end
        ids = [self.vocabulary[s] for s in symbols]
        merges, n = self.merges, len(ids)
        after, before = [*range(1, n), -1], list(range(-1, n - 1))
        queue = [(merges[pair][0], i, merges[pair][1], *pair)
                 for i, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        heapq.heapify(queue)
        while queue:
            _, i, merged, left, right = heapq.heappop(queue)
            j = after[i]
            if j < 0 or ids[i] != left or ids[j] != right:
                continue  # stale: one of the two symbols has merged meanwhile
            ids[i], ids[j], after[i] = merged, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (found := merges.get((ids[a], ids[b]))):
                    heapq.heappush(queue, (found[0], a, found[1], ids[a], ids[b]))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has."""
        found = [self.encode_word(w) for w in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum())), sizes


def encode_and_decode(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Encode every whole text, decode the ids, and return digests of both per document.

    ``n_tokens`` counts the ids, ``ids_sha256`` digests them as little-endian unsigned
    32-bit integers and ``decoded_sha256`` the decoded text in UTF-8.  A null text counts
    as empty and has no ids.  Repeated rows give repeated results; other columns are ignored.
    ``folder`` holds the tokenizer file and must exist on every executor.
    """
    path = vocabulary_path(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(path)
        texts = WordEncoder(encoder.encode_words, special_tokens(path))
        strings = [encoder.strings[i].encode() for i in range(len(encoder.strings))]
        for batch in batches:
            for piece in slices(batch):
                ids, offsets, _ = texts.encode(piece.column("text").to_pylist())
                each = [ids[a:b] for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays([
                    piece.column("doc_id"), pa.array([len(x) for x in each], pa.int64()),
                    pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in each]),
                    pa.array([hashlib.sha256(b" ".join([strings[i] for i in x.tolist()])).hexdigest() for x in each]),
                ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select(documents["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(run, ROUND_TRIP)
