"""Pack documents into fixed-length training sequences, in the order they are stored.

Windows over the stream of tokens end where a document, a sentence or a clause ends.  Dynamic programming
chooses the ends that cost least in padding and in penalties for cut documents; a monotone
queue holds the best earlier end that one window can reach, so each end is settled in
constant time on average.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from boletim.llm.columns import slices
from boletim.llm.tokens import CLAUSE_ENDS, SENTENCE_ENDS, WordEncoder, special_tokens, vocabulary_path

WINDOW = 4096
WORDS_AT_ONCE = 200  # that the tokenizer gets
END_OF_DOCUMENT = 2
# Tokens of padding that a cut may save before it is worth making, by what it cuts through.
SENTENCE_CUT, WORD_CUT = 4, 64

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def choose_cuts(ends: list[int], penalties: list[int], window: int = WINDOW) -> list[int]:
    """The ends, first and last included, that split the stream at the least total cost.

    ``ends`` ascend from 0 in steps of at most ``window``.
    """
    reach = [0] * len(ends)  # cost of the best split up to an end, plus the end itself
    back = [0] * len(ends)
    queue = deque([0])
    for j in range(1, len(ends)):
        end = ends[j]
        while ends[queue[0]] < end - window:
            queue.popleft()
        back[j] = queue[0]
        reach[j] = cost = reach[queue[0]] + window + penalties[j]
        while queue and reach[queue[-1]] >= cost:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(ends) - 1
    while j:
        cuts.append(ends[j])
        j = back[j]
    return [0, *reversed(cuts)]


def cut_places(documents: np.ndarray, sentences: np.ndarray, total: int, window: int) -> tuple[list[int], list[int]]:
    """All places where a window may end, ascending, and what a cut there costs."""
    cost = np.full(total + 1, -1, np.int32)
    cost[sentences] = SENTENCE_CUT
    cost[documents] = cost[0] = cost[total] = 0
    ends = np.flatnonzero(cost >= 0)
    for at in np.flatnonzero(np.diff(ends) > window):  # a sentence longer than a window is cut anywhere
        cost[ends[at] + window:ends[at + 1]:window] = WORD_CUT
    ends = np.flatnonzero(cost >= 0)
    return ends.tolist(), cost[ends].tolist()


class Packer:
    """Packs a stream of documents; what does not yet fill a window waits for the next ones."""

    def __init__(self, first_sequence: int, window: int = WINDOW):
        self.window, self.sequence = window, first_sequence
        self.ids = np.zeros(0, np.uint32)
        self.doc_ids = np.zeros(0, np.int64)
        self.bounds = np.zeros(1, np.int64)  # of the documents in ids; below 0 for what is packed already
        self.sentences = np.zeros(0, np.int64)

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray, sentences: np.ndarray) -> dict | None:
        """Take whole documents and return the pieces of all windows that are settled."""
        sentences = sentences[~np.isin(sentences, offsets)]
        sentences = sentences + np.searchsorted(offsets, sentences) - 1  # each document gets one more id
        ids = np.insert(ids, offsets[1:], END_OF_DOCUMENT)
        self.sentences = np.concatenate([self.sentences, sentences + len(self.ids)])
        self.bounds = np.concatenate([self.bounds, offsets[1:] + np.arange(1, len(offsets)) + len(self.ids)])
        self.doc_ids = np.concatenate([self.doc_ids, doc_ids])
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        return self._emit(self._cuts()[:-1])

    def finish(self) -> dict | None:
        """Pack the rest: a window that is not full is split into powers of two, which need no padding."""
        cuts = self._cuts()
        while (rest := cuts[-1] - cuts[-2] if len(cuts) > 1 else 0) & (rest - 1) and rest != self.window:
            cuts.insert(-1, cuts[-2] + (1 << (rest.bit_length() - 1)))
        return self._emit(cuts)

    def _cuts(self) -> list[int]:
        if not len(self.ids):
            return [0]
        return choose_cuts(*cut_places(self.bounds[1:], self.sentences, len(self.ids), self.window), self.window)

    def _emit(self, cuts: list[int]) -> dict | None:
        if len(cuts) < 2:
            return None
        done = cuts[-1]
        edges = np.unique(np.concatenate([cuts, self.bounds[(self.bounds > 0) & (self.bounds < done)]]))
        starts, ends = edges[:-1], edges[1:]
        document = np.searchsorted(self.bounds, starts, "right") - 1
        window = np.searchsorted(cuts, starts, "right") - 1
        raw = self.ids[:done].astype("<u4").tobytes()
        pieces = {
            "doc_id": self.doc_ids[document], "start": starts - self.bounds[document], "length": ends - starts,
            "ids_crc32": np.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts, ends)], np.int64),
            "doc_tokens": self.bounds[document + 1] - self.bounds[document],
            "sequence_id": self.sequence + window, "offset": starts - np.array(cuts)[window]}
        self.sequence += len(cuts) - 1
        first = np.searchsorted(self.bounds, done, "right") - 1  # documents before it are packed
        self.doc_ids, self.bounds = self.doc_ids[first:], self.bounds[first:] - done
        self.ids, self.sentences = self.ids[done:], self.sentences[self.sentences > done] - done
        return pieces


def word_encoder(path: str) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """Encodes words with a tokenizer file: all their ids in a row, and how many each has."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for k in range(0, len(words), WORDS_AT_ONCE):
            part = words[k:k + WORDS_AT_ONCE]
            found = tokenizer.encode(" ".join(part), add_special_tokens=False)
            ids.append(np.array(found.ids, np.uint32))
            sizes.append(np.bincount(found.word_ids, minlength=len(part)))
            if len(sizes[-1]) != len(part) or not sizes[-1].all():
                raise ValueError("the tokenizer splits texts into other words")
        return np.concatenate(ids), np.concatenate(sizes)

    return encode


def pack(documents: DataFrame, folder: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pack every document into sequences of at most ``window`` tokens, one row per piece.

    A piece is the part of one document that lies in one sequence: where it starts in the
    document's ids, its length, a checksum of its ids, the document's number of ids (with the
    closing one), the sequence and the offset there.  Each task packs the rows it reads in
    their order, so nothing is shuffled, and sequence ids tell tasks apart.  A null or empty
    text has only the closing id; repeated rows are packed as often as they occur; other
    columns are ignored; an empty table gives no pieces.
    """
    path = vocabulary_path(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = WordEncoder(word_encoder(path), special_tokens(path), SENTENCE_ENDS + CLAUSE_ENDS)
        packer = Packer(TaskContext.get().partitionId() << 33, window)
        for batch in batches:
            for piece in slices(batch):
                if found := packer.add(piece.column("doc_id").to_numpy(), *texts.encode(piece.column("text").to_pylist())):
                    yield pa.RecordBatch.from_pydict(found)
        if found := packer.finish():
            yield pa.RecordBatch.from_pydict(found)

    return documents.select(documents["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)
