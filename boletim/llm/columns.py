"""Arrow text columns as numpy arrays, and hashes over them.

Functions that run inside Spark tasks work on slices of a batch that hold a
bounded number of text bytes, so memory follows the longest text, not the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once inside a task (a longer single text is handled alone).
SLICE_BYTES = 500_000

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection, so distinct inputs stay distinct)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    """Mixed 64-bit integers as floats strictly between 0 and 1."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def slices(batch: pa.RecordBatch, *columns: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a record batch into runs of rows holding about ``size`` bytes of text in the named columns."""
    sizes = np.full(len(batch), 50)  # so that a slice of tiny texts has a bounded number of rows
    for name in columns or ("text",):
        sizes += pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes) // size
    starts = np.flatnonzero(np.diff(piece, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(sizes)], strict=True):
        yield batch.slice(start, stop - start)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def polynomial(values: np.ndarray, width: int, base: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values, modulo 2**64.

    Built from runs of 1, 2, 4, ... values, so it takes log2(width) passes.
    """
    run, size, out, done = values, 1, None, 0
    rest = width
    while True:
        if rest & 1:
            if out is None:
                out = run
            else:
                n = len(values) - done - size + 1
                out = out[:n] * np.uint64(pow(base, size, 2**64)) + run[done:done + n]
            done += size
        rest >>= 1
        if not rest:
            return out[:max(0, len(values) - width + 1)]
        run = run[:-size] * np.uint64(pow(base, size, 2**64)) + run[size:]
        size *= 2


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN)
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_BASE = 0xD6E8FEB86659FD93
_POWERS = np.ones(1, np.uint64)
_INVERSES = np.ones(1, np.uint64)


def powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``_BASE**i`` and its inverse for i < n, kept between calls."""
    global _POWERS, _INVERSES
    if len(_POWERS) < n:
        n = max(n, 1 << 16)
        inverse = np.uint64(pow(_BASE, -1, 2**64))
        _POWERS = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, np.uint64(_BASE))]))
        _INVERSES = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, inverse)]))
    return _POWERS, _INVERSES


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` consecutive values, by runs of 1, 2, 4, ... values."""
    least, size, n = values, 1, max(0, len(values) - width + 1)
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return np.minimum(least[:n], least[width - size:width - size + n])


def word_places(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = _WORD_BYTE) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of every word, a run of the bytes that ``in_word`` marks; no word spans two rows."""
    is_word = np.concatenate([[False], in_word[data], [False]])
    cut = np.zeros(len(data) + 2, bool)  # a row's first byte starts a new word
    cut[offsets[:-1] + 1] = True
    return (np.flatnonzero(is_word[1:] & (~is_word[:-1] | cut[1:])),
            np.flatnonzero(is_word[:-1] & (~is_word[1:] | cut[1:])))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of every word."""
    powers, inverses = powers_of_base(len(data) + 1)
    total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_CODES[data] * powers[:len(data)])])
    return mix((total[ends] - total[starts]) * inverses[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and the word offsets of each row.

    A word is a run of ASCII letters and digits and of non-ASCII characters.
    """
    starts, ends = word_places(data, offsets)
    return word_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingles(word_hashes: np.ndarray, word_offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words within a row, and the row of each.

    A row with fewer words has one shingle made of all of them; a row without words has none.
    """
    counts = np.diff(word_offsets)
    rows = np.repeat(np.arange(len(counts)), counts)
    here = np.arange(len(word_hashes))
    left = word_offsets[1:][rows] - here  # words from here to the row's end
    keep = (left >= width) | (here == word_offsets[:-1][rows])
    here, left, rows = here[keep], left[keep], rows[keep]
    out = np.zeros(len(here), np.uint64)
    padded = np.concatenate([word_hashes, np.zeros(width, np.uint64)])
    for k in range(width):
        out = out * np.uint64(_BASE) + np.where(left > k, padded[here + k], np.uint64(k + 1))
    return mix(out), rows
