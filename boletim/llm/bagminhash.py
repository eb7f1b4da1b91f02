"""Weighted minwise signatures of multisets by hierarchical Poisson processes.

An element with count w covers the unit intervals 0..w of a number line on which a Poisson
process, seeded by the element alone, drops points; each point falls into one of m registers,
which keep the earliest time.  Two multisets agree in a register with the probability of
their weighted Jaccard similarity.  The line is cut into blocks of 1, 1, 2, 4, ... units whose
processes are halved on demand, so a large count costs its logarithm, and points later than
every register's minimum are never drawn.
"""

from __future__ import annotations

import numpy as np

from boletim.llm.columns import GOLDEN, mix, uniform

REGISTERS = 125


def _gaps(keys: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Exponential waiting times for the next point on an interval of some length."""
    return -np.log(uniform(mix(keys ^ np.uint64(0x5851F42D4C957F2D)))) / length


def _leaves(rows: np.ndarray, elements: np.ndarray, counts: np.ndarray, limits: np.ndarray) -> list[tuple]:
    """The first point, up to the row's limit, in every unit interval that an element covers."""
    leaves, low, block = [], 0, 0
    while len(rows):
        size = max(1, low)
        keys = mix(elements + np.uint64((block + 1) * int(GOLDEN) % 2**64))
        nodes = rows, keys, _gaps(keys, size), counts - low
        while True:
            nodes = [x[nodes[2] <= limits[nodes[0]]] for x in nodes]
            if size == 1:
                leaves.append(nodes[:3])
                break
            size //= 2
            at, keys, times, covered = nodes
            right = (mix(keys ^ np.uint64(size)) & np.uint64(1)).astype(bool)
            # The half that holds the point keeps it; the other half waits for a point of its own.
            other = mix(keys + np.uint64(size * int(GOLDEN) % 2**64))
            times = np.concatenate([times, times + _gaps(other, size)])
            covered = np.concatenate([covered - size * right, covered - size * ~right])
            nodes = np.concatenate([at, at]), np.concatenate([keys, other]), times, covered
            nodes = [x[covered > 0] for x in nodes]
        low, block = max(1, 2 * low), block + 1
        more = counts > low
        rows, elements, counts = rows[more], elements[more], counts[more]
    return leaves


def signatures(rows: np.ndarray, elements: np.ndarray, counts: np.ndarray, n: int,
               registers: int = REGISTERS) -> np.ndarray:
    """One signature per row from its distinct elements and their counts; rows without elements get zeros."""
    totals = np.bincount(rows, counts, n)
    limits = registers * (np.log(registers) + 3) / np.maximum(totals, 1)
    times = np.full((n, registers), np.inf)
    while len(rows):
        flat = times.reshape(-1)
        for at, keys, when in _leaves(rows, elements, counts, limits):
            np.minimum.at(flat, at * registers + (mix(keys) % np.uint64(registers)).astype(np.int64), when)
            step, done = 4, 0
            while len(at):  # the points that follow on the same unit interval
                later = keys[:, None] + np.arange(done + 1, done + step + 1, dtype=np.uint64) * GOLDEN
                later_times = np.cumsum(np.concatenate([when[:, None], _gaps(later, 1)], axis=1), axis=1)[:, 1:]
                hit = later_times <= limits[at][:, None]
                slots = at[:, None] * registers + (mix(later) % np.uint64(registers)).astype(np.int64)
                np.minimum.at(flat, slots[hit], later_times[hit])
                at, keys, when = at[hit[:, -1]], keys[hit[:, -1]], later_times[hit[:, -1], -1]
                done, step = done + step, min(4 * step, 256)
        # A register without a point by the limit: draw that row again, up to twice the time.
        missing = np.isinf(times).any(axis=1)
        again = missing[rows]
        rows, elements, counts = rows[again], elements[again], counts[again]
        limits = limits * np.where(missing, 2.0, 1.0)
    times[np.isinf(times)] = 0
    return mix(times.view(np.uint64))
