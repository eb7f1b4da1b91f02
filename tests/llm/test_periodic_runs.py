"""Runs of repeated words against a comparison of every period."""

import random
import re

from boletim.llm.periodic_runs import find_runs, periodic_runs
from tests.llm.conftest import prose


def brute_force(words, least_words=24, least_periods=3):
    found = []
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - start
            if length >= max(least_words, least_periods * period) and not any(
                    words[start:start + length - p] == words[start + p:start + length] for p in range(1, period)):
                found.append((start, length, period))
            start = stop + 1
    return sorted(found, key=lambda x: (x[0], x[2]))


def repetitive(r, letters, size):
    words = []
    while len(words) < size:
        base = [r.randrange(letters) for _ in range(r.randrange(1, 12))]
        words += (base * r.randrange(1, 8))[:r.randrange(1, 60)]
    return words


def test_all_runs_are_found():
    r = random.Random(1)
    for _ in range(300):
        words = repetitive(r, r.choice([1, 2, 3, 20]), r.randrange(120))
        for least in (2, 24):
            assert find_runs(words, least) == brute_force(words, least)


def test_texts_are_cut_to_one_period(documents, odd_texts):
    r = random.Random(2)
    texts = list(odd_texts) + ["ha " * 23, "ha " * 24, "\x0bHa\tha\n" * 20 + " ", "so it goes " * 5000]
    for _ in range(60):
        parts = [prose(r, r.randrange(30)), " ".join(map(str, repetitive(r, 4, r.randrange(150)))), prose(r, r.randrange(9))]
        parts += [parts[0], "la di da " * r.randrange(12)]
        texts.append(r.choice([" ", "\n", " \t "]).join(parts))
    for i, row in enumerate(sorted(periodic_runs(documents(texts)).collect())):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[i] or "")
        want = [(0, 15000, 3)] if len(words) == 15000 else brute_force(words)
        dropped = {k for start, length, period in want for k in range(start + period, start + length)}
        assert [tuple(x) for x in row.runs] == want
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_empty_and_repeated_rows(documents):
    rows = documents(["ha " * 30])
    assert periodic_runs(documents([])).count() == 0
    assert [(r.runs[0].length, r.collapsed) for r in periodic_runs(rows.union(rows)).collect()] == [(30, "ha")] * 2
