"""Near-duplicates, repeated passages and fingerprints against brute force."""

import random
import re
from collections import Counter

import numpy as np

from boletim.llm import fingerprints, near_duplicates, repeated_passages
from boletim.llm.bagminhash import signatures
from boletim.llm.columns import mix, polynomial
from tests.llm.conftest import prose


def test_registers_agree_as_often_as_multisets_overlap():
    r = np.random.default_rng(3)
    for n, most in ((300, 1), (40, 2000)):
        agreed, overlap = [], []
        for _ in range(20):
            elements = r.integers(0, 2**48, n, dtype=np.uint64)
            a = r.integers(1, most + 1, n)
            b = np.where(r.random(n) < 0.8, a, r.integers(0, most + 1, n))
            rows = np.concatenate([np.zeros(n, int), np.ones((b > 0).sum(), int)])
            s = signatures(rows, np.concatenate([elements, elements[b > 0]]), np.concatenate([a, b[b > 0]]), 2, 250)
            agreed.append((s[0] == s[1]).mean())
            overlap.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
        assert abs(np.mean(agreed) - np.mean(overlap)) < 0.03


def edited(r, text, share):
    return " ".join(w if r.random() > share else f"new{r.randrange(10**6)}" for w in text.split())


def test_classes_are_what_links_connect(documents, odd_texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 3000)  # so that bands are cut into blocks
    r = random.Random(4)
    texts = list(odd_texts) + ["", "a B, c d E f!"]
    for _ in range(12):
        base = prose(r, 120)
        texts += [base, base] + [edited(r, base, r.choice([0.01, 0.03, 0.05])) for _ in range(8)]
    bags = []
    for t in texts:
        w = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (t or "").lower())
        bags.append(Counter(zip(*[w[k:] for k in range(5)])) if len(w) >= 5 else Counter([tuple(w) or (t or "")]))
    want = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sum((bags[i] & bags[j]).values()) >= 0.8 * sum((bags[i] | bags[j]).values()):
                low, high = sorted((want[i], want[j]))
                want = [low if x == high else x for x in want]
    got = {row.doc_id: row for row in near_duplicates.near_duplicates(documents(texts)).collect()}
    assert [got[i].class_id for i in range(len(texts))] == want
    assert all(got[i].class_size == want.count(want[i]) for i in got)


def test_a_large_settled_group_is_sent_once(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 3000)
    rows = [(i, 1, 0 if i < 600 else i, "x" * 100) for i in range(620)]  # one band, 20 members outside its large group
    sent = near_duplicates._blocks(spark.createDataFrame(rows, "doc_id long, band long, label long, text string")).toPandas()
    assert (sent[sent.doc_id < 600].groupby("doc_id").size() == 1).all()
    assert sent.groupby("slot").size().max() * 100 < 10 * 3000 < 620 * 100
    met = {(a, b) for _, g in sent.groupby(["band", "block"]) for a in g.doc_id for b in g.doc_id if a < b and b >= 600}
    assert len(met) == 600 * 20 + 20 * 19 // 2


def test_repeated_bytes_are_removed_exactly(documents, odd_texts, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", 20_000)
    r = random.Random(6)
    shared = [prose(r, 12) for _ in range(6)] + ["ha " * 60, "é" * 40]
    texts = [t for t in odd_texts if len(t or "") < 1000]
    texts += [" ".join(r.choice(shared) if r.random() < 0.5 else prose(r, 5) for _ in range(6)) for _ in range(40)]
    texts += [texts[-1], texts[-2][7:], texts[-3][:60]]
    got = {row.doc_id: row for row in repeated_passages.without_repeats(documents(texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[p:p + 50] for p in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, bool)
        for p, s in enumerate(strings):
            gone[p:p + 50] |= s in seen
        gone = gone[:-1]
        seen |= set(strings)
        assert bytes(got[i].kept) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (got[i].n_bytes, got[i].n_removed) == (len(data), gone.sum())
        assert got[i].n_spans == (gone & ~np.concatenate([[False], gone])[:-1]).sum()
    whole = repeated_passages.without_repeats(documents(texts), whole_characters=True)
    assert all(bytes(row.kept).decode() is not None for row in whole.collect())


def test_a_phrase_in_many_contexts_is_no_repeat(documents):
    r = np.random.default_rng(5)
    letters = r.integers(97, 123, 500_000, dtype=np.uint8)
    # the phrase with the least hash, so that all strings around it are filed under it
    hashes = mix(polynomial(mix(letters.astype(np.uint64) + np.uint64(1)), repeated_passages.PART, repeated_passages._BASE))
    phrase = letters[(at := hashes.argmin()):at + repeated_passages.PART].tobytes().decode()
    around = r.integers(97, 123, (30_000, 60), dtype=np.uint8)
    texts = [(t := row.tobytes().decode())[:30] + phrase + t[30:] for row in around]
    assert repeated_passages.without_repeats(documents(texts)).where("n_removed > 0").count() == 0


def test_half_of_each_text_is_replaced(documents, odd_texts):
    texts = odd_texts + ["abcdefg", "12"]
    rows = {row.doc_id: row for row in fingerprints.half_replaced(documents(texts, first=7000)).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        assert rows[7000 + i].edited == text[:len(text) - half] + after[:half]
        assert rows[7000 + i].n_chars == len(text)


def test_fingerprints_follow_the_words(documents):
    r = random.Random(8)
    base = prose(r, 300)
    texts = [base, base.upper() + "!", edited(r, base, 0.02), prose(r, 300), "", None]
    rows = {x.doc_id: (x.high % 2**64 << 64) + x.low % 2**64 for x in fingerprints.fingerprints(documents(texts), "doc_id").collect()}

    def apart(a, b):
        return (rows[a] ^ rows[b]).bit_count()
    assert rows[0] == rows[1] and rows[4] == rows[5]
    assert apart(0, 2) < 25 < 40 < apart(0, 3)


def test_all_fingerprints_within_the_radius_are_found(spark):
    r = random.Random(9)
    base = [r.getrandbits(128) for _ in range(20)]
    values = [b ^ sum(1 << k for k in r.sample(range(128), r.randrange(14))) for b in base for _ in range(10)]
    signed = [((v >> 64) - (v >> 127 << 64), v % 2**64 - ((v >> 63 & 1) << 64)) for v in values]
    stored = spark.createDataFrame([(i, *s) for i, s in enumerate(signed)], "doc_id long, high long, low long")
    got = {(x.query_id, x.doc_id, x.distance) for x in fingerprints.within_radius(stored.where("doc_id < 30"), stored, 6).collect()}
    want = {(i, j, d) for i in range(30) for j in range(len(values)) if (d := (values[i] ^ values[j]).bit_count()) <= 6}
    assert got == want


def test_empty_tables(documents):
    none = documents([])
    assert near_duplicates.near_duplicates(none).count() == repeated_passages.without_repeats(none).count() == 0
    assert fingerprints.half_replaced(none).count() == fingerprints.fingerprints(none, "doc_id").count() == 0


def test_repeated_rows_come_back_as_often(documents):
    rows = documents(["one two three four five six seven " * 5, "b"]).unionAll(documents(["one two three four five six seven " * 5]))
    assert near_duplicates.near_duplicates(rows).count() == repeated_passages.without_repeats(rows).count() == 3
    assert repeated_passages.without_repeats(rows).where("doc_id = 0").select("kept").distinct().count() == 1


def test_fingerprints_of_repeated_rows_and_scattered_ids(spark, tmp_path):
    from boletim.llm.queries import fingerprint_changes
    r = random.Random(12)
    long = " ".join(f"w{r.randrange(10**6)}" for _ in range(17_000))
    rows = [(i, t) for i, t in [(-2**62, "one two three four"), (7, long), (2**61, None), (2**62, "five six")] for _ in range(5)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    got = fingerprint_changes(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) and len(set(got)) == 4
    once = fingerprints.fingerprints(table.dropDuplicates(["doc_id"]), "doc_id")
    assert sorted(once.collect()) == sorted(fingerprints.fingerprints(table, "doc_id").collect())
    order = {x.doc_id: x.next_id for x in fingerprints.next_ids(table).collect()}
    assert order == {-2**62: 7, 7: 2**61, 2**61: 2**62, 2**62: -2**62}
