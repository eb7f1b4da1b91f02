"""Words shared with a benchmark, against a search for every window in every document."""

import random
import re

from boletim.llm.decontamination import contaminated_words
from tests.llm.conftest import prose

BENCHMARK = "item_id long, text string, length int, window long"


def words(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts, items):
    out = []
    for text in map(words, texts):
        hit, found = set(), set()
        for i, item in items:
            item = words(item)
            n = min(10, len(item))
            for k in range(len(item) - n + 1) if n else ():
                for at in range(len(text) - n + 1):
                    if text[at:at + n] == item[k:k + n]:
                        hit |= {*range(at, at + n)}
                        found.add(str(i))
        out.append((len(text), len(hit), sorted(found)))
    return out


def test_every_shared_window_is_found(spark, documents, odd_texts):
    r = random.Random(11)
    items = [(i, prose(r, r.choice([10, 12, 25, 40]))) for i in range(30)]
    items += [(3, items[5][1]), (40, items[6][1].upper() + "!"), (41, None), (42, ""), (43, "?"), (44, "ünïque Word"),
              (45, "solo77"), (None, items[7][1]), (46, "again " * 30), (47, items[8][1] + " " + items[9][1])]
    texts = [t for t in odd_texts if len(t or "") < 1000] + ["solo77", "an ÜnÏque ünïque WORD", "again " * 35, "again " * 9]
    for _ in range(40):
        parts = [prose(r, r.randrange(20))]
        for _ in range(r.randrange(4)):
            item = r.choice(items)[1] or ""
            parts += [" ".join(item.split()[r.randrange(5):]), prose(r, r.randrange(12))]
        texts.append(", ".join(parts))
    texts += [texts[-1], "x " + texts[-1]]  # a copy, and the same passages at other places
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in items], BENCHMARK)
    got = {row.doc_id: row for row in contaminated_words(documents(texts), table).collect()}
    want = brute_force(texts, [(i, t) for i, t in items if i is not None])
    assert [(got[i].n_words, got[i].n_hit, got[i].items) for i in range(len(texts))] == want
    for i, text in enumerate(texts):
        assert len({w for p in got[i].passages for w in range(p.start, p.start + p.length)}) == got[i].n_hit


def test_empty_and_repeated_rows(spark, documents):
    none = spark.createDataFrame([], BENCHMARK)
    some = spark.createDataFrame([(1, "one two three", 0, 0)], BENCHMARK)
    rows = documents(["zero one two three", "four"])
    assert contaminated_words(documents([]), some).count() == 0
    assert {(x.n_words, x.n_hit) for x in contaminated_words(rows, none).collect()} == {(4, 0), (1, 0)}
    assert sorted(x.n_hit for x in contaminated_words(rows.union(rows), some).collect()) == [0, 0, 3, 3]
