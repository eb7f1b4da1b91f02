"""Language, quality, toxicity and licence operators on small texts with known answers."""

import random
import textwrap

from boletim.llm import language_id, licenses, quality, toxicity
from tests.llm.conftest import prose

ENGLISH = "the river runs through the old town and the people walk along it in the evening when the weather is good"
SPANISH = "el río pasa por la ciudad vieja y la gente camina por la orilla en la tarde cuando hace buen tiempo"


def shuffled(r, text, n=25):
    return " ".join(r.choice(text.split()) for _ in range(n))


def test_languages_are_told_apart(documents, odd_texts):
    r = random.Random(1)
    texts = [shuffled(r, t) for t in (ENGLISH, SPANISH) for _ in range(30)]
    profiles = language_id.learn_profiles(documents(texts, langs=["en"] * 30 + ["es"] * 30))
    fresh = [shuffled(r, ENGLISH), shuffled(r, SPANISH), None, "", "123 ?!", "a" * 200_000]
    got = [(x.lang_pred, x.score) for x in language_id.identify(documents(fresh), profiles).orderBy("doc_id").collect()]
    assert [g[0] for g in got[:5]] == ["en", "es", "und", "und", "und"]
    assert all(0 <= s <= 1 for _, s in got)
    kept = language_id.with_language(documents(fresh[:5]), profiles)
    assert sorted(x.doc_id for x in kept.collect()) == [0, 1] and kept.columns == documents(fresh).columns
    assert language_id.learn_profiles(documents(odd_texts)) == {}
    assert {x.lang_pred for x in language_id.identify(documents(odd_texts), {}).collect()} == {"und"}


def test_every_language_has_a_profile(documents):
    r = random.Random(3)
    for k in range(4):
        texts = [f"only text number {k} of this language"] * 10 + [shuffled(r, ENGLISH) for _ in range(40)]
        profiles = language_id.learn_profiles(documents(texts, langs=["rare"] * 10 + ["en"] * 40), per_language=5)
        assert set(profiles) == {"rare", "en"}
        once = language_id.learn_profiles(documents(texts[:1], langs=["rare"]))
        assert profiles["rare"] == once["rare"]  # copies count once


def test_distance_is_how_far_each_ngram_lies_out_of_place():
    size = 5
    own = language_id.profile(*language_id.ngram_counts("banana band"), size).tolist()
    other = language_id.profile(*language_id.ngram_counts("bandana"), size).tolist()
    apart = sum(min(abs(i - other.index(g)), size) if g in other else size for i, g in enumerate(own))
    name, score = language_id.classifier({"x": other}, size)("banana band")
    assert name == "x" and abs(score - (1 - apart / (size * len(own)))) < 1e-12


def test_quality_is_learned(documents, odd_texts):
    r = random.Random(2)

    def junk():
        return " ".join(w.upper() + "!!" for w in prose(r, 30).split())
    model = quality.fit([(prose(r, 30), 1) for _ in range(80)] + [(junk(), 0) for _ in range(80)])
    held_out = [prose(r, 30) for _ in range(20)] + [junk() for _ in range(20)]
    scores = [x.score for x in quality.score(documents(held_out), model).orderBy("doc_id").collect()]
    assert min(scores[:20]) > 0.7 > 0.3 > max(scores[20:])
    odd = quality.score(documents(odd_texts), model).collect()
    assert len(odd) == len(odd_texts) and all(0 <= x.score <= 1 for x in odd)
    assert quality.of_quality(documents(held_out), model).count() == 20


def test_toxic_words_are_learned_and_folded(documents, odd_texts):
    r = random.Random(3)
    # invented insults, so that no real ones are needed
    rows = [(prose(r, 40) + r.choice([" grobnik ", " grobniks ", " zulpar "]) + prose(r, 20), 1) for _ in range(60)]
    rows += [(prose(r, 60), 0) for _ in range(900)]
    rows += [(prose(r, 30) + " zulpar bridge " + prose(r, 30), 0) for _ in range(4)]
    lexicon = toxicity.learn(rows)
    assert "grobnik" in lexicon.terms and "zulpar" in lexicon.terms
    texts = [prose(r, 60), prose(r, 30) + " GR0BNIK, " + prose(r, 30), prose(r, 30) + " zuӏpаr grоbnik", prose(r, 30) + " zulpar bridge"]
    scores = [x.score for x in toxicity.score(documents(texts), lexicon).orderBy("doc_id").collect()]
    assert [s >= 0.5 for s in scores] == [False, True, True, False]
    assert all(0 <= x.score < 0.5 for x in toxicity.score(documents(odd_texts), lexicon).collect())


def test_licences_are_told_apart_by_their_words(documents, odd_texts):
    texts = ["Some text.\nReleased under the MIT License.\nMore.", "licensed under the GNU General Public License, version 3",
             "This work is licensed under the GNU General Public License, version 9.", "A licence to fish is needed here.",
             "Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0.", "Released gladly under the MIT License"]
    got = [(x.doc_id, x.license, x.changes) for x in licenses.find_licenses(documents(texts)).orderBy("doc_id").collect()]
    assert [g[:2] for g in got] == [(0, "MIT"), (1, "GPL-3.0"), (4, "CC-BY-NC-4.0"), (5, "MIT")]
    assert got[3][2] == ["+gladly"]
    assert licenses.find_licenses(documents(odd_texts)).count() == 0


def test_notices_are_found_across_lines_and_beside_others(documents):
    mit, gnu, mozilla, bsd2, bsd3 = (next(t for n, t in reversed(licenses.NOTICES) if n == name and len(t) > 150) for name in (
        "MIT", "GPL-3.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause"))

    def wrapped(text):
        return "/*\n" + "\n".join(" * " + line for line in textwrap.wrap(text, 70)) + "\n */\nint main;"
    numbered = bsd3.replace("Redistributions of", "1. Redistributions of").replace("Redistributions in", "2. Redistributions in")
    texts = [wrapped(mit), wrapped(gnu), wrapped(mozilla), wrapped(bsd2), wrapped(numbered), wrapped(gnu.replace("version 3", "version 9")),
             "Released under the MIT License. Licensed under the Apache License, Version 2.0.",
             "license " + "x" * 370 + " This work is licensed under the GNU General Public License, version 3. " + "y " * 900,
             "Released under the MIT License.\nReleased under the MIT License.", "This 2020 text, licensed under CC BY 4.0."]
    got = [[] for _ in texts]
    for row in licenses.find_licenses(documents(texts)).orderBy("doc_id", "start").collect():
        got[row.doc_id].append(row.license)
        assert texts[row.doc_id][row.start:].startswith(row.block)
    assert [sorted(g) for g in got] == [["MIT"], ["GPL-3.0"], ["MPL-2.0"], ["BSD-2-Clause"], ["BSD-3-Clause"], [],
                                        ["Apache-2.0", "MIT"], ["GPL-3.0"], ["MIT", "MIT"], ["CC-BY-4.0"]]


def test_compression_ranks_the_notices():
    scanner = licenses.Scanner(licenses.NOTICES)
    bsd2, bsd3 = (next(t for n, t in licenses.NOTICES if n == name and len(t) > 150) for name in ("BSD-2-Clause", "BSD-3-Clause"))
    words = bsd3.lower().replace(",", "").replace(".", "").replace(":", "").replace("/", " ").split()
    assert all(list(n.find(words)) for n in scanner.notices if n.data.decode() in (bsd2, bsd3))  # wording alone fits both
    for text in (bsd2, bsd3):
        assert scanner.ranked(f"# {text}\nimport os\n".encode())[0].data.decode() == text
    for notice in scanner.notices:
        best = scanner.ranked(b"Copyright the authors. " + notice.data + b" More text follows here.")[0]
        assert best.name == notice.name


def test_empty_tables(documents):
    none = documents([])
    assert language_id.learn_profiles(none) == {} and language_id.identify(none, {}).count() == 0
    assert licenses.find_licenses(none).count() == 0
    assert toxicity.score(none, toxicity.learn([])).count() == 0
    assert quality.score(none, quality.fit([])).count() == 0
