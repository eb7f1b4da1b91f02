"""Own byte-pair encoding and packing against the tokenizers library."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from boletim.llm import bpe, packing
from boletim.llm.tokens import WordEncoder, special_tokens, vocabulary_path


@pytest.fixture(scope="module")
def library():
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    return Tokenizer.from_file(vocabulary_path())


def test_ids_equal_the_library_on_random_text(library, odd_texts):
    path = vocabulary_path()
    encoder = WordEncoder(bpe.BytePairEncoder(path).encode_words, special_tokens(path))
    letters = "'stremvdl '.!? \n\t\u0085ΣσİéÉ́ñ12²½٣語한👍&<|endoftext|>abcthe"
    r = random.Random(5)
    texts = ["".join(r.choice(letters) for _ in range(r.randrange(60))) for _ in range(3000)]
    texts += [*odd_texts, "it's 'still <|endoftext|>we'll<|startoftext|>"]
    ids, offsets, _ = encoder.encode(texts)
    for text, a, b in zip(texts, offsets, offsets[1:]):
        assert ids[a:b].tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_round_trip_digests(documents, library, odd_texts):
    got = {r.doc_id: r for r in bpe.encode_and_decode(documents(odd_texts)).collect()}
    assert len(got) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_cuts_cost_least():
    r = random.Random(2)
    for _ in range(200):
        ends, penalties = [0], [0]
        while len(ends) < 12:
            ends.append(ends[-1] + r.randrange(1, 9))
            penalties.append(r.randrange(4))

        def cost(cuts):
            return sum(20 - (b - a) + penalties[ends.index(b)] for a, b in zip(cuts, cuts[1:]))
        best = {0: 0}
        for j in range(1, len(ends)):
            best[ends[j]] = min(best[e] + 20 - (ends[j] - e) + penalties[j] for e in ends[:j] if ends[j] - e <= 20)
        cuts = packing.choose_cuts(ends, penalties, 20)
        assert all(0 < b - a <= 20 for a, b in zip(cuts, cuts[1:])) and cuts[-1] == ends[-1]
        assert cost(cuts) == best[ends[-1]]


def test_every_id_is_packed_once(documents, library, odd_texts):
    texts = odd_texts + ["one. two, three! four"] * 50
    rows = packing.pack(documents(texts).coalesce(2), window=64).toPandas().sort_values(["doc_id", "start"])
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for p in rows[rows.doc_id == i].itertuples():
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for _, s in rows.sort_values("offset").groupby("sequence_id"):
        assert s.length.sum() <= 64 and s.offset.tolist() == [0, *s.length.cumsum()[:-1]]


def test_empty_tables(documents):
    assert packing.pack(documents([])).count() == bpe.encode_and_decode(documents([])).count() == 0
