"""Removal of repeated passages against a dictionary of all windows."""

import random

import numpy as np

from quorum.llm.fm_index import FmIndex
from quorum.llm.repeats import SmallestSeen, _deal, remove_repeats

from .conftest import prose


def expected(rows, window):
    first = {}
    for doc_id, text in rows:
        words = (text or "").split()
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            first[run] = min(first.get(run, doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < doc_id:
                gone.update(range(i, i + window))
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out)


def test_repeats_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice("abc") for _ in range(rng.randint(0, 80)))) for i in range(60)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), window=5)
    assert sorted(map(tuple, found.select("doc_id", "n_words", "n_removed", "text").collect())) == expected(rows, 5)


def test_odd_documents(odd_docs, odd_rows, no_docs):
    largest = 2**63 - 1
    found = remove_repeats(odd_docs.select("doc_id", "text", "a b"))
    got = sorted((largest if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.text) for r in found.collect())
    assert got == expected([(largest if r[0] is None else r[0], r[1]) for r in odd_rows], 13)
    assert "a b" in found.columns
    assert remove_repeats(no_docs).count() == 0


def test_backward_search_finds_every_occurrence():
    rng = np.random.default_rng(2)
    symbols = rng.integers(1, 6, 3_000)
    symbols[::400] = 0
    symbols[-1] = 0
    index = FmIndex(symbols, 6)
    starts = rng.integers(0, 2_990, 200)
    starts = starts[[0 not in symbols[s : s + 6] for s in starts]]
    rows, low, high = index.search(starts, 6)
    assert rows.tolist() == list(range(len(starts)))
    for s, a, b in zip(starts, low, high):
        places = [i for i in range(2_995) if (symbols[i : i + 6] == symbols[s : s + 6]).all()]
        assert sorted(index.suffixes[a:b].tolist()) == places


def test_passage_in_a_third_of_all_documents(spark):
    """It stays in the smallest document only, and no shard takes it from every document."""
    shared = prose(1, 30)
    rows = [(i, f"{prose(i + 10, 20)} {shared if i % 3 == 2 else prose(i + 5_000, 20)} end of {i}") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = remove_repeats(docs)
    assert sorted(map(tuple, found.select("doc_id", "n_words", "n_removed", "text").collect())) == expected(rows, 13)
    dealt = _deal(docs.selectExpr("doc_id", "doc_id text_key", "text"), 13, 64).where("bytes > 0")
    sizes = [r[0] for r in dealt.groupBy("shard").agg({"bytes": "sum"}).select("sum(bytes)").collect()]
    assert max(sizes) < 4 * sum(sizes) / 64


def test_forgotten_passages_are_sent_on():
    rng = np.random.default_rng(5)
    seen, sent = SmallestSeen(4), {}
    for _ in range(50):
        passages, documents = rng.integers(1, 12, 20).astype(np.uint64), rng.integers(0, 1_000, 20)
        repeated = seen.repeated(passages, documents)
        for passage, document, known in zip(passages.tolist(), documents.tolist(), repeated.tolist()):
            if not known:
                sent[passage] = min(sent.get(passage, document), document)
        for passage, document, known in zip(passages.tolist(), documents.tolist(), repeated.tolist()):
            assert not known or sent[passage] < document
