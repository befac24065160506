"""Fingerprints and their components against bit-by-bit computation."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from quorum.llm import simhash
from quorum.llm.components import connected_components
from quorum.llm.pieces import read_pieces
from tests.llm.conftest import prose

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values):
    """The smallest value that each one reaches in steps of up to two bits."""
    lowest = {v: v for v in values}
    todo = sorted(values)
    for start in todo:
        if lowest[start] != start:
            continue
        reached = [start]
        for v in reached:
            for w in todo:
                if lowest[w] == w and w > start and (v ^ w).bit_count() <= 2:
                    lowest[w] = start
                    reached.append(w)
    return lowest


def expected(rows):
    prints = [(i, fingerprint(text)) for i, text in rows]
    roots = components({p for _, p in prints})
    ids = {}
    for i, p in prints:
        if i is not None:
            ids[roots[p]] = min(i, ids.get(roots[p], i))
    return sorted(((i, f"{p:016x}", ids.get(roots[p])) for i, p in prints), key=str)


def grouped(docs):
    return sorted((tuple(r) for r in simhash.group_by_fingerprint(docs).collect()), key=str)


def test_odd_documents(odd_docs, odd_rows, no_docs):
    assert grouped(odd_docs) == expected([(r[0], r[1]) for r in odd_rows])
    assert grouped(no_docs) == []


def test_near_copies_are_linked_in_chains(spark):
    rng = random.Random(8)
    rows, words = [], prose(8, 300).split()
    for i in range(60):
        words[rng.randrange(len(words))] = "changed"
        rows.append((100 - i, " ".join(words)))
    rows += [(200 + i, prose(i, 80)) for i in range(20)]
    want = expected(rows)
    assert 20 < len({c for _, _, c in want}) < 80
    assert grouped(spark.createDataFrame(rows, "doc_id long, text string")) == want


@pytest.mark.parametrize("paired", [1, 5, 64])
def test_crowded_keys_lose_no_link(spark, paired):
    rng = random.Random(paired)
    values = set()
    for _ in range(6):
        centre = rng.getrandbits(64)
        values |= {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(40)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "fp long")
    linked = {r.node: r.component for r in connected_components(simhash.link_fingerprints(df, paired)).collect()}
    # Components are named by their smallest signed value; compare the partition itself.
    roots = components(values)
    together = {}
    for v, s in zip(values, signed):
        together.setdefault(roots[v], set()).add(linked.get(s, s))
    assert all(len(found) == 1 for found in together.values())
    assert len({next(iter(found)) for found in together.values()}) == len(together)


def test_long_texts_are_read_in_pieces():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcXYZé7-") for _ in range(rng.choice([1, 3, 8, 40]))) for _ in range(2_000)]
    text = "  " + "".join(w + rng.choice([" ", "\n \t"]) for w in words)
    hashes = [simhash._piece_shingles(p)[0] for p in read_pieces(pa.array([text]), simhash._WORDS, 2, 100)]
    lower = [w.translate(LOWER) for w in words]
    want = [xxhash.xxh64_intdigest(" ".join(lower[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    assert np.concatenate(hashes).tolist() == want


def test_few_long_words_make_one_shingle():
    texts = ["a" * 300 + "  " + "B" * 300 + " " * 400, " " * 500 + "a" * 300, " " * 900]
    for text in texts:
        hashes = [simhash._piece_shingles(p)[0] for p in read_pieces(pa.array([text]), simhash._WORDS, 2, 100)]
        words = text.lower().split()
        want = [xxhash.xxh64_intdigest(" ".join(words).encode(), 42)] if words else []
        assert np.concatenate(hashes).tolist() == want
