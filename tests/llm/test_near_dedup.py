"""Near-duplicate groups against all pairs, and components against a simple search."""

import random

import numpy as np
import pyarrow as pa
import pytest

from quorum.llm.components import connected_components
from quorum.llm import near_dedup
from quorum.llm.near_dedup import drop_near_copies, group_near_copies, rarity_levels, read_shingles, similarity

from .conftest import prose


def test_near_copies_share_a_group(spark):
    rng = random.Random(5)
    rows = []
    for family in range(8):
        base = prose(100 + family, 200).split()
        for copy in range(6):
            words = list(base)
            for _ in range(copy % 3):
                words[rng.randrange(len(words))] = f"edit{copy}"
            rows.append((family * 10 + copy, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in group_near_copies(docs).collect()}
    assert {i: r.group_id for i, r in found.items()} == {i: i // 10 * 10 for i, _ in rows}
    assert all(r.group_size == 6 and r.kept == (r.doc_id % 10 == 0) for r in found.values())
    assert sorted(r.doc_id for r in drop_near_copies(docs).collect()) == list(range(0, 80, 10))


def test_loosely_similar_documents_stay_apart(spark):
    shared = prose(1, 100)
    docs = spark.createDataFrame([(i, f"{shared} {prose(50 + i, 100)}") for i in range(20)], "doc_id long, text string")
    assert drop_near_copies(docs).count() == 20


@pytest.fixture(scope="module")
def large_family(spark):
    """Pairs of near copies amid a family of texts that are just not similar enough, and the groups by brute force."""
    rng = random.Random(11)
    base = prose(77, 300).split()

    def edited(words, times):
        words = list(words)
        for _ in range(times):
            words[rng.randrange(len(words))] = f"w{rng.random()}"
        return words

    texts = []
    for _ in range(300):
        one = edited(base, 5)
        texts += [" ".join(one), " ".join(edited(one, 5))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rarity = rarity_levels(docs)
    (shingles,) = read_shingles(pa.array(texts))
    weights = np.exp2(near_dedup._levels(shingles, rarity) / near_dedup._STEPS)
    own = [(shingles.hashes[a:b], weights[a:b]) for a, b in zip(shingles.bounds, shingles.bounds[1:])]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if group[a] != group[b] and similarity(own[a], own[b]) >= near_dedup.SIMILARITY:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) > 100
    return docs, dict(enumerate(group))


def test_large_family_matches_brute_force(large_family):
    docs, expected = large_family
    assert {r.doc_id: r.group_id for r in group_near_copies(docs).collect()} == expected


def test_odd_documents(odd_docs, no_docs):
    groups = group_near_copies(odd_docs).collect()
    assert len(groups) == odd_docs.count()
    blank = {r.group_id for r in groups if r.doc_id in (3, 4, 5)}
    assert blank == {3}
    kept = drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({(r.group_id, r.group_size) for r in groups})
    assert group_near_copies(no_docs).count() == 0
    assert drop_near_copies(no_docs).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(129, 200), (300, 300)]
    random.Random(1).shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in [*range(101, 130), 200]}
