"""Resampling against a plain computation of every weight, score and rank."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quorum.llm import resampling
from quorum.llm.pieces import read_pieces
from tests.llm.conftest import prose

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def features(text):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def expected(rows, targets, percent):
    """(doc_id, n_features, weight, score, rank) for (doc_id, text) rows."""
    docs = [(i, *features(text)) for i, text in rows]
    have, want = [0] * 10_000, [0] * 10_000
    for counts, found in ((have, [f for _, _, fs in docs for f in fs]), (want, [f for t in targets for f in features(t)[1]])):
        for f in found:
            counts[f] += 1
    total, aim = sum(have) + 10_000, sum(want) + 10_000
    gains = [math.floor(1000 * math.log((w + 1) * total / ((h + 1) * aim))) for h, w in zip(have, want)]
    out = []
    for i, n_words, fs in docs:
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[f] for f in fs)
        out.append([i, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words])
    able = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return [tuple(r[:5]) for r in out]


def by_text(rows):
    return sorted(rows, key=str)


COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def test_equals_a_plain_computation(spark, odd_docs, odd_rows):
    targets = [prose(3, 40), None, "", "One TWO three", prose(9, 25)]
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    drawn = resampling.draw_documents(odd_docs, target, percent=60)
    assert drawn.columns == ["doc_id", "lang", "a b", "n_words", "n_features", "weight", "score", "rank"]
    got = [tuple(r) for r in drawn.select(COLUMNS).collect()]
    assert by_text(got) == by_text(expected([(r[0], r[1]) for r in odd_rows], targets, 60))


def test_no_documents_and_no_targets(spark, odd_docs, no_docs):
    assert resampling.draw_documents(no_docs, odd_docs).count() == 0
    assert resampling.draw_documents(odd_docs, no_docs).count() == odd_docs.count()


def test_columns_with_the_names_used_inside(spark):
    docs = spark.createDataFrame([(i, prose(i, 30), i, i, i) for i in range(40)], "doc_id long, text string, row int, _part int, id int")
    drawn = resampling.draw_documents(docs, docs, percent=50)
    assert drawn.columns[:4] == ["doc_id", "row", "_part", "id"]
    assert all(r["row"] == r["_part"] == r["id"] == r["doc_id"] for r in drawn.collect())


def test_long_texts_are_read_in_pieces():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcXYZé7") for _ in range(rng.choice([1, 3, 8, 70, 200]))) for _ in range(3_000)]
    text = "".join(w + rng.choice([" ", "--", "\n \t", "."]) for w in words)
    for limit in (50, 1_000, 1 << 20):
        found = [resampling.feature_buckets(p)[0] for p in read_pieces(pa.array([text]), resampling._WORDS, 2, limit)]
        assert sorted(np.concatenate(found).tolist()) == sorted(features(text)[1])


@pytest.mark.parametrize("few", [0, 7])
def test_selected_key_is_exact(spark, monkeypatch, few):
    monkeypatch.setattr(resampling, "_FEW", max(few, 1))
    rng = random.Random(few)
    # Most keys start alike, and the partitions differ much in size.
    rows = [(rng.choice([1, 1, 1, 2, -5]), rng.randrange(20), i) for i in range(500)]
    keys = spark.createDataFrame(rows, "a long, b long, c long").withColumn("part", F.when(F.col("c") < 400, 1).otherwise(F.col("c")))
    keys = keys.repartition(6, "part").drop("part").persist()
    for position in (1, 2, 250, 499, 500):
        assert resampling.select_key(keys, position) == sorted(rows)[position - 1]
    keys.unpersist()
