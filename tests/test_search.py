"""Phrase search against a plain scan, with and without the trigram index."""

import pytest

from quorum.operators.search import search_questions, trigram_index
from quorum.schema import ALL_TABLES

TEXTS = [
    ("Don't panic", "100% sure_thing \\ here"),
    ("DON'T", None),
    ("ab", "c"),
    ("", "tab\there\nand a line"),
    ("Élan vital", "élan"),
    ("don", "'t apart"),
    ("x" * 3_000 + "needle", "Needle in a long title"),
    ("日本語の質問", "日本"),
]


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(i, title, body, i % 3 or None) for i, (title, body) in enumerate(TEXTS, 1)]
    likes = [(i, None, q) for i, q in enumerate([2, 2, 2, 7, 7, 5, 5, None, 99])]
    return spark.createDataFrame(rows, ALL_TABLES["questions"]), spark.createDataFrame(likes, ALL_TABLES["question_likes"])


@pytest.mark.parametrize("phrase", ["don't", "%", "_", "\\", "", None, "É", "needle", "here\nand", "日本語", "a  b"])
def test_equals_a_plain_scan(tables, phrase):
    questions, likes = tables
    num_likes = {2: 3, 7: 2, 5: 2}
    held = [
        i for i, texts in enumerate(TEXTS, 1)
        if phrase is not None and any(t is not None and phrase.lower() in t.lower() for t in texts)
    ]
    ranked = sorted(held, key=lambda i: (-num_likes.get(i, 0), i))
    want = [(rank, i, *TEXTS[i - 1], i % 3 or None, num_likes.get(i, 0)) for rank, i in enumerate(ranked, 1)]
    for index in (None, trigram_index(questions)):
        assert sorted(map(tuple, search_questions(questions, likes, phrase, index).collect())) == want
