"""Documents made up for the tests, with every oddity the operators must take."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, score string, `a b` int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls, empty and blank texts, equal rows, equal ids with other texts, a very long word and text."""
    shared = prose(1, 60)
    return [
        (1, shared, "en", "x", 1),
        (2, f"{prose(2, 20)} {shared}", "en", None, None),
        (3, None, None, "x", 1),
        (4, "", "en", "x", 1),
        (5, " \n\t ", "en", "x", 1),
        (6, "one two", "fr", "x", 1),
        (7, shared, "en", "x", 1),
        (7, shared, "en", "x", 1),
        (7, prose(3, 40), "en", "x", 1),
        (None, f"{shared} end", "en", "x", 1),
        (8, "x" * 50_000, "en", "x", 1),
        (9, prose(4, 30_000), "de", "x", 1),
        (10, "日本語 и русский текст \U0001f600 a@b.example.org +1 (202) 555-0143", "en", "x", 1),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
