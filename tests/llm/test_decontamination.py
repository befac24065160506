"""Benchmark questions in documents: verbatim, re-parameterised, and merely similar."""

import time

from quorum.llm.decontamination import drop_contaminated, find_benchmark_items

from .conftest import prose

QUESTION = (
    "A farmer named Miller sells 5 baskets of 12 apples for 3 dollars each and keeps 5 apples. "
    "How many dollars does the farmer Miller earn when all but 5 of the baskets are sold?"
)


def holding(spark, text, question=QUESTION):
    docs = spark.createDataFrame([(1, f"{prose(1, 50)} {text} {prose(2, 50)}"), (2, prose(3, 80))], "doc_id long, text string")
    items = spark.createDataFrame([(7, question), (8, prose(4, 40)), (9, None), (10, "too short")], "item_id long, text string")
    return [(r.doc_id, r.item_id) for r in find_benchmark_items(docs, items).collect()]


def test_verbatim_question(spark):
    assert holding(spark, QUESTION) == [(1, 7)]


def test_other_numbers_names_and_units(spark):
    changed = QUESTION.replace("5", "8").replace("12", "30").replace("Miller", "Garcia").replace("dollars", "euros")
    assert holding(spark, changed) == [(1, 7)]


def test_fillers_of_more_words(spark):
    longer = QUESTION.replace("12", "1,500").replace("3 ", "3.5 ").replace("Miller", "Van Dyke")
    assert holding(spark, longer) == [(1, 7)]
    plain = prose(9, 40).split()
    assert holding(spark, " ".join([*plain[:20], "so", *plain[20:]]), " ".join(plain)) == [(1, 7)]


def test_inconsistent_fillers(spark):
    question = " then ".join(f"add 5 to the sum of case {n}" for n in "abcdefgh")
    numbers = iter(range(10, 99))
    changed = "".join(str(next(numbers)) if c == "5" else c for c in question)
    assert holding(spark, question, question) == [(1, 7)]
    assert holding(spark, changed, question) == []


def test_odd_documents(spark, odd_docs, no_docs, odd_rows):
    items = spark.createDataFrame([(1, odd_rows[0][1]), (1, None)], "item_id long, text string")
    kept = drop_contaminated(odd_docs, items)
    assert kept.columns == odd_docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, (3, 4, 5, 6, 7, 8, 9, 10)))
    assert drop_contaminated(no_docs, items).count() == 0
    assert drop_contaminated(odd_docs, items.limit(0)).count() == odd_docs.count()


def test_short_and_number_heavy_questions(spark):
    for question in ("What do seven cats eat at night?", "12 + 7 + 30 + 4 + 55 + 6 + 71 + 8 + 19 + 10 = ?"):
        assert holding(spark, question, question) == [(1, 7)]
        assert holding(spark, question.replace("7", "9").replace("cats", "dogs"), question) == []
    assert holding(spark, "yes", "Yes") == []
    docs = spark.createDataFrame([(1, "Yes."), (2, "yes it is")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "yes")], "item_id long, text string")
    assert [r.doc_id for r in find_benchmark_items(docs, items).collect()] == [1]


def test_different_numbers_that_became_the_same(spark):
    question = "take 3 of the 14 red balls out of box 25 and then put 36 blue ones into the box before you count all 47 of them"
    changed = "".join("7 " if w.isdigit() else f"{w} " for w in question.split())
    assert holding(spark, changed, question) == []


def test_long_items_take_time_in_line_with_their_length(spark):
    item = prose(5, 10_000)
    started = time.monotonic()
    assert holding(spark, item, item) == [(1, 7)]
    assert time.monotonic() - started < 30


def test_items_against_a_plain_search(spark):
    """Documents made up of items, parts of items and other text: those with a whole item are found, no others."""
    questions = {i: prose(100 + i, 5 + 3 * i) for i in range(12)}
    rows = []
    for i, question in questions.items():
        words = question.split()
        rows.append((2 * i, f"{prose(i, 30)} {question} {prose(i + 50, 30)}"))
        rows.append((2 * i + 1, f"{prose(i, 30)} {' '.join(words[: len(words) // 3])} {prose(i + 50, 30)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame(list(questions.items()), "item_id long, text string")
    expected = {(d, i) for d, text in rows for i, question in questions.items() if f" {question} " in text}
    assert {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, items).collect()} == expected


def test_columns_with_inner_names_stay(spark):
    docs = spark.createDataFrame([(1, "a b", 2, 3, 4)], "doc_id long, text string, _found_id int, text_key int, kept int")
    items = spark.createDataFrame([(1, "other words")], "item_id long, text string")
    assert drop_contaminated(docs, items).collect() == docs.collect()
