"""Toxicity and language on held-out documents."""

import os

from pyspark.sql import functions as F

from quorum.llm import queries
from quorum.llm.language_id import fit_languages, identify_languages
from quorum.llm.toxicity import fit_toxicity, score_toxicity

from .conftest import prose


def tables(size):
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


def test_languages_of_held_out_documents(spark):
    found = queries.languages(spark, tables("sf0.01")).filter("held_out")
    truth = queries.documents(spark, tables("sf0.01")).select("doc_id", "lang")
    assert found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_toxicity_of_held_out_documents(spark):
    found = queries.toxicity(spark, tables("sf0.1")).filter("held_out")
    labels = spark.read.parquet(f"{tables('sf0.1')}/labels.parquet")
    rows = found.join(labels, "doc_id").select("score", "toxic", "predicted").collect()
    toxic = [r.score for r in rows if r.toxic]
    ordinary = [r.score for r in rows if not r.toxic]
    assert sum(a > b for a in toxic for b in ordinary) / len(toxic) / len(ordinary) > 0.93
    assert sum(r.predicted for r in rows if not r.toxic) < 0.01 * len(ordinary)


def test_spans_of_mixed_text(spark):
    labelled = [("the cat sat on the mat and then the dog ran", "en"), ("der hund und die katze gehen nach haus", "de")] * 20
    model = fit_languages(spark.createDataFrame(labelled, "text string, lang string"))
    text = "the dog and the cat sat on the mat then ran der hund und die katze gehen nach haus und der hund"
    found = identify_languages(spark.createDataFrame([(text,)], "text string"), model).first()
    assert [s.lang for s in found.lang_spans] == ["en", "de"]
    assert sum(s.words for s in found.lang_spans) == len(text.split())


def test_odd_documents(spark, odd_docs, no_docs):
    labelled = spark.createDataFrame(
        [(i, prose(i, 30) + (" zzqq vile" if i % 2 else ""), i % 2) for i in range(40)] + [(99, None, 1), (98, "x", None)],
        "doc_id long, text string, toxic int",
    )
    model = fit_toxicity(labelled)
    scored = score_toxicity(odd_docs, model)
    assert scored.count() == odd_docs.count() and set(scored.columns) == set(odd_docs.columns)
    assert scored.filter("score is null or score < 0 or score > 1").count() == 0
    nothing = fit_toxicity(labelled.limit(0))
    assert score_toxicity(odd_docs, nothing).agg(F.max("score")).first()[0] < 0.1
    assert score_toxicity(no_docs, nothing).count() == 0

    languages = identify_languages(odd_docs, fit_languages(odd_docs)).collect()
    assert {r.lang_pred for r in languages if r.doc_id in (3, 4, 5)} == {"und"}
    assert len(languages) == odd_docs.count()
    assert identify_languages(no_docs, fit_languages(no_docs)).count() == 0
