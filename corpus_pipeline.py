"""Prepares a table of documents for training a language model.

Five stages run one after the other. Each is written as Parquet and read again
by the next, so a stage that fails can be repeated alone:

1. toxicity: documents with a toxicity of ``TOXIC_FROM`` or more go;
2. exact copies: of equal texts, the one with the largest doc_id stays;
3. near copies: one document of each group stays;
4. benchmark questions: documents that hold one go;
5. tokens: every text is encoded as token ids, and decoded again.

``run(spark, "/data/corpus")`` reads documents, labels and benchmark from that
folder and returns the encoded documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.llm.bpe import encode_documents
from quorum.llm.decontamination import drop_contaminated
from quorum.llm.exact_dedup import drop_copies
from quorum.llm.near_dedup import drop_near_copies
from quorum.llm.queries import TOXIC_FROM, documents, tokenizer_file, toxicity_model
from quorum.llm.toxicity import score_toxicity
from quorum.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    score = "toxicity"
    while score in {c.lower() for c in docs.columns}:  # leave a column of that name alone
        score += "_"
    scored = score_toxicity(docs, toxicity_model(spark, docs, sf_dir), score=score)
    return scored.filter(F.col(score) < TOXIC_FROM).drop(score)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def drop_benchmark_questions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", keep_one_near_copy),
    ("benchmark questions", drop_benchmark_questions),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    out = new_run_dir(spark, "corpus-pipeline")
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
