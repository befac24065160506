"""The operators applied to a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.llm.alignment import align_documents
from quorum.llm.bpe import encode_documents
from quorum.llm.decontamination import find_benchmark_items
from quorum.llm.exact_dedup import find_copies
from quorum.llm.html import extract_text
from quorum.llm.language_id import fit_languages, identify_languages
from quorum.llm.near_dedup import group_near_copies
from quorum.llm.personal_data import KINDS, find_personal_data, fit_tagger, label_by_pattern
from quorum.llm.repeats import remove_repeats
from quorum.llm.resampling import draw_documents
from quorum.llm.simhash import group_by_fingerprint
from quorum.llm.text import id_remainder
from quorum.llm.token_counts import count_tokens
from quorum.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

CONTEXT_TOKENS = 1024
TOXIC_FROM = 0.7
# Labels that the toxicity model learns from, chosen by a hash of their doc_id.
LEARNING_ROWS = 50_000


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in ``folder`` (default: TOKENIZER_DIR), by default the byte-level BPE."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = encode_documents(documents(spark, tables_dir).select("doc_id", "text"), tokenizer_file())
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return find_copies(documents(spark, tables_dir)).drop("row_no")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds the model's context."""
    counted = count_tokens(documents(spark, tables_dir).select("doc_id", "text"), tokenizer_file())
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> ToxicityModel:
    """Learn toxicity from up to ``LEARNING_ROWS`` labels, two thirds of the documents at most.

    The labels are few enough to be sent to every task, so the texts are read where they lie.
    """
    labels = (
        spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
        .filter((id_remainder(F.col("doc_id"), 3) != 1) & F.col("toxic").isin(0, 1))
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(LEARNING_ROWS)
    )
    return fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of them is held out from learning."""
    docs = documents(spark, tables_dir)
    scored = score_toxicity(docs.select("doc_id", "text"), toxicity_model(spark, docs, tables_dir))
    return scored.select(
        "doc_id",
        F.coalesce(id_remainder(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document; a fifth of them is held out from learning."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 5) == 0, F.lit(False))
    found = identify_languages(docs.drop("lang"), fit_languages(docs.filter(~held_out)))
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_share").alias("score"),
        F.size("lang_spans").alias("n_spans"),
    )


def benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and which."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return find_benchmark_items(documents(spark, tables_dir), benchmark)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twentieth of all documents that is drawn for its likeness to the benchmark."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    drawn = draw_documents(documents(spark, tables_dir).select("doc_id", "text"), benchmark)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    aligned = align_documents(docs, tokenizer_file(), tokenizer_file(name="piece_bpe_32k.model"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the component that it links the document to."""
    return group_by_fingerprint(documents(spark, tables_dir))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return group_near_copies(documents(spark, tables_dir)).drop("text_key")


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without passages that an earlier one has."""
    return remove_repeats(documents(spark, tables_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, as a list of spans."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    found = find_personal_data(docs, fit_tagger(label_by_pattern(docs))).drop("text")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *map(of_kind, KINDS),
        F.sha2(listed(F.filter("spans", lambda s: s["by_pattern"])), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
