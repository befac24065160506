"""Finding questions by a phrase in their title or body, in any case.

A phrase can only occur where all of its trigrams (runs of three characters) do. For
repeated searches, an index lists the questions that hold each trigram; it is sorted by
trigram, so a search reads the few parts of it that its phrase needs, and compares the text
of the questions left over only. One search alone is cheaper without.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum.functions.exprs import rank_top
from quorum.operators.engagement import like_counts

_GRAM = 3


def _grams(text: Column) -> Column:
    """Hashes of the trigrams of a text in lower case; none for one of fewer characters."""
    low = F.lower(text)
    starts = F.when(F.length(low) >= _GRAM, F.sequence(F.lit(1), F.length(low) - (_GRAM - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.xxhash64(F.substring(low, at, F.lit(_GRAM))))


def trigram_index(questions: DataFrame) -> DataFrame:
    """(gram, id) for every trigram that a question's title or body holds, sorted by gram."""
    held = F.array_distinct(F.concat(_grams(F.col("title")), _grams(F.col("body"))))
    pairs = questions.select("id", F.explode(held).alias("gram")).select("gram", "id")
    # Ids divide a very common trigram over several partitions.
    return pairs.repartitionByRange("gram", "id").sortWithinPartitions("gram", "id")


def candidates(index: DataFrame, phrase: str) -> DataFrame | None:
    """Ids of the questions that hold every trigram of ``phrase``, or None if it is too short to tell."""
    spark = index.sparkSession
    grams = spark.range(1).select(F.array_distinct(_grams(F.lit(phrase)))).first()[0]
    if not grams:
        return None
    listed = index.filter(F.col("gram").isin(grams))
    return listed.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == len(grams)).select("id")


def search_questions(
    questions: DataFrame, likes: DataFrame, phrase: str | None, index: DataFrame | None = None
) -> DataFrame:
    """All questions whose title or body contains ``phrase``, the most-liked first.

    Text is compared in lower case and otherwise as written: nothing in the phrase is a
    wildcard. An empty phrase is in every question, a null one in none. With ``index``
    (made from the same questions) only its candidates are compared.
    """
    wanted = F.lower(F.lit(phrase).cast("string"))
    pool = questions
    found_by_index = candidates(index, phrase) if index is not None and phrase else None
    if found_by_index is not None:
        pool = questions.join(found_by_index, "id", "left_semi")
    found = pool.filter(F.contains(F.lower("title"), wanted) | F.contains(F.lower("body"), wanted))
    counts = like_counts(likes).withColumnRenamed("question_id", "id")
    counted = found.select("id").join(counts, "id", "left").select("id", F.coalesce("num_likes", F.lit(0)).cast("long").alias("num_likes"))
    # Ids and counts are ranked alone; the texts join them afterwards.
    ranked = rank_top(counted, -1, [F.col("num_likes").desc(), F.col("id").asc()])
    return ranked.join(questions, "id").select("rank", "id", "title", "body", "user_id", "num_likes")
