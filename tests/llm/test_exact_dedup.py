"""Exact copies against a dictionary, and a stream that goes on after a stop."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from quorum.llm.exact_dedup import drop_copies, find_copies, run_dedup_stream


def test_odd_documents(odd_docs, odd_rows, no_docs):
    groups = defaultdict(list)
    for row in odd_rows:
        groups[row[1] or ""].append(row[0])
    expected = sorted(
        (str(i), str(max((j for j in ids if j is not None), default=None)), len(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    )
    found = find_copies(odd_docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    kept = drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(groups)
    assert find_copies(no_docs).count() == drop_copies(no_docs).count() == 0


def test_state_survives_a_restart(spark, tmp_path):
    def arrive(rows):
        frame = spark.createDataFrame(rows, "digest string, doc_id long, row_no long, locator string")
        frame.withColumn("digest", F.col("digest").cast("binary")).write.mode("append").parquet(f"{tmp_path}/in")
        return spark.read.parquet(f"{tmp_path}/in").schema

    schema = arrive([("a", 1, 1, "f"), ("b", 2, 2, "f"), ("a", 3, 3, "f")])
    run_dedup_stream(spark, f"{tmp_path}/in", schema, f"{tmp_path}/out")
    arrive([("a", 2, 4, "g"), ("c", 9, 5, "g"), ("b", 7, 6, "g")])
    state = run_dedup_stream(spark, f"{tmp_path}/in", schema, f"{tmp_path}/out")
    found = {bytes(r.digest): (r.keeper.doc_id, r.group_size) for r in state.collect()}
    assert found == {b"a": (3, 3), b"b": (7, 2), b"c": (9, 1)}
