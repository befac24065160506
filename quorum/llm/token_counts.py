"""Counting a corpus's tokens without moving its words between machines.

Two lookups run where the texts lie. The first is a compact table with the
token count of each frequent word, broadcast to all workers; the second is a
cache in each worker for the rest. Only a fixed number of the most frequent
words of each partition is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.llm.bpe import CACHE_ENTRIES, ByteBpe, load_in_worker, split_pretokens
from quorum.llm.text import find_words, hash_spans, text_slices

# Words that each partition reports, and words in the broadcast table. They
# decide how often a worker has to encode, never what it counts.
WORDS_PER_PARTITION = 2_000
TABLE_WORDS = 20_000
_LONGEST_WORD = 40


def _partition_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent words of a partition, with their counts."""
    counts: dict[int, int] = {}
    spelled: dict[int, bytes] = {}
    for batch in batches:
        for texts in text_slices(batch.column(0)):
            words = find_words(texts)
            short = words.ends - words.starts <= _LONGEST_WORD
            starts, ends = words.starts[short], words.ends[short]
            hashes, first, n = np.unique(
                hash_spans(texts.data, starts, ends), return_index=True, return_counts=True
            )
            often = np.argsort(-n, kind="stable")[:WORDS_PER_PARTITION]
            for h, at, k in zip(hashes[often].tolist(), first[often].tolist(), n[often].tolist()):
                counts[h] = counts.get(h, 0) + k
                if h not in spelled:
                    spelled[h] = texts.data[starts[at] : ends[at]].tobytes()
            if len(counts) > 10 * WORDS_PER_PARTITION:
                top = sorted(counts, key=counts.__getitem__, reverse=True)[:WORDS_PER_PARTITION]
                counts = {h: counts[h] for h in top}
                spelled = {h: spelled[h] for h in top}
    top = sorted(counts, key=counts.__getitem__, reverse=True)[:WORDS_PER_PARTITION]
    yield pa.RecordBatch.from_pydict(
        {
            "word": pa.array([spelled[h].decode("utf-8") for h in top], pa.string()),
            "n": pa.array([counts[h] for h in top], pa.int64()),
        }
    )


def frequent_pretokens(docs: DataFrame, bpe: ByteBpe, text: str = "text") -> dict[str, int]:
    """Token counts of the pre-tokens in the corpus's most frequent words."""
    rows = (
        docs.select(F.col(f"`{text}`"))
        .mapInArrow(_partition_words, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "word")
        .limit(TABLE_WORDS)
        .collect()
    )
    pretokens = {p for row in rows for start in ("", " ") for p in split_pretokens(start + row["word"])}
    pretokens |= {" ", "\n", "\n\n"}
    return {p: len(bpe.encode_pretoken(p)) // 4 for p in pretokens}


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    text: str = "text",
    n_bytes: str = "n_bytes",
    n_tokens: str = "n_tokens",
) -> DataFrame:
    """Replace ``text`` by its size in UTF-8 and its number of tokens.

    Every other column stays; one that is called like a new column is
    replaced. A null or empty text has 0 bytes and 0 tokens. A special token
    written out in a text counts as one token.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    frequent = frequent_pretokens(docs, ByteBpe(definition), text)
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent))
    kept = [c for c in docs.columns if c not in (text, n_bytes, n_tokens)]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(F.col(f"`{text}`"), F.lit("")).alias(text))
    schema = source.drop(text).schema.add(n_bytes, "long").add(n_tokens, "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, frequent = shared.value
        bpe = load_in_worker(definition)

        class Lengths(dict):
            """Frequent pre-tokens first; others are encoded once and kept for a while."""

            def __missing__(self, pretoken: str) -> int:
                n = frequent.get(pretoken)
                if n is None:
                    n = len(bpe.encode_pretoken(pretoken)) // 4
                if len(pretoken) <= 64:
                    if len(self) >= CACHE_ENTRIES:
                        self.clear()
                    self[pretoken] = n
                return n

        length = Lengths(frequent).__getitem__
        for batch in batches:
            sizes, counts = [], []
            for value in batch.column(len(kept)):
                one = value.as_py()
                sizes.append(len(value.as_buffer()))
                counts.append(
                    sum(
                        1 if is_special else sum(map(length, split_pretokens(part)))
                        for is_special, part in bpe.segments(one)
                    )
                )
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(kept)], pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                names=[*kept, n_bytes, n_tokens],
            )

    return source.mapInArrow(run, schema)
