"""Draws the documents that look most like a target set.

A document's features are its runs of one to three words, hashed into a fixed
number of buckets. How much more often the target set fills a bucket than the
corpus does is the bucket's gain, and a document weighs the sum of its features'
gains. With Gumbel noise added, the highest scores are a sample without
replacement in which a document's chance grows with its weight.

The score of the last document drawn is found without sorting the corpus: every
partition reports the median of the scores that are still in question, the
median of these medians, weighted by how many scores each stands for, splits
them, and the side that cannot hold the last one is discarded, at least a quarter
each time. Only the documents drawn are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quorum.functions.numbering import number_in_order
from quorum.llm.pieces import Piece, byte_map, read_pieces
from quorum.llm.text import add_text_columns, runs_within
from quorum.session import cut_lineage

BUCKETS = 10_000
LONGEST_RUN = 3

_codes = np.arange(256)
# Digits, letters and everything beyond ASCII.
_WORDS = byte_map(((_codes >= 48) & (_codes <= 57)) | ((_codes >= 97) & (_codes <= 122)) | (_codes >= 128))

# CRC-32 of words, many at once. Longer words than this are hashed one by one.
_SHORT = 64


def _crc_steps() -> np.ndarray:
    """What one more byte makes of each value of the lowest byte."""
    table = _codes.astype(np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_STEP = _crc_steps()


def _crc_shifts() -> np.ndarray:
    """For each length, byte position and byte: its part in a CRC that so many zero bytes follow."""
    parts = _codes.astype(np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    shifts = [parts]
    for _ in range(_SHORT + 1):
        parts = _STEP[parts & 255] ^ (parts >> 8)
        shifts.append(parts)
    return np.stack(shifts)


_SHIFT = _crc_shifts()


def _shift(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    return (
        _SHIFT[length, 0, crc & 255]
        ^ _SHIFT[length, 1, (crc >> 8) & 255]
        ^ _SHIFT[length, 2, (crc >> 16) & 255]
        ^ _SHIFT[length, 3, crc >> 24]
    )


def _crc_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of every word, byte after byte for all words that are long enough."""
    short = np.minimum(lengths, _SHORT + 1).astype(np.uint8)
    order = np.argsort(short, kind="stable")[::-1]
    at, crc = starts[order], np.full(len(starts), 0xFFFFFFFF, np.uint32)
    longer = len(starts) - np.cumsum(np.bincount(short, minlength=_SHORT + 2))
    for k in range(_SHORT):
        n = longer[k]
        if not n:
            break
        crc[:n] = _STEP[(crc[:n] ^ data[at[:n] + k]) & 255] ^ (crc[:n] >> 8)
    out = np.empty_like(crc)
    out[order] = ~crc
    for i in np.flatnonzero(lengths > _SHORT):
        out[i] = zlib.crc32(data[starts[i] : starts[i] + lengths[i]])
    return out


def feature_buckets(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each run of one to three words of a piece, and the text it is in."""
    words, data = piece.words, piece.texts.data
    if not len(words.starts):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    lengths, rows = words.ends - words.starts, words.rows
    crc = _crc_words(data, words.starts, lengths)
    short = np.minimum(lengths, _SHORT)
    spaced = _shift(np.full(len(crc), zlib.crc32(b" "), np.uint32), short) ^ crc
    long = lengths > _SHORT
    run = crc
    buckets, texts = [run[piece.carried :] % BUCKETS], [rows[piece.carried :]]
    for length in range(2, LONGEST_RUN + 1):
        following = np.arange(length - 1, len(crc))
        before = run[: len(following)]
        run = _shift(before, short[following] + 1) ^ spaced[following]
        for i in np.flatnonzero(long[following]):
            word = data[words.starts[following[i]] : words.ends[following[i]]]
            run[i] = zlib.crc32(word, zlib.crc32(b" ", int(before[i])))
        first = runs_within(words.bounds, length)
        first = first[first + length > piece.carried]  # those within the carried words are counted already
        buckets.append(run[first] % BUCKETS)
        texts.append(rows[first])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(texts)


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for piece in read_pieces(batch.column(0), _WORDS, LONGEST_RUN - 1):
                counts += np.bincount(feature_buckets(piece)[0], minlength=BUCKETS)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], names=["bucket", "n"])

    texts = docs.select(F.col(f"`{text}`").cast("string"))
    # One row for each bucket, however large the corpus is.
    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BUCKETS, np.int64)
    for row in rows:
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's shares of the target set and of the corpus."""
    corpus, target = corpus.astype(float), target.astype(float)
    ratio = (target + 1) * (corpus.sum() + BUCKETS) / ((corpus + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


_WEIGHTS = StructType([StructField(name, LongType()) for name in ("n_words", "n_features", "weight")])


def weigh_documents(docs: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``: the sum of the gains of all features."""

    def weigh(column: pa.Array) -> list[pa.Array]:
        totals = np.zeros((3, len(column)), np.int64)
        for piece in read_pieces(column, _WORDS, LONGEST_RUN - 1):
            buckets, rows = feature_buckets(piece)
            here = slice(piece.texts.first, piece.texts.first + piece.texts.count)
            totals[0, here] += np.diff(piece.words.bounds) - piece.carried
            totals[1, here] += np.bincount(rows, minlength=piece.texts.count)
            # Sums of whole numbers below 2**53 are exact.
            totals[2, here] += np.bincount(rows, gains[buckets], piece.texts.count).astype(np.int64)
        return [pa.array(t) for t in totals]

    return add_text_columns(docs, text, _WEIGHTS, weigh)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variable that depends on nothing but the key and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).cast("long")


Key = tuple[int, int, int]
# With so few keys left, they are sorted at once.
_FEW = 10_000


def _is_beyond(columns: list, bound: Key):
    """Which keys come after ``bound``, for Spark columns and numpy arrays alike."""
    a, b, c = columns
    return (a > bound[0]) | ((a == bound[0]) & ((b > bound[1]) | ((b == bound[1]) & (c > bound[2]))))


def _medians(keys: DataFrame, low: Key | None, split: Key | None, high: Key | None) -> list[tuple[int, int, Key]]:
    """Number and median, in each partition, of the keys above ``low`` that do not lie above ``high``.

    Those up to ``split`` are reported as side 0 and the others as side 1.
    """
    names = ["side", "n", *keys.columns]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides: tuple[list, list] = ([], [])
        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            if low is not None:
                rows = rows[:, _is_beyond(rows, low)]
            if high is not None:
                rows = rows[:, ~_is_beyond(rows, high)]
            second = _is_beyond(rows, split) if split is not None else np.zeros(rows.shape[1], bool)
            sides[0].append(rows[:, ~second])
            sides[1].append(rows[:, second])
        found = []
        for side, parts in enumerate(sides):
            rows = np.concatenate(parts, axis=1) if parts else np.empty((3, 0), np.int64)
            n = rows.shape[1]
            if n:
                found.append([side, n, *rows[:, np.lexsort(rows[::-1])[(n - 1) // 2]].tolist()])
        columns = np.array(found, np.int64).reshape(-1, len(names)).T
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    rows = keys.mapInArrow(report, ", ".join(f"{c} long" for c in names)).collect()
    return [(r[0], r[1], tuple(r[2:])) for r in rows]


def select_key(keys: DataFrame, position: int) -> Key:
    """The key at ``position`` (from 1) in ascending order, exactly.

    ``keys`` has three integer columns without nulls and no row twice. It is read again in
    every round, so it should be stored. A round brings two small rows from each partition
    to the caller and discards a quarter of the keys or more.
    """
    low = high = None  # the key sought lies above low and not above high
    left = _medians(keys, None, None, None)
    while (total := sum(n for _, n, _ in left)) > _FEW:
        passed = 0
        for _, n, split in sorted(left, key=lambda report: report[2]):
            passed += n
            if 2 * passed >= total:
                break
        sides = _medians(keys, low, split, high)
        below = sum(n for side, n, _ in sides if side == 0)
        if position <= below:
            high, left = split, [r for r in sides if r[0] == 0]
        else:
            low, left, position = split, [r for r in sides if r[0] == 1], position - below
    columns = [F.col(c) for c in keys.columns]
    if low is not None:
        keys = keys.filter(_is_beyond(columns, low))
    if high is not None:
        keys = keys.filter(~_is_beyond(columns, high))
    return sorted(map(tuple, keys.collect()))[position - 1]


def draw_documents(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Score every document by its likeness to ``target`` and rank those that are drawn.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn
    (rounded down): those with the highest ``score``, equal ones by smaller ``key``. ``rank``
    counts them from 1 and is null for all others. ``n_words``, ``n_features`` and
    ``weight`` are added as well; ``text`` is left out.

    A null text has no words, so its weight is 0, and it is never drawn. Rows with equal
    keys are rows of their own, with the same noise; one with a null key comes last among
    equal scores. An empty table gives an empty one; without target texts, the commonest
    features weigh least. Other columns are kept, but for those called like a new one.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    new = ["n_words", "n_features", "weight", "score", "rank"]
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (*new, text, key)]
    # The caller's columns travel in one struct, where their names clash with nothing.
    packed = docs.select(F.col(f"`{key}`").alias("id"), F.struct(F.lit(0), *others).alias("others"), F.col(f"`{text}`").alias("text"))
    weighed = weigh_documents(packed, gains).drop("text")
    scored = cut_lineage(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)))

    # Equal keys are told apart by their place in the stored table.
    last = F.lit(2**63 - 1)
    scored = scored.select("*", F.monotonically_increasing_id().alias("row"))
    order = [(-F.col("score")).alias("a"), F.coalesce(F.col("id").cast("long"), last).alias("b"), F.col("row").alias("c")]
    enough = F.col("n_words") >= min_words
    wanted = scored.filter(enough).count() * percent // 100
    if wanted:
        cutoff = select_key(scored.filter(enough).select(*order), wanted)
        drawn = enough & ~_is_beyond(order, cutoff)
        ranked = number_in_order(scored.filter(drawn), order, "rank")
        scored = ranked.unionByName(scored.filter(~drawn), allowMissingColumns=True)
    else:
        scored = scored.withColumn("rank", F.lit(None).cast("long"))
    kept = [F.col("others").getField(c).alias(c) for c in docs.columns if c not in (*new, text, key)]
    return scored.select(F.col("id").alias(key), *kept, *new)
