"""Removing passages that repeat across documents.

Every window of words is dealt to a shard by one of its runs of three words (the
one with the smallest hash), so equal windows always meet, while neighbouring
ones mostly travel together as one passage. Runs that many documents share only
decide where a window has no other, so they draw no private text into their
shard; what remains there is the same passage again and again, which each task
sends on only until it has seen it in a smaller document. Each shard builds a compressed full-text index of its passages and
streams them through a backward search, which finds the windows that also start
in a document with a smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quorum.llm.fm_index import FmIndex, rank_values
from quorum.llm.text import Texts, find_words, hash_runs, hash_spans, mix, runs_within, text_slices
from quorum.llm.toxicity import row_positions
from quorum.session import cut_lineage

WINDOW = 13
# Consecutive words whose hash decides on the shard.
KEY_WORDS = 3
# Runs of words are common when they make up this share of all, by one document in ``COMMON_SAMPLE``.
# This only decides on shards, never on what repeats.
COMMON_SHARE = 1e-5
COMMON_SAMPLE = 16
COMMON_LEAST = 20
COMMON_SLOTS = 1 << 20
# Passages that a task remembers with their smallest document. One that is forgotten is sent on again.
REMEMBERED = 1 << 20
# Shards that one task indexes, one after the other.
SHARDS_PER_TASK = 8
_CODEC = "zstd"


def _pack(values: np.ndarray | bytes) -> bytes:
    return pa.compress(values if isinstance(values, bytes) else values.tobytes(), codec=_CODEC, asbytes=True)


def _unpack(packed: bytes, size: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, size, codec=_CODEC), kind)


def common_runs(docs: DataFrame, window: int = WINDOW) -> np.ndarray:
    """Marks the slots (hashes modulo ``COMMON_SLOTS``) of runs of ``KEY_WORDS`` words that are common."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COMMON_SLOTS, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                words = find_words(texts)
                runs = hash_runs(hash_spans(texts.data, words.starts, words.ends), min(KEY_WORDS, window))
                counts += np.bincount((runs % np.uint64(COMMON_SLOTS)).astype(np.int64), minlength=COMMON_SLOTS)
        total = counts.sum()
        slots = np.flatnonzero(counts > max(1, total * COMMON_SHARE))  # a common run is common in some task
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(slots, -1)), pa.array(np.append(counts[slots], total))], names=["slot", "runs"]
        )

    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(COMMON_SAMPLE)) == 0).select("text")
    counted = sample.mapInArrow(count, "slot long, runs long").groupBy("slot").agg(F.sum("runs").alias("runs"))
    counted = counted.filter(F.col("runs") >= COMMON_LEAST).toArrow()
    slots, runs = (counted[c].to_numpy() for c in ("slot", "runs"))
    common = np.zeros(COMMON_SLOTS, bool)
    common[slots[(slots >= 0) & (runs >= runs[slots < 0].sum() * COMMON_SHARE)]] = True
    return common


def _passages(texts: Texts, window: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows that share their least run of ``KEY_WORDS`` words, common ones last.

    Of each: text, first word, end word, first byte, last byte, the hash of that
    run and the hash of all its words.
    """
    words = find_words(texts)
    hashes = hash_spans(texts.data, words.starts, words.ends)
    length = min(KEY_WORDS, window)
    least = hash_runs(hashes, length)
    is_common = common[(least % np.uint64(COMMON_SLOTS)).astype(np.int64)]
    least = (least >> np.uint64(1)) | (is_common.astype(np.uint64) << np.uint64(63))
    span = window - length + 1
    length = 1
    while length < span:
        step = min(length, span - length)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        length += step
    starts = runs_within(words.bounds, window)
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(7))
    text = np.searchsorted(words.bounds, starts, "right") - 1
    key = least[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(starts)) - 1
    first, end = starts[begin], starts[last] + window
    shift = words.bounds[text[begin]]
    return (
        text[begin],
        first - shift,
        end - shift,
        words.starts[first],
        words.ends[end - 1],
        key[begin],
        hash_spans(hashes, first, end),
    )


class SmallestSeen:
    """Remembers in which smallest document a task has seen each passage, in bounded memory."""

    def __init__(self, size: int = REMEMBERED):
        self.passages = np.zeros(size, np.uint64)
        self.documents = np.full(size, np.iinfo(np.int64).max)

    def repeated(self, passages: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Whether a smaller document is known to hold each passage; the others are remembered."""
        order = np.lexsort((documents, passages))
        ordered = passages[order]
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        slots = (ordered[first] % np.uint64(len(self.passages))).astype(np.int64)
        known = np.where(self.passages[slots] == ordered[first], self.documents[slots], np.iinfo(np.int64).max)
        smallest = np.minimum(known, documents[order[first]])
        self.passages[slots], self.documents[slots] = ordered[first], smallest
        out = np.empty(len(order), bool)
        out[order] = documents[order] > np.repeat(smallest, np.diff(np.append(first, len(order))))
        return out


def _deal(docs: DataFrame, window: int, shards: int) -> DataFrame:
    """Passages of all documents, packed by shard: one row for each shard and slice of texts.

    Passages already known to repeat come as rows without a body, whose heads are finished runs.
    """

    common = docs.sparkSession.sparkContext.broadcast(common_runs(docs, window))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SmallestSeen()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            keys = batch.column(1).to_numpy(zero_copy_only=False)
            for texts in text_slices(batch.column(2), 8 << 20):
                text, word, end, low, high, key, passage = _passages(texts, window, common.value)
                if not len(text):
                    continue
                row = texts.first + text
                shard = (key % np.uint64(shards)).astype(np.int64)
                known = seen.repeated(passage, ids[row])
                finished = np.stack([ids[row], keys[row], word, end])[:, known].astype(np.int64)
                text, word, low, high, shard = (a[~known] for a in (text, word, low, high, shard))
                order = np.argsort(shard, kind="stable")
                bounds = np.searchsorted(shard[order], np.arange(shards + 1))
                padded = np.append(texts.data, np.uint8(10))
                packed = []
                if known.any():  # by any shard, as they are only handed on
                    packed.append((int(passage[0] % np.uint64(shards)), finished.shape[1], 0, _pack(finished), b""))
                for s in np.flatnonzero(np.diff(bounds)):
                    own = order[bounds[s] : bounds[s + 1]]
                    sizes = high[own] - low[own] + 1
                    body = padded[row_positions(low[own], high[own] + 1)]
                    body[np.cumsum(sizes) - 1] = 10
                    heads = np.stack([ids[texts.first + text[own]], keys[texts.first + text[own]], word[own], sizes])
                    packed.append((int(s), len(own), len(body), _pack(heads.astype(np.int64)), _pack(body)))
                if packed:
                    columns = zip(*packed)
                    kinds = (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(columns, kinds)], names=["shard", "passages", "bytes", "heads", "body"]
                    )

    return docs.mapInArrow(run, "shard int, passages int, bytes long, heads binary, body binary")


def _seeds_recur(words: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Windows whose every fourth word may be shared with another window; others cannot recur."""
    seed = np.zeros(len(starts), np.uint64)
    for i in range(0, window, 4):
        seed = seed * np.uint64(0x9E3779B97F4A7C15) + words[starts + i]
    slot = (mix(seed) >> np.uint64(62 - len(starts).bit_length())).astype(np.int64)
    return np.bincount(slot)[slot] > 1


def _repeated_runs(rows: list[tuple[int, int, bytes, bytes]], window: int) -> tuple[np.ndarray, ...]:
    """Words covered by repeated windows, from one shard's passages: doc_id, text_key, first word, end."""
    heads, hashes, bounds, total = [], [], [np.zeros(1, np.int64)], 0
    for passages, size, head, body in rows:
        own = _unpack(head, passages * 32, np.int64).reshape(4, passages)
        data = _unpack(body, size, np.uint8)
        offsets = np.concatenate([[0], np.cumsum(own[3])])
        at = 0
        while at < passages:  # a few megabytes at a time
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + (1 << 20), "right")) - 1)
            part = Texts(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
            words = find_words(part)
            hashes.append(hash_spans(part.data, words.starts, words.ends))
            bounds.append(words.bounds[1:] + total)
            total += len(words.starts)
            at = end
        heads.append(own[:3])
    ids, keys, first = np.concatenate(heads, 1)
    words, bounds = np.concatenate(hashes), np.concatenate(bounds)
    starts = runs_within(bounds, window)
    starts = starts[_seeds_recur(words, starts, window)]
    empty = tuple(np.zeros(0, np.int64) for _ in range(4))
    if not len(starts):
        return empty

    # Only passages around such windows are indexed, each followed by a separator.
    passage = np.searchsorted(bounds, starts, "right") - 1
    new = np.concatenate([[True], (passage[1:] != passage[:-1]) | (starts[1:] > starts[:-1] + window)])
    begin = np.flatnonzero(new)
    low, high = starts[begin], starts[np.append(begin[1:], len(starts)) - 1] + window
    ends = np.cumsum(high - low + 1)
    symbols = np.zeros(ends[-1], np.int32)
    inside = np.ones(ends[-1], bool)
    inside[ends - 1] = False
    symbols[inside] = rank_values(words[row_positions(low, high)]) + 1
    index = FmIndex(symbols, window)

    piece = np.cumsum(new) - 1
    at = starts - low[piece] + ends[piece] - (high - low + 1)[piece]  # where each window starts in the index
    found, lower, upper = index.search(at, window, 2)
    if not len(found):
        return empty
    # The smallest document of each distinct range of suffixes.
    documents = np.repeat(ids[passage[begin]], high - low + 1)[index.suffixes]
    ranges, which = np.unique(lower, return_index=True)
    edges = np.stack([ranges, upper[which]], 1).ravel()
    smallest = np.minimum.reduceat(np.append(documents, np.iinfo(np.int64).max), edges)[::2]
    repeated = found[smallest[np.searchsorted(ranges, lower)] < ids[passage[found]]]
    if not len(repeated):
        return empty
    start, own = starts[repeated], passage[repeated]
    new = np.concatenate([[True], (own[1:] != own[:-1]) | (start[1:] > start[:-1] + window)])
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(start)) - 1
    shift = first[own[begin]] - bounds[own[begin]]
    return ids[own[begin]], keys[own[begin]], start[begin] + shift, start[last] + window + shift


def find_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words covered by windows that also start in a document with a smaller id.

    ``docs`` has doc_id, text_key and text. One row for each run of such words:
    doc_id, text_key, first_word, end_word (exclusive).
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = _deal(docs, window, tasks * SHARDS_PER_TASK)
    dealt = dealt.repartitionById(tasks, (F.col("shard") % tasks).cast("int")).sortWithinPartitions("shard")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        names = ["doc_id", "text_key", "first_word", "end_word"]
        for _, own in groupby(rows, itemgetter(0)):
            to_index = []
            for _, passages, size, heads, body in own:
                if size:
                    to_index.append((passages, size, heads, body))
                else:
                    finished = _unpack(heads, passages * 32, np.int64).reshape(4, passages)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in finished], names=names)
            if to_index:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in _repeated_runs(to_index, window)], names=names)

    return dealt.mapInArrow(run, "doc_id long, text_key long, first_word long, end_word long")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Replace ``text`` by its words without those that a smaller document repeats.

    A word goes when it lies in a run of ``window`` words that also starts in a
    document with a smaller id. Kept words are joined by one space; n_words and
    n_removed count them. All other columns stay; those called like a new one
    are replaced. A null text has no words. A null doc_id counts as the largest.
    """
    largest = np.iinfo(np.int64).max
    own_id = F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(int(largest)))
    own_key = F.xxhash64(F.col(f"`{text}`")).bitwiseAND(F.lit(0xFFFFFF))  # tells rows with equal ids apart
    repeats = find_repeats(docs.select(own_id.alias("doc_id"), own_key.alias("text_key"), F.col(f"`{text}`").alias("text")), window)
    by_text = cut_lineage(repeats).groupBy("doc_id", "text_key").agg(
        F.flatten(F.collect_list(F.array("first_word", "end_word"))).alias("runs")
    )
    kept = [c for c in docs.columns if c not in (text, "n_words", "n_removed")]
    source = (
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in kept]).alias("kept"),
            F.col(f"`{text}`").alias("text"),
            own_id.alias("doc_id"),
            own_key.alias("text_key"),
        )
        .join(by_text, ["doc_id", "text_key"], "left")
        .select("kept", "text", "runs")
    )
    counts = [StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())]
    schema = StructType([source.schema["kept"], *counts])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column(2)
            for texts in text_slices(batch.column(1)):
                words = find_words(texts)
                own = runs.slice(texts.first, texts.count)
                flat = own.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, 2)
                sizes = own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) // 2
                shift = np.repeat(words.bounds[:-1], sizes)
                depth = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(depth, flat[:, 0] + shift, 1)
                np.add.at(depth, flat[:, 1] + shift, -1)
                stays = np.cumsum(depth[:-1]) == 0
                starts, ends = words.starts[stays], words.ends[stays]
                left = np.concatenate([[0], np.cumsum(stays)])[words.bounds]
                body = np.append(texts.data, np.uint8(32))[row_positions(starts, ends + 1)]
                stops = np.concatenate([[0], np.cumsum(ends - starts + 1)])
                body[stops[1:] - 1] = 32
                data = body.tobytes()
                bounds = stops[left].tolist()
                total = np.diff(words.bounds)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, texts.count),
                        pa.array(total),
                        pa.array(total - np.diff(left)),
                        pa.array([data[a : max(b - 1, a)] for a, b in zip(bounds, bounds[1:])], pa.binary()).cast(pa.string()),
                    ],
                    names=schema.names,
                )

    found = source.mapInArrow(run, schema)
    return found.select(
        *[F.col("kept").getField(c).alias(c) for c in kept], "n_words", "n_removed", F.col("kept_text").alias(text)
    )
