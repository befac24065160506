"""Finding benchmark questions in documents, re-parameterised ones included.

Texts are reduced to templates: numbers, names and units become typed
placeholders. Texts are read twice: word by word, and with numbers such as 1,500
and names of several words as one placeholder each. Windows of template words are
hash-joined between documents and benchmark items. A document holds an item when
enough of the item's windows line up, give or take a few words, and when what
fills the placeholders changed consistently: a question whose every 5 became a 7
is the same question, one with unrelated fillers is not. Items too short for a
window, or of little but numbers and names, are looked up word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quorum.llm.rows import choose_rows
from quorum.llm.text import Texts, Words, find_words, hash_runs, hash_spans, mix, runs_within, text_slices

# Template words in a window, and the least of them that are no placeholders.
WINDOW = 8
PLAIN_WORDS = 3
# Share of an item's windows that must line up in a document.
ITEM_SHARE = 0.5
# Items of fewer words, such as a bare answer, are only found where they are a document's whole text.
LEAST_WORDS = 4
# Windows line up when their offsets differ by no more than half of this many words.
DRIFT = 32
# Share of placeholders that must be filled consistently, in both directions.
CONSISTENT_SHARE = 0.8

# Units of measure, money and time that stand for one placeholder.
UNITS = """
mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons ounce ounces
pound pounds ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks
month months year years cent cents dollar dollars euro euros percent degree degrees meter meters metre metres
kilometer kilometers kilometre kilometres mph kmh
""".split()

_NUMBER, _NAME, _UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
_in_word = np.zeros(256, bool)
_in_word[ord("0") : ord("9") + 1] = _in_word[ord("A") : ord("Z") + 1] = _in_word[ord("a") : ord("z") + 1] = True
_in_word[128:] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[ord("A") : ord("Z") + 1] += 32

# Documents' windows are first looked up in a table of this many bits, which is sent to all executors.
FILTER_BITS = 24


def _hash_words(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    return hash_spans(data, ends - [len(w) for w in words], ends)


_unit_hashes = np.sort(_hash_words(UNITS))


def _joined(texts: Texts, words: Words, number: np.ndarray, name: np.ndarray) -> np.ndarray:
    """Whether each word continues the number or name before it, as in 1,500 or Van Dyke."""
    joined = np.zeros(len(number), bool)
    if len(number) > 1:
        low, high = words.ends[:-1], words.starts[1:]
        blanks = np.concatenate([[0], np.cumsum((texts.data == 32) | ((texts.data - np.uint8(9)) < 5))])
        between = np.where(high - low == 1, texts.data[low.clip(max=len(texts.data) - 1)], 0)
        figures = number[:-1] & number[1:] & np.isin(between, [ord("."), ord(",")])
        names = name[:-1] & name[1:] & ((blanks[high] - blanks[low] == high - low) | np.isin(between, [ord(c) for c in ".-'"]))
        joined[1:] = figures | names
        firsts = words.bounds[:-1]
        joined[firsts[firsts < len(joined)]] = False
    return joined


# How a text is read: word by word, or with numbers and names of several words as one word each.
# A negative number -n stands for runs of n words, unchanged.
BY_WORD, JOINED = 0, 1


def _windows(texts: Texts, reading: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each window: its text, its first word, its hash; and the filler of every word (0: none)."""
    words = find_words(texts, _in_word[texts.data])
    values = hash_spans(_lower[texts.data], words.starts, words.ends)
    if reading < 0:
        starts = runs_within(words.bounds, -reading)
        hashes = hash_runs(values, -reading)[starts]
        return np.searchsorted(words.bounds, starts, "right") - 1, starts, hashes, np.zeros(len(values) + WINDOW, np.int64)
    first = texts.data[words.starts] if len(values) else np.zeros(0, np.uint8)
    number = (first >= ord("0")) & (first <= ord("9"))
    # The first byte of an accented capital: U+00C0 to U+00DE, the commonest outside ASCII.
    second = texts.data[np.minimum(words.starts + 1, max(len(texts.data) - 1, 0))] if len(values) else first
    name = (first >= ord("A")) & (first <= ord("Z")) | (first == 0xC3) & (second < 0x9F)
    unit = _unit_hashes[np.minimum(np.searchsorted(_unit_hashes, values), len(_unit_hashes) - 1)] == values
    template = np.where(number, _NUMBER, np.where(name, _NAME, np.where(unit, _UNIT, values)))
    slot = number | name | unit
    bounds = words.bounds
    if reading == JOINED and len(values):
        joined = _joined(texts, words, number, name)
        begin = np.flatnonzero(~joined)
        place = np.arange(len(values)) - np.repeat(begin, np.diff(np.append(begin, len(values))))
        values = np.add.reduceat(mix(values + place.astype(np.uint64)), begin)
        template, slot, bounds = template[begin], slot[begin], np.searchsorted(begin, bounds)
    starts = runs_within(bounds, WINDOW)
    plain = np.concatenate([[0], np.cumsum(~slot)])
    starts = starts[plain[starts + WINDOW] - plain[starts] >= PLAIN_WORDS]
    text = np.searchsorted(bounds, starts, "right") - 1
    fillers = np.where(slot, (values >> np.uint64(33)).astype(np.int64) + 1, 0).astype(np.int64)
    return text, starts, hash_runs(template, WINDOW)[starts] if len(starts) else np.zeros(0, np.uint64), fillers


def _word_for_word(texts: Texts) -> dict[int, np.ndarray]:
    """Which texts have no template window, by the reading that finds them."""
    found = np.zeros(texts.count, bool)
    for reading in (BY_WORD, JOINED):
        found[_windows(texts, reading)[0]] = True
    sizes = np.minimum(np.diff(find_words(texts, _in_word[texts.data]).bounds), WINDOW)
    return {-int(n): ~found & (sizes == n) for n in np.unique(sizes[~found]) if n}


def _template_windows(rows: DataFrame, key: str, wanted) -> DataFrame:
    """Windows of all texts (columns ``key``, a struct, and text): key, reading, window, at, fillers, total.

    ``wanted`` holds the readings and slots of windows to look for; without it, each text is read as an item.
    """
    found = StructType.fromDDL("reading int, window long, at int, fillers array<int>, total int")
    schema = StructType([*rows.select(key).schema.fields, *found.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                if wanted is not None:
                    readings, bits = wanted.value
                    chosen = dict.fromkeys(readings)
                else:
                    bits = None
                    chosen = {BY_WORD: None, JOINED: None} | _word_for_word(texts)
                for reading, own in chosen.items():
                    text, at, hashes, fillers = _windows(texts, reading)
                    total = np.bincount(text, minlength=texts.count)
                    kept = np.ones(len(at), bool) if own is None else own[text]
                    if bits is not None:
                        kept = bits[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
                    text, at, hashes = text[kept], at[kept], hashes[kept]
                    if not len(at):
                        continue
                    inside = fillers[at[:, None] + np.arange(WINDOW)]
                    offsets = np.arange(0, inside.size + 1, WINDOW, dtype=np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(texts.first + text)),
                            pa.array(np.full(len(at), reading, np.int32)),
                            pa.array(hashes.view(np.int64)),
                            pa.array(at.astype(np.int32)),
                            pa.ListArray.from_arrays(pa.array(offsets), pa.array(inside.ravel().astype(np.int32))),
                            pa.array(total[text].astype(np.int32)),
                        ],
                        names=schema.names,
                    )

    return rows.select(key, "text").mapInArrow(run, schema)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """One row for each document and benchmark item that it holds.

    Columns: doc_id, text_key (tells rows with equal ids apart), item_id,
    item_share (of the item's windows found in a row) and consistent_share (of
    its placeholders). Null texts and texts without words hold nothing and are
    in nothing; repeated rows count once; empty tables give an empty one.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.struct(F.col(f"`{item_id}`").alias("item_id")).alias("item"), F.col(f"`{item_text}`").alias("text")
    )
    item_windows = _template_windows(items, "item", None)
    slot = F.shiftrightunsigned("window", 64 - FILTER_BITS).cast("int").alias("slot")
    marked = item_windows.select("reading", slot).distinct().toArrow()
    bits = np.zeros(1 << FILTER_BITS, bool)
    bits[marked["slot"].to_numpy()] = True
    readings = sorted(set(marked["reading"].to_pylist()))
    rows = docs.select(
        F.struct(
            F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(F.col(f"`{text}`")).alias("text_key")
        ).alias("doc"),
        F.col(f"`{text}`").alias("text"),
    )
    doc_windows = _template_windows(rows, "doc", spark.sparkContext.broadcast((readings, bits)))
    matched = doc_windows.select(
        "doc", "reading", "window", F.col("at").alias("doc_at"), F.col("fillers").alias("found"), F.col("total").alias("doc_total")
    ).join(item_windows, ["reading", "window"])
    matched = matched.filter(~F.col("reading").between(1 - LEAST_WORDS, -1) | (F.col("doc_total") == 1))
    # What fills a placeholder in the item and in the document, as one number.
    slots = F.transform(
        F.filter(F.arrays_zip("fillers", "found"), lambda s: s["fillers"] != 0),
        lambda s: F.shiftleft(s["fillers"].cast("long"), 32) + s["found"],
    )
    one = ["doc", "item", "reading"]
    offsets = matched.groupBy(*one, (F.col("doc_at") - F.col("at")).alias("shift")).agg(
        F.max("total").alias("total"), F.collect_set(F.struct("at", slots.alias("slots"))).alias("matches")
    )
    # Each offset counts alone and with its neighbours: a filler of more words moves all that follows.
    near = [F.floor((F.col("shift") + start) / DRIFT) for start in (0, DRIFT // 2)]
    places = [F.struct(F.lit(i).alias("kind"), at.cast("long").alias("at")) for i, at in enumerate([F.col("shift"), *near])]
    # A window of the item that is found at several offsets counts where most others are.
    weight = F.struct(F.size("matches").alias("n"), "shift").alias("weight")
    lined_up = (
        offsets.select(*one, "total", weight, "matches", F.explode(F.array(*places)).alias("place"))
        .select(*one, "total", "weight", "place", F.inline("matches"))
        .groupBy(*one, "place", "at")
        .agg(F.max("total").alias("total"), F.max_by("slots", "weight").alias("slots"))
        .groupBy(*one, "place")
        .agg(
            F.max("total").alias("total"),
            F.count(F.lit(1)).alias("windows"),
            F.array_distinct(F.flatten(F.collect_list("slots"))).alias("pairs"),
        )
    )
    # Every filler of the item should have one counterpart in the document, and the other way round.
    theirs = F.size(F.array_distinct(F.transform("pairs", lambda p: F.shiftright(p, 32))))
    ours = F.size(F.array_distinct(F.transform("pairs", lambda p: p.bitwiseAND(F.lit(0xFFFFFFFF)))))
    share = F.col("windows") / F.col("total")
    consistent = F.when(F.size("pairs") == 0, 1.0).otherwise(F.least(theirs, ours) / F.size("pairs"))
    return (
        lined_up.select("doc.*", "item.*", "reading", share.alias("item_share"), consistent.alias("consistent_share"))
        .filter(F.col("item_share") >= F.when(F.col("reading") < 0, 1.0).otherwise(ITEM_SHARE))
        .filter(F.col("consistent_share") >= CONSISTENT_SHARE)
        .groupBy("doc_id", "text_key", "item_id")
        .agg(F.max("item_share").alias("item_share"), F.max("consistent_share").alias("consistent_share"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns, whatever they are called."""
    found = find_benchmark_items(docs, benchmark, doc_id, text).select("doc_id", F.col("text_key").alias("key")).distinct()
    return choose_rows(docs, doc_id, F.xxhash64(F.col(f"`{text}`")), found, "left_anti")
