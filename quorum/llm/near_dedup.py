"""Near-duplicate documents by weighted MinHash.

A document is a set of five-word shingles, weighted by how often each occurs in
it and how rare it is in the corpus. Improved consistent weighted sampling draws
samples such that two documents share each one with a probability equal to
their weighted Jaccard similarity. Samples are banded, each band in several
depths: the deeper, the more samples it takes, and the closer are the documents
that still meet. Every document is first compared with the first and the last
one of each of its bands, which links most copies. Documents of a band that are
still apart are then compared with each other, unless their samples differ too
much: they are gathered in families, and a matrix product gives all similarities
of a family at once. The weighted Jaccard similarity itself, from whole texts,
decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum.llm.components import connected_components
from quorum.llm.rows import choose_rows
from quorum.llm.text import find_words, hash_runs, hash_spans, mix, runs_within, text_slices
from quorum.session import cut_lineage, new_run_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4
# Each band is also joined with one, and with two, of its neighbours.
DEPTHS = 3
SAMPLES = BANDS * ROWS
# Pairs whose samples agree less often than this are not compared; at a
# similarity of 0.8 that is four standard deviations below the mean.
LEAST_AGREEMENT = 0.6
# Document frequencies are counted in this many buckets, which bounds the table sent to all executors.
FREQUENCY_BUCKETS = 1 << 18
# A shingle that only one document has weighs this much more than one that all have. It is kept
# low: what sets near copies apart is rare by nature, and many copies make their shared part frequent.
RARITY = 0.25
# Documents that one task compares with the same first document.
GROUP_PART = 2_000
# Larger bands and families are split in blocks, and every two blocks meet in a task: so many
# documents of a band (samples only), and so many documents or shingles of a family (whole texts).
BAND_BLOCK = 4_000
FAMILY_BLOCK, FAMILY_SHINGLES = 1_000, 2_000_000

# Weights are rounded to steps of 2 ** (1 / 8), up to 2 ** 24.
_STEPS, _LEVELS = 8, 192
_DRAWS = 1 << 12


def _sampling_ranks() -> np.ndarray:
    """For each weight level and random draw: the rank of the value that the least of is sampled.

    Ranks are equal exactly when two weights lead to the same sample.
    """
    rng = np.random.default_rng(5)
    r, c = rng.gamma(2, 1, _DRAWS), rng.gamma(2, 1, _DRAWS)
    beta = rng.random(_DRAWS)
    log_weight = np.arange(_LEVELS)[:, None] * np.log(2) / _STEPS
    t = np.floor(log_weight / r + beta)
    value = np.log(c) - r * (t - beta) - r
    return np.unique(value, return_inverse=True)[1].reshape(value.shape).astype(np.uint64) << np.uint64(40)


_ranks = _sampling_ranks()
_factors = np.random.default_rng(7).integers(1 << 62, 1 << 63, SAMPLES, np.uint64) | np.uint64(1)


class Shingles(NamedTuple):
    """Distinct shingles of several texts, ordered by text and hash."""

    first: int
    text: np.ndarray
    hashes: np.ndarray  # 48 bits
    times: np.ndarray
    bounds: np.ndarray


def read_shingles(column: pa.Array) -> Iterator[Shingles]:
    """Shingles of a string column. A text of fewer words is one shingle; one without words has none."""
    for texts in text_slices(column):
        words = find_words(texts)
        hashes = hash_spans(texts.data, words.starts, words.ends)
        starts = runs_within(words.bounds, SHINGLE_WORDS)
        text = np.searchsorted(words.bounds, starts, "right") - 1
        values = hash_runs(hashes, SHINGLE_WORDS)[starts] if len(starts) else np.zeros(0, np.uint64)
        sizes = np.diff(words.bounds)
        short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
        if len(short):
            whole = [hash_runs(hashes[words.bounds[i] : words.bounds[i + 1]], int(sizes[i]))[0] for i in short]
            text, values = np.append(text, short), np.append(values, np.array(whole, np.uint64))
        for low in range(0, texts.count, 1 << 16):  # the text's number takes 16 bits
            own = (text >= low) & (text < low + (1 << 16))
            keys = np.sort((text[own] - low).astype(np.uint64) << np.uint64(48) | values[own] >> np.uint64(16))
            new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
            kept = keys[new]
            rows = (kept >> np.uint64(48)).astype(np.int64)
            count = min(texts.count - low, 1 << 16)
            yield Shingles(
                texts.first + low,
                rows,
                kept & np.uint64((1 << 48) - 1),
                np.diff(np.append(new, len(keys))),
                np.searchsorted(rows, np.arange(count + 1)),
            )


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(FREQUENCY_BUCKETS - 1)).astype(np.int64)


def rarity_levels(docs: DataFrame) -> np.ndarray:
    """Weight steps that the rarity of each bucket's shingles adds, from all texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = np.zeros(FREQUENCY_BUCKETS, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for shingles in read_shingles(batch.column(0)):
                counts += np.bincount(_bucket(shingles.hashes), minlength=FREQUENCY_BUCKETS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(seen, -1).astype(np.int32)), pa.array(np.append(counts[seen], rows))], names=["bucket", "n"]
        )

    summed = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    bucket, n = summed["bucket"].to_numpy(), summed["n"].to_numpy()
    counts = np.zeros(FREQUENCY_BUCKETS)
    counts[bucket[bucket >= 0]] = n[bucket >= 0]
    rows = max(int(n[bucket < 0].sum()), 2)
    # A bucket holds many rare shingles; what it has beyond the usual load is owed to frequent ones.
    frequency = np.clip(counts - np.median(counts), 1, rows)
    weight = 1 + RARITY * np.log(rows / frequency) / np.log(rows)
    return np.rint(np.log2(weight) * _STEPS).astype(np.uint8)


def _levels(shingles: Shingles, rarity: np.ndarray) -> np.ndarray:
    term = np.rint(np.log2(shingles.times) * _STEPS).astype(np.int64)
    return np.minimum(term + rarity[_bucket(shingles.hashes)], _LEVELS - 1)


def draw_samples(shingles: Shingles, rarity: np.ndarray) -> np.ndarray:
    """Consistent weighted samples, a row for each text that has shingles."""
    out = np.zeros((len(shingles.bounds) - 1, SAMPLES), np.uint64)
    full = np.flatnonzero(np.diff(shingles.bounds))
    levels = _levels(shingles, rarity)
    mixed = mix(shingles.hashes)
    step = 1 << 15
    edges = shingles.bounds[:-1][full]
    for k, factor in enumerate(_factors):
        values = np.empty(len(mixed), np.uint64)
        for at in range(0, len(mixed), step):
            drawn = mixed[at : at + step] * factor
            drawn ^= drawn >> np.uint64(29)
            draw = (drawn & np.uint64(_DRAWS - 1)).astype(np.int64)
            values[at : at + step] = _ranks[levels[at : at + step], draw] | drawn >> np.uint64(24)
        if len(full):
            out[full, k] = np.minimum.reduceat(values, edges)
    return out


def band_keys(samples: np.ndarray) -> np.ndarray:
    """Keys that documents share when all samples of a band, at some depth, are equal."""
    keys = np.zeros((len(samples), BANDS), np.uint64)
    for i in range(ROWS):
        keys = mix(keys * np.uint64(31) + samples[:, i::ROWS] + np.arange(BANDS, dtype=np.uint64))
    depths = [keys]
    for depth in range(1, DEPTHS):
        depths.append(mix(depths[-1] * np.uint64(31) + np.roll(keys, -depth, 1)))
    return np.concatenate(depths, 1)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two documents, each sorted hashes and weights."""
    at = np.minimum(np.searchsorted(b[0], a[0]), len(b[0]) - 1) if len(b[0]) else np.zeros(len(a[0]), np.int64)
    both = b[0][at] == a[0] if len(b[0]) else np.zeros(len(a[0]), bool)
    shared = np.minimum(a[1][both], b[1][at[both]]).sum()
    total = a[1].sum() + b[1].sum() - shared
    return float(shared / total) if total else 1.0


def _compare(texts: DataFrame, rarity) -> DataFrame:
    """Compare texts with the first of their group (columns leader, part, node, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, leader, first = rarity.value, None, None
        for batch in batches:
            leaders, parts, nodes = (batch.column(i).to_pylist() for i in range(3))
            similar = []
            for shingles in read_shingles(batch.column(3)):
                weights = np.exp2(_levels(shingles, table) / _STEPS)
                for i in range(len(shingles.bounds) - 1):
                    row = shingles.first + i
                    span = slice(shingles.bounds[i], shingles.bounds[i + 1])
                    own = shingles.hashes[span], weights[span]
                    if nodes[row] == leaders[row]:
                        leader, first = (leaders[row], parts[row]), own
                    assert leader == (leaders[row], parts[row])
                    similar.append(similarity(first, own))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(similar)], names=["leader", "node", "similarity"])

    return texts.select("leader", "part", "node", "text").mapInArrow(run, "leader long, node long, similarity double")


def similarities(texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Weighted Jaccard similarity of every two documents, each hashes and weights."""
    count = len(texts)
    row = np.repeat(np.arange(count), [len(hashes) for hashes, _ in texts])
    column = np.unique(np.concatenate([hashes for hashes, _ in texts]), return_inverse=True)[1]
    weight = np.concatenate([weights for _, weights in texts])
    total = np.bincount(row, weight, count)
    shared = np.zeros((count, count))
    order = np.argsort(column, kind="stable")
    row, column, weight = row[order], column[order], weight[order]
    while True:
        # What all holders of a shingle have of it is shared by any two of them; the rest is left for the next turn.
        times = np.bincount(column) if len(column) else np.zeros(0, np.int64)
        own = times[column] > 1
        row, column, weight = row[own], column[own], weight[own]
        if not len(row):
            break
        starts = np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]]))
        least = np.minimum.reduceat(weight, starts)
        bounds = np.append(starts, len(column))
        for low in range(0, len(starts), 1024):
            high = min(low + 1024, len(starts))
            span = slice(bounds[low], bounds[high])
            held = np.zeros((count, high - low))
            held[row[span], np.repeat(np.arange(high - low), np.diff(bounds[low : high + 1]))] = 1
            shared += (held * least[low:high]) @ held.T
        weight = weight - np.repeat(least, np.diff(bounds))
        left = weight > 0
        row, column, weight = row[left], column[left], weight[left]
    union = total[:, None] + total - shared
    return np.divide(shared, union, out=np.ones_like(shared), where=union > 0)


def _spanning_links(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all that ``near`` (an item, other items: which of them are near it) connects."""
    left, stack, a, b = np.arange(count), [], [], []
    while len(left):
        if not stack:
            stack, left = [left[0]], left[1:]
            continue
        item = stack.pop()
        chosen = near(item, left)
        found, left = left[chosen], left[~chosen]
        a.append(np.full(len(found), item))
        b.append(found)
        stack.extend(found)
    return tuple(np.concatenate([np.zeros(0, np.int64), *part]) for part in (a, b))


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows that are equal in the first ``keys`` columns, which must follow each other."""
    open_key, parts = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)], 1)
        edges = np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1
        for low, high in zip([0, *edges], [*edges, len(values)]):
            key = tuple(values[low])
            if parts and key != open_key:
                yield pa.Table.from_batches(parts)
                parts = []
            open_key = key
            parts.append(batch.slice(low, high - low))
    if parts:
        yield pa.Table.from_batches(parts)


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Deal the rows of each group to pairs (i, j) of its ``blocks``, such that every two rows meet."""
    own, other = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.col("other")
    met = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.withColumns({"i": F.least("own", other), "j": F.greatest("own", other)}).drop("own", "other", "blocks")


def _band_ends(texts: DataFrame) -> DataFrame:
    """Of each band that several texts share: its first and last text, and how many there are."""
    bands = texts.select(F.explode("bands").alias("band"), "node").groupBy("band")
    ends = bands.agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count(F.lit(1)).alias("members"))
    return cut_lineage(ends.filter("low < high"))


def _undecided_families(texts: DataFrame, ends: DataFrame, connected: DataFrame) -> DataFrame:
    """Texts that may be similar to one that they are not connected to (columns node, family).

    Two texts are in question when they share a band, neither is its first or
    last one, and their samples agree often enough.
    """
    inner = texts.select(F.explode("bands").alias("band"), "node").join(ends.filter("members > 3"), "band")
    inner = inner.filter("node <> low and node <> high").join(connected, "node", "left")
    inner = cut_lineage(inner.select("band", "node", F.coalesce("component", "node").alias("component")))
    parted = inner.groupBy("band").agg(
        F.ceil(F.count(F.lit(1)) / BAND_BLOCK).cast("int").alias("blocks"),
        F.min("component").alias("least"),
        F.max("component").alias("most"),
    )
    members = inner.join(parted.filter("least < most").select("band", "blocks"), "band")
    met = _in_blocks(members).join(texts.select("node", "samples"), "node")
    met = met.select("band", "i", "j", "node", "component", "samples")
    met = met.repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, 3):
            node, component = (group.column(c).to_numpy() for c in ("node", "component"))
            if (component == component[0]).all():
                continue
            samples = group.column("samples").combine_chunks().flatten().to_numpy().reshape(-1, SAMPLES)

            def near(item: int, others: np.ndarray) -> np.ndarray:
                apart = component[others] != component[item]
                apart[apart] = (samples[others[apart]] == samples[item]).sum(1) >= LEAST_AGREEMENT * SAMPLES
                return apart

            a, b = _spanning_links(len(node), near)
            first = ~np.isin(a, b)  # every other text is the second one of a link
            own, other = np.append(b, a[first]), np.append(a, b[first])
            columns = [pa.array(node[own]), pa.array(component[own]), pa.array(component[other])]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "a", "b"])

    links = cut_lineage(met.mapInArrow(run, "node long, a long, b long").distinct())
    # Components that may belong together make a family; only their texts in question are compared.
    joined = connected_components(links.select("a", "b")).select(F.col("node").alias("a"), F.col("component").alias("family"))
    found = links.select("node", "a").distinct().join(joined, "a", "left")
    return cut_lineage(found.select("node", F.coalesce("family", "a").alias("family")))


def _links_within(families: DataFrame, docs: DataFrame, texts: DataFrame, rarity) -> DataFrame:
    """Links (a, b) that connect the similar texts of each family, after comparing every two of them."""
    known = families.join(texts.select("node", "doc_id", "shingles"), "node")
    blocks = F.greatest(F.count(F.lit(1)) / FAMILY_BLOCK, F.sum("shingles") / FAMILY_SHINGLES)
    sizes = known.groupBy("family").agg(F.greatest(F.ceil(blocks), F.lit(1)).cast("int").alias("blocks"))
    roles = cut_lineage(_in_blocks(known.join(sizes, "family")).select("family", "i", "j", "node", "doc_id"))
    same = docs["node"].eqNullSafe(roles["node"]) & docs["doc_id"].eqNullSafe(roles["doc_id"])
    met = docs.join(roles, same).select("family", "i", "j", roles["node"], "text")
    met = met.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, 3):
            node, own = group.column("node").to_numpy(), []
            for shingles in read_shingles(group.column("text")):
                weights = np.exp2(_levels(shingles, rarity.value) / _STEPS)
                own += [(shingles.hashes[x:y], weights[x:y]) for x, y in zip(shingles.bounds, shingles.bounds[1:])]
            similar = similarities(own) >= SIMILARITY
            a, b = _spanning_links(len(node), lambda item, others: similar[item, others])
            yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], names=["a", "b"])

    return met.mapInArrow(run, "a long, b long")


def _similar_pairs(docs: DataFrame, texts: DataFrame, ends: DataFrame, rarity) -> DataFrame:
    """Links (a, b) between texts and the first and last text of their bands, where these are similar.

    ``docs`` has doc_id, node and text; ``texts`` has one row for each node, with doc_id, samples and bands.
    """
    bands = texts.select(F.explode("bands").alias("band"), "node")
    # The ends are written out, so that Spark may split the rows of a large band in the join.
    members = bands.join(ends, "band")
    pairs = members.select(F.explode(F.array("low", "high")).alias("leader"), "node").filter("leader <> node").distinct()
    agreement = F.aggregate(
        F.zip_with("own", "other", lambda x, y: (x == y).cast("int")), F.lit(0), lambda total, x: total + x
    )
    likely = cut_lineage(
        cut_lineage(pairs)
        .join(texts.select("node", F.col("samples").alias("own")), "node")
        .join(texts.select(F.col("node").alias("leader"), F.col("samples").alias("other")), "leader")
        .filter(agreement >= LEAST_AGREEMENT * SAMPLES)
        .select("leader", "node")
    )
    # Large groups are compared in parts, each with its own copy of the first text.
    sizes = likely.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / GROUP_PART).cast("int").alias("parts"))
    roles = likely.join(sizes, "leader").select(
        "leader", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part"), "node"
    )
    leaders = sizes.select(
        "leader", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("leader").alias("node")
    )
    roles = cut_lineage(roles.union(leaders).join(texts.select("node", "doc_id"), "node"))
    same = docs["node"].eqNullSafe(roles["node"]) & docs["doc_id"].eqNullSafe(roles["doc_id"])
    met = docs.join(roles, same).select("leader", "part", roles["node"], "text")
    met = met.repartition("leader", "part").sortWithinPartitions("leader", "part", F.col("node") != F.col("leader"))
    return (
        _compare(met, rarity)
        .filter((F.col("similarity") >= SIMILARITY) & (F.col("node") != F.col("leader")))
        .select(F.col("leader").alias("a"), F.col("node").alias("b"))
    )


def _text_key(text: str) -> Column:
    """A hash that tells texts apart; all texts without words have the same."""
    body = F.col(f"`{text}`")
    return F.xxhash64(F.when(body.rlike(r"[^\x20\x09-\x0D]"), body).otherwise(""))


def group_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document, with the group of near copies that it belongs to.

    Columns: doc_id, text_key (tells rows with equal ids apart), group_id,
    group_size and kept. Similarities of ``SIMILARITY`` or more connect a group; it is
    named after the smallest doc_id in it, which is also the document to keep. Equal texts share a
    group, and so do all texts without words, null ones included. A null
    doc_id comes first. An empty table gives no rows.
    """
    spark = docs.sparkSession
    work = new_run_dir(spark, "near-dedup")
    source = docs.select(
        F.col(f"`{doc_id}`").cast("long").alias("doc_id"), _text_key(text).alias("node"), F.col(f"`{text}`").alias("text")
    )
    rarity = spark.sparkContext.broadcast(rarity_levels(source))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for shingles in read_shingles(batch.column(2)):
                samples = draw_samples(shingles, rarity.value)
                known = np.diff(shingles.bounds) > 0
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(i).slice(at, len(samples)) for i in range(2)),
                        _lists(mix(samples).astype(np.uint16).view(np.int16), known),
                        _lists(band_keys(samples).view(np.int64), known),
                        pa.array(np.diff(shingles.bounds)),
                    ],
                    names=["doc_id", "node", "samples", "bands", "shingles"],
                )
                at += len(samples)

    source.mapInArrow(sample, "doc_id long, node long, samples array<short>, bands array<long>, shingles long").write.parquet(
        f"{work}/samples"
    )
    sampled = spark.read.parquet(f"{work}/samples")
    # The smallest id speaks for equal texts.
    texts = cut_lineage(
        sampled.groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("samples", "bands", "shingles")]
        )
    )
    ends = _band_ends(texts)
    connected = connected_components(_similar_pairs(source, texts, ends, rarity))
    families = _undecided_families(texts, ends, connected)
    if not families.isEmpty():
        links = _links_within(families, source, texts, rarity)
        connected = connected_components(links.union(connected.select("node", "component")))
    members = sampled.select("doc_id", "node").join(connected, "node", "left")
    members = cut_lineage(members.withColumn("component", F.coalesce("component", "node")))
    groups = cut_lineage(
        members.groupBy("component").agg(F.min(F.struct("doc_id", "node")).alias("first"), F.count(F.lit(1)).alias("group_size"))
    )
    return members.join(groups, "component").select(
        "doc_id",
        F.col("node").alias("text_key"),
        F.col("first.doc_id").alias("group_id"),
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("node") == F.col("first.node"))).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near copies, with all its columns, whatever they are called."""
    kept = cut_lineage(
        group_near_copies(docs, doc_id, text)
        .filter("kept")
        .groupBy("doc_id", F.col("text_key").alias("key"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    repeated = not kept.filter("rows > 1").isEmpty()  # the same row is there several times
    return choose_rows(docs, doc_id, _text_key(text), kept, once=repeated)


def _lists(values: np.ndarray, known: np.ndarray) -> pa.Array:
    """Rows of a matrix as lists, empty ones where they are not known."""
    offsets = np.concatenate([[0], np.cumsum(known * values.shape[1])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[known].ravel()))
