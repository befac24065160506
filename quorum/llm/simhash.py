"""Near copies by SimHash fingerprints, linked where few bits differ.

Every bit of a document's fingerprint is the majority of that bit over the hashes of
its word shingles, so that texts with most shingles in common differ in few bits.

Equal fingerprints are reduced to one. Two that differ in at most two bits agree in at
least two of their four 16-bit blocks, so they meet under one of six keys. Each has a row
in a pivot table: its Hamming distances to many reference fingerprints. By the triangle
inequality, two rows whose distances to any reference differ by more than two belong to no
link, and such pairs are discarded; those that are left are verified bit by bit.

A key that very many fingerprints share would make too many pairs. Its fingerprints are
linked without any: two of them differ in at most two bits exactly if some value differs
from both in at most one, so each is linked to the values around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quorum.llm.components import connected_components
from quorum.llm.pieces import Piece, byte_map, read_pieces
from quorum.llm.text import add_text_columns, mix, runs_within
from quorum.session import cut_lineage

SHINGLE_WORDS = 3
HASH_SEED = 42
MOST_BITS = 2
REFERENCES = 16
# Fingerprints under one key that are still compared pair by pair.
PAIRED = 64

_codes = np.arange(256)
_WORDS = byte_map((_codes != 32) & ((_codes < 9) | (_codes > 13)))


def _joined(piece: Piece) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words with one space after each, and where they start and end now."""
    data, words = piece.texts.data, piece.words
    keep = data != 32
    keep[words.ends[words.ends < len(data)]] = True
    moved = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=moved[1:])
    return data[keep].tobytes(), moved[words.starts], moved[words.ends]


_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)


def _turn(h: np.ndarray, by: int) -> np.ndarray:
    return (h << np.uint64(by)) | (h >> np.uint64(64 - by))


def _hash_equal(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """XXH64 of spans that all have the same ``length``, below 32 bytes."""

    def read(kind: str, offset: int) -> np.ndarray:
        # Integers may start at any byte; ``data`` ends with some bytes to spare.
        anywhere = np.ndarray(len(data) - 7, kind, data, strides=(1,))
        return anywhere[starts + offset].astype(np.uint64)

    h = np.full(len(starts), HASH_SEED + length, np.uint64) + _P5
    at = 0
    while length - at >= 8:
        h ^= _turn(read("<u8", at) * _P2, 31) * _P1
        h = _turn(h, 27) * _P1 + _P4
        at += 8
    if length - at >= 4:
        h = _turn(h ^ read("<u4", at) * _P1, 23) * _P2 + _P3
        at += 4
    for last in range(at, length):
        h = _turn(h ^ read("u1", last) * _P5, 11) * _P1
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    return h ^ (h >> np.uint64(32))


def hash_shingles(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XXH64 of every span: short ones together by length, the others one by one."""
    hashes = np.empty(len(starts), np.uint64)
    lengths = np.minimum(ends - starts, 32).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    bounds = np.searchsorted(lengths[order], np.arange(34))
    padded = np.frombuffer(data + bytes(8), np.uint8)
    for length in range(32):
        these = order[bounds[length] : bounds[length + 1]]
        if len(these):
            hashes[these] = _hash_equal(padded, starts[these], length)
    for i in order[bounds[32] :].tolist():
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]], HASH_SEED)
    return hashes


def _piece_shingles(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every shingle of a piece, and the text it is in, text after text."""
    rows, bounds = piece.words.rows, piece.words.bounds
    if not len(rows):
        return np.empty(0, np.uint64), rows
    data, starts, ends = _joined(piece)
    first = runs_within(bounds, SHINGLE_WORDS)
    last = first + SHINGLE_WORDS - 1
    # A text of fewer words is one shingle.
    n = np.diff(bounds)
    few = np.flatnonzero((n > 0) & (n < SHINGLE_WORDS) & (piece.last and piece.before == 0))
    first, last = np.concatenate([first, bounds[few]]), np.concatenate([last, bounds[few + 1] - 1])
    order = np.argsort(first, kind="stable")
    first, last = first[order], last[order]
    return hash_shingles(data, starts[first], ends[last]), rows[first]


def _count_bits(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many hashes have each bit set, for every run of hashes that begins at ``starts``."""
    # Eight counters of one byte share an integer; they hold the counts of up to 255 hashes.
    parts = -(-np.diff(starts, append=len(hashes)) // 255)
    begin = np.cumsum(parts) - parts
    at = np.repeat(starts, parts) + 255 * (np.arange(parts.sum()) - np.repeat(begin, parts))
    every_byte = np.uint64(0x0101010101010101)
    sums = [np.add.reduceat((hashes >> np.uint64(k)) & every_byte, at) for k in range(8)]
    counts = np.stack(sums, axis=1).astype("<u8").view(np.uint8).reshape(-1, 8, 8)
    return np.add.reduceat(counts, begin, axis=0, dtype=np.int64).transpose(0, 2, 1).reshape(-1, 64)


def fingerprints(column: pa.Array) -> np.ndarray:
    """The fingerprint of every text; zero for one without words."""
    votes = np.zeros((len(column), 64), np.int64)
    shingles = np.zeros(len(column), np.int64)
    for piece in read_pieces(column, _WORDS, SHINGLE_WORDS - 1):
        hashes, rows = _piece_shingles(piece)
        if len(hashes):
            found, starts, n = np.unique(piece.texts.first + rows, return_index=True, return_counts=True)
            votes[found] += _count_bits(hashes, starts)
            shingles[found] += n
    majority = 2 * votes > shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel().astype(np.uint64)


def add_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add each text's fingerprint as a 64-bit integer."""
    schema = StructType([StructField(name, LongType())])
    return add_text_columns(docs, text, schema, lambda column: [pa.array(fingerprints(column).view(np.int64))])


def _references() -> list[int]:
    """Reference fingerprints: fixed, with bits that follow no pattern."""
    return mix(np.arange(1, REFERENCES + 1, dtype=np.uint64)).view(np.int64).tolist()


def _pivot_row(value: Column) -> list[Column]:
    """Hamming distances to all references."""
    return [F.bit_count(value.bitwiseXOR(F.lit(r))).cast("byte").alias(f"d{i}") for i, r in enumerate(_references())]


def _block_keys(value: Column) -> Column:
    """Under any two of four 16-bit blocks: which blocks they are, and their bits."""
    masks = [0xFFFF << (16 * i) for i in range(4)]
    keys = []
    for number, (i, j) in enumerate(combinations(masks, 2)):
        mask = int(np.uint64(i | j).astype(np.int64))
        keys.append(F.struct(F.lit(number).cast("byte").alias("blocks"), value.bitwiseAND(F.lit(mask)).alias("bits")))
    return F.inline(F.array(*keys))


def _links_by_pivots(keyed: DataFrame) -> DataFrame:
    """Pairs under one key whose pivot rows lie close enough, verified."""
    left = keyed.select("blocks", "bits", F.col("fp").alias("a"), *_pivot_row(F.col("fp")))
    right = left.select("blocks", "bits", F.col("a").alias("b"), *[F.col(f"d{i}").alias(f"e{i}") for i in range(REFERENCES)])
    close = [F.abs(F.col(f"d{i}") - F.col(f"e{i}")) <= MOST_BITS for i in range(REFERENCES)]
    verified = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS
    candidates = left.join(right, ["blocks", "bits"]).filter("a < b").filter(reduce(lambda p, q: p & q, close))
    return candidates.filter(verified).select("a", "b")


def _links_by_middles(values: DataFrame) -> DataFrame:
    """Each fingerprint and the smallest one that has a value within one bit in common with it."""
    flips = [F.lit(int(np.uint64(1 << i).astype(np.int64))) for i in range(64)]
    middles = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(bit) for bit in flips])
    around = values.select("fp", F.explode(middles).alias("middle"))
    lowest = around.groupBy("middle").agg(F.min("fp").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return around.join(lowest, "middle").filter("fp <> b").select(F.col("fp").alias("a"), "b").distinct()


def link_fingerprints(values: DataFrame, paired: int = PAIRED) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``MOST_BITS`` bits of one another.

    ``values`` holds each fingerprint once, in the column ``fp``. Under a key with up to
    ``paired`` of them, every pair within reach is a link; beyond it, links lead to the smallest
    fingerprint around a shared value, which connects the same ones.
    """
    keyed = values.select("fp", _block_keys(F.col("fp")))
    shared = keyed.groupBy("blocks", "bits").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    keyed = cut_lineage(keyed.join(shared, ["blocks", "bits"]))
    crowded = keyed.filter(F.col("n") > paired).select("fp").distinct()
    return _links_by_pivots(keyed.filter(F.col("n") <= paired)).union(_links_by_middles(crowded))


def group_by_fingerprint(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The fingerprint of every document and the component of near copies it belongs to.

    Returns ``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``: the smallest
    key that can be reached over links, its own included. Equal fingerprints are linked.

    A null, empty or blank text has the fingerprint zero, which is linked like any other.
    Repeated rows stay, in one component. A null key is never a component's id, unless all of
    its keys are null. An empty table gives an empty one. Other columns are not read.
    """
    source = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"))
    marked = cut_lineage(add_fingerprints(source, name="fp").drop("text"))
    values = cut_lineage(marked.groupBy("fp").agg(F.min("id").alias("lowest"), F.count(F.lit(1)).alias("n")))
    linked = connected_components(link_fingerprints(values.select("fp"))).withColumnRenamed("node", "fp")
    rooted = values.join(linked, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    # A fingerprint alone in its component, with one document, needs no lookup.
    sizes = rooted.groupBy("component").agg(F.min("lowest").alias("component_id"), F.sum("n").alias("size"))
    found = rooted.join(sizes.filter("size > 1"), "component").select("fp", "component_id")
    return marked.join(found, "fp", "left").select(
        F.col("id").alias(key),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
