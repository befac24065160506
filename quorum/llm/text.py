"""Words and their hashes, computed for many texts at once on Arrow buffers.

A word is a maximal run of bytes other than the ASCII white space
``[\\x20\\x09-\\x0D]``; in UTF-8 those bytes never occur inside a longer
character. All functions work on one flat byte array holding many texts, so
no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Bytes handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Texts(NamedTuple):
    """Consecutive texts: rows ``first`` onwards of a column, as flat bytes."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def count(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column, a few at a time; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, n)
        low, high = offsets[row], offsets[end]
        yield Texts(row, data[low:high], offsets[row : end + 1] - low)
        row = end


class Words(NamedTuple):
    """Words of several texts: byte spans, and where the words of each text start."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # the words of text i are bounds[i] to bounds[i + 1]

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def find_words(texts: Texts, word: np.ndarray | None = None) -> Words:
    """Words of all texts: runs of bytes marked in ``word``, by default all but white space."""
    data, offsets = texts.data, texts.offsets
    if word is None:
        word = ~((data == 32) | ((data - np.uint8(9)) < 5))
    space = ~word
    starts, ends = word.copy(), word.copy()
    if len(data):
        starts[1:] &= space[:-1]
        ends[:-1] &= space[1:]
        full = offsets[:-1] < offsets[1:]
        firsts, lasts = offsets[:-1][full], offsets[1:][full] - 1
        starts[firsts] = word[firsts]
        ends[lasts] = word[lasts]
    begin = np.flatnonzero(starts)
    return Words(begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, offsets))


_powers = np.empty(0, np.uint64)
_inverse_powers = np.empty(0, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n + 1:
        size = max(n + 1, SLICE_BYTES + 1)
        ones = np.ones(size, np.uint64)
        for table, base in ((ones.copy(), _BASE), (ones, _BASE_INVERSE)):
            table[1:] = base
            np.cumprod(table, out=table)
            if base is _BASE:
                _powers = table
            else:
                _inverse_powers = table
    return _powers, _inverse_powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, equal for equal bytes in any text."""
    if not len(starts):
        return np.empty(0, np.uint64)
    powers, inverse = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive items, run i starting at item i."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * _BASE + hashes[i : i + n]
    return mix(out)


def runs_within(bounds: np.ndarray, length: int) -> np.ndarray:
    """Starts of the runs of ``length`` words that lie within one text."""
    last = int(bounds[-1]) - length + 1
    if last <= 0:
        return np.empty(0, np.int64)
    inside = np.ones(last, bool)
    for back in range(1, length):
        at = bounds[1:-1] - back
        inside[at[(at >= 0) & (at < last)]] = False
    return np.flatnonzero(inside)


def row_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between each start and end."""
    sums = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=sums[1:])
    return sums[ends] - sums[starts]


def add_text_columns(
    docs: DataFrame, text: str, new: StructType, compute: Callable[[pa.Array], list[pa.Array]]
) -> DataFrame:
    """All columns of ``docs`` and the new ones that ``compute`` makes from its texts.

    A column that is called like a new one is replaced.
    """
    kept = [c for c in docs.columns if c not in new.names]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias("_body"))
    schema = StructType([*source.schema.fields[:-1], *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [*batch.columns[:-1], *compute(batch.column(len(kept)))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(run, schema)


def id_remainder(doc_id: Column, folds: int) -> Column:
    """A fixed fold for each document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
