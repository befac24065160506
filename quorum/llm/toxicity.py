"""Toxicity scores from two character models that share their backoff.

One Kneser-Ney model learns how toxic documents are written, the other how
ordinary ones are. A passage is scored by the difference of its log-likelihoods
under both models. A toxic text is ordinary for the most part, with some toxic
passages: its likelihood is that of such a mixture, and the log ratio to an
ordinary text is normalised by length. Both models back off to the same
continuation counts: where neither has seen enough, they agree and the text
says nothing, however it is spelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quorum.llm.text import add_text_columns, row_sums, text_slices

ORDER = 4
DISCOUNT = 0.75
# Characters of a passage, and the share of toxic passages in a toxic text.
PASSAGE = 8
TOXIC_SHARE = 0.01
# Labelled documents on which scores are turned into probabilities.
CALIBRATION_ROWS = 20_000

# A symbol is a letter regardless of case, one of five groups of non-ASCII
# characters, or 0 for anything else. N-grams are codes of five bits a symbol.
_BITS = 5
_symbol = np.zeros(256, np.int32)
_symbol[ord("A") : ord("Z") + 1] = _symbol[ord("a") : ord("z") + 1] = np.arange(1, 27)
_symbol[128:] = 27 + np.arange(128, 256) % 5
N_CONTEXTS = 1 << _BITS * (ORDER - 1)
# Log ratios are kept in steps of a sixteenth; their sum over a passage decides
# what the passage adds to the mixture's log ratio.
_STEPS = 16
_LARGEST = 127 * PASSAGE
_added = np.log1p(TOXIC_SHARE * np.expm1(np.minimum(np.arange(-_LARGEST, _LARGEST + 1) / _STEPS, 12))) / PASSAGE


class Grams(NamedTuple):
    """The n-gram that ends at each symbol of some texts, with blanks between the texts."""

    first: int  # row of the first text
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def read_grams(column: pa.Array) -> Iterator[Grams]:
    """N-grams of a string column; a run of other characters counts as one blank."""
    blanks = max(ORDER - 1, PASSAGE)
    for texts in text_slices(column):
        symbols = _symbol[texts.data]
        counts = texts.data < 0xC0  # the first byte of a longer character says little
        counts[1:] &= (symbols[1:] > 0) | (symbols[:-1] > 0)
        ends = np.concatenate([[0], np.cumsum(counts)])[texts.offsets]
        symbols = np.insert(symbols[counts], np.repeat(ends, blanks), 0)
        codes = symbols[: len(symbols) - ORDER + 1].copy()
        for i in range(1, ORDER):
            codes <<= _BITS
            codes |= symbols[i : len(codes) + i]
        shift = blanks * np.arange(1, texts.count + 1) - ORDER + 1
        yield Grams(texts.first, codes, ends[:-1] + shift, ends[1:] + shift)


class GramCounts(NamedTuple):
    """N-grams seen in labelled texts; counts by half and class, shape (2, 2, n-grams)."""

    codes: np.ndarray
    counts: np.ndarray


def count_grams(labelled: DataFrame) -> GramCounts:
    """Count the n-grams of all labelled texts (columns half and toxic, each 0 or 1, and text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = 2 * batch.column(0).to_numpy(zero_copy_only=False) + batch.column(1).to_numpy(zero_copy_only=False)
            parts = []
            for grams in read_grams(batch.column(2)):
                own = np.repeat(kind[grams.first : grams.first + len(grams.starts)], grams.ends - grams.starts)
                parts.append(grams.codes[row_positions(grams.starts, grams.ends)].astype(np.int64) << 2 | own)
            found, n = np.unique(np.concatenate(parts or [np.zeros(0, np.int64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array((found >> 2).astype(np.int32)), pa.array((found & 3).astype(np.int32)), pa.array(n)],
                names=["gram", "kind", "n"],
            )

    summed = (
        labelled.select(F.col("half").cast("int"), F.col("toxic").cast("int"), "text")
        .mapInArrow(count, "gram int, kind int, n long")
        .groupBy("gram")
        .agg(*[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(4)])
        .toArrow()  # at most one row for each of the 2 ** 20 codes
    )
    order = np.argsort(summed["gram"].to_numpy())
    counts = np.stack([summed[f"n{k}"].to_numpy()[order] for k in range(4)]).astype(float)
    return GramCounts(summed["gram"].to_numpy()[order], counts.reshape(2, 2, len(order)))


def row_positions(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions from each start to its end, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class LogRatios(NamedTuple):
    """What an n-gram's last symbol says for toxicity: by n-gram, else by its context alone."""

    codes: np.ndarray
    of_code: np.ndarray
    of_context: np.ndarray

    def table(self) -> np.ndarray:
        """The ratio of every possible code."""
        out = np.repeat(self.of_context, 1 << _BITS)
        out[self.codes] = self.of_code
        return out


def _in_steps(ratio: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(ratio * _STEPS), -127, 127).astype(np.int8)


def log_ratios(codes: np.ndarray, counts: np.ndarray) -> LogRatios:
    """Kneser-Ney log-likelihood ratios from the counts of ordinary and toxic texts (shape (2, n-grams))."""
    seen = counts.any(0)
    codes, counts = codes[seen], counts[:, seen]
    context = codes >> _BITS
    total = np.stack([np.bincount(context, n, N_CONTEXTS) for n in counts])
    kinds = np.stack([np.bincount(context, n > 0, N_CONTEXTS) for n in counts])
    # After how many different symbols does the shorter n-gram occur, in texts of either class?
    shorter = codes & (N_CONTEXTS - 1)
    after = np.bincount(shorter, minlength=N_CONTEXTS)
    shared = (after / np.maximum(np.repeat(after.reshape(-1, 1 << _BITS).sum(1), 1 << _BITS), 1))[shorter]
    freed = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
    own = np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1)[:, context] + freed[:, context] * shared
    return LogRatios(codes, _in_steps(np.log(own[1] / own[0])), _in_steps(np.log(freed[1] / freed[0])))


class ToxicityModel(NamedTuple):
    ratios: LogRatios
    points: np.ndarray
    probabilities: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability for each log ratio; a slight slope keeps equal probabilities in order."""
        return 0.99 * np.interp(x, self.points, self.probabilities) + 0.01 / (1 + np.exp(-np.clip(10 * x, -99, 99)))


def text_ratios(column: pa.Array, table: np.ndarray) -> np.ndarray:
    """Length-normalised log ratio of each text; 0 if it speaks for neither class."""
    out = np.zeros(len(column))
    for grams in read_grams(column):
        sizes = grams.ends - grams.starts
        inside = np.zeros(len(grams.codes), bool)
        inside[row_positions(grams.starts, grams.ends)] = True
        sums = np.zeros(len(grams.codes) + PASSAGE, np.int32)
        np.cumsum(np.where(inside, table[grams.codes], np.int8(0)), out=sums[PASSAGE:])
        added = _added[sums[PASSAGE:] - sums[:-PASSAGE] + _LARGEST]  # by the last symbol of each passage
        out[grams.first : grams.first + len(sizes)] = row_sums(added, grams.starts, grams.ends) / np.sqrt(sizes + 50)
    return out


def fit_probabilities(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising curve that is closest to P(y = 1 | x) (isotonic regression)."""
    blocks: list[list[float]] = []  # sum of x, sum of y, rows
    for i in np.argsort(x, kind="stable"):
        blocks.append([x[i], y[i], 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    total, toxic, rows = np.array(blocks).T
    return total / rows, toxic / rows


_tables: dict[int, np.ndarray] = {}


def _table_in_worker(ratios: LogRatios) -> np.ndarray:
    """The full table of these ratios, built once in each worker process."""
    key = hash(ratios.of_code.tobytes())
    if key not in _tables:
        while len(_tables) > 1:
            _tables.pop(next(iter(_tables)))
        _tables[key] = ratios.table()
    return _tables[key]


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from all rows of ``labelled`` (columns doc_id, text, toxic).

    Rows whose label is null are left out. Each half of the documents is also
    scored by the model of the other half; on up to ``CALIBRATION_ROWS`` of
    these scores the probability is fitted, so that it holds for new texts.
    Without labelled rows of both classes every text scores close to 0.
    """
    halves = labelled.filter("toxic in (0, 1)").select(
        (F.xxhash64("doc_id") % 2 != 0).cast("int").alias("half"), "toxic", "text", F.xxhash64("text").alias("order")
    )
    codes, counts = count_grams(halves)
    if not len(codes) or not counts.sum((0, 2)).all():
        nothing = np.zeros(0, np.int32)
        return ToxicityModel(
            LogRatios(nothing, nothing.astype(np.int8), np.zeros(N_CONTEXTS, np.int8)), np.zeros(1), np.zeros(1)
        )
    context = labelled.sparkSession.sparkContext
    sent = [context.broadcast(log_ratios(codes, counts[1 - half])) for half in (0, 1)]

    def cross_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            half = batch.column(2).to_numpy(zero_copy_only=False)
            x = np.zeros(len(half))
            for k in np.unique(half):
                table = _table_in_worker(sent[k].value)
                x[half == k] = text_ratios(batch.column(3).filter(pa.array(half == k)), table)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(x)], names=["order", "toxic", "x"])

    sample = (
        halves.select("order", F.col("toxic").cast("int"), "half", "text")
        .mapInArrow(cross_score, "order long, toxic int, x double")
        .orderBy("order")
        .limit(CALIBRATION_ROWS)
        .toArrow()
    )
    curve = fit_probabilities(sample["x"].to_numpy(), sample["toxic"].to_numpy().astype(float))
    return ToxicityModel(log_ratios(codes, counts.sum(0)), *curve)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability that a document is toxic (0 to 1) as column ``score``.

    A null text counts as empty; an empty text has the score of one that speaks
    for neither class. All other columns stay; one called ``score`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        table = _table_in_worker(sent.value.ratios)
        return [pa.array(sent.value.probability(text_ratios(column, table)))]

    return add_text_columns(docs, text, StructType([StructField(score, DoubleType())]), compute)
