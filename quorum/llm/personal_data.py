"""Finding personal data: e-mail and IP addresses, payment cards and phone numbers.

Patterns find what is written by the book. A character tagger, learned from
labelled spans, adds what is written otherwise. It reads overlapping windows
around every digit and at sign, which each of these kinds has; of the tags that
two windows give a character, the one with more text around it counts, so that
the tags of a whole text fit together.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quorum.llm.tagger import Tagger, decode, read_symbols, train

KINDS = ("email", "ip", "card", "phone")
# Characters in a window; the next one starts half a window later.
WINDOW = 64
# Labelled windows that the tagger learns from.
TRAINING_WINDOWS = 4_000
# Windows that are tagged together.
_TOGETHER = 2_048

_telling = re.compile(r"[0-9@]")
_domain = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_before_at = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Starting only where a number starts finds the same and takes linear time on long numbers.
_ip = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_card = re.compile(r"[0-9]([\x20-]?[0-9])+")
_phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[int, int, int]  # kind, start, end


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _before_at:
            start -= 1
        found = _domain.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield 0, start, end
        at = text.find("@", max(at + 1, end))


def _passes_luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans that follow the usual patterns, by kind and start."""
    if not _telling.search(text):
        return []
    out = list(_emails(text))
    for m in _ip.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.group().split(".")):
            out.append((1, m.start(), m.end()))
    for m in _card.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            out.append((2, m.start(), m.end()))
    for m in _phone.finditer(text) if "+" in text else ():
        if 8 <= sum(c in "0123456789" for c in m.group()) <= 15:
            out.append((3, m.start(), m.end()))
    return out


def telling_windows(text: str) -> np.ndarray:
    """Starts of the windows that hold a digit or an at sign."""
    half = WINDOW // 2
    at = np.array([m.start() for m in _telling.finditer(text)], np.int64) // half
    return np.unique(np.concatenate([at - 1, at])) * half


def _cut(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The windows' symbols; 0 beyond the ends of the text."""
    padded = np.concatenate([np.zeros(WINDOW, symbols.dtype), symbols, np.zeros(WINDOW, symbols.dtype)])
    return padded[starts[:, None] + WINDOW + np.arange(WINDOW)]


def fit_tagger(labelled: DataFrame, limit: int = TRAINING_WINDOWS) -> Tagger:
    """Learn from labelled texts: ``text``, and ``spans`` as an array of (kind, start, end).

    Up to ``limit`` windows are used, chosen by a hash; kinds are numbered as in ``KINDS``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = [], []
            for text, spans in zip(batch.column(0), batch.column(1).to_pylist()):
                text = text.as_py() or ""
                tags = np.zeros(len(text), np.int8)
                for span in spans or ():
                    tags[span["start"] : span["end"]] = span["kind"] + 1
                starts = telling_windows(text)
                x += [w.tobytes() for w in _cut(read_symbols(text), starts)]
                y += [w.tobytes() for w in _cut(tags, starts)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()), pa.array(y, pa.binary())], names=["x", "y"])

    rows = (
        labelled.select("text", "spans").mapInArrow(cut, "x binary, y binary").orderBy(F.xxhash64("x"), "x", "y").limit(limit)
    ).toArrow()
    x, y = (np.frombuffer(b"".join(rows[c].to_pylist()), np.int8).reshape(-1, WINDOW) for c in ("x", "y"))
    return train(x, y, len(KINDS) + 1)


def label_by_pattern(docs: DataFrame, text: str = "text") -> DataFrame:
    """Texts with the spans that patterns find in them, to learn from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in pattern_spans(t.as_py() or "")] for t in batch.column(0)]
            kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["text", "spans"])

    return docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(
        run, "text string, spans array<struct<kind: int, start: int, end: int>>"
    )


def _tagged_spans(texts: list[str], model: Tagger) -> list[list[Span]]:
    """Spans that the tagger finds in each text."""
    starts = [telling_windows(t) for t in texts]
    windows = [_cut(read_symbols(t), s) for t, s in zip(texts, starts)]
    joined = np.concatenate(windows) if windows else np.zeros((0, WINDOW), np.int8)
    tags = np.concatenate(
        [decode(model, joined[at : at + _TOGETHER]) for at in range(0, len(joined), _TOGETHER)] or [np.zeros((0, WINDOW), np.int8)]
    )
    out, at, half = [], 0, WINDOW // 2
    for text, own in zip(texts, starts):
        # The middle half of each window is its own; neighbouring windows continue each other.
        inner = tags[at : at + len(own), half // 2 : half // 2 + half]
        at += len(own)
        places = (own[:, None] + half // 2 + np.arange(half)).ravel()
        marked = np.flatnonzero((inner.ravel() > 0) & (places >= 0) & (places < len(text)))
        places, kinds, spans = places[marked], inner.ravel()[marked], []
        breaks = np.flatnonzero((np.diff(places) != 1) | (np.diff(kinds) != 0)) + 1
        for run in np.split(np.arange(len(places)), breaks) if len(places) else ():
            start, end = int(places[run[0]]), int(places[run[-1]]) + 1
            while start < end and text[start].isspace():
                start += 1
            while end > start and text[end - 1].isspace():
                end -= 1
            spans.append((int(kinds[run[0]]) - 1, start, end))
        out.append(spans)
    return out


def _is_whole(kind: int, text: str, start: int, end: int) -> bool:
    """Whether a tagged span is no part of a longer word and has what its kind cannot do without."""
    if text[max(start - 1, 0) : start].isalnum() or text[end : end + 1].isalnum():
        return False
    found = text[start:end]
    if kind == 0:
        return "@" in found[1:-1]
    numbers = re.findall("[0-9]+", found)
    digits = "".join(numbers)
    if kind == 1:
        return len(numbers) == 4 and all(len(n) <= 3 and int(n) <= 255 for n in numbers)
    if kind == 2:
        return 16 <= len(digits) <= 19 and _passes_luhn(digits)
    return 8 <= len(digits) <= 15


def find_personal_data(docs: DataFrame, model: Tagger, text: str = "text") -> DataFrame:
    """Add the column ``spans``: an array of (kind, start, end, by_pattern), by kind and start.

    Places count characters (code points); the end is exclusive. The tagger adds
    spans only where patterns found none. A null or empty text has no spans. All
    other columns stay; one called ``spans`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != "spans"]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias("_body"))
    new = StructType.fromDDL("spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>")
    schema = StructType([*source.schema.fields[:-1], *new.fields])
    kinds = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list[tuple]] = [[] for _ in range(batch.num_rows)]
            rows, texts = [], []
            for row, value in enumerate(batch.column(len(kept))):
                body = value.as_py() or ""
                if _telling.search(body):
                    rows.append(row)
                    texts.append(body)
            for row, body, tagged in zip(rows, texts, _tagged_spans(texts, sent.value)):
                by_pattern = pattern_spans(body)
                taken = sorted((start, end) for _, start, end in by_pattern)
                ends = [end for _, end in taken]
                added = []
                for kind, start, end in tagged:
                    i = bisect_right(ends, start)
                    free = i >= len(taken) or taken[i][0] >= end
                    if free and _is_whole(kind, body, start, end):
                        added.append((kind, start, end))
                spans = sorted([(*s, True) for s in by_pattern] + [(*s, False) for s in added])
                out[row] = [{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p} for k, a, b, p in spans]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out, kinds)], names=schema.names)

    return source.mapInArrow(run, schema)
