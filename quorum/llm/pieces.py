"""Texts in pieces of bounded size, for operators that look at runs of words.

Most texts are short and come many at a time. A text longer than a piece is cut
between words, and each further piece begins with the last words of the one
before, so that every run of words lies within some piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quorum.llm.text import SLICE_BYTES, Texts, Words, find_words, text_slices

SPACE = 32


def byte_map(word: np.ndarray) -> np.ndarray:
    """What each byte is read as: a space outside of words, and A-Z in lower case."""
    table = np.where(word, np.arange(256), SPACE).astype(np.uint8)
    table[65:91] = np.arange(97, 123)
    return table


class Piece(NamedTuple):
    """Some texts, or a part of a single one."""

    texts: Texts
    words: Words
    carried: int  # words at the start that the piece before had too
    before: int  # words of this text that lie before the piece
    last: bool  # whether the text ends here


def _cut(data: np.ndarray, table: np.ndarray, at: int) -> int:
    """The first place from ``at`` on that lies outside of words, or the end."""
    while at < len(data):
        outside = np.flatnonzero(table[data[at : at + SLICE_BYTES]] == SPACE)
        if len(outside):
            return at + int(outside[0])
        at += SLICE_BYTES
    return len(data)


def read_pieces(column: pa.Array, table: np.ndarray, overlap: int, limit: int = SLICE_BYTES) -> Iterator[Piece]:
    """All texts of a column, read through ``table``; null texts are empty.

    Pieces of one text share ``overlap`` words, or fewer where there are not as many.
    """
    for texts in text_slices(column, limit):
        if texts.count > 1 or len(texts.data) <= limit:
            read = texts._replace(data=table[texts.data])
            yield Piece(read, find_words(read, read.data != SPACE), 0, 0, True)
            continue
        start = end = carried = before = 0
        while end < len(texts.data):
            end = _cut(texts.data, table, end + limit)
            data = table[texts.data[start:end]]
            read = Texts(texts.first, data, np.array([0, len(data)]))
            words = find_words(read, data != SPACE)
            yield Piece(read, words, carried, before, end == len(texts.data))
            carried = min(overlap, len(words.starts))
            before += len(words.starts) - carried
            start = start + int(words.starts[-carried]) if carried else end
