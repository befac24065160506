"""Byte-level BPE encoding and decoding with forced cuts.

BPE merges two neighbours only into a token of the vocabulary. A pair of
neighbouring bytes that occurs inside no token can therefore never end up in
one token: it marks a certain cut. Texts are divided into pre-tokens, those
into fragments at the certain cuts, and every fragment is merged on its own,
once per worker for most of its occurrences; the ids of a text are the
concatenation of its fragments' ids. Memory stays bounded however long the
text is.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

_SPLIT = r"'(?:s|t|re|ve|m|ll|d)| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
_split_any = regex.compile(_SPLIT.format(L=r"\p{L}", N=r"\p{N}", S=r"\s")).findall
# Letters, numbers and white space up to U+024F, spelled out: the standard
# library's engine is faster and texts in Latin script need no more.
_split_latin = re.compile(
    _SPLIT.format(
        L="A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ɏ",
        N="0-9\xb2\xb3\xb9\xbc-\xbe",
        S="\\x09-\\x0d \x85\xa0",
    )
).findall
_beyond_latin = re.compile("[^\x00-ɏ]").search

# Pre-tokens remembered by a worker before it starts afresh.
CACHE_ENTRIES = 400_000


def split_pretokens(text: str) -> list[str]:
    """The pre-tokens of a text, which BPE never merges across."""
    return (_split_any if _beyond_latin(text) else _split_latin)(text)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file.

    Printable bytes stand for themselves, the others for U+0100 onwards.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """A byte-level BPE vocabulary read from a tokenizer definition (JSON text)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = _byte_letters()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.token_bytes: list[bytes] = [b""] * size
        for token, i in vocab.items():
            if token not in self.special:
                self.token_bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = [0] * 256
        for letter, b in letters.items():
            self.byte_ids[b] = vocab[letter]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            self.merges.setdefault((vocab[a], vocab[b]), (rank, vocab[a + b]))
        joined = {pair for t in self.token_bytes for pair in zip(t, t[1:])}
        self.joined = [[(a, b) in joined for b in range(256)] for a in range(256)]
        self._by_special = (
            regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
            if self.special
            else None
        )
        self._cache: dict[str, bytes] = {}

    def fragments(self, piece: bytes) -> Iterator[bytes]:
        """Cut between neighbouring bytes that no token holds side by side."""
        start = 0
        for i in range(1, len(piece)):
            if not self.joined[piece[i - 1]][piece[i]]:
                yield piece[start:i]
                start = i
        yield piece[start:]

    def merge(self, fragment: bytes) -> list[int]:
        """Merge the best-ranked pair of neighbours, leftmost first, until none is left."""
        ids = [self.byte_ids[b] for b in fragment]
        if len(ids) > 64:
            return self._merge_long(ids)
        merges = self.merges
        while len(ids) > 1:
            best = None
            for i in range(len(ids) - 1):
                m = merges.get((ids[i], ids[i + 1]))
                if m is not None and (best is None or m < best):
                    best, at = m, i
            if best is None:
                break
            ids[at : at + 2] = [best[1]]
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges from a heap of pairs, in n log n steps."""
        n = len(ids)
        before, after, alive = list(range(-1, n - 1)), [*range(1, n), -1], [True] * n
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            m = self.merges.get((ids[i], ids[j]))
            if m is not None:
                heapq.heappush(heap, (m[0], i, ids[i], ids[j], m[1]))

        for i in range(n - 1):
            offer(i, i + 1)
        while heap:
            _, i, left, right, merged = heapq.heappop(heap)
            j = after[i] if alive[i] else -1
            if j < 0 or ids[i] != left or ids[j] != right:
                continue  # a neighbour was merged meanwhile
            ids[i], alive[j], after[i] = merged, False, after[j]
            if after[j] >= 0:
                before[after[j]] = i
                offer(i, after[j])
            if before[i] >= 0:
                offer(before[i], i)
        return [t for t, there in zip(ids, alive) if there]

    def encode_pretoken(self, pretoken: str) -> bytes:
        """The ids of one pre-token as packed 32-bit integers."""
        ids: list[int] = []
        for fragment in self.fragments(pretoken.encode()):
            ids += self.merge(fragment)
        return np.array(ids, np.int32).tobytes()

    def segments(self, text: str) -> Iterator[tuple[bool, str]]:
        """The text divided at special tokens: (is special, part)."""
        if self._by_special is None or "<" not in text and not self._by_special.search(text):
            yield False, text
            return
        for i, part in enumerate(self._by_special.split(text)):
            if part:
                yield i % 2 == 1, part

    def encode_packed(self, text: str) -> bytes:
        cache, out = self._cache, []
        for is_special, part in self.segments(text):
            if is_special:
                out.append(np.int32(self.special[part]).tobytes())
                continue
            pretokens = split_pretokens(part)
            try:
                out.append(b"".join(map(cache.__getitem__, pretokens)))
            except KeyError:
                if len(cache) > CACHE_ENTRIES:
                    cache.clear()
                # Remembered for this text first, so that one text cannot outgrow the cache.
                fresh: dict[str, bytes] = {}
                for p in pretokens:
                    packed = cache.get(p) or fresh.get(p)
                    if packed is None:
                        packed = fresh[p] = self.encode_pretoken(p)
                    out.append(packed)
                cache.update((p, v) for p, v in fresh.items() if len(p) <= 64)
        return b"".join(out)

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed(text), np.int32).tolist()

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


_loaded: dict[int, ByteBpe] = {}


def load_in_worker(definition: str) -> ByteBpe:
    """The vocabulary, built once in each worker process."""
    key = hash(definition)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = ByteBpe(definition)
    return _loaded[key]


# Bytes of text whose ids are handed back in one Arrow batch.
BATCH_BYTES = 4 << 20


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    text: str = "text",
    ids: str = "token_ids",
    decoded: str = "decoded_text",
) -> DataFrame:
    """Replace ``text`` by its token ids and the text decoded from them again.

    Every other column stays as it is; one that is called like a new column
    is replaced. A null text counts as empty and has no tokens. A special
    token written out in a text is encoded as that token. The vocabulary
    (of fixed size) is sent to the executors with the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = [c for c in docs.columns if c not in (text, ids, decoded)]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(F.col(f"`{text}`"), F.lit("")).alias(text))
    schema = source.drop(text).schema.add(ids, ArrayType(IntegerType())).add(decoded, "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_in_worker(definition.value)
        table = bpe.token_bytes
        for batch in batches:
            column, start, size, packed, back = batch.column(len(kept)), 0, 0, [], []
            for row in range(len(column)):
                one = bpe.encode_packed(column[row].as_py())
                packed.append(one)
                back.append(
                    b"".join([table[i] for i in np.frombuffer(one, np.int32).tolist()]).decode("utf-8", "replace")
                )
                size += len(one)
                if size >= BATCH_BYTES or row == len(column) - 1:
                    offsets = np.zeros(len(packed) + 1, np.int32)
                    np.cumsum([len(p) // 4 for p in packed], out=offsets[1:])
                    values = pa.array(np.frombuffer(b"".join(packed), np.int32))
                    rest = [c.slice(start, len(packed)) for c in batch.columns[: len(kept)]]
                    yield pa.RecordBatch.from_arrays(
                        [*rest, pa.ListArray.from_arrays(pa.array(offsets), values), pa.array(back, pa.string())],
                        names=[*kept, ids, decoded],
                    )
                    start, size, packed, back = row + 1, 0, [], []

    return source.mapInArrow(run, schema)
