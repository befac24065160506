"""Aligns the tokens that two tokenizers make of the same texts.

One tokenizer is a byte-level BPE, called A here, the other a SentencePiece model,
called B. Both spell a text out as the same bytes. Which token holds which byte is an
incidence matrix for each tokenizer, kept as compressed sparse rows. The product of one
with the transpose of the other links every two tokens that overlap; with the places where
tokens of both end as columns instead of the bytes, it links those in the same group.

Neither tokenizer merges across a single space between two words, so a text is cut there
and each distinct word is tokenized and aligned once by each worker. Texts are sums and
concatenations of their words.

How often two token ids are linked in the whole corpus is counted with Spark. The most
frequent pairs are sent to all workers; the others are looked up with a join.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from quorum.llm.bpe import _SPLIT, _byte_letters
from quorum.llm.text import add_text_columns
from quorum.session import cut_lineage

# Id pairs whose counts are sent to every worker, 16 bytes each. It decides how many
# pairs take the join, never what is counted.
PAIRS_SENT = 1_000_000
# Distinct words that a worker remembers before it starts afresh.
WORDS_KEPT = 400_000
# Characters of a text that are divided into words at once.
PIECE_CHARS = 1 << 20

# A single space between two words. SentencePiece writes a space as U+2581.
_CUT = re.compile(" (?=[^\\s▁])(?<=[^\\s▁] )")


class Csr(NamedTuple):
    """The nonzero cells of a matrix: row i has the columns ``columns[bounds[i]:bounds[i + 1]]``."""

    bounds: np.ndarray
    columns: np.ndarray


def _taken_cells(left: Csr, right: Csr) -> np.ndarray:
    """Gustavson's first pass: how many cells of ``right`` each cell of ``left`` brings into the product."""
    return np.diff(right.bounds)[left.columns]


def multiply(left: Csr, right: Csr) -> Csr:
    """The nonzero cells of left times right, by Gustavson's rule.

    A row of the product unites those rows of ``right`` that the row of ``left`` names.
    """
    sizes = _taken_cells(left, right)
    ends = np.cumsum(sizes)
    taken = np.arange(ends[-1] if len(ends) else 0) + np.repeat(right.bounds[left.columns] - ends + sizes, sizes)
    height, width = len(left.bounds) - 1, int(right.columns.max(initial=0)) + 1
    rows = np.repeat(np.repeat(np.arange(height), np.diff(left.bounds)), sizes)
    cells = np.sort(rows * width + right.columns[taken], kind="stable")
    cells = cells[np.diff(cells, prepend=-1) > 0]
    return Csr(np.searchsorted(cells, np.arange(height + 1) * width), cells % width)


def overlap_links(a_ends: np.ndarray, b_ends: np.ndarray) -> Csr:
    """For each token of A, the tokens of B that share a byte with it."""
    n_bytes = int(a_ends[-1]) if len(a_ends) else 0
    a_bytes = Csr(np.concatenate([[0], a_ends]), np.arange(n_bytes))
    bytes_b = Csr(np.arange(n_bytes + 1), np.repeat(np.arange(len(b_ends)), np.diff(b_ends, prepend=0)))
    return multiply(a_bytes, bytes_b)


def token_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of A and of B; a group ends where tokens of both end."""
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)
    return np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)


def _group_matrices(a_groups: np.ndarray, b_groups: np.ndarray) -> tuple[Csr, Csr]:
    """Which group each token of A is in, and which tokens of B each group holds."""
    n_groups = int(a_groups[-1]) + 1 if len(a_groups) else 0
    a_in = Csr(np.arange(len(a_groups) + 1), a_groups)
    return a_in, Csr(np.searchsorted(b_groups, np.arange(n_groups + 1)), np.arange(len(b_groups)))


def group_links(a_ends: np.ndarray, b_ends: np.ndarray) -> Csr:
    """For each token of A, all tokens of B in its group."""
    return multiply(*_group_matrices(*token_groups(a_ends, b_ends)))


class LinkCounts(NamedTuple):
    """Corpus-wide counts of the most frequent id pairs, sorted by pair."""

    pairs: np.ndarray
    counts: np.ndarray
    best: np.ndarray  # whether no other id of A is linked to this id of B more often

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each pair is known, its count and whether it is a best one; zero for others."""
        if not len(self.pairs):
            nothing = np.zeros(len(pairs), np.int64)
            return nothing.astype(bool), nothing, nothing
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        hit = self.pairs[at] == pairs
        return hit, self.counts[at] * hit, self.best[at] * hit


# What is known about each word: tokens of A and B, groups, links, links to a best
# partner, sum of the links' counts, links within groups, and whether it has no tokens.
_N_A, _N_B, _GROUPS, _LINKS, _BEST, _SUM, _SHARED, _BAD = range(8)


def _pieces(text: str) -> Iterator[str]:
    """A text divided at certain cuts, into parts of about ``PIECE_CHARS``."""
    start = 0
    while cut := _CUT.search(text, start + PIECE_CHARS):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


class Aligner:
    """Both tokenizers, and the alignment of every word they have met."""

    def __init__(self, a_definition: str, b_model: bytes, known: LinkCounts | None = None):
        definition, letters = json.loads(a_definition), _byte_letters()
        special = {t["content"] for t in definition.get("added_tokens", [])}
        vocabulary = {t: i for t, i in definition["model"]["vocab"].items() if t not in special}
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(letters[c] for c in token)
        pattern = _SPLIT.format(L=r"\p{L}", N=r"\p{N}", S=r"\s")
        ranks = {token: i for i, token in enumerate(self.a_bytes) if token}
        self.a = tiktoken.Encoding("a", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))
        # Every id as text, with each mark that can follow it.
        self.written = [f"{i}{mark}" for i in range(max(len(self.a_bytes), len(self.b_bytes))) for mark in ",|;"]
        self.known = known
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.facts = np.zeros((1024, 8), np.int64)
        self.pairs: list[np.ndarray] = []  # links of all words, in the order of their numbers
        self.spelled: list[str] = []
        self.unknown: dict[int, np.ndarray] = {}

    def read(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of each text's words, in order. Numbers hold until the next ``forget``."""
        found: list[list[np.ndarray]] = [[] for _ in texts]
        held: list[tuple[int, list[str]]] = []

        def look_up() -> None:
            new = [w for w in dict.fromkeys(chain.from_iterable(words for _, words in held)) if w not in self.numbers]
            # Words with white space or its sign at an end cannot be read in one go with others.
            plain = [w for w in new if w and w == w.strip() and "▁" not in w]
            if plain:
                self._align(plain)
            if len(plain) < len(new):
                for word in new:
                    if word not in self.numbers:
                        self._align([word])
            for row, words in held:
                found[row].append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
            held.clear()

        size = 0
        for row, text in enumerate(texts):
            for piece in _pieces(text):
                held.append((row, _CUT.split(piece)))
                size += len(piece)
                if size >= PIECE_CHARS:
                    look_up()
                    size = 0
        look_up()
        return [np.concatenate(parts) for parts in found]

    def _align(self, words: list[str]) -> None:
        """Tokenize new words, one space apart, and note what is known about each."""
        joined = " ".join(words)
        a_ids, b_ids = self.a.encode_ordinary(" " + joined), self.b.encode(joined)
        spelled = (" " + joined).encode()
        bad = any(b"".join(map(t.__getitem__, ids)) != spelled for t, ids in ((self.a_bytes, a_ids), (self.b_bytes, b_ids)))
        if bad and len(words) > 1:
            self._align(words[: len(words) // 2])
            self._align(words[len(words) // 2 :])
            return
        first = len(self.numbers)
        self.numbers.update(zip(words, range(first, first + len(words))))
        while first + len(words) > len(self.facts):
            self.facts = np.concatenate([self.facts, np.zeros_like(self.facts)])
        if bad:
            self.facts[first, _BAD] = 1
            self.spelled.append("")
            return
        a, b = np.array(a_ids, np.int64), np.array(b_ids, np.int64)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        a_at, b_at = (np.concatenate([[0], np.searchsorted(ends, word_ends) + 1]) for ends in (a_ends, b_ends))

        links = overlap_links(a_ends, b_ends)
        pairs = np.repeat(a, np.diff(links.bounds)) * len(self.b_bytes) + b[links.columns]
        link_at = links.bounds[a_at]
        self.pairs.append(pairs)
        a_groups, b_groups = token_groups(a_ends, b_ends)
        # A group can hold very many tokens of both, so its links are counted without making them.
        shared = np.cumsum(_taken_cells(*_group_matrices(a_groups, b_groups)))
        facts = self.facts[first : first + len(words)]
        facts[:, _N_A], facts[:, _N_B], facts[:, _LINKS] = np.diff(a_at), np.diff(b_at), np.diff(link_at)
        facts[:, _GROUPS] = np.diff(a_groups[a_at[1:] - 1], prepend=-1)
        facts[:, _SHARED] = np.diff(shared[a_at[1:] - 1], prepend=0)
        if self.known is None:
            return

        self._spell(a, a_groups, b, b_groups, a_at + b_at)
        hit, n, best = self.known.find(pairs)
        facts[:, _SUM] = np.diff(np.cumsum(n)[link_at[1:] - 1], prepend=0)
        facts[:, _BEST] = np.diff(np.cumsum(best)[link_at[1:] - 1], prepend=0)
        for i in np.unique(np.searchsorted(link_at, np.flatnonzero(~hit), "right") - 1).tolist():
            rest = slice(link_at[i], link_at[i + 1])
            self.unknown[first + i] = pairs[rest][~hit[rest]]

    def _spell(self, a, a_groups, b, b_groups, at) -> None:
        """Write the groups of each word as ``a1,a2|b1;a3|b2;``."""
        a_last, b_last = (np.diff(groups, append=groups[-1] + 1) for groups in (a_groups, b_groups))
        marked = np.concatenate([3 * a + a_last, 3 * b + 2 * b_last])
        order = np.argsort(np.concatenate([2 * a_groups, 2 * b_groups + 1]), kind="stable")
        texts = [self.written[i] for i in marked[order].tolist()]
        bounds = at.tolist()
        self.spelled += ["".join(texts[i:j]) for i, j in zip(bounds, bounds[1:])]


_in_worker: dict[str, Aligner] = {}


def _aligner(job: str, files: Broadcast, known: Broadcast | None = None) -> Aligner:
    """The aligner of one job, which a worker process keeps for its later tasks."""
    if job not in _in_worker:
        _in_worker.clear()
        _in_worker[job] = Aligner(*files.value, known and known.value)
    return _in_worker[job]


def _row_groups(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Rows of a text column, about ``PIECE_CHARS`` at a time; a null text is empty."""
    first, texts, size = 0, [], 0
    for row, value in enumerate(column):
        text = value.as_py() or ""
        texts.append(text)
        size += len(text)
        if size >= PIECE_CHARS:
            yield first, texts
            first, texts, size = row + 1, [], 0
    yield first, texts


def _tokenizers(docs: DataFrame, a_file: str, b_file: str) -> Broadcast:
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        return docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))


def count_links(docs: DataFrame, a_file: str, b_file: str, text: str = "text") -> DataFrame:
    """How often each id of A is linked to each id of B: ``pair``, ``a_id``, ``b_id``, ``n``, ``best``.

    ``best`` marks the ids of A that an id of B is linked to most often; ``pair`` is one
    number for both ids. Texts that have no tokens (see ``align_documents``) count nothing.
    """
    files, job = _tokenizers(docs, a_file, b_file), uuid.uuid4().hex
    b_size = sentencepiece.SentencePieceProcessor(model_file=b_file).get_piece_size()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(job, files)
        seen = np.zeros(len(aligner.numbers), np.int64)

        def report() -> pa.RecordBatch:
            times = np.repeat(seen, aligner.facts[: len(seen), _LINKS])
            pairs, place = np.unique(np.concatenate([*aligner.pairs, np.empty(0, np.int64)]), return_inverse=True)
            counts = np.bincount(place, times, len(pairs)).astype(np.int64)
            some = counts > 0
            return pa.RecordBatch.from_arrays([pa.array(pairs[some]), pa.array(counts[some])], names=["pair", "n"])

        for batch in batches:
            for _, texts in _row_groups(batch.column(0)):
                read = [words for text, words in zip(texts, aligner.read(texts)) if text]
                good = [words for words in read if not aligner.facts[words, _BAD].any()]
                seen = np.concatenate([seen, np.zeros(len(aligner.numbers) - len(seen), np.int64)])
                if good:
                    seen += np.bincount(np.concatenate(good), minlength=len(seen))
                if len(seen) > WORDS_KEPT:
                    yield report()
                    aligner.forget()
                    seen = np.zeros(0, np.int64)
        yield report()

    texts = docs.select(F.col(f"`{text}`").cast("string"))
    pairs = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = cut_lineage(pairs.withColumn("b_id", F.col("pair") % b_size))
    most = pairs.groupBy("b_id").agg(F.max("n").alias("most"))
    best = F.col("n") == F.col("most")
    return pairs.join(most, "b_id").select("pair", F.expr(f"pair div {b_size}").alias("a_id"), "b_id", "n", best.alias("best"))


_COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "n_group_links"]


def align_documents(
    docs: DataFrame, a_file: str, b_file: str, text: str = "text", digest: bool = False
) -> DataFrame:
    """Replace ``text`` by the alignment of its tokens.

    ``a_file`` is a byte-level BPE (JSON) with ids in the order of its merges, ``b_file`` a SentencePiece BPE model. A
    reads the text with a space in front, which B adds itself; special tokens written
    out in a text are plain text. Adds ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``
    (overlaps of a token of A with one of B), ``n_best`` (links of an id of B to the id of A that
    it is linked to most often in all of ``docs``, ties included), ``count_sum`` (over the
    links, how often their two ids are linked in all of ``docs``), ``n_group_links`` (pairs of
    a token of A and one of B in the same group) and ``groups``: the ids, written as ``a1,a2|b1;a3|b2,b3``, or the SHA-256 of that with ``digest``.

    A null or empty text has no tokens, nor has one that either tokenizer does not spell
    out byte for byte, such as one that holds U+2581: its numbers are 0 and ``groups`` is empty.
    Repeated rows count each. Columns called like a new one are replaced.
    """
    links = cut_lineage(count_links(docs, a_file, b_file, text))
    sent = links.orderBy(F.col("n").desc(), "pair").limit(PAIRS_SENT).select("pair", "n", "best").toArrow().sort_by("pair")
    known = LinkCounts(*(sent.column(c).to_numpy() for c in ("pair", "n", "best")))
    files, job = _tokenizers(docs, a_file, b_file), uuid.uuid4().hex
    counts = docs.sparkSession.sparkContext.broadcast(known)

    def align(column: pa.Array) -> list[pa.Array]:
        aligner = _aligner(job, files, counts)
        facts = np.zeros((len(column), 8), np.int64)
        groups, rest = [""] * len(column), [[]] * len(column)
        for first, texts in _row_groups(column):
            if len(aligner.numbers) > WORDS_KEPT:
                aligner.forget()
            for row, words in enumerate(aligner.read(texts), first):
                found = aligner.facts[words].sum(axis=0)
                if found[_BAD] or not texts[row - first]:
                    continue
                facts[row] = found
                numbers = words.tolist()
                written = "".join([aligner.spelled[i] for i in numbers])[:-1]
                groups[row] = hashlib.sha256(written.encode()).hexdigest() if digest else written
                if aligner.unknown:
                    rest[row] = [p for i in numbers if i in aligner.unknown for p in aligner.unknown[i].tolist()]
        sums = [pa.array(facts[:, i]) for i in (_N_A, _N_B, _GROUPS, _LINKS, _BEST, _SUM, _SHARED)]
        return [*sums, pa.array(groups, pa.string()), pa.array(rest, pa.list_(pa.int64()))]

    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "groups", *_COUNTS)]
    packed = docs.select(F.struct(F.lit(0), *others).alias("others"), F.col(f"`{text}`").alias("text"))
    new = [StructField(c, LongType()) for c in _COUNTS]
    new += [StructField("groups", StringType()), StructField("rest", ArrayType(LongType()))]
    aligned = cut_lineage(add_text_columns(packed, "text", StructType(new), align).drop("text"))
    aligned = aligned.withColumn("row", F.monotonically_increasing_id())

    # Links between ids that were not sent to the workers.
    rare = aligned.select("row", F.explode("rest").alias("pair")).groupBy("row", "pair").agg(F.count(F.lit(1)).alias("times"))
    looked_up = (
        rare.join(links.select("pair", "n", "best"), "pair")
        .groupBy("row")
        .agg(F.sum(F.col("n") * F.col("times")).alias("more"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"))
    )
    whole = aligned.join(looked_up, "row", "left")
    added = {"n_best": F.col("more_best"), "count_sum": F.col("more")}
    sums = [(F.col(c) + F.coalesce(added[c], F.lit(0))).alias(c) if c in added else F.col(c) for c in _COUNTS]
    kept = [F.col("others").getField(c).alias(c) for c in docs.columns if c not in (text, "groups", *_COUNTS)]
    return whole.select(*kept, *sums, "groups")
