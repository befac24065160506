"""Languages of mixed texts, span by span.

Each word is scored in every language from its letter trigrams. The script of
a word narrows the languages first: one that is hardly ever written in it is
no candidate. A Viterbi search then finds the best sequence of languages for
the words of a text, where each change of language costs a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from quorum.llm.text import Texts, add_text_columns, find_words, row_sums, text_slices

# What a change of language costs, as a natural log-likelihood.
SWITCH_PENALTY = 12.0
# A language is a candidate in a script that holds this share of its letters.
SCRIPT_SHARE = 0.002
UNKNOWN = "und"

# Script ranges, in code points; everything between them is "other".
SCRIPTS = {
    "latin": [(0x0000, 0x024F), (0x1E00, 0x1EFF)],
    "greek": [(0x0380, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x053F)],
    "hebrew": [(0x0580, 0x05FF)],
    "arabic": [(0x0600, 0x077F)],
    "devanagari": [(0x0900, 0x097F)],
    "thai": [(0x0E00, 0x0E7F)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x9FFF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7BF)],
}
OTHER_SCRIPT = len(SCRIPTS)
# The script of each block of 64 code points, which is what the first bytes of a character tell.
_script_of_block = np.full(1024, OTHER_SCRIPT, np.uint8)
for _i, _ranges in enumerate(SCRIPTS.values()):
    for _low, _high in _ranges:
        _script_of_block[_low >> 6 : (_high >> 6) + 1] = _i

# Letters regardless of case, five bits of other characters' bytes, and the rest.
_SYMBOLS = 59
_symbol = np.zeros(256, np.int32)
_symbol[ord("A") : ord("Z") + 1] = _symbol[ord("a") : ord("z") + 1] = np.arange(1, 27)
_symbol[128:] = 27 + (np.arange(128, 256) & 31)
N_TRIGRAMS = _SYMBOLS**3


def _trigrams(texts: Texts) -> np.ndarray:
    """The trigram around each byte; beyond the end of a text is a blank."""
    symbols = np.concatenate([[0], _symbol[texts.data], [0]])
    before, after = symbols[:-2].copy(), symbols[2:].copy()
    inner = texts.offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(texts.data))]
    before[inner] = 0
    after[inner - 1] = 0
    return (before * _SYMBOLS + symbols[1:-1]) * _SYMBOLS + after


def _scripts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of bytes that may start a letter, and the script of each."""
    symbol = _symbol[data]
    at = np.flatnonzero((symbol > 0) & ((data < 128) | (data >= 0xC0)))
    lead = data[at].astype(np.int64)
    following = data[np.minimum(at + 1, len(data) - 1)].astype(np.int64)
    block = np.where(lead < 128, 1, np.where(lead < 0xE0, lead & 31, (lead & 15) << 6 | following & 63))
    return at, np.where(lead < 0xF0, _script_of_block[block], OTHER_SCRIPT)


class LanguageModel(NamedTuple):
    languages: list[str]
    log_shares: np.ndarray  # trigram, language
    excluded: np.ndarray  # script, language: not a candidate


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``labelled`` (columns text, lang) whose lang is not null."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            names, own = np.unique(np.array(batch.column(1).to_pylist(), dtype=object), return_inverse=True)
            for texts in text_slices(batch.column(0)):
                rows = np.repeat(own[texts.first : texts.first + texts.count], np.diff(texts.offsets))
                grams, (at, scripts) = _trigrams(texts), _scripts(texts.data)
                letters = _symbol[texts.data] > 0
                for i in np.unique(rows):
                    total = counts.setdefault(names[i], np.zeros(N_TRIGRAMS + OTHER_SCRIPT + 1, np.int64))
                    found, n = np.unique(grams[letters & (rows == i)], return_counts=True)
                    total[found] += n
                    total[N_TRIGRAMS:] += np.bincount(scripts[rows[at] == i], minlength=OTHER_SCRIPT + 1)
        for lang, total in counts.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(seen), pa.string()), "item": seen.astype(np.int32), "n": total[seen]}
            )

    summed = (
        labelled.filter("lang is not null")
        .select("text", "lang")
        .mapInArrow(count, "lang string, item int, n long")
        .groupBy("lang", "item")
        .agg(F.sum("n").alias("n"))
        .toArrow()  # N_TRIGRAMS rows for each language at most
    )
    names, own = np.unique(np.array(summed["lang"].to_pylist(), dtype=object), return_inverse=True)
    if not len(names):
        return LanguageModel([UNKNOWN], np.zeros((N_TRIGRAMS, 1), np.float32), np.zeros((OTHER_SCRIPT + 1, 1), bool))
    counts = np.zeros((N_TRIGRAMS + OTHER_SCRIPT + 1, len(names)))
    counts[summed["item"].to_numpy(), own] = summed["n"].to_numpy()
    grams, scripts = counts[:N_TRIGRAMS], counts[N_TRIGRAMS:]
    seen = np.count_nonzero(grams.any(1))
    shares = np.log((grams + 0.1) / (grams.sum(0) + 0.1 * seen))
    excluded = scripts < SCRIPT_SHARE * scripts.sum(0)
    excluded[excluded.all(1)] = False  # a script that no language was seen in leaves all candidates
    return LanguageModel(list(names), shares.astype(np.float32), excluded)


def best_path(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word: Viterbi over many texts side by side.

    ``scores`` has a row for each word and a column for each language; the
    words of text i are bounds[i] to bounds[i + 1].
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = bounds[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), "left")  # texts longer than each step
    best_before = np.zeros(len(scores), np.int16)
    stays = np.ones(scores.shape, bool)
    total = np.zeros((len(sizes), scores.shape[1]), np.float32)
    for step, n in enumerate(active):
        at, now = starts[:n] + step, total[:n]
        if step:
            best = now.argmax(1)
            other = now[np.arange(n), best][:, None] - penalty
            best_before[at] = best
            stays[at] = now >= other
            np.maximum(now, other, out=now)
        now += scores[at]
    path = np.zeros(len(scores), np.int16)
    language = total.argmax(1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        if step + 1 < len(active):
            m = active[step + 1]
            later, now = at[:m] + 1, language[:m]
            language[:m] = np.where(stays[later, now], now, best_before[later])
        path[at] = language[:n]
    return path


_SPANS = ArrayType(
    StructType(
        [StructField("first_word", IntegerType()), StructField("words", IntegerType()), StructField("lang", StringType())]
    )
)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add the columns lang_pred, lang_share and lang_spans.

    ``lang_spans`` lists runs of words in one language; ``lang_pred`` is the
    language with the most letters and ``lang_share`` its share of them. A text
    that is null or has no letter is "und", with share 0 and no spans. All other
    columns stay; those called like a new one are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        languages, log_shares, excluded = sent.value
        k = len(languages)
        chosen, share = [UNKNOWN] * len(column), np.zeros(len(column))
        first_words, lengths, spoken, span_counts = [], [], [], np.zeros(len(column) + 1, np.int64)
        for texts in text_slices(column, 4 << 20):
            words = find_words(texts)
            letters = _symbol[texts.data] > 0
            scores = log_shares[_trigrams(texts)]
            scores[~letters] = 0
            scores = row_sums(scores, words.starts, words.ends).astype(np.float32)
            at, scripts = _scripts(texts.data)
            odd = scripts != 0
            if excluded[0].any() or odd.any():  # else all is Latin and every language is written so
                word = np.searchsorted(words.starts, at, "right") - 1
                for script in np.unique(scripts):
                    own = np.unique(word[scripts == script])
                    scores[own] -= np.where(excluded[script], np.float32(1e4), np.float32(0))
            path = best_path(scores, words.bounds, SWITCH_PENALTY)
            n_letters = row_sums(letters.astype(np.float32), words.starts, words.ends)
            by_language = np.bincount(words.rows * k + path, n_letters, texts.count * k).reshape(texts.count, k)
            total = by_language.sum(1)
            for i in np.flatnonzero(total):
                if by_language[i].any() and has_letter(texts, i):
                    top = by_language[i].argmax()
                    chosen[texts.first + i], share[texts.first + i] = languages[top], by_language[i, top] / total[i]
            new = np.ones(len(path), bool)
            new[1:] = path[1:] != path[:-1]
            new[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
            known = np.array([chosen[texts.first + i] != UNKNOWN for i in range(texts.count)], bool)
            new &= known[words.rows]
            begin = np.flatnonzero(new)
            rows = words.rows[begin]
            ends = np.minimum(np.append(begin[1:], len(path)), words.bounds[1:][rows])
            first_words.append(begin - words.bounds[:-1][rows])
            lengths.append(ends - begin)
            spoken.append(path[begin])
            span_counts[texts.first + 1 : texts.first + texts.count + 1] = np.bincount(rows, minlength=texts.count)
        empty = [np.zeros(0, np.int64)]
        names = pa.DictionaryArray.from_arrays(
            pa.array(np.concatenate(spoken or empty).astype(np.int32)), pa.array(languages, pa.string())
        )
        spans = pa.StructArray.from_arrays(
            [
                pa.array(np.concatenate(first_words or empty).astype(np.int32)),
                pa.array(np.concatenate(lengths or empty).astype(np.int32)),
                names.cast(pa.string()),
            ],
            names=["first_word", "words", "lang"],
        )
        offsets = pa.array(np.cumsum(span_counts).astype(np.int32))
        return [pa.array(chosen, pa.string()), pa.array(share), pa.ListArray.from_arrays(offsets, spans)]

    new = StructType(
        [StructField("lang_pred", StringType()), StructField("lang_share", DoubleType()), StructField("lang_spans", _SPANS)]
    )
    return add_text_columns(docs, text, new, compute)


def has_letter(texts: Texts, row: int) -> bool:
    """Whether a text has a letter of any script; most show one among their ASCII bytes."""
    data = texts.data[texts.offsets[row] : texts.offsets[row + 1]]
    if ((_symbol[data] > 0) & (data < 128)).any():
        return True
    return any(map(str.isalpha, data.tobytes().decode("utf-8", "replace")))
