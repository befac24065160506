"""Token alignment against the tokenizers run over whole texts and a walk over token ends."""

import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from quorum.llm import alignment
from quorum.llm.queries import tokenizer_file
from tests.llm.conftest import prose

A_FILE, B_FILE = tokenizer_file(), tokenizer_file(name="piece_bpe_32k.model")


@pytest.fixture(scope="module")
def aligner():
    with open(A_FILE, encoding="utf-8") as a, open(B_FILE, "rb") as b:
        return alignment.Aligner(a.read(), b.read())


@pytest.fixture(scope="module")
def whole_texts(aligner):
    """Ids of A and B and the ends of their tokens for a whole text, or None."""
    a = Tokenizer.from_file(A_FILE)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=B_FILE)

    def tokenize(text):
        ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        tokens = [[table[i] for i in found] for table, found in zip((aligner.a_bytes, aligner.b_bytes), ids)]
        if not text or any(b"".join(t) != (" " + text).encode() for t in tokens):
            return None
        return *ids, *[np.cumsum([len(t) for t in found]) for found in tokens]

    return tokenize


def walk(a, b, a_ends, b_ends):
    """Overlapping id pairs and groups, by stepping over both lists of tokens."""
    links, groups, i, j, first = [], [], 0, 0, (0, 0)
    while i < len(a):
        links.append((a[i], b[j]))
        step_a, step_b = a_ends[i] <= b_ends[j], b_ends[j] <= a_ends[i]
        i, j = i + step_a, j + step_b
        if step_a and step_b:
            groups.append((a[first[0] : i], b[first[1] : j]))
            first = i, j
    return links, groups


def expected(rows, tokenize):
    found = [(i, walk(*t) if (t := tokenize(text)) else ([], [])) for i, text in rows]
    counts = Counter(pair for _, (links, _) in found for pair in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    return [
        (
            i,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
            sum(counts[p] == most[p[1]] for p in links),
            sum(counts[p] for p in links),
            sum(len(a) * len(b) for a, b in groups),
            ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups),
        )
        for i, (links, groups) in found
    ]


ODD_TEXTS = [
    " two  spaces and a tail ",
    "a\n b \n\nc\t d　e   f \x1c g \x85h",
    "<|endoftext|> <s> </s> <0x0A> <unk>",
    "it's 12 's ' s don't -- ...  (x)",
    "spelled ▁ otherwise",
    "日本語 🙂👩‍👩‍👧 é é ﬁ ½ \x00",
    " ",
    "\n",
]


@pytest.mark.parametrize("sent", [5, 1_000_000])
def test_equals_whole_texts(spark, odd_rows, whole_texts, monkeypatch, sent):
    monkeypatch.setattr(alignment, "PAIRS_SENT", sent)
    rows = [(r[0], r[1], 7) for r in odd_rows] + [(100 + i, t, 7) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int").repartition(3)
    aligned = alignment.align_documents(docs, A_FILE, B_FILE)
    assert aligned.columns[:2] == ["doc_id", "row"]
    got = [tuple(r) for r in aligned.drop("row").collect()]
    assert sorted(got, key=str) == sorted(expected([r[:2] for r in rows], whole_texts), key=str)


def test_no_documents(no_docs):
    assert alignment.align_documents(no_docs, A_FILE, B_FILE, digest=True).count() == 0


def test_cuts_change_no_token(aligner, whole_texts, monkeypatch):
    monkeypatch.setattr(alignment, "PIECE_CHARS", 30)
    rng = random.Random(2)
    marks = [" ", "  ", "\n", "\t", "　", "\x1f", "'", "s", "ll", "7", "é", "日", "🙂", "-", "word", "The"]
    for _ in range(300):
        text = "".join(rng.choice(marks) for _ in range(rng.randint(1, 80)))
        aligner.forget()
        (words,) = aligner.read([text])
        a, b, a_ends, b_ends = whole_texts(text)
        assert aligner.facts[words].sum(axis=0)[:2].tolist() == [len(a), len(b)]
        ends = np.cumsum(aligner.facts[: len(aligner.numbers), alignment._LINKS])
        by_word = np.split(np.concatenate(aligner.pairs), ends[:-1])
        pairs = np.concatenate([by_word[i] for i in words.tolist()])
        links, _ = walk(a, b, a_ends, b_ends)
        assert pairs.tolist() == [x * len(aligner.b_bytes) + y for x, y in links]


def test_products_equal_dense_ones():
    rng = np.random.default_rng(1)
    for _ in range(50):
        left, right = rng.random((6, 5)) < 0.3, rng.random((5, 7)) < 0.3
        sparse = [alignment.Csr(np.concatenate([[0], np.cumsum(m.sum(axis=1))]), np.nonzero(m)[1]) for m in (left, right)]
        found = alignment.multiply(*sparse)
        dense = (left.astype(int) @ right.astype(int)) > 0
        assert found.columns.tolist() == np.nonzero(dense)[1].tolist()
        assert np.diff(found.bounds).tolist() == dense.sum(axis=1).tolist()


def test_links_within_groups():
    # Tokens of A end after 2, 4 and 5 bytes, those of B after 1, 4 and 5.
    shared = alignment.group_links(np.array([2, 4, 5]), np.array([1, 4, 5]))
    assert [shared.columns[i:j].tolist() for i, j in zip(shared.bounds, shared.bounds[1:])] == [[0, 1], [0, 1], [2]]
