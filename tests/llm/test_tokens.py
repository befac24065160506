"""Encoding, decoding and counting against the reference tokenizer library."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quorum.llm.bpe import ByteBpe, encode_documents
from quorum.llm.queries import tokenizer_file
from quorum.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def library():
    found = Tokenizer.from_file(tokenizer_file())
    found.no_truncation()
    found.no_padding()
    return found


@pytest.fixture(scope="module")
def bpe():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return ByteBpe(f.read())


@settings(max_examples=400, deadline=None)
@given(text=st.text(max_size=60) | st.text("ab 'st\n1é中<|endoftext|>", max_size=80))
def test_same_ids_as_the_library(library, bpe, text):
    ids = library.encode(text, add_special_tokens=False).ids
    assert bpe.encode(text) == ids
    assert bpe.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_odd_documents(library, odd_docs, odd_rows, no_docs):
    expected = sorted(library.encode(r[1] or "", add_special_tokens=False).ids for r in odd_rows)
    encoded = encode_documents(odd_docs, tokenizer_file()).collect()
    assert sorted(r.token_ids for r in encoded) == expected
    assert sorted(r.decoded_text for r in encoded) == sorted(r[1] or "" for r in odd_rows)
    counted = count_tokens(odd_docs, tokenizer_file()).collect()
    assert sorted((r.n_bytes, r.n_tokens) for r in counted) == sorted(
        (len((r[1] or "").encode()), len(library.encode(r[1] or "", add_special_tokens=False).ids)) for r in odd_rows
    )
    assert encode_documents(no_docs, tokenizer_file()).count() == count_tokens(no_docs, tokenizer_file()).count() == 0
