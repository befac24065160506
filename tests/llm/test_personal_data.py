"""Pattern spans against plain regular expressions, and the tagger against held-out spans."""

import random
import re
import time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quorum.llm.personal_data import find_personal_data, fit_tagger, label_by_pattern, pattern_spans
from quorum.llm.tagger import Tagger, _crf_gradient, decode, gradients, read_symbols, start_tagger, train

from .conftest import prose

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


@settings(max_examples=300, deadline=None)
@given(st.text("ab1.@-+ ", max_size=40))
def test_emails_are_leftmost_matches(text):
    assert [s[1:] for s in pattern_spans(text) if s[0] == 0] == [m.span() for m in EMAIL.finditer(text)]


def test_patterns():
    # All numbers and addresses are made up for the test.
    text = "a@b.org 10.0.0.255 or 10.0.0.256 or 4111 1111 1111 1111 or 4111111111111112, +1 (202) 555-0143 or +12 3"
    assert [(k, text[a:b]) for k, a, b in pattern_spans(text)] == [
        (0, "a@b.org"),
        (1, "10.0.0.255"),
        (2, "4111 1111 1111 1111"),
        (3, "+1 (202) 555-0143"),
    ]


def test_long_numbers_take_time_in_line_with_their_length():
    started = time.monotonic()
    assert pattern_spans("1" * 1_000_000 + ".2.3.4 5.6.7.8.9.10.11.12") == [(1, 1_000_007, 1_000_014), (1, 1_000_015, 1_000_025)]
    assert time.monotonic() - started < 10


@settings(max_examples=300, deadline=None)
@given(st.text("12. ", max_size=40))
def test_addresses_are_leftmost_matches(text):
    plain = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    expected = [m.span() for m in plain.finditer(text) if all(int(part) <= 255 for part in m.group().split("."))]
    assert [s[1:] for s in pattern_spans(text) if s[0] == 1] == expected


def test_gradient_matches_differences():
    rng = np.random.default_rng(1)
    model = Tagger(*(w.astype(np.float64) for w in start_tagger(3, rng)))
    x, y = rng.integers(0, 20, (4, 7)), rng.integers(0, 3, (4, 7))

    def loss(m: Tagger) -> float:
        from quorum.llm.tagger import _log_sum, emissions

        scores, ways = emissions(m, x), m.transitions
        total = scores[0]
        for t in range(1, 7):
            total = _log_sum(total[:, :, None] + ways, 1) + scores[t]
        own = sum(scores[t, np.arange(4), y[:, t]] for t in range(7)) + sum(ways[y[:, t - 1], y[:, t]] for t in range(1, 7))
        return float((_log_sum(total, 1) - own).mean())

    found = gradients(model, x, y)
    for part in range(5):
        at = tuple(rng.integers(0, n) for n in model[part].shape)
        if part == 0:
            at = (0, int(x[0, 3]), at[2])
        up, down = ([w.copy() for w in model] for _ in range(2))
        up[part][at] += 1e-2
        down[part][at] -= 1e-2
        slope = (loss(Tagger(*up)) - loss(Tagger(*down))) / 2e-2
        assert abs(slope - found[part][at]) < 2e-3
    assert _crf_gradient(np.zeros((7, 4, 3)), np.zeros((3, 3)), y.T)[0].shape == (7, 4, 3)


def test_tagger_finds_held_out_spans():
    rng = random.Random(4)
    rows = []
    for i in range(600):
        phone = f"{rng.randint(200, 999)}/{rng.randint(100, 999)}/{rng.randint(1000, 9999)}"  # made up
        before = prose(i, 5)[:20] + " "
        text = (before + phone + " " + prose(i + 9_999, 12))[:64].ljust(64)
        rows.append((read_symbols(text), np.array([4 * (len(before) <= j < len(before) + len(phone)) for j in range(64)], np.int8)))
    x, y = (np.stack(c) for c in zip(*rows))
    model = train(x[:400], y[:400], 5, steps=150)
    assert (decode(model, x[400:]) == y[400:]).mean() > 0.98


def test_odd_documents(odd_docs, no_docs):
    model = fit_tagger(label_by_pattern(odd_docs), 200)
    found = find_personal_data(odd_docs, model)
    assert found.count() == odd_docs.count()
    spans = {r.doc_id: [(s.kind, s.by_pattern) for s in r.spans] for r in found.filter("doc_id in (3, 4, 8, 10)").collect()}
    assert spans[3] == spans[4] == spans[8] == []
    assert [s for s in spans[10] if s[1]] == [("email", True), ("phone", True)]
    empty = fit_tagger(label_by_pattern(no_docs))
    assert find_personal_data(no_docs, empty).count() == 0
