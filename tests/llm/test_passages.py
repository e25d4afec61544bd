import hashlib

import pytest

from pointmine.llm import chunks, passages, repeated_text
from pointmine.llm.suffixes import maximal_repeats, repeated_parts, shared_starts
from tests.llm.samples import documents, nothing

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st


def plain_passages(rows, length):
    """Words that stay per document, by looking every window up in order."""
    seen, out = set(), []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                gone.update(range(i, i + length))
            seen.add(window)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc_id, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return out


def plain_bytes(rows, length):
    counts = {}
    texts = [(d, (t or "").encode()) for d, t in rows]
    for _, text in texts:
        for i in range(len(text) - length + 1):
            counts[text[i : i + length]] = counts.get(text[i : i + length], 0) + 1
    out = []
    for doc_id, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int((gone[1:] < gone[:-1]).sum())
        kept = bytes(b for b, g in zip(text, gone, strict=False) if not g)
        out.append((doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.fixture
def small_chunks(monkeypatch):
    monkeypatch.setattr(chunks, "CHUNK", 7)
    monkeypatch.setattr(chunks, "QUANTILES", 3)


def ordered(docs):
    return sorted((r.doc_id, r.text) for r in docs.select("doc_id", "text").collect())


def no_null(rows):
    return sorted(rows, key=lambda r: (r[0], r[1] or ""))


def test_earlier_passages_stay_and_later_ones_go(spark, small_chunks):
    docs = documents(spark, 90)
    rows = no_null([(r.doc_id, r.text) for r in docs.collect()])
    got = [tuple(r) for r in passages.repeat_report(docs, 20).collect()]
    want = plain_passages(rows, 20)
    assert sorted(got) == sorted(want)
    assert sum(r[2] for r in want) > 1000


def test_repeated_bytes_go_everywhere(spark, small_chunks):
    docs = documents(spark, 90)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = [tuple(r) for r in repeated_text.repeated_bytes_report(docs, 200).collect()]
    assert sorted(got) == sorted(plain_bytes(rows, 200))


def test_whole_results_agree_with_reports(spark):
    docs = documents(spark, 40)
    words = {(r.doc_id, hashlib.sha256(r.kept.encode()).hexdigest()) for r in passages.remove_repeats(docs).collect()}
    assert words == {(r.doc_id, r.kept_sha256) for r in passages.repeat_report(docs).collect()}
    data = {(r.doc_id, len(r.removed), hashlib.sha256(r.kept).hexdigest()) for r in repeated_text.remove_repeated_bytes(docs).collect()}
    assert data == {(r.doc_id, r.n_spans, r.kept_sha256) for r in repeated_text.repeated_bytes_report(docs).collect()}


def test_no_documents(spark):
    assert passages.repeat_report(nothing(spark)).count() == 0
    assert repeated_text.repeated_bytes_report(nothing(spark)).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.binary(max_size=25).map(lambda b: bytes(97 + x % 2 for x in b)), min_size=1, max_size=5), st.integers(1, 6))
def test_maximal_repeats(texts, least):
    found = {}
    for t, text in enumerate(texts):
        for i in range(len(text)):
            for j in range(i + least, len(text) + 1):
                found.setdefault(text[i:j], []).append((t, i))
    want = {}
    for string, places in found.items():
        before = {texts[t][i - 1] if i else (t, i) for t, i in places}
        after = {texts[t][i + len(string)] if i + len(string) < len(texts[t]) else (t, i) for t, i in places}
        if len(places) > 1 and len(before) > 1 and len(after) > 1:
            want[string] = sorted(places)
    everything = [(t, i) for t, text in enumerate(texts) for i in range(len(text))]
    order, repeats = maximal_repeats(texts, everything, least)
    got = {texts[order[a][0]][order[a][1] :][:n]: sorted(order[a:b]) for a, b, n in repeats}
    assert got == want and len(repeats) == len(want)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(*[st.binary(max_size=8).map(lambda b: bytes(97 + x % 2 for x in b))] * 2), min_size=1, max_size=8, unique=True), st.integers(2, 9))
def test_starts_at_anchors_are_enough(sides, least):
    texts = list(dict.fromkeys(left + b"#" + right for left, right in sides))
    anchors = [t.index(b"#") for t in texts]
    parts = repeated_parts(texts, shared_starts(texts, anchors, [0] * len(texts), least), least)
    for i, text in enumerate(texts):
        got = {x for a, b in parts.get(i, ()) for x in range(a, b)}
        aligned, anywhere = set(), set()
        for a in range(len(text) - least + 1):
            window = text[a : a + least]
            if any(window in other for j, other in enumerate(texts) if j != i):
                anywhere.update(range(a, a + least))
                if b"#" in window:
                    aligned.update(range(a, a + least))
        assert aligned <= got <= anywhere
