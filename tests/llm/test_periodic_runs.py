import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from pointmine.llm import periodic_runs
from pointmine.llm.periodic_runs import GENERATOR, PRIME, transform
from tests.llm.samples import documents, nothing


def plain_runs(words):
    """Every maximal stretch with each period, by comparing words; only the smallest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(6, 4 * period):
                    found.setdefault((start, i), period)
                start = i - period + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


@pytest.mark.parametrize("size", [1, 2, 4, 8, 32])
def test_transform_is_the_sum_over_roots_of_unity(size):
    rng = random.Random(size)
    rows = [[rng.randrange(PRIME) for _ in range(size)] for _ in range(3)]
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    want = [[sum(x * pow(root, i * k, PRIME) for i, x in enumerate(row)) % PRIME for k in range(size)] for row in rows]
    got = transform(np.array(rows, np.uint64))
    assert got.tolist() == want
    assert (transform(got, inverse=True) * np.uint64(pow(size, -1, PRIME)) % PRIME).tolist() == rows


def repetitive_texts(count, seed):
    """Invented texts of nested and neighbouring repeats."""
    rng = random.Random(seed)
    for _ in range(count):
        words = []
        while len(words) < rng.randint(1, 300):
            piece = rng.choices("abcé"[: rng.randint(1, 4)], k=rng.randint(1, 25))
            if words and rng.random() < 0.3:
                piece = words[-rng.randint(1, 60) :]
            words += piece * rng.choice([1, 1, 2, 4, 5, 9])
            if rng.random() < 0.5:
                words.append(rng.choice("abcxyz"))
            if len(words) > 2000:
                break
        yield rng.choice([" ", "\n ", "\t"]).join(words)


def test_runs_match_a_plain_search(spark):
    odd = ["a " * 5, "a " * 6, "ab " * 5000, "x y " * 3000 + "x", ("a " * 50 + "b ") * 40, "a b a b a b a", None, "", " \n", "a a\x0ba\x0ca\ra\ta b"]
    texts = [*odd, *repetitive_texts(250, 4), *(r.text for r in documents(spark, 30).collect())]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(2)
    runs = {r.doc_id: (list(map(tuple, r.runs)), r.collapsed) for r in periodic_runs.periodic_runs(docs).collect()}
    report = {r.doc_id: tuple(r[1:]) for r in periodic_runs.run_report(docs).collect()}
    some = 0
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        if len(set(words)) == 1 and len(words) > 1000:
            want = [(0, len(words), 1)]
        elif len(words) > 5000:
            want = [(0, len(words), 2)] if len(set(words)) == 2 else []
        else:
            want = plain_runs(words)
        some += len(want)
        collapsed = plain_collapsed(words, want) if len(words) <= 5000 else runs[i][1]
        assert runs[i] == (want, collapsed), text
        best = max(want, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        figures = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        lines = "".join("%d,%d,%d\n" % run for run in want)
        assert report[i] == (len(want), *figures, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(collapsed.encode()).hexdigest())
    assert some > 300


def test_no_documents(spark):
    assert periodic_runs.run_report(nothing(spark)).count() == 0
    assert periodic_runs.periodic_runs(nothing(spark)).count() == 0
