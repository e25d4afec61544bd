import math

import numpy as np
import pyarrow as pa
import pytest

from pointmine.llm import permutation_index as index
from pointmine.llm.corpus import read_table


def plain(rows, k):
    """Every query with every vector."""
    usable = {i: np.array(v, float) for i, v in rows if i is not None and v is not None and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in sorted(usable):
        if q % 20 == 0:
            found = sorted((-math.fsum(usable[q] * v), i) for i, v in usable.items() if i != q)[:k]
            out[q] = [(i, -s) for s, i in found]
    return out


def answers(frame):
    out = {}
    for r in sorted(frame.collect()):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize("count", [0, 1, 5, 60])
def test_small_tables_with_odd_vectors(spark, count):
    rng = np.random.default_rng(count)
    rows = [(i, rng.integers(-3, 4, 4).astype(float).tolist(), "x") for i in range(count)]
    rows += [(100, None, "x"), (120, [0.0] * 4, "x"), (140, [1.0, None, 0.0, 2.0], "x"), (160, [math.nan, 1.0, 1.0, 1.0], "x"), (180, [math.inf, 1.0, 1.0, 1.0], "x"), (None, [1.0] * 4, "x")]
    rows = rows if count else []
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, score string")
    want = plain([r[:2] for r in rows], 20)
    want = {q: v for q, v in want.items() if v}
    assert answers(index.nearest(frame, "vec_id % 20 = 0")) == want
    assert answers(index.exact_nearest(frame, "vec_id % 20 = 0")) == want


def test_footrule_distance():
    rng = np.random.default_rng(2)
    orders = np.array([rng.permutation(9)[:4] for _ in range(50)])

    def place(order, pivot):
        return order.index(pivot) if pivot in order else 4

    for a in orders:
        want = [sum(abs(place(a.tolist(), p) - place(b.tolist(), p)) for p in range(9)) for b in orders]
        assert index._footrule(a, orders, 9).tolist() == want
    assert index._nearest_orders(np.array([3, 1, 2, 2, 5]), 2).tolist() == [1, 2, 3]


def test_recall(spark, sf001):
    frame = read_table(spark, sf001.replace("0.01", "0.1"), "embeddings")
    got, want = (answers(f(frame, "vec_id % 20 = 0")) for f in (index.nearest, index.exact_nearest))
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    shared = sum(len(set(got[q]) & set(want[q])) for q in want)
    assert shared >= 0.9 * 20 * len(want)


def test_split_files_find_the_same(spark, sf0001):
    frame = read_table(spark, sf0001, "embeddings")
    many = index.Index(part=20)
    assert answers(index.nearest(frame, "vec_id % 20 = 0", index=many)) == answers(index.nearest(frame, "vec_id % 20 = 0"))


def test_recall_in_long_files(spark):
    """100,000 made-up vectors in clusters of very different sizes: an inverted file holds thousands."""
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(200, 64))
    cluster = (200 * rng.random(100_000) ** 2).astype(int)
    vectors = (centers[cluster] + 0.7 * rng.normal(size=(100_000, 64))).astype(np.float32)
    frame = spark.createDataFrame(pa.table({"vec_id": np.arange(100_000), "embedding": pa.array(list(vectors))})).repartition(8).persist()
    got = answers(index.nearest(frame, "vec_id % 500 = 0"))
    scores = vectors[::500].astype(float) @ vectors.T.astype(float)
    scores[np.arange(200), np.arange(0, 100_000, 500)] = -np.inf
    want = np.argpartition(-scores, 20, axis=1)[:, :20]
    recall = sum(len({i for i, _ in got[500 * n]} & set(row)) for n, row in enumerate(want.tolist())) / want.size
    frame.unpersist()
    assert recall >= 0.9, recall
