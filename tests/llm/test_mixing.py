import numpy as np
from pyspark.sql import functions as F

from pointmine.llm import mixing
from tests.llm.samples import documents, nothing


def test_targets_share_what_a_source_cannot_give():
    assert mixing.share_targets([100, 100, 100], [5, 2, 1], 450, 2).tolist() == [200, 500 / 3, 250 / 3]
    assert mixing.share_targets([10, 1000, 0], [5, 2, 1], 300, 2).tolist() == [20, 280, 0]
    assert mixing.share_targets([], [], 0, 2).tolist() == []


def test_splits_keep_quotas():
    quotas = np.array([1000, 10, 0, 333])
    shards = mixing.split_quotas(quotas, 7, np.random.default_rng(1))
    assert shards.sum(0).tolist() == quotas.tolist()
    assert abs(shards.sum(1) - quotas.sum() / 7).max() <= 3
    assert abs(shards[:, 0] - 1000 / 7).max() < 30


def test_taken_words_come_near_the_targets(spark):
    docs = documents(spark, 400, repeat=False)
    rows = mixing.mix_report(docs).collect()
    sizes = {r.doc_id: len((r.text or "").encode().split()) for r in docs.collect()}
    assert {r.doc_id: r.size for r in rows} == sizes
    source = {r.doc_id: r.source for r in docs.collect()}
    totals = {s: sum(n for d, n in sizes.items() if source[d] == s) for s in set(source.values())}
    order = sorted(totals, key=lambda s: (s is None, s))
    targets = mixing.share_targets([totals[s] for s in order], [5, 2, 1, 5][: len(order)], 1.5 * sum(totals.values()), 2)
    for r in rows:
        assert r.source_size == totals[source[r.doc_id]] and r.target == targets[order.index(source[r.doc_id])]
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 2
    for s, target in zip(order, targets, strict=True):
        taken = sum(r.taken for r in rows if source[r.doc_id] == s)
        largest = max(n for d, n in sizes.items() if source[d] == s)
        assert abs(taken - target) <= max(0.02 * target + 20, largest / 2)  # one text may hold most of a source
    assert sorted(rows) == sorted(mixing.mix_report(docs.repartition(5)).collect())


def test_documents_of_the_mix(spark):
    docs = documents(spark, 200)
    copies = mixing.mix_report(docs).dropDuplicates(["doc_id"])
    want = docs.join(copies.select("doc_id", "copies"), "doc_id").where("copies > 0")
    want = want.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("col")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, want.collect()))
    assert mixing.mixed_documents(nothing(spark)).count() == mixing.mix_report(nothing(spark)).count() == 0
