import os
import random

import numpy as np
from pyspark.sql import functions as F

from pointmine.llm import toxicity
from pointmine.llm.corpus import read_table
from tests.llm.samples import documents, nothing


def test_later_categories_learn_from_earlier_ones():
    rng = np.random.default_rng(1)
    words = [np.unique(rng.integers(100, 5000, 40).astype(np.uint64)) for _ in range(3000)]
    first = rng.random(3000) < 0.3
    words = [np.unique(np.append(w, np.uint64(rng.integers(0, 5)))) if t else w for w, t in zip(words, first, strict=True)]
    second = first & (rng.random(3000) < 0.9)
    chain = toxicity.Chain.fit(words[:2000], {"first": first[:2000].astype(float), "second": second[:2000].astype(float)})
    found = chain.predict(words[2000:]) > 0.5
    assert (found[:, 0] == first[2000:]).mean() > 0.97
    assert (found[:, 1] == second[2000:]).mean() > 0.93
    assert chain.models[1].given[0] > 0


def test_unseen_documents(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    unseen = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    chain = toxicity.train(docs, labels.where(~unseen), {"poor": "quality = 0", "toxic": "toxic = 1"})
    scores = toxicity.score(docs, chain).select("doc_id", F.col("toxic").alias("p")).join(labels.where(unseen), "doc_id").collect()
    hits = sum(r.toxic == 1 and r.p > 0.5 for r in scores)
    assert hits > 0.85 * sum(r.toxic == 1 for r in scores)
    assert sum(r.toxic == 0 and r.p > 0.5 for r in scores) < 0.01 * len(scores)


def test_odd_documents(spark):
    rng = random.Random(1)
    docs = documents(spark)
    labels = spark.createDataFrame([(r.doc_id, rng.choice([0, 1, None])) for r in docs.collect()] + [(None, 1)], "doc_id bigint, toxic int")
    chain = toxicity.train(docs, labels, {"toxic": "toxic = 1"})
    rows = toxicity.score(docs, chain).collect()
    assert len(rows) == docs.count() and all(0 <= r.toxic <= 1 for r in rows)
    empty = toxicity.train(nothing(spark), labels.limit(0), {"toxic": "toxic = 1"})
    assert all(r.toxic < 0.5 for r in toxicity.score(docs, empty).collect())
    assert toxicity.score(nothing(spark), empty).count() == 0
