"""Documents without an id get a row like others."""

import os

import pytest

from pointmine.llm import byte_pairs, language_id, mixing, passages, repeated_text, secret_scan, simhash, toxicity, winnowing
from tests.llm.samples import documents


@pytest.fixture(scope="module")
def docs(spark):
    some = documents(spark, 25)
    return some.selectExpr("CASE WHEN doc_id % 3 > 0 THEN doc_id END AS doc_id", *some.columns[1:]).persist()


@pytest.mark.parametrize(
    "query",
    [
        simhash.near_duplicates,
        lambda docs: winnowing.compare_texts(docs.selectExpr("doc_id", "text", "text AS edited", "words AS next")),
        passages.repeat_report,
        repeated_text.repeated_bytes_report,
        secret_scan.secret_report,
        mixing.mix_report,
        lambda docs: language_id.identify(docs, language_id.train(docs)),
        lambda docs: toxicity.score(docs, toxicity.train(docs, docs.select("doc_id", "size"), {"toxic": "size > 9"})),
        lambda docs: byte_pairs.encoding_digests(docs, byte_pairs.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))),
    ],
)
def test_every_row_stays(docs, query):
    ids = [r.doc_id for r in query(docs).select("doc_id").collect()]
    assert sorted(ids, key=str) == sorted((r.doc_id for r in docs.collect()), key=str)


def test_one_of_each_group(docs):
    assert 0 < simhash.keep_one_of_each(docs).count() < docs.count()


def test_different_texts_without_ids_stay(spark):
    rows = [(None, " ".join(f"{i}w{j}" for j in range(30))) for i in range(20)] + [(5, "an other text with some words")]
    docs = spark.createDataFrame(rows + rows[:4], "doc_id bigint, text string")
    kept = simhash.keep_one_of_each(docs)
    assert sorted(r.text for r in kept.collect()) == sorted(text for _, text in rows)
