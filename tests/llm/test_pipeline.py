import re

import corpus_pipeline
from pointmine.llm import secret_scan, simhash
from pointmine.llm.corpus import read_table
from tests.llm.samples import documents, nothing


def test_steps_take_effect(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    columns, before = docs.columns, docs.count()
    for name, step in corpus_pipeline.STAGES:
        out = step(spark, docs, sf0001).persist()
        if name != "tokens":
            assert out.columns == columns
        if name == "languages":
            assert before - out.count() <= 2
        if name == "near_duplicates":
            assert out.count() == simhash.near_duplicates(docs).select("component_id").distinct().count() < before
        if name == "secrets":
            assert out.count() == docs.count()
            assert not [r for r in secret_scan.find_secrets(out).collect() if r.secrets]
            assert sorted(r.doc_id for r in out.collect() if "[secret]" in r.text) == sorted(r.doc_id for r in secret_scan.find_secrets(docs).collect() if r.secrets)
        if name == "mixture":
            words = [sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in x.collect()) for x in (docs, out)]
            assert abs(words[1] / words[0] - 1.5) < 0.05
        if name == "tokens":
            assert out.count() == docs.count() and all(r.ids for r in out.collect())
        docs = out


def test_odd_and_empty_documents(spark, sf0001):
    for docs in (documents(spark), nothing(spark)):
        for _, step in corpus_pipeline.STAGES:
            out = step(spark, docs, sf0001).persist()
            assert (out.count() > 0) == (docs.count() > 0)
            docs = out
