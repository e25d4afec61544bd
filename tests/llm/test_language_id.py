import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from pointmine.llm import language_id
from pointmine.llm.corpus import read_table
from tests.llm.samples import documents, nothing


def plain_bits(learned, text):
    """Code length of a text, one byte after the other."""
    counts = [Counter() for _ in range(4)]
    for sample in learned:
        padded = b"   " + sample.encode()
        for i in range(3, len(padded)):
            for order in range(4):
                counts[order][padded[i - order : i], padded[i]] += 1
    total, padded = 0.0, b"   " + text.encode()
    for i in range(3, len(padded)):
        for order in (3, 2, 1, 0):
            seen = {b: n for (c, b), n in counts[order].items() if c == padded[i - order : i]}
            if not seen:
                continue
            room = sum(seen.values()) + len(seen)
            if padded[i] in seen:
                total -= math.log2(seen[padded[i]] / room)
                break
            total -= math.log2(len(seen) / room)
        else:
            total += 8
    return total


def test_code_lengths_are_exact():
    samples = {"a": ["the cat sat on the mat", "a cat"], "b": ["die Katze saß", "das ist der Hut"]}
    trees = {}
    for name, learned in samples.items():
        column = [x.encode() for x in learned]
        grams, starts = language_id.followers(np.cumsum([0, *map(len, column)]), np.frombuffer(b"".join(column), np.uint8))
        keep = np.delete(grams, (starts[:, None] + np.arange(3)).ravel())
        trees[name] = language_id.ContextTree.of(*np.unique(keep, return_counts=True))
    model = language_id.LanguageModel(trees)
    asked = ["the Katze", "cat", "", "ß\x00zz the", "sat sat sat sat sat"]
    column = [x.encode() for x in asked]
    lengths = model.code_lengths(np.cumsum([0, *map(len, column)]), np.frombuffer(b"".join(column), np.uint8)) / language_id.UNIT
    want = [[plain_bits(samples[name], x) for name in "ab"] for x in asked]
    assert np.abs(lengths - want).max() < 0.01
    assert model.predict(pa.array(["the cat", "saß", "", None, "12 !", "ж"]))[0] == ["a", "b", "und", "und", "und", model.predict(pa.array(["ж"]))[0][0]]


def test_held_out_accuracy(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    rows = language_id.identify(docs, language_id.train(docs, per_language=100)).collect()
    truth = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.held_out]
    assert len(rows) == len(truth) and sum(r.lang_pred == truth[r.doc_id] for r in unseen) > 0.97 * len(unseen)


def test_odd_documents(spark):
    docs = documents(spark)
    rows = language_id.identify(docs, language_id.train(docs)).collect()
    assert len(rows) == docs.count()
    letters = {r.doc_id: any(map(str.isalpha, r.text or "")) for r in docs.collect()}
    assert all((r.lang_pred == "und") != letters[r.doc_id] for r in rows)
    unlearned = language_id.train(nothing(spark))
    assert {r.lang_pred for r in language_id.identify(docs, unlearned).collect()} == {"und"}
    assert language_id.identify(nothing(spark), unlearned).count() == 0


def test_other_languages_are_told_apart(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    model = language_id.train(docs)
    foreign = ["これは日本語の文章です。今日は天気がいいですね。", "Это предложение на русском языке, и оно достаточно длинное.", "xqzjkvw qqzxj wvkxqz jjqxz kwqvx zzxqj vkqwx jxzqk"]
    assert model.judge(pa.array([*foreign, "123", None]))[2] == [False] * 5
    own = docs.where("text RLIKE '[A-Za-z]'").select("text").toArrow().column("text")
    assert all(model.judge(own)[2])
