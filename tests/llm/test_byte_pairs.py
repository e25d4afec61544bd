import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from pointmine.llm import byte_pairs
from pointmine.llm.lexicon import Lexicon, compile_lexicon
from tests.llm.samples import documents, nothing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.Vocabulary.read(PATH)


def test_lexicon_finds_its_words_and_no_others():
    rng = random.Random(2)
    words = {"".join(rng.choices("abc", k=rng.randint(0, 7))).encode(): rng.choices(range(9), k=rng.randint(0, 3)) for _ in range(500)}
    array = compile_lexicon(words)
    lexicon = Lexicon(array)
    asked = sorted({"".join(rng.choices("abcd", k=rng.randint(0, 8))).encode() for _ in range(3000)} | words.keys())
    for word, place in zip(asked, lexicon.find(asked).tolist(), strict=True):
        assert (place >= 0) == (word in words)
        assert place < 0 or lexicon.of(place) == tuple(words[word])
    assert len(lexicon.final) < sum(map(len, words))  # endings are shared
    assert Lexicon(compile_lexicon({})).find([b"", b"a"]).tolist() == [-1, -1]


def test_ids_and_texts_are_those_of_the_tokenizer(spark, vocabulary):
    tokenizer = Tokenizer.from_file(PATH)
    rng = random.Random(5)
    anything = ["".join(chr(rng.choice([rng.randrange(128), rng.randrange(0x600), rng.randrange(0xD800), rng.randrange(0x10000, 0x20000)])) for _ in range(80)) for _ in range(60)]
    docs = documents(spark, 50).select("doc_id", "text").union(spark.createDataFrame(list(enumerate(anything, 20_000)), "doc_id bigint, text string"))
    want = []
    for doc_id, text in docs.collect():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        want.append((doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(map(tuple, byte_pairs.encoding_digests(docs, vocabulary).collect())) == sorted(want)


def test_round_trip(spark, vocabulary):
    docs = documents(spark, 30, repeat=False)
    back = byte_pairs.decode(byte_pairs.encode(docs, vocabulary), vocabulary).collect()
    assert dict(map(tuple, back)) == {r.doc_id: r.text or "" for r in docs.collect()}
    assert byte_pairs.encode(nothing(spark), vocabulary).count() == 0


def test_full_memory_is_cleared(vocabulary, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 10)
    encoder = byte_pairs.Encoder(vocabulary, Lexicon(compile_lexicon({})))
    texts = ["one two three four five", "six seven eight nine ten eleven", "one six"]
    assert [encoder.decode(ids) for text in texts for ids in encoder.encode([text])] == texts
