import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pointmine.llm import token_alignment
from pointmine.llm.byte_pairs import byte_names
from tests.llm.samples import documents, nothing

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def tokenizers():
    return token_alignment.Tokenizers.read(A, B)


def plain_alignment(texts):
    """Both tokenizers on whole texts, groups from common ends, and links by testing every pair of tokens."""
    first, second = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    first.encode_special_tokens = True
    names = byte_names()
    found = []
    for text in texts:
        tokens = []
        if text:
            a = [(i, bytes(names[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i in second.encode(text) for p in [second.id_to_piece(i)]]
            if b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
                tokens = [a, b]
        spans = []
        for own in tokens:
            end, side = 0, []
            for i, raw in own:
                side.append((end, end + len(raw), i))
                end += len(raw)
            spans.append(side)
        a, b = spans or ([], [])
        groups, start = [], 0
        for end in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
            groups.append((start, end, *([i for s, e, i in side if start <= s and e <= end] for side in (a, b))))
            start = end
        links = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
        found.append((len(a), len(b), groups, links))
    return found


ODD = ["  two  spaces", "ends in a space ", "a \n\n b\n c \r\n\td", "literal ▁ mark", "<|endoftext|> </s> <0x41>", "tab\t x", "  x 　 y", "\x00 \x1c z", " ", "\n", "don't they've 12345  ", "עברית ქართული ᲐᲑ 𞤀𞤁 日本 語"]


def test_groups_and_counts_match_a_plain_alignment(spark, tokenizers, monkeypatch):
    rng = random.Random(3)
    alphabet = "abcde  \n\r\t'é▁日🎉.,1"
    random_texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(150)]
    some = [r.text for r in documents(spark, 40).collect() if len(r.text or "") < 3000]
    texts = [*some, *ODD, *random_texts, None, ""]
    plain = plain_alignment(texts)
    counts = Counter(link for *_, links in plain for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    want = {}
    for i, (n_a, n_b, groups, links) in enumerate(plain):
        written = ";".join("|".join(",".join(map(str, side)) for side in g[2:]) for g in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
        want[i] = (n_a, n_b, len(groups), len(links), digest, sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    got = {r[0]: tuple(r[1:]) for r in token_alignment.alignment_report(docs, tokenizers).collect()}
    assert got == want

    spans = {r.doc_id: [(g.start, g.end, g.a, g.b) for g in r.groups] for r in token_alignment.align(docs, tokenizers).collect()}
    assert spans == {i: groups for i, (_, _, groups, _) in enumerate(plain)}


def test_several_blocks_share_their_counts(spark, tokenizers):
    docs = documents(spark, 60).coalesce(1)
    want = sorted(map(tuple, token_alignment.alignment_report(docs, tokenizers).collect()))
    many = docs.repartition(7)
    assert sorted(map(tuple, token_alignment.alignment_report(many, tokenizers).collect())) == want
    assert sum(r[1] > 0 for r in want) > 50


def test_no_documents(spark, tokenizers):
    assert token_alignment.alignment_report(nothing(spark), tokenizers).count() == 0
    assert token_alignment.align(nothing(spark), tokenizers).count() == 0
