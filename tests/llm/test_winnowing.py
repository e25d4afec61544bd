import hashlib
import random

import numpy as np

from pointmine.llm import winnowing
from pointmine.llm.arrays import runs
from tests.llm.samples import documents, nothing


def test_rightmost_minimum_of_every_window():
    rng = random.Random(1)
    for size in (1, 3, 40, 95, 96, 500):
        text = "".join(rng.choices("ab", k=size)).encode() * 2
        hashes, positions = winnowing.winnow(text, 4, 9)
        grams = runs(winnowing.byte_codes()[np.frombuffer(text, np.uint8)], min(4, len(text)))
        short = (grams >> np.uint64(24)).tolist()
        window = min(9, len(short))
        want = {max(range(i, i + window), key=lambda j: (-short[j], j)) for i in range(len(short) - window + 1)}
        assert positions.tolist() == sorted(want) and (hashes == grams[positions]).all()


def test_shared_text_is_found():
    rng = random.Random(2)
    passage = bytes(rng.choices(range(97, 123), k=winnowing.GRAM + winnowing.WINDOW - 1))
    for _ in range(50):
        a, b = (bytes(rng.choices(range(97, 123), k=rng.randint(0, 300))) + passage + bytes(rng.choices(range(97, 123), k=50)) for _ in range(2))
        assert winnowing.likeness(winnowing.winnow(a)[0], winnowing.winnow(b)[0]) > 0


def test_short_texts_resemble_their_edits():
    """Made-up texts of every small length, the last third replaced by as much, by less or by larger characters."""
    rng = random.Random(3)
    for size in range(2, 130):
        for i in range(20):
            text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=size))
            new = "".join(rng.choices("ABCDEFGHIJ" if i % 2 else "日本語😀🎉", k=rng.randint(0, size // 3)))
            own, edited = winnowing.Fingerprint.of(text), winnowing.Fingerprint.of(text[: size - size // 3] + new)
            assert own.near(edited) > 0 and edited.near(own) == own.near(edited), (text, new)
    assert winnowing.Fingerprint.of("The cat sat on a mat.").near(winnowing.Fingerprint.of("The cat sat on")) > 0.7


def test_rows_of_texts(spark):
    texts = [t or "" for t in (r.text for r in documents(spark, 60).collect())]
    rows = [(i, a, a[: len(a) // 2] + b[:20], b or None) for i, (a, b) in enumerate(zip(texts, texts[1:] + texts[:1], strict=True))]
    got = winnowing.compare_texts(spark.createDataFrame(rows, "doc_id bigint, text string, edited string, next string")).collect()
    want = []
    for i, text, edited, after in rows:
        own, changed, other = (winnowing.Fingerprint.of(x or "") for x in (text, edited, after))
        want.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest(), winnowing.digest(own.kept), winnowing.digest(changed.kept), own.near(changed), own.near(other)))
    assert sorted(map(tuple, got)) == want
    empty = nothing(spark).selectExpr("doc_id", "text", "text AS edited", "text AS next")
    assert winnowing.compare_texts(empty).count() == 0
