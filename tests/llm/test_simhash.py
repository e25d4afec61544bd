import random

import numpy as np
import pytest
import xxhash

from pointmine.llm import simhash
from pointmine.llm.components import connected_components, local_roots
from tests.llm.samples import documents, nothing


def plain_fingerprint(text):
    words = [w for w in (text or "").translate({i: i + 32 for i in range(65, 91)}).encode().split()]
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(pairs):
    """Smallest member reachable from each member, by plain search."""
    near = {}
    for a, b in pairs:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    out = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            x = todo.pop()
            if x not in out:
                out[x] = start
                todo += near[x]
    return out


def test_links_join_all_near_fingerprints(spark):
    rng = random.Random(3)
    prints = {0, 2**64 - 1}
    for _ in range(25):
        base = rng.getrandbits(64)
        for _ in range(8):
            x = base
            for bit in rng.sample(range(64), rng.randint(0, 6)):
                x ^= 1 << bit
            prints.add(x)
    rows = [(int(np.uint64(p).astype(np.int64)), i) for i, p in enumerate(sorted(prints))]
    prints = sorted(prints)
    for most in range(4):
        links = simhash.near_links(spark.createDataFrame(rows, "simhash bigint, doc_id bigint"), most).collect()
        near = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= most]
        assert groups(links) == groups(near)


def test_variants_in_parts_find_the_same(monkeypatch):
    rng = np.random.default_rng(1)
    prints = np.unique((rng.integers(0, 2**63, 5, dtype=np.uint64)[:, None] ^ (np.uint64(1) << rng.integers(0, 40, (5, 30)).astype(np.uint64))).ravel())
    routes = (prints >> np.uint64(48)).astype(np.int64)
    whole = local_roots(*simhash.collisions(prints, routes, 3))
    monkeypatch.setattr(simhash, "VARIANTS", 5000)
    parts = local_roots(*simhash.collisions(prints, routes, 3))
    assert all((a == b).all() for a, b in zip(whole, parts, strict=True))


def test_groups_match_plain_search(spark):
    docs = documents(spark)
    got = simhash.near_duplicates(docs).collect()
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    assert sorted((r.doc_id, int(r.fingerprint, 16)) for r in got) == sorted(rows)
    want = groups([(a, b) for a, p in rows for b, q in rows if a != b and (p ^ q).bit_count() <= 3])
    assert all(r.component_id == want.get(r.doc_id, r.doc_id) for r in got)
    assert {r.component_id for r in got} < {r.doc_id for r in got}


def test_one_of_each_group_stays(spark):
    docs = documents(spark)
    first = {r.component_id for r in simhash.near_duplicates(docs).collect()}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(first)


def test_no_documents(spark):
    assert simhash.near_duplicates(nothing(spark)).count() == 0
    assert simhash.keep_one_of_each(nothing(spark)).count() == 0


def test_components_of_a_long_chain_and_a_hot_node(spark):
    rng = random.Random(4)
    order = rng.sample(range(1000, 1200), 200)
    pairs = list(zip(order, order[1:], strict=False)) + [(5, x) for x in range(2000, 2500)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()
    want = {a: b for a, b in groups(pairs).items() if a != b}
    assert dict(map(tuple, got)) == want


@pytest.mark.parametrize("find", [simhash.near_links, simhash.near_duplicates, simhash.keep_one_of_each])
def test_limits_that_would_lose_pairs_are_refused(find):
    with pytest.raises(ValueError, match="most_bits"):
        find(None, most_bits=4)
