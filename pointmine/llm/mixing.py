"""Mix document sources to target weights.

The words that a source gives are a quota of blocks: its documents fall into
blocks by a hash, and whole blocks are drawn until the source's target is met.  A binary tree then splits the quotas of all sources
among the output shards.  Each split is one multivariate hypergeometric draw,
which is how a shuffled deck of all drawn blocks would fall into two halves, so
every shard is a fair sample of the whole mix, and quotas stay exact.

One row per source and block reaches the Spark driver; documents never do.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmine.llm.corpus import add_word_counts, saved

#: Largest number of plan rows sent to every executor; a larger plan is joined by shuffle.
BROADCAST_ROWS = 200_000


@dataclass(frozen=True)
class Mix:
    """How much to take of each source.

    weights: for the sources in code point order (a null source last), repeating.
    factor: words of the mix, in terms of the words of all documents.
    repeats: no source, and no document, gives more than so many times its words.
    blocks: blocks of a source; its words come within about one block of the target.
    """

    weights: Sequence[float] = (5, 2, 1)
    factor: float = 1.5
    repeats: int = 2
    blocks: int = 1024
    shards: int = 64
    seed: int = 11


def share_targets(sizes: Sequence[int], weights: Sequence[float], total: float, repeats: int) -> np.ndarray:
    """Split `total` by weight; what a source cannot give within its limit goes to the others by weight."""
    limits = np.asarray(sizes, float) * repeats
    weights = np.asarray(weights, float)
    targets = np.zeros(len(limits))
    left = np.ones(len(limits), bool)
    while left.any():
        share = max(0.0, total - targets[~left].sum()) * weights / weights[left].sum()
        above = left & (share > limits)
        if not above.any():
            targets[left] = share[left]
            break
        targets[above] = limits[above]
        left &= ~above
    return targets


def draw_blocks(words: np.ndarray, target: float, rng: np.random.Generator) -> list[tuple[int, int]]:
    """(block, round) draws of one source: full rounds of all blocks, then as many as the rest of the target needs.

    The rest is taken evenly over blocks of all sizes, large ones first, so that
    small ones make up for what a large one misses or exceeds.
    """
    total = int(words.sum())
    rounds = int(target // total) if total else 0
    draws = [(int(b), r) for r in range(rounds) for b in rng.permutation(len(words))]
    share = target / total - rounds if total else 0
    order = rng.permutation(len(words))
    seen = taken = 0
    for b in order[np.argsort(-words[order], kind="stable")].tolist():
        seen += words[b]
        if words[b] and taken + words[b] / 2 <= share * seen:
            draws.append((b, rounds))
            taken += words[b]
    return draws


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks that each shard (row) gets of each source (column)."""
    if shards == 1:
        return quotas[None, :]
    half = shards // 2
    draws = int(quotas.sum()) * half // shards
    first = rng.multivariate_hypergeometric(quotas, draws, method="marginals")
    return np.concatenate([split_quotas(first, half, rng), split_quotas(quotas - first, shards - half, rng)])


def with_blocks(docs: DataFrame, mix: Mix) -> DataFrame:
    return docs.withColumn("_block", F.pmod(F.xxhash64(F.lit(mix.seed), F.col("doc_id")), F.lit(mix.blocks)).cast("int"))


def plan_mix(sizes: DataFrame, mix: Mix) -> tuple[DataFrame, DataFrame]:
    """From (doc_id, source, size): the targets by source, and the drawn (source, block, round, shard)."""
    spark = sizes.sparkSession
    found: dict[str | None, dict[int, int]] = {}
    for source, block, words in with_blocks(sizes, mix).groupBy("source", "_block").agg(F.sum("size")).collect():
        found.setdefault(source, {})[block] = words
    sources = sorted(found, key=lambda s: (s is None, s or ""))
    blocks = [sorted(found[s]) for s in sources]
    words = [np.array([found[s][b] for b in own], np.int64) for s, own in zip(sources, blocks, strict=True)]
    totals = [int(w.sum()) for w in words]
    weights = [mix.weights[i % len(mix.weights)] for i in range(len(sources))]
    targets = share_targets(totals, weights, mix.factor * sum(totals), mix.repeats)

    rng = np.random.default_rng(mix.seed)
    draws = [draw_blocks(w, t, rng) for w, t in zip(words, targets, strict=True)]
    plan = []
    if sources:
        quotas = split_quotas(np.array([len(d) for d in draws], np.int64), mix.shards, rng)
        for i, own in enumerate(draws):
            dealt = np.repeat(np.arange(mix.shards), quotas[:, i])
            plan += [(sources[i], blocks[i][b], turn, int(s)) for (b, turn), s in zip((own[j] for j in rng.permutation(len(own))), dealt, strict=True)]
    by_source = [(s, n, float(t)) for s, n, t in zip(sources, totals, targets, strict=True)]
    drawn = spark.createDataFrame(plan, "_source string, _drawn int, _round int, shard int")
    return (
        F.broadcast(spark.createDataFrame(by_source, "_source string, source_size bigint, target double")),
        F.broadcast(drawn) if len(plan) <= BROADCAST_ROWS else drawn,
    )


def mix_report(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """What the mix takes of each document.

    Returns one row per row of `docs` (doc_id, text, source): doc_id, size
    (words; null text: 0), source_size, target (of its source), taken (words,
    repeats counted) and copies.  Rows with equal doc_id and source are taken
    alike.  An empty table gives no rows.
    """
    sizes = saved(add_word_counts(docs.select("doc_id", "source", "text")))
    targets, drawn = plan_mix(sizes, mix)
    copies = drawn.groupBy("_source", "_drawn").agg(F.count("*").alias("copies"))
    out = with_blocks(sizes, mix).join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    out = out.join(copies, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_drawn")), "left")
    copies = F.coalesce("copies", F.lit(0))
    return out.select("doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies"))


def mixed_documents(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mix itself: each document as often as it is drawn, in random order.

    All columns of `docs` stay as they are.  A shard is written in slices, so
    that no task holds a whole shard; documents are shuffled within a slice.
    """
    _, drawn = plan_mix(saved(add_word_counts(docs.select("doc_id", "source", "text"))), mix)
    blocks = with_blocks(docs.select("doc_id", "source", F.struct("*").alias("_row")), mix)
    taken = blocks.join(drawn, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_drawn")))
    place = F.xxhash64(F.lit(mix.seed), F.col("shard"), F.col("_round"), F.col("doc_id"))
    placed = taken.select("_row", "shard", place.alias("_place")).withColumn("_slice", F.pmod("_place", F.lit(16)))
    return placed.repartition("shard", "_slice").sortWithinPartitions("shard", "_slice", "_place").select("_row.*")
