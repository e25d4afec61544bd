"""Small made-up documents that hold every odd case the corpus operators must define."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, size bigint, chunk string, shard int, "
    "target double, `range` int, place string, _block int, words string, simhash string"
)


def texts(count: int = 60, seed: int = 1) -> list[str | None]:
    """Invented texts with copies, near copies, shared passages, nulls, empty, short and very long ones."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgéü", k=rng.randint(1, 7))) for _ in range(300)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    passage = prose(60)
    out: list[str | None] = [None, "", " \t\n", "one", "one two", "😀 ¿qué? 日本", "<|endoftext|> a", "x" * 30_000, prose(9000)]
    while len(out) < count:
        kind = rng.random()
        if kind < 0.5:
            out.append(prose(rng.randint(5, 200)))
        elif kind < 0.65:
            out.append(rng.choice(out))
        elif kind < 0.8:
            words = (rng.choice(out) or "a b").split(" ")
            words[rng.randrange(len(words))] = "changed"
            out.append("\n".join([" ".join(words)]))
        else:
            out.append(f"{prose(rng.randint(0, 40))}  {passage}\n{prose(rng.randint(0, 40))}")
    return out


def documents(spark: SparkSession, count: int = 60, seed: int = 1, repeat: bool = True) -> DataFrame:
    """The texts as documents with null columns, repeated rows and columns whose names operators use themselves."""
    rng = random.Random(seed)
    ids = rng.sample(range(10_000), count)
    rows = []
    for doc_id, text in zip(ids, texts(count, seed), strict=True):
        source = rng.choice(["a", "a", "a", "b", "Z", None])
        rows.append((doc_id, text, rng.choice(["en", "de", None]), source, len(text or ""), 7, "c", None, 0.5, 1, "p", 3, None, "s"))
    if repeat:
        rows += rows[20:23]
    return spark.createDataFrame(rows, SCHEMA)


def nothing(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
