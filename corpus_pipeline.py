"""From a table of documents to token ids for training: five steps, each written before the next one starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointmine.llm import byte_pairs, language_id, mixing, secret_scan, simhash
from pointmine.llm.corpus import keep_rows, read_table
from pointmine.llm.queries import tokenizer_file
from pointmine.session import work_dir


def languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the model knows; drop others, and those without any letter."""
    model = spark.sparkContext.broadcast(language_id.train(docs))
    return keep_rows(docs, lambda texts: model.value.judge(texts)[2])


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, shingle=3, most_bits=3)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    return secret_scan.hide_secrets(docs)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents until every source has its share of the words; some come twice, some not at all."""
    return mixing.mixed_documents(docs, mixing.Mix(weights=(5, 2, 1), factor=1.5, repeats=2))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document of the mix: doc_id, ids."""
    return byte_pairs.encode(docs, byte_pairs.Vocabulary.read(tokenizer_file()))


STAGES = [
    ("languages", languages),
    ("near_duplicates", near_duplicates),
    ("secrets", secrets),
    ("mixture", mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the documents of a folder; results between them go to the shared checkpoint folder."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
