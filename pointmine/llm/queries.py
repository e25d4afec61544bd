"""The corpus operators applied to whole tables of a folder, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pointmine.llm import byte_pairs, language_id, mixing, passages, permutation_index, repeated_text, secret_scan, simhash, token_alignment, toxicity
from pointmine.llm.corpus import read_table


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, steps of at most 3 bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, most_bits=3)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every embedding whose id is divisible by 20."""
    return permutation_index.nearest(read_table(spark, folder, "embeddings"), "vec_id % 20 = 0", k=20)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of all documents, learned from those that are not held out."""
    docs = read_table(spark, folder, "documents")
    return language_id.identify(docs, language_id.train(docs))


def passage_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages of 20 or more words that occur earlier."""
    return passages.repeat_report(read_table(spark, folder, "documents"), length=20)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are more likely toxic than not, with the probability of each category.

    The chain first learns which texts are of poor quality, then which are toxic.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    chain = toxicity.train(docs, labels, {"poor": "quality = 0", "toxic": "toxic = 1"})
    return toxicity.score(docs, chain).where("toxic > 0.5")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids of all documents and of their decoded texts."""
    return byte_pairs.encoding_digests(read_table(spark, folder, "documents"), byte_pairs.Vocabulary.read(tokenizer_file()))


def byte_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without bytes that lie in a string of 200 or more bytes found anywhere else."""
    return repeated_text.repeated_bytes_report(read_table(spark, folder, "documents"), length=200)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_scan.secret_report(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of 1.5 times the corpus, weighted 5, 2, 1 over the sources, takes of each document."""
    return mixing.mix_report(read_table(spark, folder, "documents"), mixing.Mix(weights=(5, 2, 1), factor=1.5, repeats=2))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut the same documents."""
    both = token_alignment.Tokenizers.read(tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    return token_alignment.alignment_report(read_table(spark, folder, "documents"), both)
