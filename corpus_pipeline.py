"""Prepares a corpus for training: cleans, deduplicates, mixes and encodes ``documents``.

``STAGES`` lists the stages in order.  Each takes the documents that the one
before it kept and returns those that go on, with the same columns; the last
returns every document's token count and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from threadmill.llm import bpe, exact_dedup, mixing, simhash, toxicity
from threadmill.llm.tables import read_corpus, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't resemble the toxic ones among ``labels``."""
    return toxicity.drop_toxic(docs, read_corpus(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates by SimHash."""
    return simhash.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, those of small sources up to twice, in the order of the mix."""
    return mixing.mixed_order(docs, repetition_limit=2.0)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the training texts."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each saved before the next reads it."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
