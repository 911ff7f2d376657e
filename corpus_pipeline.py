"""Prepare a training corpus: filter documents, drop near copies, pack what stays.

Each stage takes the session, the documents kept so far and the folder of tables, and
returns the documents it keeps; the last returns their token pieces with places in
sequences. Between stages the documents are written and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from daybook.llm import importance_resampling, packing, quality_rules, similar_sets
from daybook.llm.staging import stage

SEQUENCE = 1024


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk by rules. Short texts are no junk here: packing joins them."""
    return quality_rules.keep_good(docs, min_words=1)


def resample_by_importance(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that read like those labelled good."""
    return importance_resampling.keep_drawn(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with similar five-word shingles."""
    return similar_sets.keep_one(docs, size=5, percent=80)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's token pieces in sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.cut(docs, tokenizer, SEQUENCE), SEQUENCE)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("importance_resampling", resample_by_importance),
    ("near_copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name)
    return docs
