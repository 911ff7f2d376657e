"""The operators of this folder as jobs of ``(spark, tables)``.

``tables`` is a folder of Parquet tables: ``documents`` (doc_id, text, ...), ``labels``,
``embeddings`` and ``pages``. Tokenizer files are looked up in the folder that the
environment variable TOKENIZER_DIR names, unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from daybook.llm import (
    collocations,
    divergence,
    grammar,
    importance_resampling,
    language_model,
    licenses,
    neighbours,
    packing,
    quality_rules,
    sentencepiece,
    similar_sets,
    toxicity,
    warc,
)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def _tokenizer(folder: str | None, file: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents read like the labelled good ones: log ratio and ``kept`` of each."""
    return importance_resampling.resample(_table(spark, tables, "documents"), _table(spark, tables, "labels"))


def packed_documents(spark: SparkSession, tables: str, tokenizers: str | None = None, capacity: int = 1024) -> DataFrame:
    """The place of every document's token pieces in sequences of at most ``capacity`` ids."""
    pieces = packing.cut(_table(spark, tables, "documents"), _tokenizer(tokenizers, "byte_bpe_50k.json"), capacity)
    return packing.pack(pieces, capacity)


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality_rules.judge(_table(spark, tables, "documents"))


def sentencepiece_digests(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return sentencepiece.round_trip(_table(spark, tables, "documents"), _tokenizer(tokenizers, "piece_bpe_32k.model"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as WARC archives and describe every record as read back."""
    return warc.read(spark, warc.write(_table(spark, tables, "pages")))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probability of every document under a model trained on six sevenths of them."""
    return language_model.score(_table(spark, tables, "documents"))


def stored_token_ids(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document's token ids grammar-compressed and describe them as read back."""
    blocks = grammar.write(_table(spark, tables, "documents"), _tokenizer(tokenizers, "word_bpe_49k.json"))
    return grammar.read_documents(blocks)


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 85 % or more."""
    return similar_sets.join(_table(spark, tables, "documents"), size=4, percent=85)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return neighbours.search(_table(spark, tables, "embeddings"))


def licensed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that every document names."""
    return licenses.scan(_table(spark, tables, "documents"))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The chance of every document to be toxic, and its offending sentences."""
    return toxicity.detect(_table(spark, tables, "documents"), _table(spark, tables, "labels"))


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far each source's words are from those of its language's other sources, and its most typical terms."""
    return divergence.audit(_table(spark, tables, "documents"))


def collocated_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of two to four words of every language."""
    return collocations.mine(_table(spark, tables, "documents"))
