"""From raw documents to token ids: each stage reads what the one before it kept.

``run`` applies the stages to the documents table. Every stage but the last returns the columns it got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from faultlens.llm import language_gru, pii_crf, sentencepiece_codec, simhash_golay, template_leaks
from faultlens.llm.batches import read_table, saved


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be told, such as empty ones and those without letters."""
    return language_gru.drop_undetermined(docs, language_gru.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_golay.one_of_each_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, also with changed numbers or names."""
    found = template_leaks.leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and correct the texts' lengths."""
    masked = pii_crf.mask_texts(docs, pii_crf.train())
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return sentencepiece_codec.encode_texts(docs, sentencepiece_codec.read_model())


STAGES = [
    ("language identification", keep_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("personal data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
