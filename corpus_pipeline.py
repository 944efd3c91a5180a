"""From raw documents to token ids: filter, deduplicate, mask, mix and encode.

Every stage takes the documents that its predecessor kept and returns documents with the same
columns (the last one returns token ids). :func:`run` writes each stage's result before the
next one reads it, so a failed stage is repeated from stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.llm import mixing, personal_data, pieces, quality, shingle_join
from riverbend.session import job_dir, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    return quality.rule_ledger(docs).where(quality.passes()).select(docs.columns)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, keep the one with the smallest id.

    Rows that repeat an id are one document: they stay or go together.
    """
    found = shingle_join.similar_documents(docs, words=5, min_percent=80)
    return docs.join(found.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    masked = personal_data.find_personal_data(docs, personal_data.train_tagger(docs), mask=True)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources come closer to equal weights; some are drawn twice, some not at all."""
    return mixing.draw_mixture(docs, mixing.plan_mixture(docs)).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return pieces.encode_texts(docs.select("doc_id", "source", "lang", "text"), pieces.read_model()).drop("text")


STAGES = [
    ("quality rules", keep_good_documents),
    ("n-gram Jaccard join", keep_one_per_group),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs, path = read_table(spark, sf_dir, "documents"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, sf_dir)
        kept.write.parquet(f"{path}/{number}")
        docs = spark.read.schema(kept.schema).parquet(f"{path}/{number}")
    return docs
