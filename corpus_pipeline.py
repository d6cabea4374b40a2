"""From raw documents to packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.llm import jobs
from tidewire.llm.exact_duplicates import drop_exact_duplicates
from tidewire.llm.near_duplicates import drop_near_duplicates
from tidewire.llm.packing import pack_documents
from tidewire.llm.toxicity import drop_toxic
from tidewire.session import run_folder


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the classifiers do not take for toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document for each different text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document for each class of near-duplicates."""
    return drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Where each piece of the kept documents lies in the training sequences."""
    return pack_documents(docs, jobs.tokenizer_file(jobs.BYTE_RANKS))


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to ``documents``; each writes Parquet to the shared storage for the next one."""
    docs, folder = spark.read.parquet(f"{tables}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
