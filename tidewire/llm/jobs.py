"""The operators over whole tables, each as a function of (spark, tables_dir).

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.alignment import align_tokenizers
from tidewire.llm.duckdb_bpe import round_trip_digests
from tidewire.llm.exact_duplicates import exact_duplicates
from tidewire.llm.line_duplicates import build_index, drop_shared_lines
from tidewire.llm.near_duplicates import near_duplicates
from tidewire.llm.packing import pack_documents
from tidewire.llm.simhash import simhash_groups
from tidewire.llm.token_counts import section_token_counts
from tidewire.llm.token_files import round_trip
from tidewire.llm.tokens import tokenizer_folder
from tidewire.llm.toxicity import classified
from tidewire.llm.vector_search import best_inner_products

BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file."""
    return os.path.join(tokenizer_folder(), name)


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity score, learned from the labels outside the held-out fifth."""
    return classified(_read(spark, tables, "documents"), _read(spark, tables, "labels"))


def document_bpe_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    return round_trip_digests(_read(spark, tables, "documents"), tokenizer_file(BYTE_RANKS))


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays for each group of identical texts."""
    return exact_duplicates(_read(spark, tables, "documents"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    return pack_documents(_read(spark, tables, "documents"), tokenizer_file(BYTE_RANKS))


def document_line_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's line counts and the digest of its text without lines that earlier documents hold."""
    docs = _read(spark, tables, "documents")
    return drop_shared_lines(docs, build_index(docs), indexed=True).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def best_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five best inner products for every fiftieth embedding, against all others."""
    vectors = _read(spark, tables, "embeddings")
    return best_inner_products(vectors.where("vec_id % 50 = 0"), vectors)


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's class of near-duplicates and its number of links."""
    return near_duplicates(_read(spark, tables, "documents"))


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all documents' ids to binary files and returns what the files hold per document."""
    return round_trip(_read(spark, tables, "documents"), tokenizer_file(WORD_TOKENIZER))


def paragraph_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The tokens of each paragraph of each document, counted in the whole document's encoding."""
    return section_token_counts(_read(spark, tables, "documents"), tokenizer_file(BYTE_RANKS))


def document_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of the byte-level and of the piece tokenizer align in every document."""
    return align_tokenizers(_read(spark, tables, "documents"), tokenizer_file(BYTE_RANKS), tokenizer_file(PIECES))


def document_simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group that close fingerprints join it to."""
    return simhash_groups(_read(spark, tables, "documents"))
