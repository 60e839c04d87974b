"""The training-data operators over a folder of tables.

Each job takes (spark, tables_dir) and returns its operator's full result for the whole table.
Tokenizer files come from ``tokenizer_dir``, by default the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from encore.llm.alignment import alignment_report
from encore.llm.byte_bpe import token_report
from encore.llm.decontaminate import overlap_report
from encore.llm.language import language_report
from encore.llm.licenses import license_report
from encore.llm.line_dedup import line_dedup_report
from encore.llm.nearest import nearest_report
from encore.llm.packing import packing_report
from encore.llm.ranked_search import search_documents
from encore.llm.simhash import near_duplicate_report
from encore.llm.token_files import token_file_report
from encore.llm.warc import archive_report
from encore.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, repeated payloads once, and read the records back."""
    return archive_report(read_table(spark, tables_dir, "pages"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all embeddings."""
    return nearest_report(read_table(spark, tables_dir, "embeddings"))


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to compressed token files and read their places and checksums back."""
    return token_file_report(read_table(spark, tables_dir, "documents"), tokenizer_path(WORD_TOKENIZER, tokenizer_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language_report(read_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_report(read_table(spark, tables_dir, "documents"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark items, and in which."""
    return overlap_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names, labels and score of every document."""
    return license_report(read_table(spark, tables_dir, "documents"))


def document_byte_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level tokens of every document, counted and checked by decoding them."""
    return token_report(read_table(spark, tables_dir, "documents"), tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that stood earlier in the corpus."""
    return line_dedup_report(read_table(spark, tables_dir, "documents"))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the byte-level tokens of every document line up with its sentence pieces."""
    return alignment_report(read_table(spark, tables_dir, "documents"), tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
                            tokenizer_path(PIECE_MODEL, tokenizer_dir))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the tokens of every document stand in training sequences of equal length."""
    return packing_report(read_table(spark, tables_dir, "documents"), tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
