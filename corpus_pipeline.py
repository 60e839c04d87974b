"""From raw documents to training tokens.

Each stage takes the documents that the one before it kept, and its decisions take effect:
texts in no known language go, repeated passages are cut, one document of each group of near
copies stays, contaminated documents and all other benchmark passages go, and the rest is encoded.  All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.byte_bpe import encode_texts
from encore.llm.columns import unused_name
from encore.llm.decontaminate import is_contaminated, mark_overlap, without_passages
from encore.llm.jobs import BYTE_VOCABULARY, tokenizer_path
from encore.llm.language import UNKNOWN, LanguageFilters, is_held_out, learn_filters, predict_language
from encore.llm.line_dedup import drop_repeated_lines
from encore.llm.simhash import near_duplicates
from encore.session import workspace, write_and_read
from encore.sources.tables import read_table


# Least share of a text's letter n-grams that must belong to its language.
MIN_LANGUAGE_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str,
                   min_score: float = MIN_LANGUAGE_SCORE) -> DataFrame:
    """Drop documents in no known language: null texts, those without letters, and those that score below ``min_score``."""
    filters = learn_filters(docs.where(~is_held_out()))
    if not filters.languages:
        # Without labels nothing tells languages apart: every text with letters is in the same, unnamed one.
        filters, min_score = LanguageFilters.build({"": np.zeros(0, np.uint64)}), 0.0
    name = unused_name(docs, "language")
    is_known = (F.col(name)["lang"] != UNKNOWN) & (F.col(name)["score"] >= min_score)
    return predict_language(docs, filters, out_col=name).where(is_known).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that stood in an earlier document, and count characters anew."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Documents without an id stay, and equal rows count once.
    """
    copies = write_and_read(near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    # The copies grow with the corpus, so they are never broadcast.
    kept = docs.join(copies.hint("merge"), "doc_id", "left_anti")
    return kept.dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth stands in the benchmark, and cut its passages out of the others."""
    name = unused_name(docs, "overlap")
    marked = mark_overlap(docs, read_table(spark, tables_dir, "benchmark"), out_col=name)
    kept = marked.where(~is_contaminated(name)).withColumn("text", without_passages("text", name))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids): the byte-level tokens of each document."""
    ids = encode_texts(docs.select("doc_id", "text"), tokenizer_path(BYTE_VOCABULARY))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("known language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near copies", one_of_near_copies),
    ("benchmark passages", without_benchmark_passages),
    ("byte tokens", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written as Parquet and read by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = workspace(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
