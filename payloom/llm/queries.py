"""Queries that run each corpus operator with production settings on a full table in a directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.llm.classifier import fit_quality_model, score_quality
from payloom.llm.embeddings import group_similar_vectors
from payloom.llm.extraction import extract_main_text
from payloom.llm.language_model import score_texts
from payloom.llm.line_dedup import remove_similar_lines
from payloom.llm.mixing import mix_sources
from payloom.llm.near_duplicates import group_near_duplicates
from payloom.llm.packing import chunk_documents, pack_chunks
from payloom.llm.quality_rules import MEASURES, apply_quality_rules

TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's sequence and offset, with its token ids replaced by a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    chunks = chunk_documents(
        docs, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shuffled, corpus-sized mix, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the one to keep in each group."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on a 90% split, selected by id hash."""
    is_train = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    return score_texts(read_table(spark, data_dir, "documents"), is_train)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9 and its resulting group."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document chunk a position in a 2,048-token sequence."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the same documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs, fit_quality_model(docs)).drop("text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document and report the removed lines."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_similar_lines(docs)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text measures, boilerplate removal counts and quality flags."""
    results = apply_quality_rules(read_table(spark, data_dir, "documents"))
    result_cols = ("base_failed", "kept", "removed_lines", "removed_words", "depleted")
    return results.select("doc_id", *MEASURES, *result_cols)
