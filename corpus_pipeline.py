"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory. All
stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.llm.columns import AliasedTable, has_word
from payloom.llm.line_dedup import remove_similar_lines
from payloom.llm.mixing import mix_sources
from payloom.llm.near_duplicates import drop_near_duplicates
from payloom.llm.quality_rules import apply_quality_rules
from payloom.llm.queries import build_packing_plan, read_table
from payloom.llm.steps import checkpoint


def _with_updated_text(input_table: AliasedTable, docs: DataFrame) -> DataFrame:
    """Restore the input columns with the updated text, recomputing ``n_chars`` if present."""
    length_update = (
        {"n_chars": F.length("text").cast("long")} if "n_chars" in input_table else {}
    )
    return input_table.restored(docs, text=F.col("text"), **length_update)


def passing_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules and remove per-source boilerplate lines."""
    input_table = AliasedTable(docs, "outer")
    evaluated_df = apply_quality_rules(input_table.showing("doc_id", "text", "source"))
    return _with_updated_text(input_table, evaluated_df.filter("kept"))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first, and drop documents that lose all their words."""
    input_table = AliasedTable(docs, "outer")
    deduped_df = remove_similar_lines(input_table.showing("doc_id", "text"))
    return _with_updated_text(
        input_table,
        deduped_df.filter((F.col("n_removed") == 0) | has_word(F.col("text"))),
    )


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by the source mix and shuffle them. Repeats keep their original ID."""
    input_table = AliasedTable(docs, "outer")
    return input_table.restored(
        mix_sources(input_table.showing("doc_id", "text", "source"))
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each sampled document a position in the training sequences."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", passing_rules),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_copies),
    ("source_mix", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing after each."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
