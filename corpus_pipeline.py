"""From raw documents to training sequences.

Every stage works on what the one before kept; between stages the documents are
written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import decontamination, line_quality, line_templates, packing, set_sketch
from ledgerwatch.llm.queries import table
from ledgerwatch.llm.storage import stored
from ledgerwatch.llm.tokens import default_tokenizer


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of bad quality."""
    return line_quality.keep_good(docs, table(spark, sf_dir, "labels"))


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that recur across documents, and documents of which nothing is left."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    cleaned = line_templates.drop_recurring_lines(docs.select("doc_id", "text", others))
    left = cleaned.where("dropped_lines < lines or dropped_lines = 0")
    left = left.select(*[F.col("others")[c].alias(c) if c != "text" else F.col("text") for c in docs.columns])
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return set_sketch.keep_one_of_each(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into training sequences."""
    return packing.pack_sequences(docs, default_tokenizer())


STAGES = [
    ("quality", good_documents),
    ("line_dedup", own_lines),
    ("near_dedup", distinct_documents),
    ("decontamination", unseen_documents),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
