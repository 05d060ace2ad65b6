"""Corpus jobs over a folder of tables: each takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import (
    chat_trees,
    decontamination,
    embedding_links,
    hash_ring,
    line_quality,
    line_templates,
    merkle_manifest,
    packing,
    set_sketch,
    spelling,
    token_planes,
    token_scan,
    web_archive,
)
from ledgerwatch.llm.tokens import default_tokenizer

SHARDS = 16


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its boilerplate lines, and how many those were."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs)


def token_plane_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token ids and list them from the files."""
    files = token_planes.write_planes(table(spark, tables_dir, "documents"), default_tokenizer())
    return token_planes.read_planes(files).select("doc_id", "start", "n_tokens", token_planes.crc32_of("ids"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label that are nearly the same."""
    return embedding_links.link_embeddings(table(spark, tables_dir, "embeddings"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, counted in flat token files."""
    files = token_scan.write_flat(table(spark, tables_dir, "documents"), default_tokenizer())
    return token_scan.name_documents(token_scan.scan_separators(files), files)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    pieces = packing.pack_sequences(table(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", token_planes.crc32_of("ids"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread all documents over 16 shards with equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = hash_ring.assign_shards(docs, ["doc_id"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, equal ones once, and list the records from the archives."""
    packages = web_archive.write_archives(table(spark, tables_dir, "pages"))
    return web_archive.read_archives(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the ids is held out from training."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = lambda c: F.crc32(F.col(c).cast("string").cast("binary")) % 4 == 2
    model = line_quality.train_quality(docs, table(spark, tables_dir, "labels").where(~held_out("doc_id")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), line_quality.quality_score(model, docs["text"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= line_quality.THRESHOLD).cast("int"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the benchmark items that occur in it."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, table(spark, tables_dir, "benchmark"))
    items = found.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("overlap").alias("overlap"))
    listed = docs.select("doc_id").join(items, "doc_id", "left")
    return listed.select("doc_id", F.col("item_ids").isNotNull().alias("contaminated"), F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"), "overlap")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return set_sketch.similar_documents(table(spark, tables_dir, "documents"))


def conversation_trees(conversations: DataFrame) -> DataFrame:
    """Write conversations as prefix trees and describe each as read back from them."""
    tokenizer = chat_trees.lossless_tokenizer()
    return chat_trees.digest_conversations(chat_trees.read_trees(*chat_trees.build_trees(conversations, tokenizer), tokenizer))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Frequent words of all documents, with the more frequent spelling that each is a variant of."""
    return spelling.spelling_variants(spelling.frequent_words(docs)).select("word", "form", "root", "n", "n_near", "form_n")


def checked_manifest(docs: DataFrame) -> DataFrame:
    """Merkle tree over documents by source, and whether the ``received_text`` of each belongs to it."""
    columns = ["doc_id", "source", "lang", "n_chars"]
    rows = docs.select(
        F.col("doc_id").alias("key"), F.col("source").alias("group"),
        merkle_manifest.row_digest([*columns, "text"]).alias("leaf"), merkle_manifest.row_digest([*columns, "received_text"]).alias("received"),
    )
    proven = merkle_manifest.prove_rows(rows).withColumnRenamed("key", "doc_id")
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
