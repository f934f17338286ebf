"""One query per operator: read its tables, apply it to every row, return a digest of the result.

Each function takes the session and the folder of the Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import scratch_path
from ..tables import read_table
from . import (
    bpe, collocations, cover_tree, curve_shards, decontamination, lexical_search, quality, simhash, token_files, toxicity, warc,
    weighted_sampling, wrappers,
)

END_ID = 2  #: token id behind each document in token files
SHARDS = 16


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document how many of its words lie in benchmark passages, and whose passages they are."""
    matches = decontamination.benchmark_matches(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["first"])
    return matches.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "longest")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    encoded = bpe.encode_documents(read_table(spark, tables_dir, "documents"), bpe.read_tokenizer())
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files and read back where each one's ids lie."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, bpe.read_tokenizer(), END_ID)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back what each record holds."""
    path = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    pages = warc.read_archives(spark, path)
    return pages.select(
        "page_id", F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        "payload_digest", "record_type", "refers_to", "url")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 16 shards along a curve through language, source and size, as many in each."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = curve_shards.curve_shards(documents, "doc_id", ["lang", "source", "size"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document with a scorer that is fitted on the votes of heuristics."""
    documents = read_table(spark, tables_dir, "documents")
    scores = quality.quality_scores(documents, quality.fit_scorer(documents))
    return scores.withColumn("kept", F.col("score") >= quality.KEPT_SCORE)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the toxicity of every document with terms and weights learned from four fifths of the labels."""
    documents = read_table(spark, tables_dir, "documents")
    scores = toxicity.toxicity_scores(documents, toxicity.learn(documents, read_table(spark, tables_dir, "labels")))
    return scores.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and see how alike it stays to an edited version, and is to the next document."""
    return weighted_sampling.edit_likeness(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return wrappers.extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of near-duplicates of every embedding, the group it belongs to, and whether it stands for that group."""
    linked = cover_tree.near_vectors(read_table(spark, tables_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def language_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most firmly."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by their rare words."""
    return lexical_search.ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
