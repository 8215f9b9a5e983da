"""The corpus jobs over the tables ``documents``, ``pages``, ``labels``, ``benchmark`` and ``embeddings``.

Each function takes the session and the folder of the tables, runs one
operator over the whole table and returns one row per document, page or vector (or
piece of one); phrases come as one ranking per language. The operators themselves return texts, spans and files; the
jobs add lengths and digests, which are small enough to compare and store.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.centroids import cluster_vectors
from auditlake.llm.decontamination import benchmark_hits
from auditlake.llm.exact_dedup import exact_duplicates
from auditlake.llm.html_text import extract_main_text
from auditlake.llm.mixing import mix_counts
from auditlake.llm.packing import pack, token_pieces
from auditlake.llm.phrases import top_phrases
from auditlake.llm.quality import quality_verdicts
from auditlake.llm.sharding import balanced_shards
from auditlake.llm.simhash import near_duplicate_groups
from auditlake.llm.substring_dedup import repeated_passages
from auditlake.llm.toxicity import score_texts, train
from auditlake.llm.warc import read_archives, write_archives
from auditlake.session import new_workspace

SHARDS = 8
TOXIC_SCORE = 0.3
TOKENIZER = "word_bpe_49k.json"
ARCHIVE_DATE = "2026-01-01T00:00:00Z"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of eight contiguous shards of nearly equal bytes."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    order = [F.asc_nulls_last("doc_id"), F.col("text_crc32"), F.col("size")]
    return balanced_shards(docs, SHARDS, F.col("size"), order).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts (but for the case of A-Z); the largest doc_id of a group stays."""
    return exact_duplicates(_table(spark, tables_dir, "documents"), keep="largest")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id it links to, directly or through others."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces and their places in packed sequences of at most 2048 tokens."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = pack(token_pieces(_table(spark, tables_dir, "documents"), tokenizer_file))
    return pieces.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def mixed_document_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by target weights takes."""
    return mix_counts(_table(spark, tables_dir, "documents"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extract_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to web archives in a new folder and lists what the archives hold of each page."""
    path = f"{new_workspace(spark, 'archives')}/warc"
    write_archives(_table(spark, tables_dir, "pages"), path, ARCHIVE_DATE)
    records, revisit = read_archives(spark, path), F.col("kind") == "revisit"
    stated = F.regexp_extract("http_head", r"Content-Length: (\d+)", 1)
    id_of = lambda field: F.nullif(F.col("fields")[field], F.lit("")).cast("long")
    return records.select(
        id_of("Page-ID").alias("page_id"),
        F.when(revisit, F.nullif(stated, F.lit("")).cast("long")).otherwise(F.length("payload")).alias("payload_bytes"),
        F.when(revisit, F.substring_index(F.col("fields")["WARC-Payload-Digest"], ":", -1)).otherwise(F.sha1("payload")).alias("payload_digest"),
        F.col("kind").alias("record_type"),
        id_of("Refers-To-Page-ID").alias("refers_to"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document and whether it passes the quality rules of its language and source."""
    return quality_verdicts(_table(spark, tables_dir, "documents"))


def held_out(doc_id: str = "doc_id"):
    """A quarter of the documents, by a checksum of their identifiers, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of three quarters of them."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    scored = score_texts(docs.select("doc_id", "text"), train(docs, labels, ~held_out()))
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses because an earlier document has the same 50 words in a row."""
    kept = F.when(F.col("n_removed") == 0, F.col("words_sha256")).otherwise(F.sha2("kept_text", 256))
    return repeated_passages(_table(spark, tables_dir, "documents")).select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages that benchmark items have too, and how many items those are."""
    hits = benchmark_hits(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return hits.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return top_phrases(_table(spark, tables_dir, "documents"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every complete vector, with its squared distance to the cluster's centroid."""
    return cluster_vectors(_table(spark, tables_dir, "embeddings"))
