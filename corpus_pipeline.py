"""From raw documents to packed training sequences, as stages that each read what the one before wrote.

``run(spark, tables_dir)`` reads ``documents`` (and ``labels``, for toxicity)
below ``tables_dir``. Every stage's result is written as Parquet below the
session's checkpoint folder, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.exact_dedup import drop_exact_duplicates
from auditlake.llm.jobs import TOKENIZER, TOXIC_SCORE, held_out
from auditlake.llm.mixing import mixed_documents
from auditlake.llm.packing import pack, token_pieces
from auditlake.llm.simhash import keep_one_of_each_group
from auditlake.llm.toxicity import score_texts, train
from auditlake.session import new_workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier does not call toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = train(docs, labels, ~held_out())
    return score_texts(docs, model).where(F.col("toxicity") < TOXIC_SCORE).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the largest doc_id, of each group of equal texts."""
    return drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as the mix takes them: parts of some, repeats of others."""
    return mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of the documents and their places in training sequences."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order; returns the packed pieces."""
    folder = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
