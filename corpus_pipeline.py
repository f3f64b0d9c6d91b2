"""Prepare a document corpus for language-model training, stage by stage.

Low-quality documents go, exact copies are reduced to one, then near copies; the
rest is put into the order of a mix of its sources and encoded.  Every stage takes
``(spark, docs, folder)``, where ``folder`` holds the tables that belong to the
documents, and works on all that the stage before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge.llm import exact_dedup, mixing, pieces, quality, simhash
from folioforge.llm.storage import rows_at_once, stored
from folioforge.session import fresh_folder
from folioforge.sources.tables import read_table

# Texts that a task hands to its Python worker at a time while encoding.
TEXTS_AT_ONCE = 500


def classify_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like those labelled good."""
    return quality.keep_good(docs, read_table(spark, folder, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with near fingerprints."""
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with ``mix_position``: the order in which training should see them."""
    return mixing.in_mix_order(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, mix_position, pieces``: the vocabulary pieces of each document and its place in the mix."""
    # The place travels as part of the id, because encoding returns rows in any order.
    placed = docs.select(F.struct("doc_id", "mix_position").alias("doc_id"), "text")
    encoded = pieces.encode(placed, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    with rows_at_once(spark, TEXTS_AT_ONCE):
        return stored(encoded.select("doc_id.*", "pieces"), "encoded-texts")


STAGES = [
    ("quality", classify_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read back."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
