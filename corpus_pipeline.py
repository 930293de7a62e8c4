"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents that go on,
with their columns; the last returns the packed pieces.  Between stages the
documents are written to the shared folder, so a lost executor repeats no
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boroughlens import session
from boroughlens.llm import exact_dedup, packing, quality, simhash, substring_dedup
from boroughlens.llm.queries import word_tokenizer
from boroughlens.llm.storage import land


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and the compression limits."""
    return quality.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long passages that repeat across the corpus."""
    return substring_dedup.cut_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, placed in training sequences."""
    return packing.pack_documents(docs, word_tokenizer(), with_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("substring dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder`."""
    docs = session.prepare(spark).read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
