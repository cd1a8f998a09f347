"""Raw documents to packed training sequences, in stages that are stored one after another.

Each stage takes the documents that the one before it kept and returns the same columns; the
last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.exact_dedup import exact_duplicates
from kassa.llm.near_dedup import near_duplicates
from kassa.llm.packing import pack
from kassa.llm.quality_rules import judge_quality
from kassa.llm.queries import table, vocabulary
from kassa.llm.secrets import learn_formats, redact_secrets
from kassa.llm.storage import store


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` stored with a number of its own for every row, and the name of that column.

    Ids may be missing or repeated, so decisions are carried by this number.
    """
    row = "row".ljust(1 + max(map(len, docs.columns)), "_")  # longer than any other name
    return store(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents"), row


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows, row = _numbered(docs)
    judged = judge_quality(rows.select(F.col(row).alias("doc_id"), "text", "lang", "source"))
    kept = judged.where("kept").select(F.col("doc_id").alias(row))
    return rows.join(kept, row, "left_semi").drop(row)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text: the one with the largest id."""
    rows, row = _numbered(docs)
    judged = exact_duplicates(rows.select(F.struct("doc_id", row).alias("doc_id"), "text"))
    kept = judged.where("kept").select(F.col("doc_id")[row].alias(row))
    return rows.join(kept, row, "left_semi").drop(row)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles or more: the one
    with the smallest id."""
    rows, row = _numbered(docs)
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"))
    named = groups.select(F.col("doc_id").alias(row), "component_id").join(rows.select(row, "doc_id"), row)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    kept = named.groupBy("component_id").agg(first[row].alias(row)).select(row)
    return rows.join(kept, row, "left_semi").drop(row)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every credential."""
    return redact_secrets(docs, learn_formats(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 4096 tokens."""
    return pack(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("secrets", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
