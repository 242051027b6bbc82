"""Prepares a corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the one before has kept and returns a table. All
stages but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import decontamination, near_duplicates, packing, personal_data, queries, toxicity
from eventide.llm.encoding import vocabulary_path
from eventide.llm.storage import free_name, numbered
from eventide.session import new_work_dir
from eventide.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not; null and empty texts stay."""
    name = free_name(docs, "toxicity")
    scored = toxicity.score(docs, queries.toxicity_model(spark, sf_dir), name=name)
    return scored.where(F.col(name) < 0.5).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Rows are told apart by a number of their own, so null and repeated ids do no harm. Texts
    without words are copies of each other.
    """
    rows, number = numbered(docs, "row_number")
    groups = near_duplicates.near_duplicates(rows, shingle=3, radius=2, id_col=number)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(number))
    return rows.join(copies, number, "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold items of the benchmark, whatever their ids."""
    rows, number = numbered(docs, "row_number")
    found = decontamination.contaminated(rows, read_table(spark, sf_dir, "benchmark"), id_col=number)
    held = found.select(F.col("doc_id").alias(number)).distinct()
    return rows.join(held, number, "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and secrets in the texts."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in training sequences of 4096 tokens, with their token ids."""
    return packing.pack(docs, vocabulary_path("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_copies),
    ("decontamination", without_benchmark),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
