"""The corpus operators with production parameters, each over its whole table.

Each function takes the session and the folder of the tables and returns one row
per document, piece or page; long contents are reduced to checksums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    bin_packing,
    decontamination,
    fertility,
    license_scan,
    near_duplicates,
    packing,
    ranked_search,
    sharding,
    source_audit,
    token_files,
    toxicity,
    url_rules,
)
from eventide.llm import personal_data as personal_data_spans
from eventide.llm.encoding import vocabulary_path
from eventide.session import new_work_dir
from eventide.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the corpus."""
    return read_table(spark, folder, "documents")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in training sequences of 4096 tokens."""
    pieces = packing.pack(documents(spark, folder), vocabulary_path("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as read back from the token files written from them."""
    files = token_files.write_token_files(
        documents(spark, folder), new_work_dir(spark, "token-files"),
        vocabulary_path("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    found = near_duplicates.near_duplicates(documents(spark, folder), shingle=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes in the order of document ids."""
    rows = documents(spark, folder).select(
        "doc_id", sharding.text_bytes("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.balanced_shards(rows, order="doc_id", size="size", shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return license_scan.scan_licenses(documents(spark, folder))


# Sites and languages to keep or leave out: host, then the beginning of the path.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by its address."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like clean text of their language."""
    found = fertility.judge_quality(documents(spark, folder), vocabulary_path("piece_bpe_32k.model"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "chars_per_token", "byte_share", "entropy")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return decontamination.contaminated(documents(spark, folder), read_table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by kind and place."""
    spans = personal_data_spans.find_personal_data(documents(spark, folder))
    kinds = personal_data_spans.KINDS
    number = F.array_position(F.array(*map(F.lit, personal_data_spans.ALL_KINDS)), F.col("kind"))
    named = F.struct(number.alias("number"), "start", "stop", "kind")

    def listed(which: Column) -> Column:
        found = F.array_sort(F.collect_list(F.when(which, named)))
        return F.array_join(F.transform(found, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["stop"])), ",")

    counts = [F.count_if(F.col("base") & (F.col("kind") == k)).alias(f"n_{k}") for k in kinds]
    return spans.groupBy("row", "doc_id").agg(
        *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.col("kind").isNotNull()).alias("spans")).drop("row")


def _held_out(doc_id: str) -> Column:
    """A fifth of the documents, never trained on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    """Trained on the labelled documents that are not held out."""
    labels = read_table(spark, folder, "labels").where(~_held_out("doc_id"))
    return toxicity.train(documents(spark, folder), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = documents(spark, folder).select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, folder))
    return scored.select("doc_id", F.coalesce(_held_out("doc_id"), F.lit(False)).alias("held_out"),
                         F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def search_results(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return ranked_search.search(documents(spark, folder), read_table(spark, folder, "benchmark"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that mark each of them."""
    return source_audit.audit_sources(documents(spark, folder))


def packed_whole_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in sequences of 2048 tokens; only longer ones are cut."""
    pieces = bin_packing.document_pieces(documents(spark, folder), vocabulary_path("byte_bpe_50k.json"), end_id=0)
    rows = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return bin_packing.pack(rows).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
