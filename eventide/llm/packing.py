"""Packing of documents into training sequences of fixed length.

Documents are laid end to end and the line of tokens is cut every ``length``
tokens, so only the last sequence needs padding. Where a document begins on that
line follows from two passes: each partition counts its tokens, and running sums
over these totals, one row per partition, give every partition its offset.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.encoding import encoder, slices
from eventide.llm.storage import store

SEQUENCE_TOKENS = 4096


def tokenize(docs: DataFrame, vocabulary: str, end_id: int, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Ids of each document and an end id, with the tokens before it in its partition.

    Columns: ``doc_id``, ``part``, ``before``, ``n_tokens``, ``ids`` (little-endian
    unsigned 32-bit integers). A null or empty text has the end id alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, 1):
                ids = encoder(vocabulary).encode(rows.column(1), end_id)
                counts = [n // 4 for n in pc.binary_length(ids).to_pylist()]
                starts = []
                for n in counts:
                    starts.append(before)
                    before += n
                yield pa.record_batch(
                    [rows.column(0), pa.array([part] * len(counts), pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(counts, pa.int64()), ids],
                    ["doc_id", "part", "before", "n_tokens", "ids"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        run, "doc_id long, part int, before long, n_tokens long, ids binary")


def pack(docs: DataFrame, vocabulary: str, end_id: int, length: int = SEQUENCE_TOKENS,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents, one row per document and sequence that it touches.

    Columns: ``doc_id``, ``start`` (its document's tokens before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the sequence)
    and ``ids``. A document that crosses the end of a sequence has a piece on
    either side. Repeated documents are packed once for each row; an empty table
    gives no pieces.
    """
    tokens = store(tokenize(docs, vocabulary, end_id, id_col, text_col), "packed-tokens")
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    offsets = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total"))
                            .alias("part_start"))
    first = F.col("part_start") + F.col("before")
    last = first + F.col("n_tokens") - 1
    pieces = (tokens.join(F.broadcast(offsets), "part")  # one row per input partition
              .withColumn("first", first)
              .withColumn("sequence_id", F.explode(F.sequence(
                  F.floor(first / length), F.floor(last / length)))))
    begin = F.greatest(F.col("first"), F.col("sequence_id") * length)
    stop = F.least(F.col("first") + F.col("n_tokens"), (F.col("sequence_id") + 1) * length)
    start = begin - F.col("first")
    return pieces.select(
        "doc_id", start.alias("start"), (stop - begin).alias("length"),
        F.col("n_tokens").alias("doc_tokens"), "sequence_id",
        (begin - F.col("sequence_id") * length).alias("offset"),
        F.col("ids").substr((start * 4 + 1).cast("int"), ((stop - begin) * 4).cast("int"))
        .alias("ids"))


def sequences(pieces: DataFrame, pad_id: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Whole sequences of exactly ``length`` ids; ``pad_id`` fills up the last one.

    Columns: ``sequence_id``, ``ids`` (as in the pieces), ``n_tokens`` without padding.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most ``length`` pieces
    joined = F.aggregate(parts, F.lit(b""), lambda done, p: F.concat(done, p["ids"]))
    padding = F.lit(pad_id.to_bytes(4, "little") * length)
    return (pieces.groupBy("sequence_id").agg(joined.alias("ids"), F.sum("length").alias("n_tokens"))
            .select("sequence_id", F.concat("ids", padding).substr(1, 4 * length).alias("ids"),
                    "n_tokens"))
