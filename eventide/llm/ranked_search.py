"""Ranked search: the documents that fit each of many queries best.

Documents are searched in segments. For a query, the short posting lists of a segment are
summed into accumulators first. These then act as one more list, with a bound of its own,
when the long lists are read document by document: only documents that the lists with high
bounds name are looked at, and the other lists are searched for these alone, skipping the
rest. Every segment gives its best documents, and the best of these win.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.encoding import slices
from eventide.llm.storage import store
from eventide.llm.terms import LETTERS_AND_DIGITS, counted, terms_of

TOP = 10
# Queries that are sent to every task at once; further ones follow in further passes.
BLOCK_CHARS = 16 << 20
SEGMENT_POSTINGS = 2 << 20
SHORT_POSTINGS = 2048  # lists that are summed first have so many postings in all
STRIDE = 4096  # documents that are looked at together
_NO_ID = -(1 << 63)  # stands for a null document id, the smallest


class Queries(NamedTuple):
    """Queries with numbers for the terms that occur in any of them."""

    ids: list
    words: pa.Array  # all terms
    terms: list[np.ndarray]  # the terms of each query, once each


def _query_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[Queries]:
    """Parts of the queries of bounded size; rows that repeat count once."""
    def block(rows: list) -> Queries:
        found = terms_of(pa.array([text for _, text in rows], pa.string()), LETTERS_AND_DIGITS)
        cuts = np.searchsorted(found.row, np.arange(1, len(rows)))
        return Queries([i for i, _ in rows], found.words, [np.unique(w) for w in np.split(found.word, cuts)])

    rows, held = [], 0
    for row in items.select(id_col, text_col).distinct().toLocalIterator():
        rows.append(tuple(row))
        held += len(row[1] or "")
        if held > BLOCK_CHARS:
            yield block(rows)
            rows, held = [], 0
    if rows:
        yield block(rows)


def _postings(docs: DataFrame, words: pa.Array) -> DataFrame:
    """Documents with any term: ``doc_id``, ``size`` (terms with repeats) and what they have
    of ``words``: places in ``words`` and how often each occurs."""
    sent = docs.sparkSession.sparkContext.broadcast(words)  # terms of one block of queries

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 1):
                found = terms_of(rows.column(1), LETTERS_AND_DIGITS)
                sizes = np.bincount(found.row, minlength=len(rows))
                known = pc.fill_null(pc.index_in(found.words, sent.value), -1).to_numpy()[found.word]
                total = max(len(sent.value), 1)
                own, times = counted((found.row * total + known)[known >= 0])
                row, term = np.divmod(own, total)
                offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(rows)))])
                yield pa.record_batch(
                    [rows.column(0), pa.array(sizes),
                     *[pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x, pa.int32()))
                       for x in (term, times)]],
                    ["doc_id", "size", "terms", "times"]).filter(pa.array(sizes > 0))

    return docs.mapInArrow(run, "doc_id long, size long, terms array<int>, times array<int>")


def _frequencies(postings: DataFrame, total: int) -> np.ndarray:
    """The number of documents that hold each of ``total`` terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(total, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=total)
        term = np.flatnonzero(held)
        yield pa.record_batch([pa.array(term), pa.array(held[term])], ["term", "documents"])

    found = (postings.select("terms").mapInArrow(run, "term long, documents long")
             .groupBy("term").agg(F.sum("documents").alias("documents")).toArrow())  # a row per term of the queries
    out = np.zeros(total, np.int64)
    out[found["term"].to_numpy()] = found["documents"].to_numpy()
    return out


class Corpus(NamedTuple):
    documents: int  # those with any term
    terms: int  # with repeats
    weights: np.ndarray  # of each term of the queries

    def impacts(self, sizes: np.ndarray, times: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """What a term that occurs so often adds to the score of a document of this size."""
        length = 10 + 90 * sizes * self.documents // self.terms
        return self.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length))


class Best:
    """The best documents of one query so far."""

    def __init__(self, top: int):
        self._top = top
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """A lower score can't be among the best."""
        return int(self.scores[-1]) if len(self.scores) == self._top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort([ids, -scores])[:self._top]
        self.scores, self.ids = scores[order], ids[order]


class Segment:
    """An inverted index over some documents."""

    def __init__(self, batches: list[pa.RecordBatch], corpus: Corpus):
        rows = pa.Table.from_batches(batches).combine_chunks()
        lists = rows["terms"].combine_chunks()
        held = np.diff(lists.offsets.to_numpy())
        terms = lists.flatten().to_numpy()
        impacts = corpus.impacts(np.repeat(rows["size"].to_numpy(), held),
                                 rows["times"].combine_chunks().flatten().to_numpy().astype(np.int64), terms)
        order = np.argsort(terms, kind="stable")
        self.ids = pc.fill_null(rows["doc_id"], _NO_ID).to_numpy()
        self.documents = np.repeat(np.arange(len(held)), held)[order]
        self.impacts = impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(corpus.weights) + 1))

    def search(self, query: np.ndarray, best: Best) -> None:
        """Add what this segment has for a query."""
        spans = [(self.starts[t], self.starts[t + 1]) for t in query]
        lists = sorted((b - a, a, b) for a, b in spans if b > a)
        many = int(np.searchsorted(np.cumsum([n for n, *_ in lists]), SHORT_POSTINGS, "right"))
        short, long = lists[:many], lists[many:]
        iterators = [(int(self.impacts[a:b].max()), self.documents[a:b], self.impacts[a:b]) for _, a, b in long]
        if short:
            documents, at = np.unique(np.concatenate([self.documents[a:b] for _, a, b in short]), return_inverse=True)
            sums = np.zeros(len(documents), np.int64)
            np.add.at(sums, at, np.concatenate([self.impacts[a:b] for _, a, b in short]))
            iterators.append((int(sums.max()), documents, sums))
        iterators.sort(key=lambda x: x[0])
        bounds = np.cumsum([0] + [bound for bound, *_ in iterators])  # of all lists before each
        for first in range(0, len(self.ids), STRIDE):
            # Documents that only the lists before this one name can't reach the best.
            needed = int(np.searchsorted(bounds, best.least)) - 1
            if needed >= len(iterators):
                return
            scores = np.zeros(min(STRIDE, len(self.ids) - first), np.int64)
            for _, documents, impacts in iterators[needed:]:
                a, b = np.searchsorted(documents, (first, first + len(scores)))
                scores[documents[a:b] - first] += impacts[a:b]
            open_ = np.flatnonzero(scores)
            for k in range(needed - 1, -1, -1):
                open_ = open_[scores[open_] + bounds[k + 1] >= best.least]
                _, documents, impacts = iterators[k]
                at = np.minimum(np.searchsorted(documents, open_ + first), len(documents) - 1)
                scores[open_] += np.where(documents[at] == open_ + first, impacts[at], 0)
            open_ = open_[scores[open_] >= best.least]
            best.add(scores[open_], self.ids[open_ + first])


def search(docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` documents for the text of each item, best first.

    Columns: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, always above 0. A score
    sums the item's terms, once each: rare terms weigh more, repeats add less and less, and long
    documents need more of them. Equal scores stand in the order of the ids, a null id first.
    Items without terms, or whose terms no document has, give no rows; items that are equal in
    id and text count once. Repeated documents have a place each.
    """
    spark = docs.sparkSession
    kind = items.schema[item_id].dataType.simpleString()
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    out = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for queries in _query_blocks(items, item_id, item_text):
        postings = store(_postings(texts, queries.words), "postings")
        documents, terms = postings.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
        if documents:
            out = out.union(_answers(postings, queries, documents, terms, top, kind))
    return out


def _answers(postings: DataFrame, queries: Queries, documents: int, terms: int, top: int, kind: str) -> DataFrame:
    spark = postings.sparkSession
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
               for n in _frequencies(postings, len(queries.words)).tolist()]
    sent = spark.sparkContext.broadcast((Corpus(documents, terms, np.array(weights, np.int64)), queries.terms))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, wanted = sent.value
        best = [Best(top) for _ in wanted]
        for rows in _segments(batches):
            segment = Segment(rows, corpus)
            for query, own in zip(wanted, best):
                segment.search(query, own)
        number = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        ids = np.concatenate([b.ids for b in best])
        yield pa.record_batch([pa.array(number), pa.array(ids, mask=ids == _NO_ID),
                               pa.array(np.concatenate([b.scores for b in best]))], ["item", "doc_id", "score"])

    found = postings.mapInArrow(run, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_first())
    names = spark.createDataFrame([*enumerate(queries.ids)], f"item long, item_id {kind}")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(F.broadcast(names), "item")  # one row per query of the block
            .select("item_id", "rank", "doc_id", "score"))


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Consecutive batches with a bounded number of postings."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column(2).flatten())
        if size >= SEGMENT_POSTINGS:
            yield held
            held, size = [], 0
    if size:
        yield held
