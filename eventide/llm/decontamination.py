"""Finds passages of benchmark items in documents.

A document is read in windows of an item's length, and each window is compared with the
item by the word runs that they have in common. These are counted for all windows at once,
so the best one is found wherever it begins and in whatever order it has the item's parts.
An item is only looked for in documents that have enough of its word runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE = 5  # words
SIMILARITY = 0.8
# Items that are sent to every task at once; further ones follow in further passes.
BLOCK_CHARS = 64 << 20

_WORD = re.compile(r"[^\W_]+")


def words_of(text: str | None) -> list[str]:
    """Letters and digits in runs, in lower case."""
    return _WORD.findall((text or "").lower())


def shingle_hashes(words: list[str], size: int, known: dict[str, int]) -> np.ndarray:
    """Hashes of all runs of ``size`` words; ``known`` remembers the hashes of words."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    for word in set(words).difference(known):
        known[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
    each = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = (out ^ each[i:i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


class Index(NamedTuple):
    """Benchmark items of one shingle size, found by word run."""

    size: int  # words in a shingle
    ids: list
    lengths: np.ndarray  # shingles of each item
    runs: np.ndarray  # sorted hashes of each item's different word runs ...
    owners: np.ndarray  # ... the item of each ...
    times: np.ndarray  # ... and how often it occurs there


def build_index(items: list[tuple[object, list[str]]], size: int) -> Index:
    known: dict[str, int] = {}
    shingles = [shingle_hashes(words, size, known) for _, words in items]
    runs, times = zip(*[np.unique(s, return_counts=True) for s in shingles])
    owners = np.repeat(np.arange(len(items)), [len(r) for r in runs])
    runs, times = np.concatenate(runs), np.concatenate(times)
    order = np.argsort(runs, kind="stable")
    return Index(size, [i for i, _ in items], np.array([len(s) for s in shingles]),
                 runs[order], owners[order], times[order])


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count says."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def best_window(places: np.ndarray, held: np.ndarray, times: np.ndarray, length: int,
                n_runs: int) -> tuple[int, int, float]:
    """First run, number of runs and similarity of the window that is most like an item.

    ``places`` has the places in the document of each word run of the item in turn, ``held``
    the number of places of each, ``times`` how often the item has it and ``length`` the
    item's number of runs. Windows at the end of the document's ``n_runs`` are shorter.
    The similarity is the share of common runs in all runs, each as often as it occurs.
    """
    times = np.repeat(times, held)
    # A run counts in a window unless the window has it as often as the item before this place.
    nth = _ranges(np.zeros_like(held), held)
    before = np.where(nth >= times, places[np.maximum(np.arange(len(places)) - times, 0)], -1)
    first = np.maximum(np.maximum(places - length, before) + 1, 0)
    common = np.cumsum(np.bincount(first, minlength=n_runs + 1) - np.bincount(places + 1, minlength=n_runs + 1))[:-1]
    sizes = np.minimum(length, n_runs - np.arange(n_runs))
    similarity = common / (length + sizes - common)
    best = int(similarity.argmax())
    return best, int(sizes[best]), float(similarity[best])


def find_items(words: list[str], index: Index, known: dict[str, int]) -> list[tuple]:
    """For each item found: its id, the best window's first word, its words and similarity."""
    hashes = shingle_hashes(words, index.size, known)
    low = np.searchsorted(index.runs, hashes)
    at = np.flatnonzero(index.runs[np.minimum(low, len(index.runs) - 1)] == hashes)
    if not len(at):
        return []
    at = at[np.argsort(hashes[at], kind="stable")]
    shared, first, held = np.unique(hashes[at], return_index=True, return_counts=True)
    low = np.searchsorted(index.runs, shared)
    n = np.searchsorted(index.runs, shared, "right") - low
    match, run = _ranges(low, n), np.repeat(np.arange(len(shared)), n)
    order = np.argsort(index.owners[match], kind="stable")
    match, run = match[order], run[order]
    items, begin = np.unique(index.owners[match], return_index=True)
    # No window has more of an item than the whole document.
    most = np.add.reduceat(np.minimum(held[run], index.times[match]), begin)
    end = np.append(begin[1:], len(match))
    found = []
    for k in np.flatnonzero(most / index.lengths[items] >= SIMILARITY).tolist():
        item, own = int(items[k]), run[begin[k]:end[k]]
        start, size, score = best_window(at[_ranges(first[own], held[own])], held[own],
                                         index.times[match[begin[k]:end[k]]], int(index.lengths[item]), len(hashes))
        if score >= SIMILARITY:
            found.append((index.ids[item], start, size + index.size - 1, score))
    return found


def _item_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[Index]]:
    """Indexes over parts of the benchmark, each of bounded size."""
    items: dict[int, list] = {}
    held = 0
    for row in benchmark.select(id_col, text_col).toLocalIterator():
        words = words_of(row[1])
        if words:
            items.setdefault(min(len(words), SHINGLE), []).append((row[0], words))
            held += len(row[1])
        if held > BLOCK_CHARS:
            yield [build_index(own, size) for size, own in items.items()]
            items, held = {}, 0
    if items:
        yield [build_index(own, size) for size, own in items.items()]


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document and benchmark item that it holds.

    Columns: ``doc_id``, ``item_id``, ``start`` and ``words`` of the passage that is most
    like the item, and ``similarity``, the weighted share of common runs of five words,
    0.8 at least. Items of fewer words are one run as a whole. Items and documents without
    words match nothing. Repeated documents give their rows again.
    """
    kinds = {c: d.schema[c].dataType.simpleString() for d, c in ((docs, id_col), (benchmark, item_id))}
    columns = (f"doc_id {kinds[id_col]}, item_id {kinds[item_id]}, start long, words long, "
               "similarity double")
    names = ["doc_id", "item_id", "start", "words", "similarity"]
    found = docs.sparkSession.createDataFrame([], columns)
    for indexes in _item_blocks(benchmark, item_id, item_text):
        sent = docs.sparkSession.sparkContext.broadcast(indexes)  # at most BLOCK_CHARS of items

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            known: dict[str, int] = {}
            for batch in batches:
                hits = []
                for doc_id, text in zip(*batch.columns):
                    words = words_of(text.as_py())
                    for index in sent.value:
                        hits += [(doc_id.as_py(), *hit) for hit in find_items(words, index, known)]
                    if len(known) > 500_000:
                        known.clear()
                if hits:
                    kinds = [batch.schema[0].type, None, pa.int64(), pa.int64(), pa.float64()]
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*hits), kinds)], names)

        found = found.union(docs.select(F.col(id_col), text_col).mapInArrow(run, columns))
    return found
