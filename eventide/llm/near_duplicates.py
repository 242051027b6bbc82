"""Groups of documents whose SimHash fingerprints differ in few bits.

Fingerprints are compared in BK-trees, whose children are keyed by their Hamming
distance to the parent, so a search follows only edges within the radius. No tree
holds the whole corpus: a fingerprint is cut into eight blocks of eight bits, and
two that differ in at most two bits agree on six of the blocks at least. Each
choice of six blocks and their value is a shard with a tree of its own. Its members
differ in 16 bits only, so a tree has at most 65,536 nodes at any corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import smallest_members
from eventide.llm.storage import store

BLOCKS, BLOCK_BITS = 8, 8
MAX_RADIUS = BLOCKS - 6


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. A bit is set if it is set in more than half of the XXH64 values of the
    shingles, repeats included. Fewer words than a shingle count as one shingle; a
    text without words, or a null one, has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(line, seed)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate([[0], ends[:-1]])
        digest = xxhash.xxh64_intdigest
        hashes = [digest(line[a:b], seed)
                  for a, b in zip(starts.tolist(), (ends[shingle - 1:] - 1).tolist())]
    set_in = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        bits = np.unpackbits(np.array(hashes[i:i + 65536], ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        set_in += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_in * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed 64-bit) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int64())],
                                  ["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        run, "doc_id long, fingerprint long")


class Trees:
    """A BK-tree for each group of distinct fingerprints, built and searched together.

    ``groups`` numbers the group of each fingerprint; equal numbers stand together.
    """

    def __init__(self, points: np.ndarray, groups: np.ndarray):
        self.points = points
        first = np.concatenate([[True], groups[1:] != groups[:-1]])
        self.root = np.flatnonzero(first)[np.cumsum(first) - 1]
        # (parent, distance) of each edge as one number, sorted, and its child
        self._edges, self._children = np.empty(0, np.int64), np.empty(0, np.int64)
        edges, children = [], []
        left = np.flatnonzero(~first)
        at = self.root[left]
        while len(left):
            edge = at * 65 + np.bitwise_count(points[at] ^ points[left])
            new, places = np.unique(edge, return_index=True)
            edges.append(new)
            children.append(left[places])
            at = left[places][np.searchsorted(new, edge)]
            keep = at != left
            left, at = left[keep], at[keep]
        if edges:
            self._edges, self._children = np.concatenate(edges), np.concatenate(children)
            order = np.argsort(self._edges)
            self._edges, self._children = self._edges[order], self._children[order]

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, neighbour) of places in ``points`` at most ``radius`` bits apart."""
        at, found = self.root[queries], []
        while len(queries):
            distance = np.bitwise_count(self.points[at] ^ self.points[queries]).astype(np.int64)
            near = distance <= radius
            found.append((queries[near], at[near]))
            low = np.searchsorted(self._edges, at * 65 + np.maximum(distance - radius, 1))
            high = np.searchsorted(self._edges, at * 65 + np.minimum(distance + radius, 64), "right")
            n = high - low
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            queries, at = np.repeat(queries, n), self._children[np.repeat(low, n) + step]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (queries, queries)


def _stars(points: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each fingerprint to one of its connected group, at most one each."""
    trees, label = Trees(points, groups), np.arange(len(points))
    pairs = [trees.within(np.arange(i, min(i + 4096, len(points))), radius)
             for i in range(0, len(points), 4096)]
    a, b = (np.concatenate(x) for x in zip(*pairs))
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (label == before).all():
            break
    linked = label != np.arange(len(points))
    return points[linked], points[label[linked]]


def links(prints: DataFrame, radius: int = 2, column: str = "fingerprint") -> DataFrame:
    """Links ``a``, ``b`` that connect exactly the fingerprints at most ``radius`` bits apart.

    The links span each connected group without naming all of its pairs.
    """
    if radius > MAX_RADIUS:
        raise ValueError(f"the shards are complete up to a radius of {MAX_RADIUS}")
    value = F.col("a")
    shards = []
    for number, free in enumerate(combinations(range(BLOCKS), MAX_RADIUS)):
        mask = sum(0xFF << BLOCK_BITS * b for b in range(BLOCKS) if b not in free)
        shards.append(F.struct(F.lit(number).alias("choice"), value.bitwiseAND(
            F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("blocks")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            held = rows if held is None else np.concatenate([held, rows], axis=1)
            # the last shard may go on in the next batch
            last = (held[:2] == held[:2, -1:]).all(axis=0)
            yield from found(held[:, ~last])
            held = held[:, last]
        if held is not None:
            yield from found(held)

    def found(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if rows.shape[1] < 2:
            return
        same = (rows[:2, 1:] == rows[:2, :-1]).all(axis=0)
        shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        group = np.concatenate([[0], np.cumsum(~same)])[shared]
        if len(group):
            a, b = _stars(rows[2, shared].view(np.uint64), group, radius)
            yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (prints.select(F.col(column).alias("a")).distinct()
            .select("a", F.explode(F.array(*shards)).alias("shard"))
            .select("shard.choice", "shard.blocks", "a")
            .withColumn("choice", F.col("choice").cast("long"))
            .repartition("choice", "blocks").sortWithinPartitions("choice", "blocks")
            .mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, and
    grouped along such links; ``component_id`` is the smallest id of the group. Texts
    without words have fingerprint zero and are linked like any other. A null id is
    never the smallest unless the group has no other. Repeated rows are all returned.
    """
    prints = store(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    groups = smallest_members(links(prints, radius))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    named = (first.join(groups, F.col("fingerprint") == F.col("node"), "left")
             .select("fingerprint", "first", F.coalesce("smallest", "fingerprint").alias("group")))
    named = store(named, "fingerprint-groups")
    ids = named.groupBy("group").agg(F.min("first").alias("component_id"))
    by_print = named.join(ids, "group").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")
