"""How far the sources of a language differ in the words that they use.

Two passes over the texts. The first counts exactly in how many documents each term occurs
and keeps the common ones. A minimal perfect hash numbers these without gaps: it is built in
shards by separate tasks and sent out with the terms themselves, since it gives any other
word a number too and only a look at the stored term tells. The second pass counts the kept
terms of each source in plain arrays by these numbers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.encoding import slices
from eventide.llm.storage import store
from eventide.llm.terms import LETTERS, counted, terms_of

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SHARD_TERMS = 50_000
# Bytes of terms that are sent to every task at once; further ones follow in further passes.
BLOCK_BYTES = 64 << 20
TERM_BYTES = 40  # of the perfect hash, for each term
HELD_COUNTS = 16 << 20  # counts that a task holds before it hands them on
SLICE_BYTES = 8 << 20
SHARD_SEED = 42  # of Spark's xxhash64
# Terms, and sources that are compared with all others, in one task.
GROUP_TERMS, GROUP_SOURCES = 1024, 256


def _hashes(words: Sequence[str], seed: int) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(seed)), np.uint64, len(words))


def perfect_levels(words: list[str]) -> tuple[list[np.ndarray], list[str]]:
    """A minimal perfect hash of different words, and the words in the order of their numbers.

    Every word has a place in the first level. Words that share one go on to the next level,
    where another hash deals them anew; the others keep theirs and are numbered in turn.
    """
    levels, order, left = [], [], list(words)
    while left:
        at = (_hashes(left, len(levels)) % np.uint64(2 * len(left))).astype(np.int64)
        alone = np.bincount(at, minlength=2 * len(left)) == 1
        levels.append(alone)
        own = np.flatnonzero(alone[at])
        order += [left[i] for i in own[np.argsort(at[own])].tolist()]
        left = [left[i] for i in np.flatnonzero(~alone[at]).tolist()]
    return levels, order


class Shard:
    """Numbers the terms of one shard, from ``first`` on."""

    def __init__(self, first: int, levels: list[np.ndarray], terms: pa.Array):
        self._levels, self._terms = levels, terms
        ends = np.cumsum([first] + [int(x.sum()) for x in levels])
        self._numbers = [np.cumsum(x) - 1 + e for x, e in zip(levels, ends)]
        self._first = first

    def numbers(self, words: pa.Array) -> np.ndarray:
        """The number of each word, -1 for a word that isn't stored."""
        out, texts = np.full(len(words), -1, np.int64), words.to_numpy(zero_copy_only=False)
        left = np.arange(len(words))
        for seed, (level, numbers) in enumerate(zip(self._levels, self._numbers)):
            at = (_hashes(texts[left], seed) % np.uint64(len(level))).astype(np.int64)
            hit = level[at]
            out[left[hit]] = numbers[at[hit]]
            left = left[~hit]
        some = np.flatnonzero(out >= 0)
        stored = self._terms.take(pa.array(out[some] - self._first))
        same = pc.equal(stored, words.take(pa.array(some))).to_numpy(zero_copy_only=False)
        out[some[~same]] = -1
        return out


class Vocabulary(NamedTuple):
    """Those shards of a language that one pass counts."""

    n_shards: int  # of the whole language
    first: int
    size: int
    shards: dict[int, Shard]

    def numbers(self, words: pa.Array) -> np.ndarray:
        shard = (_hashes(words.to_numpy(zero_copy_only=False), SHARD_SEED).view(np.int64) % self.n_shards)
        out = np.full(len(words), -1, np.int64)
        for number, own in self.shards.items():
            at = np.flatnonzero(shard == number)
            out[at] = own.numbers(words.take(pa.array(at)))
        return out


def _documents_by_term(docs: DataFrame) -> DataFrame:
    """``lang``, ``term`` and ``documents`` that hold it, in parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 2, SLICE_BYTES):
                found, langs = terms_of(rows.column(2), LETTERS), rows.column(0).dictionary_encode()
                total = max(len(found.words), 1)
                row, word = np.divmod(counted(found.row * total + found.word)[0], total)
                own, documents = counted(langs.indices.to_numpy()[row].astype(np.int64) * total + word)
                lang, word = np.divmod(own, total)
                yield pa.record_batch([langs.dictionary.take(pa.array(lang)), found.words.take(pa.array(word)),
                                       pa.array(documents)], ["lang", "term", "documents"])

    return docs.mapInArrow(run, "lang string, term string, documents long")


def _hashed(terms: DataFrame) -> DataFrame:
    """Perfect hashes of ``lang`` and ``term`` rows, a row for each shard of a language.

    Columns: ``lang``, ``lang_terms``, ``shards``, ``shard``, ``first`` (number of its first
    term), ``levels`` (bits) and ``terms`` in the order of their numbers.
    """
    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("lang_terms"))
    shards = F.ceil(F.col("lang_terms") / SHARD_TERMS)
    dealt = (terms.join(sizes, "lang").withColumn("shards", shards)
             .withColumn("shard", F.pmod(F.xxhash64("term"), F.col("shards"))))

    def build(rows: pa.Table) -> pa.Table:
        levels, order = perfect_levels(rows["term"].to_pylist())
        own = {c: rows[c][:1].to_pylist() for c in ("lang", "lang_terms", "shards", "shard")}
        return pa.table({**own, "sizes": [[len(x) for x in levels]],
                         "levels": [[np.packbits(x).tobytes() for x in levels]], "terms": [order]})

    hashes = store(dealt.groupBy("lang", "shard").applyInArrow(
        build, "lang string, lang_terms long, shards long, shard long, sizes array<long>, levels array<binary>, "
               "terms array<string>"), "perfect-hashes")
    before = F.sum(F.size("terms")).over(Window.partitionBy("lang").orderBy("shard"))  # one row per shard
    return hashes.withColumn("first", before - F.size("terms"))


def _vocabularies(hashes: DataFrame) -> Iterator[dict[str, Vocabulary]]:
    """Shards by language, in blocks of bounded size."""
    block: dict[str, Vocabulary] = {}
    held = 0
    for r in hashes.orderBy("lang", "shard").toLocalIterator():
        levels = [np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool)
                  for bits, n in zip(r["levels"], r["sizes"])]
        known = block.get(r["lang"], Vocabulary(r["shards"], r["first"], 0, {}))
        known.shards[r["shard"]] = Shard(r["first"], levels, pa.array(r["terms"], pa.string()))
        block[r["lang"]] = known._replace(size=known.size + len(r["terms"]))
        held += sum(map(len, r["terms"])) + TERM_BYTES * len(r["terms"])
        if held > BLOCK_BYTES:
            yield block
            block, held = {}, 0
    if block:
        yield block


def _counts(docs: DataFrame, block: dict[str, Vocabulary]) -> DataFrame:
    """``lang``, ``source``, ``number`` of a kept term and its ``count`` there, in parts."""
    sent = docs.sparkSession.sparkContext.broadcast(block)  # BLOCK_BYTES and one shard at most

    def handed(held: dict[tuple[str, str], np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in held.items():
            at = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([lang] * len(at), pa.string()), pa.array([source] * len(at), pa.string()),
                                   pa.array(at + sent.value[lang].first), pa.array(counts[at])],
                                  ["lang", "source", "number", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], np.ndarray] = {}
        for batch in batches:
            for rows in slices(batch, 2, SLICE_BYTES):
                found = terms_of(rows.column(2), LETTERS)
                langs, sources = (rows.column(i).dictionary_encode() for i in (0, 1))
                lang_of = langs.indices.to_numpy()[found.row]
                source_of = sources.indices.to_numpy()[found.row]
                for i, lang in enumerate(langs.dictionary.to_pylist()):
                    if lang not in sent.value:
                        continue
                    own = np.flatnonzero(lang_of == i)
                    words, _ = counted(found.word[own])
                    numbers = np.full(len(found.words), -1, np.int64)
                    numbers[words] = sent.value[lang].numbers(found.words.take(pa.array(words)))
                    number, source = numbers[found.word[own]], source_of[own]
                    order = np.argsort(source, kind="stable")
                    order = order[number[order] >= 0]
                    which, sizes = counted(source[order])
                    for k, at in zip(which.tolist(), np.split(number[order], np.cumsum(sizes)[:-1])):
                        group = lang, sources.dictionary[k].as_py()
                        if group not in held:
                            held[group] = np.zeros(sent.value[lang].size, np.int64)
                        np.add.at(held[group], at - sent.value[lang].first, 1)
                        if sum(map(len, held.values())) > HELD_COUNTS:
                            yield from handed(held)
                            held = {}
        yield from handed(held)

    return docs.mapInArrow(run, "lang string, source string, number long, count long")


def _share(count: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, exact for any count."""
    return F.expr(f"1 + (1000000000BD * ({count} + 5)) div ({total} + 5 * {terms})")


def _shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """The same for rows of counts; the quotient is found three digits at a time."""
    whole = (totals + 5 * terms)[:, None]
    quotient, rest = np.divmod(counts + 5, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        quotient = quotient * 1000 + digits
    return quotient + 1


def _distances(key: tuple, rows: pa.Table, group_terms: int, group_sources: int) -> pa.Table:
    """Summed differences between some sources and all others over one group of terms."""
    first, tile = key[1].as_py() * group_terms, key[2].as_py() * group_sources
    heads = rows.filter(pc.is_null(rows["number"])).sort_by("source")
    names, total, terms = heads["source"], heads["total"].to_numpy(), heads["lang_terms"][0].as_py()
    counts = np.zeros((len(names), max(min(group_terms, terms - first), 0)), np.int64)
    found = rows.filter(pc.is_valid(rows["number"]))
    at = pc.index_in(found["source"], names.combine_chunks()).to_numpy()
    counts[at, found["number"].to_numpy() - first] = found["count"].to_numpy()
    shares = _shares(counts, total, terms) if terms else counts
    own = range(tile, min(tile + group_sources, len(names)))
    values = [np.abs(shares - shares[i]).sum(axis=1) for i in own]
    return pa.table({"lang": pa.array([key[0].as_py()] * len(names) * len(own), pa.string()),
                     "source": names.combine_chunks().take(pa.array(np.repeat(np.array(own, np.int64), len(names)))),
                     "item": pa.concat_arrays([names.combine_chunks()] * len(own)),
                     "value": pa.array(np.concatenate(values))})


def audit_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, lang_col: str = "lang",
                  source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Only terms in at least ``least`` documents of a language count. Each has a share of the kept
    terms in every source and in the whole language, in billionths and smoothed by 5 occurrences.
    Columns: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, highest
    value first, then by ``item``). Part ``pair``: ``item`` is each other source of the language
    and ``value`` the sum of the differences of all shares. Part ``term``: ``item`` is one of the
    ``top`` terms whose share is furthest above the language's, ``value`` by how much. Null texts,
    languages and sources are empty ones; sources without terms are compared too.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in (
        (lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    kept = store(_documents_by_term(texts).groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
                 .where(F.col("documents") >= least).select("lang", "term"), "kept-terms")
    hashes = _hashed(kept)
    found = texts.sparkSession.createDataFrame([], "lang string, source string, number long, count long")
    for block in _vocabularies(hashes):
        found = found.union(_counts(texts, block))
    counts = store(found.groupBy("lang", "source", "number").agg(F.sum("count").alias("count")), "term-counts")
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("lang_terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = store(texts.groupBy("lang", "source").agg(F.lit(1).alias("one")).join(totals, ["lang", "source"], "left")
                   .join(sizes, "lang", "left").select(
                       "lang", "source", F.coalesce("total", F.lit(0)).alias("total"),
                       F.coalesce("lang_terms", F.lit(0)).alias("lang_terms")), "source-groups")
    return _pairs(counts, groups).unionByName(_marking_terms(counts, groups, hashes, top))


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    blocks = F.greatest(F.ceil(F.col("lang_terms") / GROUP_TERMS), F.lit(1))
    heads = groups.select("lang", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "source",
                          F.lit(None).cast("long").alias("number"), F.lit(0).cast("long").alias("count"),
                          "total", "lang_terms")
    rows = heads.union(counts.select("lang", F.floor(F.col("number") / GROUP_TERMS), "source", "number", "count",
                                     F.lit(0).cast("long"), F.lit(0).cast("long")))
    # Many sources are compared in several tasks, each with some of them against all.
    tiles = groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / GROUP_SOURCES).alias("tiles"))
    dealt = rows.join(tiles, "lang").withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    group_terms, group_sources = GROUP_TERMS, GROUP_SOURCES

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        return _distances(key, rows, group_terms, group_sources)

    parts = dealt.groupBy("lang", "block", "tile").applyInArrow(
        run, "lang string, source string, item string, value long")
    return _ranked(parts.where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
                   ).select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank")


def _marking_terms(counts: DataFrame, groups: DataFrame, hashes: DataFrame, top: int) -> DataFrame:
    names = hashes.select("lang", "first", F.posexplode("terms").alias("place", "item")).select(
        "lang", (F.col("first") + F.col("place")).alias("number"), "item")
    whole = counts.groupBy("lang", "number").agg(F.sum("count").alias("lang_count"))
    lang_totals = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    value = _share("count", "total", "lang_terms") - _share("lang_count", "lang_total", "lang_terms")
    rows = (counts.join(whole, ["lang", "number"]).join(groups, ["lang", "source"]).join(lang_totals, "lang")
            .withColumn("value", value.cast("long")).where("value > 0").join(names, ["lang", "number"]))
    return _ranked(rows).where(F.col("rank") <= top).select(
        "lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
