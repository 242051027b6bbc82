"""Allow and block rules for web addresses, decided without a join.

Every address has a few keys that a rule could name: its host and parent domains,
each with the beginnings of its path. A cascade of Bloom filters tells exactly which
keys are listed: the first level holds the listed keys, the second those keys of the
corpus that pass the first by chance, the third the listed keys that pass the second,
and so on until none passes by chance. Only keys of the corpus are ever asked for, so
the answers are exact. The filters, which every task gets, take at most a dozen bytes
for each rule, whatever the size of the corpus.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import store

_MIX = np.uint64(0x9E3779B97F4A7C15)  # the golden ratio's fraction, an odd multiplier


class Level(NamedTuple):
    bits: np.ndarray  # of bytes
    size: int  # number of bits
    hashes: int


def _positions(low: np.ndarray, high: np.ndarray, level: int, size: int, hashes: int) -> np.ndarray:
    """Bit places of each key, by rows; ``low`` and ``high`` are two hashes of it."""
    low = (low ^ np.uint64(level)) * _MIX
    low ^= low >> np.uint64(32)
    steps = np.arange(hashes, dtype=np.uint64)[:, None]
    return ((low + steps * (high | np.uint64(1))) >> np.uint64(3)) % np.uint64(size)


def is_member(levels: list[Level], low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether each key is listed; right for every key of the corpus."""
    listed = np.zeros(len(low), bool)
    open_ = np.arange(len(low))
    for number, level in enumerate(levels):
        at = _positions(low[open_], high[open_], number, level.size, level.hashes)
        passed = (level.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(axis=0)
        open_ = open_[passed]
        listed[open_] = number % 2 == 0
        # what fails at this level keeps the answer of the level before
    return listed


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("low"), F.xxhash64(F.lit(1), key).alias("high")]


def _as_unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).view(np.uint64)


def _level(keys: DataFrame, count: int, number: int, rate: float) -> Level:
    """A Bloom filter of ``keys``; what reaches the driver is the filter itself."""
    size = max(64, math.ceil(count * -math.log(rate) / math.log(2) ** 2))
    hashes = max(1, round(-math.log2(rate)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _positions(_as_unsigned(batch.column(0)), _as_unsigned(batch.column(1)), number,
                            size, hashes).ravel()
            yield pa.record_batch([pa.array((at >> np.uint64(3)).astype(np.int64)),
                                   pa.array(1 << (at & np.uint64(7)).astype(np.int32))], ["byte", "bit"])

    found = (keys.mapInArrow(run, "byte long, bit int").groupBy("byte")
             .agg(F.bit_or("bit").alias("bits")).toArrow())
    bits = np.zeros(size // 8 + 1, np.uint8)
    bits[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return Level(bits, size, hashes)


def cascade(listed: DataFrame, others: DataFrame) -> list[Level]:
    """Filters that part ``listed`` from ``others``, both distinct ``low``, ``high`` rows."""
    levels: list[Level] = []
    inside, outside = listed, others
    n_inside, n_outside = listed.count(), others.count()
    while n_inside:
        # the first level lets about as many others pass as there are listed keys
        rate = min(0.5, max(n_inside, 1) / max(n_outside, 1)) if not levels else 0.5
        levels.append(_level(inside, n_inside, len(levels), rate))
        newest, number = levels[-1], len(levels) - 1

        def passing(batches: Iterator[pa.RecordBatch], newest=newest, number=number):
            for batch in batches:
                at = _positions(_as_unsigned(batch.column(0)), _as_unsigned(batch.column(1)), number,
                                newest.size, newest.hashes)
                ok = (newest.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(axis=0)
                yield batch.filter(pa.array(ok))

        chance = store(outside.mapInArrow(passing, "low long, high long"), "filter-level")
        inside, outside = chance, inside
        n_inside, n_outside = chance.count(), n_inside
    return levels


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    address = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(address, pattern, 1)
    return (F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(address, pattern, 2))


def judge_urls(pages: DataFrame, rules: dict[str, str], default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rules`` maps a host and the beginning of a path, such as ``example.com/en/``, to a
    verdict. A rule fits its host and all subdomains if the path begins with the rule's;
    the longest fitting one wins, at equal length that with the longer host. Without one,
    ``rule`` is null and the verdict ``default``. Null or malformed addresses fit no rule.
    """
    spark = pages.sparkSession
    host, path = host_and_path(url_col)
    lengths = sorted({len(r) - r.index("/") for r in rules}, reverse=True)
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))

    def named(length: int) -> Column:
        start = F.substring("path", 1, length)
        return F.when(F.length("path") >= length, F.transform(hosts, lambda host: F.concat(host, start)))

    keys = F.flatten(F.filter(F.array(*map(named, lengths)).cast("array<array<string>>"), F.isnotnull))
    parsed = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    asked = parsed.withColumn("keys", keys)
    verdicts = sorted(set(rules.values()))
    listed = spark.createDataFrame(list(rules.items()), "rule string, verdict string")
    universe = store(asked.select(F.explode("keys").alias("key")).distinct()
                     .select("key", *_hashes(F.col("key"))), "url-keys")
    filters = {}
    for verdict in verdicts:
        own = listed.where(F.col("verdict") == verdict)
        others = universe.join(own, F.col("key") == F.col("rule"), "left_anti").select("low", "high")
        filters[verdict] = cascade(own.select(*_hashes(F.col("rule"))), others)
    sent = spark.sparkContext.broadcast(filters)  # bounded by the rules, which the caller holds

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, low, high = batch.column(3), batch.column(4).flatten(), batch.column(5).flatten()
            texts = lists.flatten()
            sizes = np.array([len(t) for t in texts.to_pylist()], np.int64)
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            rule, verdict, best = [None] * len(lists), [default] * len(lists), [(-1, 0)] * len(lists)
            for name, levels in sent.value.items():
                for i in np.flatnonzero(is_member(levels, _as_unsigned(low), _as_unsigned(high))).tolist():
                    # keys with the longer path come first, so at equal length a later one has the longer host
                    if (sizes[i], i) > best[row[i]]:
                        rule[row[i]], verdict[row[i]], best[row[i]] = texts[i].as_py(), name, (sizes[i], i)
            yield pa.record_batch([*batch.columns[:3], pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                                  ["page_id", "host", "path", "rule", "verdict"])

    hashed = asked.select("page_id", "host", "path", "keys",
                          F.transform("keys", lambda k: F.xxhash64(k)).alias("low"),
                          F.transform("keys", lambda k: F.xxhash64(F.lit(1), k)).alias("high"))
    kind = dict(parsed.dtypes)["page_id"]
    return hashed.mapInArrow(run, f"page_id {kind}, host string, path string, rule string, verdict string")

