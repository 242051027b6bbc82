"""Near duplicates, connected groups and shards, against brute force."""

import random

import numpy as np

from eventide.llm import components, near_duplicates, sharding
from tests.llm.conftest import ODD


def groups_of(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_smallest_members_of_long_and_wide_groups(spark):
    rng = random.Random(3)
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)]
    pairs += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    rng.shuffle(pairs)
    found = components.smallest_members(spark.createDataFrame(pairs, "a long, b long")).collect()
    want = groups_of({n for p in pairs for n in p}, pairs)
    assert {r["node"]: r["smallest"] for r in found} == {n: s for n, s in want.items() if n != s}


def test_links_connect_all_fingerprints_within_the_radius(spark):
    rng = random.Random(5)
    prints = set()
    for _ in range(12):
        now = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 60)):
            prints.add(now)
            now ^= sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 5))})
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    near = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    found = near_duplicates.links(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    assert set(groups_of(prints, near).values()) == set(groups_of(prints, [tuple(r) for r in found]).values())
    assert groups_of(prints, near) == groups_of(prints, [tuple(r) for r in found])


def test_trees_find_every_neighbour():
    rng = np.random.default_rng(1)
    points = np.unique(rng.integers(0, 1 << 12, 900).astype(np.uint64))
    trees = near_duplicates.Trees(points, np.zeros(len(points), int))
    query, near = trees.within(np.arange(len(points)), 2)
    apart = np.bitwise_count(points[:, None] ^ points[None, :])
    assert set(zip(query.tolist(), near.tolist())) == set(zip(*[x.tolist() for x in np.nonzero(apart <= 2)]))


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = near_duplicates.near_duplicates(odd_docs).collect()
    assert len(rows) == len(ODD)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows}
    assert found[1] == found[2] == (0, 1)
    assert found[6][1] == found[7][1] == 6
    assert found[None][1] is None
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_shards_are_balanced_and_contiguous(spark, odd_docs, no_docs):
    rows = [(i * 3 % 1000, i % 7 + 1) for i in range(1000)]
    frame = spark.createDataFrame(rows, "key long, size long").repartition(5)
    out = sorted(sharding.balanced_shards(frame, "key", "size", 8).collect())
    sizes = [sum(r["size"] for r in out if r["shard"] == s) for s in range(8)]
    assert max(sizes) - min(sizes) <= 14
    assert [r["shard"] for r in out] == sorted(r["shard"] for r in out)
    for s in range(8):
        assert [r["slot"] for r in out if r["shard"] == s] == list(range(sum(r["shard"] == s for r in out)))
    odd = odd_docs.withColumn("size", sharding.text_bytes("text"))
    placed = sharding.balanced_shards(odd, "doc_id", "size", 3)
    assert placed.count() == len(ODD) and placed.columns.count("shard") == 1
    assert sharding.balanced_shards(odd.limit(0), "doc_id", "size", 3).count() == 0


def test_written_shards_hold_all_rows(spark, tmp_path):
    frame = spark.range(100).selectExpr("id", "1L AS size")
    path = f"file://{tmp_path}/shards"
    sharding.write_shards(sharding.balanced_shards(frame, "id", "size", 4), path)
    counts = spark.read.parquet(path).groupBy("shard").count().collect()
    assert {r["shard"]: r["count"] for r in counts} == {0: 25, 1: 25, 2: 25, 3: 25}
