"""Packing of documents into as few training sequences as possible.

Only documents that are longer than a sequence are cut. Which piece goes where is a bin packing
problem, solved by a grouping genetic algorithm: a child takes over whole well-filled bins of one
parent and those bins of the other that hold none of the same documents; the documents left over
go, longest first, where they fit best. Several populations evolve on their own as islands, and
their best members move on to the next island.

Documents of equal length can stand for each other, so a bin is described by the lengths in it,
and a solution by how often it uses each such bin. Its size follows the length of a sequence, not
the number of documents; these are dealt to their places at the end, in one pass.
"""

from __future__ import annotations

import json
import random
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.packing import tokenize
from eventide.llm.storage import store

SEQUENCE_TOKENS = 2048
ISLANDS, MEMBERS, EPOCHS, CHILDREN = 4, 5, 3, 12

# A kind of bin names the lengths in it and how many pieces of each; a solution has numbers of bins.
Bin = tuple[tuple[int, int], ...]
Solution = dict[Bin, int]


def filled(kind: Bin) -> int:
    return sum(size * n for size, n in kind)


def best_fit(bins: Solution, left: dict[int, int], capacity: int, sizes: list[int] | None = None) -> Solution:
    """Add pieces to bins: each goes, longest first, to the fullest bin with room, else to a new one.

    ``left`` has the number of pieces by length; ``sizes`` may give another order of lengths.
    """
    room: dict[int, list[tuple[Bin, int]]] = {}
    rooms = 0  # as bits

    def put(kind: Bin, gap: int, n: int) -> None:
        nonlocal rooms
        room.setdefault(gap, []).append((kind, n))
        rooms |= 1 << gap

    for kind, n in bins.items():
        put(kind, capacity - filled(kind), n)
    for size in sizes or sorted(left, reverse=True):
        n = left[size]
        while n:
            fitting = rooms >> size
            if fitting:
                gap = size + (fitting & -fitting).bit_length() - 1
                kind, many = room[gap].pop()
                if not room[gap]:
                    rooms ^= 1 << gap
            else:
                gap, kind, many = capacity, (), n
            each = min(gap // size, n)
            used = min(many, n // each)
            put((*kind, (size, each)), gap - each * size, used)
            if used < many and kind:
                put(kind, gap, many - used)
            n -= used * each
    out: Counter[Bin] = Counter()
    for own in room.values():
        for kind, n in own:
            out[kind] += n
    return dict(out)


def merged(bins: Solution) -> Solution:
    """The same bins with each length named once, longest first, so that equal ones count together."""
    out: Counter[Bin] = Counter()
    for kind, n in bins.items():
        total: Counter[int] = Counter()
        for size, each in kind:
            total[size] += each
        out[tuple(sorted(total.items(), reverse=True))] += n
    return dict(out)


def quality(bins: Solution) -> tuple[int, int]:
    """Lower is better: the number of bins, then how evenly they are filled."""
    return sum(bins.values()), -sum(n * filled(kind) ** 2 for kind, n in bins.items())


def child(a: Solution, b: Solution, counts: dict[int, int], capacity: int, rng: random.Random) -> Solution:
    """Some of the well-filled bins of ``b``, the bins of ``a`` beside them, and the rest anew."""
    left = dict(counts)
    own: Counter[Bin] = Counter()

    def take(kind: Bin, most: int) -> None:
        n = min([most, *(left[size] // each for size, each in kind)])
        if n:
            own[kind] += n
            for size, each in kind:
                left[size] -= n * each

    ranked = sorted(b, key=filled, reverse=True)
    for kind in ranked[:max(1, len(ranked) * 3 // 4)]:
        if rng.random() < 0.4:
            take(kind, b[kind])
    for kind in sorted(a, key=filled, reverse=True):
        # the emptiest bins, and some others, are opened to give their documents a new place
        if filled(kind) > capacity * 0.97 or rng.random() < 0.6:
            take(kind, a[kind])
    return merged(best_fit(own, left, capacity))


def evolve(members: list[Solution], counts: dict[int, int], capacity: int, rng: random.Random) -> list[Solution]:
    """The population of an island after some children, best first."""
    members = list(members)
    while len(members) < MEMBERS:
        sizes = sorted(counts, key=lambda s: s * (1 if not members else rng.uniform(0.7, 1)), reverse=True)
        members.append(merged(best_fit({}, counts, capacity, sizes)))
    members = sorted(members, key=quality)[:MEMBERS]
    for _ in range(CHILDREN):
        a, b = sorted(rng.sample(range(len(members)), 2))
        if rng.random() < 0.5:
            a, b = b, a
        members.append(child(members[a], members[b], counts, capacity, rng))
        members = sorted(members, key=quality)[:MEMBERS]
    return members


def solve(spark: SparkSession, counts: dict[int, int], capacity: int) -> Solution:
    """The best solution of all islands for so many pieces of each length."""
    least = -(-sum(size * n for size, n in counts.items()) // capacity)

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        island, epoch = int(key[0]), int(rows["epoch"].max())
        members = [{tuple(map(tuple, kind)): n for kind, n in json.loads(bins)} for bins in rows["bins"].dropna()]
        members = evolve(members, counts, capacity, random.Random(f"{island}/{epoch}"))
        return pd.DataFrame({"island": island, "place": range(len(members)), "epoch": epoch + 1,
                             "n_bins": [sum(m.values()) for m in members],
                             "bins": [json.dumps(list(m.items())) for m in members]})

    columns = "island long, place long, epoch long, n_bins long, bins string"
    islands = spark.range(ISLANDS).select(
        F.col("id").alias("island"), F.lit(0).alias("place"), F.lit(0).alias("epoch"),
        F.lit(None).cast("long").alias("n_bins"), F.lit(None).cast("string").alias("bins"))
    for _ in range(EPOCHS):
        islands = store(islands.repartition(ISLANDS, "island").groupBy("island").applyInPandas(run, columns), "islands")
        best = islands.where("place = 0").orderBy("n_bins", "island").first()
        if best["n_bins"] == least:
            break
        # the best member of each island also goes to the next one
        moved = islands.where("place = 0").withColumn("island", (F.col("island") + 1) % ISLANDS)
        islands = islands.union(moved)
    return {tuple(map(tuple, kind)): n for kind, n in json.loads(best["bins"])}


def _places(bins: Solution) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: length, numbers of the first piece and of the one after
    the last, the first sequence, pieces in each sequence and the first one's offset there."""
    dealt: Counter[int] = Counter()
    sequence = 0
    for kind, many in bins.items():
        offset = 0
        for size, each in kind:
            yield size, dealt[size], dealt[size] + many * each, sequence, each, offset
            dealt[size] += many * each
            offset += size * each
        sequence += many


def pack(rows: DataFrame, size: str = "length", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row, so that few sequences are needed.

    Column ``size`` must be from 1 to ``capacity``; a ValueError says if it is not. The rows of a
    sequence follow each other without gaps. All other columns are carried along, so pass only
    what is needed; columns that are named ``sequence_id`` or ``offset`` are replaced. Repeated
    rows have a place each, and an empty table stays empty.
    """
    spark = rows.sparkSession
    names = [c for c in rows.columns if c not in ("sequence_id", "offset")]
    held = store(rows.select(F.struct(*names).alias("row"), F.col(size).cast("long").alias("size"),
                             F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")),
                 "pieces-to-pack")
    by_part = held.groupBy("size", "part").agg(F.count(F.lit(1)).alias("n"))
    wrong = held.where(f"size is null or size not between 1 and {int(capacity)}").limit(1).count()
    if wrong:
        raise ValueError(f"a piece must have from 1 to {capacity} tokens")
    counts = {r["size"]: r["n"] for r in by_part.groupBy("size").agg(F.sum("n").alias("n")).collect()}  # by length
    bins = solve(spark, counts, capacity) if counts else {}
    places = spark.createDataFrame([*_places(bins)], "size long, first long, stop long, sequence long, each long, at long")
    earlier = F.sum("n").over(Window.partitionBy("size").orderBy("part")) - F.col("n")  # one row per partition
    within = F.row_number().over(Window.partitionBy("size", "part").orderBy("place"))
    numbered = (held.join(by_part.select("size", "part", earlier.alias("earlier")), ["size", "part"])
                .withColumn("number", F.col("earlier") + within - 1))
    number = F.col("number") - F.col("first")
    found = numbered.alias("n").join(
        F.broadcast(places).alias("p"),  # a few rows for each length up to ``capacity``
        (F.col("n.size") == F.col("p.size")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("stop")))
    return found.select("row.*", (F.col("sequence") + F.floor(number / F.col("each"))).alias("sequence_id"),
                        (F.col("at") + number % F.col("each") * F.col("n.size")).alias("offset"))


def document_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = SEQUENCE_TOKENS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each document and an end id, cut only if they don't fit a sequence.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (its document's tokens before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). The first piece of a cut
    document takes what is left over, all others fill a sequence. A null or empty text has the
    end id alone.
    """
    tokens = tokenize(docs, vocabulary, end_id, id_col, text_col)
    first = (F.col("n_tokens") - 1) % capacity + 1
    pieces = tokens.withColumn("first", first).withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.floor((F.col("n_tokens") - 1) / capacity).cast("int"))))
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("first") + (F.col("piece") - 1) * capacity).cast("long")
    length = F.when(F.col("piece") == 0, F.col("first")).otherwise(capacity).cast("long")
    return pieces.select("doc_id", "piece", start.alias("start"), length.alias("length"),
                         F.col("ids").substr((start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"))
