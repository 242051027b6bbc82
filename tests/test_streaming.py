"""Streaming jobs end with the batch results, across restarts and replays."""

import datetime as dt

from pyspark.sql import functions as F
from eventide.sources.tables import log_lines
from eventide.streaming import batches, ingest, tail

CUT = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def land(df, ts, folder, before=None, after=None, whole=None):
    """Append rows to an intake folder; ``whole`` keeps each file's lines together."""
    if before is not None:
        df = df.where(F.col(ts) < F.lit(before))
    if after is not None:
        df = df.where(F.col(ts) >= F.lit(after))
    (df.repartition(2, *whole) if whole else df.repartition(2)).write.mode("append").parquet(folder)


def test_replayed_ingest_batch_adds_nothing(spark, tmp_path, small_tables):
    lines = log_lines(spark, small_tables).limit(50)
    batch = lines.select(F.lit("log").alias("origin"), "line_id", "landed_ts", "host_name",
                         "file_path", "line_no", "text")
    path = str(tmp_path / "store")
    ingest.write_batch(batch, 0, ingest.ingest_table(spark, path))
    first = ingest.read_ingested(spark, path).count()
    ingest.write_batch(batch, 0, ingest.ingest_table(spark, path))
    assert ingest.read_ingested(spark, path).count() == first > 0


def test_many_small_batches_leave_few_files(spark, tmp_path):
    table = batches.BatchTable(spark, str(tmp_path / "t"), "id bigint, day string", ["day"])
    for i in range(2 * batches.MERGE + 3):
        table.append(spark.range(i * 10, i * 10 + 10).selectExpr("id", "cast(id % 2 as string) AS day"), i)
    table.append(spark.range(5).selectExpr("id", "'x' AS day"), i)  # the last batch again
    total = 10 * (2 * batches.MERGE + 3)
    assert sorted(r["id"] for r in table.read().collect()) == list(range(total))
    read = {f for f in table.read().inputFiles()}
    assert len(read) == 2 * 5  # two merged folders and three batches, two days each
    # what the run has merged before is gone
    assert len(list((tmp_path / "t" / "data").iterdir())) == 5 + batches.MERGE
    # a batch that failed before it was listed leaves no trace in the table
    table._write(spark.range(3).selectExpr("id", "'lost' AS day"))
    again = batches.BatchTable(spark, str(tmp_path / "t"), "id bigint, day string", ["day"])
    assert again.read().count() == total


def test_tail_ships_each_line_once(spark, tmp_path):
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up log lines of one growing file; the last line of each snapshot may be partial.
    full = ['{"a":1}', '{"b":"é"}\r', "", '{"c":3}', '{"d":4']
    snaps = [(2, False), (4, False), (5, True)]
    root = str(tmp_path)
    for k, (n, closed) in enumerate(snaps):
        rows = [("h", "f.log", i, full[i], t0 + dt.timedelta(minutes=k), closed) for i in range(n)]
        spark.createDataFrame(rows, tail.SNAPSHOT_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{root}/snaps")
    query = tail.start_tail(spark, f"{root}/snaps", f"{root}/out", f"{root}/ckpt", available_now=True)
    query.awaitTermination()
    got = sorted((r["line_no"], r["byte_offset"]) for r in spark.read.parquet(f"{root}/out").collect())
    assert got == [(0, 0), (1, 8), (2, 20), (3, 21), (4, 29)]


def land_snapshots(spark, folder, snapshots, start=0):
    """One intake file per snapshot of the same path: (lines, closed), an hour apart."""
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    for k, (lines, closed) in enumerate(snapshots, start):
        rows = [("h", "f.log", i, text, t0 + dt.timedelta(hours=k), closed) for i, text in enumerate(lines)]
        spark.createDataFrame(rows, tail.SNAPSHOT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def shipped(spark, root, **options):
    tail.start_tail(spark, f"{root}/snaps", f"{root}/out", f"{root}/ckpt", available_now=True, **options).awaitTermination()
    return sorted((r["text"], r["line_no"], r["byte_offset"]) for r in spark.read.parquet(f"{root}/out").collect())


def test_tail_tells_files_that_begin_alike_apart(spark, tmp_path):
    # Made-up lines. The second file begins like the first, the third is longer than the first and
    # begins with all of it, and the first lands again in the end.
    first, second, third = ["started", "a", "b"], ["started", "c", "d"], ["started", "a", "b", "e"]
    snapshots = [(first[:2], False), (first, True), (second[:2], False), (second, True), (third, True), (first, True)]
    land_snapshots(spark, f"{tmp_path}/snaps", snapshots)
    want = sorted((text, i, sum(len(x) + 1 for x in lines[:i])) for lines in (first, second, third)
                  for i, text in enumerate(lines))
    assert shipped(spark, tmp_path) == want
    # late news of the open second file adds nothing, nor does a copy of the third after a restart
    land_snapshots(spark, f"{tmp_path}/snaps", [(second[:2], False)], start=2)
    land_snapshots(spark, f"{tmp_path}/snaps", [(third, True)], start=9)
    assert shipped(spark, tmp_path) == want


def test_tail_hands_each_line_over_as_one_value(spark, tmp_path):
    # Made-up lines with blanks, of a file whose snapshot has an unknown line as well, then of a whole one.
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    lines = ["  two blanks", "", "1 true x ", " "]
    rows = [("h", "f.log", i, text, t0, None if i else True) for i, text in enumerate(lines)]
    rows += [("h", "g.log", i, text, t0, True) for i, text in [(0, "a"), (None, "b")]]
    spark.createDataFrame(rows, tail.SNAPSHOT_SCHEMA).write.parquet(f"{tmp_path}/snaps")
    assert shipped(spark, tmp_path, max_files=100) == sorted(
        (text, i, sum(len(x) + 1 for x in lines[:i])) for i, text in enumerate(lines))
    stream = tail.tail_lines(spark.readStream.schema(tail.SNAPSHOT_SCHEMA).parquet(f"{tmp_path}/snaps"))
    moved = stream._jdf.queryExecution().analyzed().children().head().output().size()
    assert moved <= 5  # the path, also as grouping key, and the line


def test_tail_forgets_closed_files(spark, tmp_path):
    land_snapshots(spark, f"{tmp_path}/snaps", [(["one", "two"], True), (["open", "file"], False)])
    assert len(shipped(spark, tmp_path, keep_closed=dt.timedelta(0))) == 3
    state = spark.read.format("statestore").load(f"{tmp_path}/ckpt").select("value.*").collect()
    assert len(state) == 1 and str(state[0]).count("checksum") == 1
