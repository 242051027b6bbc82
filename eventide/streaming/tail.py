"""Following log files while the collector still appends to them.

The intake receives snapshots of growing files: each snapshot holds the lines
written so far (``line_no``, ``text``) at ``snapshot_ts``, and ``closed``
marks the last snapshot of a rotated file. Several files can have one path in
turn, and they often begin alike. What was shipped of a file is therefore kept
as a running checksum: a snapshot that begins with exactly those lines is the
same file, grown; any other one is a new file and shipped from its beginning.
A closed file grows no more, so a copy of it that lands again ships nothing.

The last line of an open file may still be cut off mid-write, so it is held
back until a later snapshot shows a following line or the file is closed.
State is one row per path with an entry for each file that had it; entries of
closed files expire after ``keep_closed``. A copy that lands after that is shipped
again, and dropped by the cleaner like any re-uploaded file.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.session import use_utc

SNAPSHOT_SCHEMA = ("host_name string, file_path string, line_no bigint, text string, "
                   "snapshot_ts timestamp, closed boolean")
SHIPPED_SCHEMA = "host_name string, file_path string, line_no bigint, byte_offset bigint, text string"
STATE_SCHEMA = "files string"
NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
KEEP_CLOSED = dt.timedelta(days=30)


def tail_lines(snapshots: DataFrame, keep_closed: dt.timedelta = KEEP_CLOSED) -> DataFrame:
    """Stream of newly written lines, each shipped once with its byte offset.

    The state function is defined here so that it travels to the Python
    workers with the plan, even where the package is not installed there.
    """
    keep_ms = int(keep_closed.total_seconds() * 1000)

    def _file_of(files: list[dict], lines: list[bytes], closed: bool, seen: float) -> dict | None:
        """The file that a snapshot shows; None if a later snapshot has to tell."""
        ends = {f["lines"] for f in files}
        checksum, at = hashlib.blake2b(digest_size=16), {}
        for number, line in enumerate(lines, 1):
            checksum.update(line + b"\n")
            if number in ends:
                at[number] = checksum.hexdigest()
        same = [f for f in files if at.get(f["lines"]) == f["checksum"]
                and (f["closed"] is None or f["lines"] == len(lines))]
        if same:
            return max(same, key=lambda f: f["lines"])
        if not closed and any(seen <= f["seen"] for f in files):
            return None  # late news of an open file; its next snapshot has these lines too
        files.append({"lines": 0, "offset": 0, "checksum": "", "closed": None, "seen": seen})
        return files[-1]

    def _ship_new_lines(key: tuple, batches: Iterator[pd.DataFrame],
                        state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        files = json.loads(state.get[0]) if state.exists else []
        news: dict[int, tuple[dict[int, str], list[bool]]] = {}
        for batch in () if state.hasTimedOut else batches:
            for line in batch["line"].tolist():
                ts, number, last, text = line.split(" ", 3)
                if ts:
                    texts, flags = news.setdefault(int(ts), ({}, []))
                    texts.setdefault(int(number), text)
                    flags.append(last == "true")
        rows = []
        for ts, (texts, flags) in sorted(news.items()):
            if any(number not in texts for number in range(len(texts))):
                continue  # not from the file's beginning; a later snapshot has it all
            lines = [texts[number].encode("utf-8", "surrogatepass") for number in range(len(texts))]
            closed, seen = any(flags), ts / 1_000_000
            if not closed:
                lines.pop()
            file = _file_of(files, lines, closed, seen) if lines else None
            if file is None:
                continue
            offset = file["offset"]
            for number in range(file["lines"], len(lines)):
                rows.append((key[0], key[1], number, offset, lines[number].decode("utf-8", "surrogatepass")))
                offset += len(lines[number]) + 1
            file.update(lines=len(lines), offset=offset, seen=max(file["seen"], seen),
                        closed=now if closed else file["closed"],
                        checksum=hashlib.blake2b(b"".join(x + b"\n" for x in lines), digest_size=16).hexdigest())
        if rows:
            yield pd.DataFrame(rows, columns=["host_name", "file_path", "line_no", "byte_offset", "text"])
        files = [f for f in files if f["closed"] is None or f["closed"] + keep_ms > now]
        if not files:
            state.remove()
            return
        state.update((json.dumps(files),))
        closed_at = [f["closed"] for f in files if f["closed"] is not None]
        if closed_at:
            state.setTimeoutDuration(max(1, min(closed_at) + keep_ms - now))

    # Most files are short, and each column of a group costs more than its few values, so a line
    # travels as one text: snapshot time, number (-1: unknown), whether the file is closed, text.
    def spelled(value: Column, missing: str) -> Column:
        return F.coalesce(value.cast("string"), F.lit(missing))

    line = F.concat(spelled(F.unix_micros("snapshot_ts"), ""), F.lit(" "), spelled(F.col("line_no"), "-1"), F.lit(" "),
                    spelled(F.col("closed"), "false"), F.lit(" "), F.col("text"))
    return (snapshots.select("host_name", "file_path", line.alias("line")).groupBy("host_name", "file_path")
            .applyInPandasWithState(_ship_new_lines, SHIPPED_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.ProcessingTimeTimeout))


def start_tail(spark: SparkSession, snapshots_dir: str, out_dir: str, checkpoint_dir: str,
               max_files: int = 1, available_now: bool = False, interval: str = "5 seconds",
               keep_closed: dt.timedelta = KEEP_CLOSED) -> StreamingQuery:
    """Ship new lines of growing files to ``out_dir`` (exactly once, file sink)."""
    use_utc(spark)
    snapshots = (spark.readStream.schema(SNAPSHOT_SCHEMA).option("maxFilesPerTrigger", max_files)
                 .parquet(snapshots_dir))
    writer = (tail_lines(snapshots, keep_closed).writeStream.format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval)
    # State expires along with new data; batches of their own for it would never end.
    before = spark.conf.get(NO_DATA_BATCHES)
    spark.conf.set(NO_DATA_BATCHES, "false")
    try:
        return writer.start()
    finally:
        spark.conf.set(NO_DATA_BATCHES, before)
