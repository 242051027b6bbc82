"""Checks of raw inputs before ingest: landed log files and feed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions import utc_date
from eventide.operators.decode import parsed_object
from eventide.sources.logs import is_blank, without_trailing_cr


def log_file_health(lines: DataFrame) -> DataFrame:
    """Per landed file (file_path, landed_ts): line counts by kind and a cut-off flag.

    ``blank`` lines are empty or white space, ``not_json`` are non-blank lines
    that are not one JSON object, ``crlf`` lines end in a carriage return;
    ``last_line_broken`` says the highest line is non-blank and not an object.
    One grouped aggregate, so each file is combined map-side.
    """
    payload = without_trailing_cr(F.col("text"))
    flagged = lines.select(
        "file_path", "landed_ts", "host_name", "line_no",
        is_blank(payload).alias("blank"),
        parsed_object(payload).isNull().alias("not_object"),
        F.col("text").endswith("\r").alias("crlf"))
    last = F.max_by(F.struct("blank", "not_object"), "line_no")
    return (flagged.groupBy("file_path", "landed_ts")
            .agg(F.min("host_name").alias("host_name"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("blank"), F.lit(1))).alias("blank"),
                 F.count(F.when(~F.col("blank") & F.col("not_object"), F.lit(1))).alias("not_json"),
                 F.count(F.when(F.col("crlf"), F.lit(1))).alias("crlf"),
                 last.alias("last"))
            .select("file_path", "landed_ts", "host_name", "lines", "blank", "not_json", "crlf",
                    (~F.col("last.blank") & F.col("last.not_object")).alias("last_line_broken")))


def feed_resend_audit(records: DataFrame) -> DataFrame:
    """Per UTC receive day: records, empty ones, resends and first-seen messages.

    A resend repeats, byte for byte, a message received earlier (lower
    received_ts, record_id) on any day. The first receipt of each message is
    found with a grouped minimum, combined map-side, so a message resent very
    often never gathers in one task; rows then meet their message's first
    receipt in a join that AQE may split when skewed.
    """
    day = utc_date("received_ts")
    totals = (records.groupBy(day.alias("received_date"))
              .agg(F.count(F.lit(1)).alias("records"),
                   F.count(F.when(is_blank(F.col("message")), F.lit(1))).alias("empty")))
    filled = records.where(~is_blank(F.col("message")))
    firsts = (filled.groupBy("message")
              .agg(F.min(F.struct("received_ts", "record_id")).alias("first")))
    resent = (filled.join(firsts, "message")
              .where((F.col("received_ts") != F.col("first.received_ts"))
                     | (F.col("record_id") != F.col("first.record_id")))
              .groupBy(day.alias("received_date")).agg(F.count(F.lit(1)).alias("resent")))
    unique = (firsts.groupBy(utc_date(F.col("first.received_ts")).alias("received_date"))
              .agg(F.count(F.lit(1)).alias("unique_messages")))
    return (totals.join(resent, "received_date", "left").join(unique, "received_date", "left")
            .select("received_date", "records", "empty",
                    F.coalesce("resent", F.lit(0)).cast("bigint").alias("resent"),
                    F.coalesce("unique_messages", F.lit(0)).cast("bigint").alias("unique_messages")))
