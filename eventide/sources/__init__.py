"""Readers and writers: landed log lines, feed records, the day-partitioned
event store and CSV extracts."""
