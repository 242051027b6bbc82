"""eventide: a PySpark engine for desktop usage telemetry.

Collectors on each machine write JSON events; a shipper stores them in a store
split by ingest day. eventide ingests those events (batch or streaming),
extracts them by period or predicate, removes re-uploaded copies, brings old
schema versions into one typed table, profiles installations, rebuilds user
sessions (including those cut short by a shutdown) and attaches the right
session and user to every event.

Every operator is a DataFrame transformation built from Spark's own functions:

* ``eventide.functions`` - column expressions (event identity, time parsing,
  version comparison, ...).
* ``eventide.sources`` - readers and writers: log files, feed records, the
  day-partitioned store, CSV extracts.
* ``eventide.operators`` - DataFrame -> DataFrame steps (normalise, dedup,
  sessions, enrichment, profiles, reports, audits).
* ``eventide.plans`` - end-to-end jobs that read tables from a folder and
  chain the operators.
* ``eventide.streaming`` - Structured Streaming ingest and refresh jobs.
"""

__version__ = "0.1.0"
