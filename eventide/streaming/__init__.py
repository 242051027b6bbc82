"""Structured Streaming jobs: continuous store ingest, telemetry refresh and
log tailing. Sessions are rebuilt in batch (see :mod:`eventide.plans`),
because a late stop or restart changes results of the past."""
