"""Plain-SQL statements of what the cleaning queries return, for DuckDB.

They restate each rule with ordinary joins and aggregates (no windows over
installs, no time buckets), so comparing them with the Spark jobs checks the
bucketed as-of and interval plans independently. Each statement runs over
views named after the input tables (``shipped_events``, ``log_lines``,
``feed_records``).
"""

from __future__ import annotations

# Step views, each a CTE body; later steps refer to earlier ones by name.
STEPS: dict[str, str] = {}

STEPS["docs"] = r"""
SELECT * FROM shipped_events
"""

STEPS["normalized"] = r"""
SELECT doc_id, ingest_ts, nullif(source, '') AS source, byte_offset,
  nullif(input_type, '') AS input_type,
  nullif(beat.hostname, '') AS hostname, nullif(beat.name, '') AS shipper_name,
  nullif("json".installID, '') AS install_id, nullif("json"."timestamp", '') AS event_time,
  nullif("json"."event", '') AS event, nullif("json".module, '') AS module,
  nullif("json"."level", '') AS level,
  CASE WHEN beat.version = '5.4.1' THEN '0.1.0'
       ELSE coalesce(nullif("json"."version", ''), '0.2.0') END AS schema_version,
  CASE WHEN regexp_matches("json"."timestamp",
         '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
        AND try_cast(substr("json"."timestamp", 1, 10) AS DATE) IS NOT NULL
        AND CAST(substr("json"."timestamp", 12, 2) AS INT) < 24
        AND CAST(substr("json"."timestamp", 15, 2) AS INT) < 60
        AND CAST(substr("json"."timestamp", 18, 2) AS INT) < 60
        AND (right("json"."timestamp", 1) = 'Z'
             OR (CAST(substr(right("json"."timestamp", 6), 2, 2) AS INT) < 24
                 AND CAST(right("json"."timestamp", 2) AS INT) < 60))
  THEN (date_diff('day', DATE '1970-01-01', CAST(substr("json"."timestamp", 1, 10) AS DATE))::BIGINT * 86400
        + CAST(substr("json"."timestamp", 12, 2) AS BIGINT) * 3600
        + CAST(substr("json"."timestamp", 15, 2) AS BIGINT) * 60
        + CAST(substr("json"."timestamp", 18, 2) AS BIGINT)) * 1000
       + CAST(rpad(coalesce(nullif(regexp_extract("json"."timestamp", '\.(\d+)', 1), ''), '0'), 3, '0')[1:3] AS BIGINT)
       - CASE WHEN right("json"."timestamp", 1) = 'Z' THEN 0
              ELSE (CASE WHEN substr(right("json"."timestamp", 6), 1, 1) = '-' THEN -1 ELSE 1 END)
                   * (CAST(substr(right("json"."timestamp", 6), 2, 2) AS BIGINT) * 60
                      + CAST(right("json"."timestamp", 2) AS BIGINT)) * 60000 END
  END AS event_ms,
  nullif("json"."data"."session", '') AS session_id,
  nullif("json"."data".userKey, '') AS user_key,
  nullif("json"."data".userToken, '') AS user_token,
  CASE WHEN regexp_matches(regexp_replace("json"."data".button, '^\s+|\s+$', '', 'g'), '^[+-]?\d+(\.0+)?$')
       THEN try_cast(regexp_extract(regexp_replace("json"."data".button, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS BIGINT) END AS button,
  CASE WHEN regexp_matches(regexp_replace("json"."data"."distance", '^\s+|\s+$', '', 'g'), '^[+-]?\d+(\.0+)?$')
       THEN try_cast(regexp_extract(regexp_replace("json"."data"."distance", '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS BIGINT) END AS distance,
  nullif("json"."data".wheel, '') AS wheel, nullif("json"."data"."key", '') AS "key",
  CASE WHEN regexp_matches(regexp_replace("json"."data".keyTime, '^\s+|\s+$', '', 'g'), '^[+-]?\d+(\.0+)?$')
       THEN try_cast(regexp_extract(regexp_replace("json"."data".keyTime, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS BIGINT) END AS key_time,
  CASE WHEN nullif("json"."data".modifierKeys[1], '') IS NOT NULL
       THEN array_to_string(list_filter(list_transform("json"."data".modifierKeys[1:3], lambda x: nullif(x, '')), lambda x: x IS NOT NULL), ',') END AS modifier_keys,
  nullif("json"."data".exe, '') AS exe, nullif("json"."data"."window", '') AS window_id,
  nullif("json"."data".duration, '') AS duration, nullif("json"."data".solutionID, '') AS solution_id,
  nullif("json"."data"."name", '') AS "name",
  CASE WHEN coalesce(CASE WHEN json_valid("json"."data"."value") THEN json_type("json"."data"."value") = 'ARRAY' END, false) THEN NULL
       ELSE nullif("json"."data"."value", '') END AS "value",
  CASE WHEN coalesce(CASE WHEN json_valid("json"."data"."value") THEN json_type("json"."data"."value") = 'ARRAY' END, false)
       THEN nullif(json_extract_string("json"."data"."value", '$[0]'), '') END AS value_first,
  nullif("json"."data".cpu, '') AS cpu, nullif("json"."data".cores, '') AS cores,
  nullif("json"."data".memory, '') AS memory, nullif("json"."data".resolution, '') AS resolution,
  nullif("json"."data".scale, '') AS scale, nullif("json"."data".osBits, '') AS os_bits,
  nullif("json"."data".osEdition, '') AS os_edition, nullif("json"."data".osRelease, '') AS os_release,
  nullif("json"."data".systemMfr, '') AS system_mfr, nullif("json"."data".systemName, '') AS system_name,
  nullif("json"."data".collectorVersion, '') AS ver_collector, nullif("json"."data".appVersion, '') AS ver_app,
  nullif("json"."data".coreVersion, '') AS ver_core, nullif("json"."data".platformVersion, '') AS ver_platform,
  nullif("json"."data"."error".address, '') AS error_address, nullif("json"."data"."error".code, '') AS error_code,
  nullif("json"."data"."error".dest, '') AS error_dest, nullif("json"."data"."error".errno, '') AS error_errno,
  nullif("json"."data"."error".hostname, '') AS error_hostname, nullif("json"."data"."error".host, '') AS error_host,
  nullif("json"."data"."error".isError, '') AS error_is_error, nullif("json"."data"."error".message, '') AS error_message,
  nullif("json"."data"."error"."path", '') AS error_path, nullif("json"."data"."error".port, '') AS error_port,
  nullif("json"."data"."error".returnCode, '') AS error_return_code, nullif("json"."data"."error".stack, '') AS error_stack,
  nullif("json"."data"."error".syscall, '') AS error_syscall,
  CAST(NULL AS BIGINT) AS session_duration
FROM docs
"""

# Copies of a positioned line share (source, byte_offset, install_id); the
# earliest (ingest_ts, doc_id) survives. Unpositioned rows all survive.
STEPS["deduped"] = r"""
SELECT n.* FROM normalized n
WHERE n.source IS NULL OR n.byte_offset IS NULL OR n.install_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM normalized o
                  WHERE o.source = n.source AND o.byte_offset = n.byte_offset
                    AND o.install_id = n.install_id
                    AND (o.ingest_ts < n.ingest_ts OR (o.ingest_ts = n.ingest_ts AND o.doc_id < n.doc_id)))
"""

STEPS["pairs"] = r"""
SELECT a.install_id, a.session_id, a.event_ms AS start_ms, a.user_key, b.event_ms AS stop_ms,
       (b.event_ms - a.event_ms) / 1000.0 AS duration_s, false AS implied
FROM deduped a JOIN deduped b
  ON a.install_id = b.install_id AND a.session_id = b.session_id
WHERE a.event = 'SessionStart' AND b.event = 'SessionStop'
"""

STEPS["unclosed"] = r"""
SELECT s.install_id, s.session_id, s.start_ms,
       (SELECT min(d.user_key) FROM deduped d
        WHERE d.event = 'SessionStart' AND d.install_id = s.install_id
          AND d.session_id = s.session_id AND d.event_ms = s.start_ms) AS user_key
FROM (SELECT install_id, session_id, min(event_ms) AS start_ms FROM deduped
      WHERE event = 'SessionStart' AND install_id IS NOT NULL AND session_id IS NOT NULL
        AND event_ms IS NOT NULL
      GROUP BY install_id, session_id) s
WHERE NOT EXISTS (SELECT 1 FROM deduped p WHERE p.event = 'SessionStop'
                  AND p.install_id = s.install_id AND p.session_id = s.session_id)
"""

STEPS["restarts"] = r"""
SELECT u.install_id, u.session_id, u.start_ms, u.user_key, min(r.event_ms) AS restart_ms
FROM unclosed u JOIN deduped r
  ON r.install_id = u.install_id AND r.event = 'Start' AND r.event_ms > u.start_ms
GROUP BY u.install_id, u.session_id, u.start_ms, u.user_key
"""

STEPS["implied"] = r"""
SELECT r.install_id, r.session_id, r.start_ms, r.user_key, max(f.event_ms) AS stop_ms,
       (max(f.event_ms) - r.start_ms) / 1000.0 AS duration_s, true AS implied
FROM restarts r JOIN deduped f
  ON f.install_id = r.install_id AND f.session_id IS NULL
 AND f.event_ms > r.start_ms AND f.event_ms < r.restart_ms
GROUP BY r.install_id, r.session_id, r.start_ms, r.user_key
"""

STEPS["sessions"] = r"""
SELECT * FROM pairs UNION ALL SELECT * FROM implied
"""

STEPS["upgraded"] = r"""
SELECT * REPLACE (CASE WHEN event IN ('SessionBegin', 'SessionEnd') AND schema_version < '0.3.0'
                       THEN "value" ELSE user_key END AS user_key)
FROM deduped
"""

STEPS["assigned"] = r"""
SELECT e.doc_id,
       arg_min(s.session_id, (s.implied::INT, s.start_ms, s.session_id)) AS assigned,
       count(DISTINCT s.session_id) AS covering
FROM upgraded e JOIN sessions s
  ON s.install_id = e.install_id AND s.start_ms <= e.event_ms AND e.event_ms <= s.stop_ms
WHERE e.session_id IS NULL
GROUP BY e.doc_id
"""

STEPS["session_keys"] = r"""
SELECT install_id, session_id, arg_min(user_key, (implied::INT, start_ms, user_key)) AS session_key
FROM sessions WHERE user_key IS NOT NULL
GROUP BY install_id, session_id
"""

STEPS["with_sessions"] = r"""
SELECT u.* REPLACE (coalesce(u.session_id, a.assigned) AS session_id)
FROM upgraded u LEFT JOIN assigned a ON a.doc_id = u.doc_id
"""

STEPS["telemetry"] = r"""
SELECT w.* REPLACE (coalesce(w.user_key, k.session_key) AS user_key),
  CASE WHEN w.source IS NOT NULL AND w.byte_offset IS NOT NULL AND w.install_id IS NOT NULL
       THEN to_json(struct_pack("source" := w.source, "offset" := w.byte_offset, "install" := w.install_id))::VARCHAR
       ELSE to_json(struct_pack(doc := w.doc_id))::VARCHAR END AS event_key
FROM with_sessions w LEFT JOIN session_keys k
  ON k.install_id = w.install_id AND k.session_id = w.session_id
"""

STEPS["used"] = """
SELECT *, count(*) OVER (PARTITION BY solution_id, name) AS users
FROM (SELECT DISTINCT user_key, solution_id, name FROM telemetry
      WHERE user_key IS NOT NULL AND solution_id IS NOT NULL AND name IS NOT NULL)
"""


def compose(final: str, steps: list[str]) -> str:
    """One statement: the named steps as CTEs, then ``final``."""
    ctes = ",\n".join(f"{name} AS ({STEPS[name].strip()})" for name in steps)
    return f"WITH {ctes}\n{final.strip()}"


_CORE = ["docs", "normalized", "deduped"]
_SESSIONS = _CORE + ["pairs", "unclosed", "restarts", "implied", "sessions"]
_CLEAN = _SESSIONS + ["upgraded", "assigned", "session_keys", "with_sessions", "telemetry"]


STEPS["pos_deduped"] = r"""
SELECT n.* FROM normalized n
WHERE NOT EXISTS (SELECT 1 FROM normalized o
                  WHERE o.source IS NOT DISTINCT FROM n.source
                    AND o.byte_offset IS NOT DISTINCT FROM n.byte_offset
                    AND o.install_id IS NOT DISTINCT FROM n.install_id
                    AND (o.ingest_ts < n.ingest_ts OR (o.ingest_ts = n.ingest_ts AND o.doc_id < n.doc_id)))
"""

STEPS["global_pairs"] = r"""
SELECT a.install_id, a.session_id, a.event_ms AS start_ms, a.user_token, b.event_ms AS stop_ms
FROM pos_deduped a JOIN pos_deduped b ON a.session_id = b.session_id
WHERE a.event = 'SessionStart' AND b.event = 'SessionStop'
"""

STEPS["legacy_durations"] = r"""
SELECT e.doc_id,
  CAST(sign(e.event_ms - f.first_ms) * floor((abs(e.event_ms - f.first_ms) + 500) / 1000) AS BIGINT) AS session_duration
FROM pos_deduped e JOIN (SELECT session_id, min(event_ms) AS first_ms FROM pos_deduped
                         WHERE event = 'SessionStart' AND session_id IS NOT NULL AND event_ms IS NOT NULL
                         GROUP BY session_id) f ON f.session_id = e.session_id
WHERE e.event = 'SessionStop' AND e.event_ms IS NOT NULL
"""

STEPS["legacy_moved"] = r"""
SELECT e.* REPLACE (
  CASE WHEN e.event IS NULL OR e.event IN ('SessionStart', 'SessionStop') THEN e.session_id
       ELSE (SELECT arg_min(g.session_id, (g.start_ms, g.session_id)) FROM global_pairs g
             WHERE g.install_id = e.install_id AND g.start_ms <= e.event_ms AND e.event_ms <= g.stop_ms)
  END AS session_id)
FROM pos_deduped e
"""

STEPS["legacy_tokens"] = r"""
SELECT session_id, arg_min(user_token, (start_ms IS NULL, start_ms, user_token)) AS session_token
FROM global_pairs WHERE user_token IS NOT NULL GROUP BY session_id
"""

STEPS["legacy_filled"] = r"""
SELECT m.* REPLACE (coalesce(m.user_token, t.session_token) AS user_token,
                    d.session_duration AS session_duration)
FROM legacy_moved m
LEFT JOIN legacy_tokens t ON t.session_id = m.session_id
LEFT JOIN legacy_durations d ON d.doc_id = m.doc_id
"""

STEPS["stop_stamps"] = r"""
SELECT e.doc_id,
  CAST(sign(e.event_ms - f.first_ms) * floor((abs(e.event_ms - f.first_ms) + 500) / 1000) AS BIGINT) AS session_duration
FROM deduped e JOIN (SELECT install_id, session_id, min(event_ms) AS first_ms FROM deduped
                     WHERE event = 'SessionStart' AND session_id IS NOT NULL AND install_id IS NOT NULL
                       AND event_ms IS NOT NULL
                     GROUP BY install_id, session_id) f
  ON f.install_id = e.install_id AND f.session_id = e.session_id
WHERE e.event = 'SessionStop' AND e.event_ms IS NOT NULL
"""

STEPS["profiles"] = r"""
SELECT install_id, max(ver_app) AS ver_app, max(ver_core) AS ver_core,
  max(ver_platform) AS ver_platform, max(ver_collector) AS ver_collector, max(cpu) AS cpu,
  max(cores) AS cores, max(memory) AS memory, max(resolution) AS resolution, max(scale) AS scale,
  max(os_release) AS os_release, max(os_edition) AS os_edition, max(os_bits) AS os_bits,
  max(system_mfr) AS system_mfr, max(system_name) AS system_name
FROM deduped WHERE event IN ('version', 'system-info')
GROUP BY install_id
"""

STEPS["flat"] = r"""
SELECT strftime(ingest_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS at_timestamp,
  source, CAST(byte_offset AS VARCHAR) AS byte_offset, input_type AS "type",
  beat.hostname AS beat_hostname, beat.name AS beat_name, beat.version AS beat_version,
  "json".installID AS json_install_id, "json"."timestamp" AS json_timestamp,
  "json"."event" AS json_event, "json".module AS json_module, "json"."level" AS json_level,
  "json"."version" AS json_version,
  "json"."data"."session" AS json_data_session, "json"."data".userKey AS json_data_user_key,
  "json"."data".userToken AS json_data_user_token, "json"."data".button AS json_data_button,
  "json"."data"."distance" AS json_data_distance, "json"."data".wheel AS json_data_wheel,
  "json"."data"."key" AS json_data_key, "json"."data".keyTime AS json_data_key_time,
  "json"."data".modifierKeys[1] AS json_data_modifier_keys_0,
  "json"."data".modifierKeys[2] AS json_data_modifier_keys_1,
  "json"."data".modifierKeys[3] AS json_data_modifier_keys_2,
  "json"."data".modifierKeys[4] AS json_data_modifier_keys_3,
  "json"."data".exe AS json_data_exe, "json"."data"."window" AS json_data_window,
  "json"."data".duration AS json_data_duration, "json"."data".solutionID AS json_data_solution_id,
  "json"."data"."name" AS json_data_name,
  CASE WHEN coalesce(CASE WHEN json_valid("json"."data"."value") THEN json_type("json"."data"."value") = 'ARRAY' END, false) THEN NULL
       ELSE "json"."data"."value" END AS json_data_value,
  CASE WHEN coalesce(CASE WHEN json_valid("json"."data"."value") THEN json_type("json"."data"."value") = 'ARRAY' END, false)
       THEN json_extract_string("json"."data"."value", '$[0]') END AS json_data_value_0,
  "json"."data".cpu AS json_data_cpu, "json"."data".cores AS json_data_cores,
  "json"."data".memory AS json_data_memory, "json"."data".resolution AS json_data_resolution,
  "json"."data".scale AS json_data_scale, "json"."data".osBits AS json_data_os_bits,
  "json"."data".osEdition AS json_data_os_edition, "json"."data".osRelease AS json_data_os_release,
  "json"."data".systemMfr AS json_data_system_mfr, "json"."data".systemName AS json_data_system_name,
  "json"."data".collectorVersion AS json_data_collector_version,
  "json"."data".appVersion AS json_data_app_version,
  "json"."data".coreVersion AS json_data_core_version,
  "json"."data".platformVersion AS json_data_platform_version,
  "json"."data"."error".address AS json_data_error_address, "json"."data"."error".code AS json_data_error_code,
  "json"."data"."error".dest AS json_data_error_dest, "json"."data"."error".errno AS json_data_error_errno,
  "json"."data"."error".hostname AS json_data_error_hostname, "json"."data"."error".host AS json_data_error_host,
  "json"."data"."error".isError AS json_data_error_is_error, "json"."data"."error".message AS json_data_error_message,
  "json"."data"."error"."path" AS json_data_error_path, "json"."data"."error".port AS json_data_error_port,
  "json"."data"."error".returnCode AS json_data_error_return_code,
  "json"."data"."error".stack AS json_data_error_stack, "json"."data"."error".syscall AS json_data_error_syscall
FROM docs
"""

STEPS["layout"] = r"""
SELECT doc_id, ingest_ts, source, byte_offset, input_type,
  beat.hostname AS beat_hostname, beat.name AS beat_name, beat.version AS beat_version,
  "json".installID AS json_install_id, "json"."timestamp" AS json_timestamp,
  "json"."event" AS json_event, "json".module AS json_module, "json"."level" AS json_level,
  "json"."version" AS json_version,
  "json"."data"."session" AS json_data_session, "json"."data".userKey AS json_data_user_key,
  "json"."data".userToken AS json_data_user_token, "json"."data".button AS json_data_button,
  "json"."data"."distance" AS json_data_distance, "json"."data".wheel AS json_data_wheel,
  "json"."data"."key" AS json_data_key, "json"."data".keyTime AS json_data_key_time,
  CAST(to_json("json"."data".modifierKeys) AS VARCHAR) AS json_data_modifier_keys,
  "json"."data".exe AS json_data_exe, "json"."data"."window" AS json_data_window,
  "json"."data".duration AS json_data_duration, "json"."data".solutionID AS json_data_solution_id,
  "json"."data"."name" AS json_data_name, "json"."data"."value" AS json_data_value,
  "json"."data".cpu AS json_data_cpu, "json"."data".cores AS json_data_cores,
  "json"."data".memory AS json_data_memory, "json"."data".resolution AS json_data_resolution,
  "json"."data".scale AS json_data_scale, "json"."data".osBits AS json_data_os_bits,
  "json"."data".osEdition AS json_data_os_edition, "json"."data".osRelease AS json_data_os_release,
  "json"."data".systemMfr AS json_data_system_mfr, "json"."data".systemName AS json_data_system_name,
  "json"."data".collectorVersion AS json_data_collector_version,
  "json"."data".appVersion AS json_data_app_version,
  "json"."data".coreVersion AS json_data_core_version,
  "json"."data".platformVersion AS json_data_platform_version,
  "json"."data"."error".address AS json_data_error_address, "json"."data"."error".code AS json_data_error_code,
  "json"."data"."error".dest AS json_data_error_dest, "json"."data"."error".errno AS json_data_error_errno,
  "json"."data"."error".hostname AS json_data_error_hostname, "json"."data"."error".host AS json_data_error_host,
  "json"."data"."error".isError AS json_data_error_is_error, "json"."data"."error".message AS json_data_error_message,
  "json"."data"."error"."path" AS json_data_error_path, "json"."data"."error".port AS json_data_error_port,
  "json"."data"."error".returnCode AS json_data_error_return_code,
  "json"."data"."error".stack AS json_data_error_stack, "json"."data"."error".syscall AS json_data_error_syscall
FROM docs
"""

STEPS["scanned_lines"] = r"""
SELECT line_id, file_path AS source, landed_ts, host_name,
  coalesce(sum(strlen(text) + 1) OVER (PARTITION BY file_path, landed_ts ORDER BY line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS byte_offset,
  CASE WHEN suffix(text, chr(13)) THEN text[1:length(text) - 1] ELSE text END AS text
FROM log_lines
"""

STEPS["flow"] = r"""
SELECT 'log' AS origin, line_id AS origin_id, landed_ts AS ingest_ts, source, byte_offset,
       host_name AS hostname, text
FROM scanned_lines WHERE NOT regexp_matches(text, '^\s*$')
UNION ALL
SELECT 'tcp', record_id, received_ts, CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT),
       CAST(NULL AS VARCHAR), message
FROM feed_records WHERE NOT regexp_matches(message, '^\s*$')
"""

STEPS["decoded"] = r"""
SELECT f.*, CASE WHEN suffix(f.text, chr(13)) THEN f.text[1:length(f.text) - 1] ELSE f.text END AS payload,
  regexp_matches(CASE WHEN suffix(f.text, chr(13)) THEN f.text[1:length(f.text) - 1] ELSE f.text END, '^\s*\{')
  AND json_valid(CASE WHEN suffix(f.text, chr(13)) THEN f.text[1:length(f.text) - 1] ELSE f.text END) AS is_object
FROM flow f
"""

_CORE = ["docs", "normalized", "deduped"]
_SESSIONS = _CORE + ["pairs", "unclosed", "restarts", "implied", "sessions"]
_CLEAN = _SESSIONS + ["upgraded", "assigned", "session_keys", "with_sessions", "telemetry"]
_LEGACY = ["docs", "normalized", "pos_deduped", "global_pairs", "legacy_durations",
           "legacy_moved", "legacy_tokens", "legacy_filled"]
_DAY = "CAST(ingest_ts AT TIME ZONE 'UTC' AS DATE)"
_MS_DAY = "(DATE '1970-01-01' + CAST(floor({0} / 86400000) AS INTEGER))"

TELEMETRY_SELECT = "SELECT * FROM telemetry ORDER BY event_ms NULLS FIRST, doc_id"
REPORT_SELECT = r"""
SELECT doc_id, event_time AS utc_time,
  strftime(make_timestamp((event_ms - 28800000) * 1000), '%Y-%m-%d %H:%M:%S') AS local_time,
  hostname, install_id, level, event, module, session_id, user_key, session_duration, duration,
  solution_id, exe, key_time, "key", distance, button, error_message AS error
FROM telemetry
"""

# Query name -> statement.
ORACLES: dict[str, str] = {
    "normalize_events": compose("SELECT * FROM normalized", ["docs", "normalized"]),
    "dedup_events": compose("SELECT doc_id, ingest_ts, source, byte_offset, install_id, event, event_ms FROM deduped", _CORE),
    "dedup_by_position": compose("SELECT doc_id, ingest_ts, source, byte_offset, install_id, event, event_ms FROM pos_deduped",
                                 ["docs", "normalized", "pos_deduped"]),
    "count_events": compose("SELECT count(*) AS events FROM deduped", _CORE),
    "sort_by_time": compose("SELECT row_number() OVER (ORDER BY event_ms NULLS FIRST, doc_id) AS pos, doc_id, event_ms FROM deduped", _CORE),
    "sort_by_time_text": compose("SELECT row_number() OVER (ORDER BY event_time NULLS FIRST, doc_id) AS pos, doc_id, event_time FROM pos_deduped",
                                 ["docs", "normalized", "pos_deduped"]),
    "event_key": compose("""SELECT doc_id, source IS NOT NULL AND byte_offset IS NOT NULL AND install_id IS NOT NULL AS positioned,
  CASE WHEN source IS NOT NULL AND byte_offset IS NOT NULL AND install_id IS NOT NULL
       THEN to_json(struct_pack("source" := source, "offset" := byte_offset, "install" := install_id))::VARCHAR
       ELSE to_json(struct_pack(doc := doc_id))::VARCHAR END AS event_key FROM normalized""", ["docs", "normalized"]),
    "modifier_keys": r"""SELECT doc_id, CASE WHEN "json"."data".modifierKeys[1] IS NOT NULL
  THEN array_to_string(list_filter("json"."data".modifierKeys[1:3], lambda x: x IS NOT NULL), ',') END AS modifier_keys
FROM shipped_events""",
    "conform_types": compose("SELECT doc_id, button, distance, key_time FROM normalized", ["docs", "normalized"]),
    "schema_version": compose("SELECT doc_id, schema_version FROM normalized", ["docs", "normalized"]),
    "epoch_time": compose("SELECT doc_id, event_ms FROM normalized", ["docs", "normalized"]),
    "local_time": compose("SELECT doc_id, strftime(make_timestamp((event_ms - 28800000) * 1000), '%Y-%m-%d %H:%M:%S') AS local_time FROM normalized",
                          ["docs", "normalized"]),
    "day_label": f"SELECT doc_id, {_DAY} AS ingest_date, strftime({_DAY}, '%Y.%m.%d') AS day_label FROM shipped_events",
    "version_below": compose(r"""SELECT doc_id, schema_version, schema_version < '0.3.0' AS below_text,
  CASE WHEN regexp_matches(schema_version, '^\d+(\.\d+)*$')
       THEN list_transform(string_split(schema_version, '.'), lambda x: CAST(x AS HUGEINT)) < [0, 3, 0]::HUGEINT[] END AS below_natural
FROM normalized""", ["docs", "normalized"]),
    "upgrade_user_keys": compose("""SELECT doc_id, event, schema_version,
  CASE WHEN event IN ('SessionBegin', 'SessionEnd') AND schema_version < '0.3.0' THEN "value" ELSE user_key END AS user_key
FROM normalized""", ["docs", "normalized"]),
    "filter_events": """SELECT doc_id, "json"."event" AS event FROM shipped_events
WHERE "json"."event" IN ('SessionStart', 'SessionStop', 'Start')""",
    "pair_sessions": compose("SELECT * FROM pairs", _SESSIONS),
    "pair_sessions_global": compose("SELECT * FROM global_pairs", ["docs", "normalized", "pos_deduped", "global_pairs"]),
    "unclosed_sessions": compose("SELECT * FROM unclosed", _SESSIONS),
    "next_restart": compose("SELECT * FROM restarts", _SESSIONS),
    "implied_sessions": compose("SELECT * FROM implied", _SESSIONS),
    "build_sessions": compose("SELECT * FROM sessions", _SESSIONS),
    "elapsed_seconds": compose("""SELECT install_id, session_id, start_ms, stop_ms, (stop_ms - start_ms) / 1000.0 AS seconds,
  CAST(sign(stop_ms - start_ms) * floor((abs(stop_ms - start_ms) + 500) / 1000) AS BIGINT) AS rounded FROM pairs""", _SESSIONS),
    "inverted_sessions": compose("SELECT * FROM pairs WHERE stop_ms < start_ms", _SESSIONS),
    "orphan_session_stops": compose("""SELECT doc_id, install_id, session_id, event_ms FROM deduped s
WHERE s.event = 'SessionStop' AND s.install_id IS NOT NULL AND s.session_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM deduped a WHERE a.event = 'SessionStart'
                  AND a.install_id = s.install_id AND a.session_id = s.session_id)""", _CORE),
    "assign_sessions": compose("""SELECT d.doc_id, d.install_id, d.event_ms, coalesce(d.session_id, a.assigned) AS session_id
FROM deduped d LEFT JOIN assigned a ON a.doc_id = d.doc_id""", _CLEAN),
    "multi_session_events": compose("""SELECT a.doc_id, d.install_id, d.event_ms, a.covering AS sessions, a.assigned AS chosen
FROM assigned a JOIN deduped d ON d.doc_id = a.doc_id WHERE a.covering > 1""", _CLEAN),
    "backfill_user_key": compose("SELECT doc_id, session_id, user_key FROM telemetry", _CLEAN),
    "stop_durations": compose("""SELECT d.doc_id, s.session_duration FROM deduped d
LEFT JOIN stop_stamps s ON s.doc_id = d.doc_id""", _CORE + ["stop_stamps"]),
    "reassign_sessions_legacy": compose("SELECT doc_id, session_id FROM legacy_moved", _LEGACY),
    "backfill_user_token": compose("SELECT doc_id, session_id, user_token FROM legacy_filled", _LEGACY),
    "legacy_event_report": compose(r"""SELECT event_time AS utc_time,
  strftime(make_timestamp((event_ms - 28800000) * 1000), '%Y-%m-%d %H:%M:%S') AS local_time,
  hostname, install_id, level, event, module, session_id, user_token, session_duration, duration,
  solution_id, exe, key_time, "key", distance, button, error_message AS error, doc_id
FROM legacy_filled ORDER BY event_time NULLS FIRST, doc_id""", _LEGACY),
    "installation_profiles": compose("SELECT * FROM profiles", _CORE + ["profiles"]),
    "installation_snapshots": compose("""SELECT p.*, s.doc_id AS sample_doc_id, s.event AS sample_event,
  s.event_ms AS sample_event_ms, s.ver_app AS sample_ver_app
FROM profiles p JOIN (SELECT * FROM deduped WHERE event IN ('version', 'system-info')
                      QUALIFY row_number() OVER (PARTITION BY install_id ORDER BY event_ms DESC NULLS LAST, doc_id DESC) = 1) s
  ON s.install_id IS NOT DISTINCT FROM p.install_id""", _CORE + ["profiles"]),
    "hardware_mix": compose("SELECT os_edition, cores, count(*) AS installs FROM profiles GROUP BY os_edition, cores",
                            _CORE + ["profiles"]),
    "clean_telemetry": compose(TELEMETRY_SELECT, _CLEAN),
    "refresh_clean_telemetry": compose("SELECT * FROM telemetry", _CLEAN),
    "refresh_sessions": compose("SELECT * FROM sessions", _SESSIONS),
    "refresh_installations": compose("SELECT * FROM profiles", _CORE + ["profiles"]),
    "refresh_telemetry": compose("""SELECT doc_id, event_key, ingest_ts, source, byte_offset, install_id, event, event_ms
FROM telemetry""", _CLEAN),
    "current_event_report": compose(REPORT_SELECT, _CLEAN),
    "error_events_enriched": compose("""SELECT doc_id, install_id, hostname, event_ms, session_id, user_key, error_code,
  error_errno, error_syscall, error_message, error_path FROM telemetry WHERE event = 'error'""", _CLEAN),
    "events_per_session": compose("""SELECT install_id, session_id, count(*) AS events, count(DISTINCT event) AS event_names,
  min(event_ms) AS first_ms, max(event_ms) AS last_ms FROM telemetry
WHERE install_id IS NOT NULL AND session_id IS NOT NULL GROUP BY install_id, session_id""", _CLEAN),
    "user_key_activity": compose("""SELECT user_key, count(*) AS events,
  count(DISTINCT CASE WHEN install_id IS NOT NULL AND session_id IS NOT NULL THEN (install_id, session_id) END) AS sessions,
  count(DISTINCT install_id) AS installs, min(event_ms) AS first_ms, max(event_ms) AS last_ms
FROM telemetry WHERE user_key IS NOT NULL GROUP BY user_key""", _CLEAN),
    "solution_usage": compose("""SELECT solution_id, count(*) AS events, count(DISTINCT install_id) AS installs,
  count(DISTINCT user_key) AS users,
  count(DISTINCT CASE WHEN install_id IS NOT NULL AND session_id IS NOT NULL THEN (install_id, session_id) END) AS sessions
FROM telemetry WHERE solution_id IS NOT NULL GROUP BY solution_id""", _CLEAN),
    "install_session_summary": compose("""SELECT install_id, count(*) AS sessions, count(*) FILTER (WHERE implied) AS implied_sessions,
  coalesce(sum(duration_s), 0) AS session_seconds, count(DISTINCT user_key) AS users
FROM sessions GROUP BY install_id""", _SESSIONS),
    "daily_session_stats": compose(f"""SELECT {_MS_DAY.format('start_ms')} AS day, count(*) AS sessions,
  count(*) FILTER (WHERE implied) AS implied_sessions, count(DISTINCT install_id) AS installs,
  count(DISTINCT user_key) AS users, sum(duration_s) AS total_seconds, avg(duration_s) AS mean_seconds
FROM sessions WHERE start_ms IS NOT NULL GROUP BY 1""", _SESSIONS),
    "daily_event_counts": compose(f"""SELECT {_MS_DAY.format('event_ms')} AS day, event, count(*) AS events,
  count(DISTINCT install_id) AS installs FROM deduped WHERE event_ms IS NOT NULL GROUP BY 1, 2""", _CORE),
    "install_last_seen": compose("""SELECT install_id, count(*) AS events, max(event_ms) AS last_ms, max(ingest_ts) AS last_ingest_ts,
  arg_max(hostname, (coalesce(event_ms, -9223372036854775807), event_ms IS NOT NULL, doc_id)) AS hostname,
  arg_max(schema_version, (coalesce(event_ms, -9223372036854775807), event_ms IS NOT NULL, doc_id)) AS schema_version,
  count(DISTINCT hostname) AS hostnames
FROM deduped WHERE install_id IS NOT NULL GROUP BY install_id""", _CORE),
    "late_arrivals": compose("""SELECT CASE WHEN lag < 0 THEN 'negative' WHEN lag < 60000 THEN 'under_1m'
  WHEN lag < 3600000 THEN '1m_1h' WHEN lag < 86400000 THEN '1h_1d' WHEN lag < 604800000 THEN '1d_7d'
  ELSE '7d_plus' END AS bucket, count(*) AS events, count(DISTINCT install_id) AS installs
FROM (SELECT epoch_ms(ingest_ts) - event_ms AS lag, install_id FROM deduped WHERE event_ms IS NOT NULL) GROUP BY 1""", _CORE),
    "version_adoption": compose(rf"""SELECT month, ver_app, count(*) AS installs FROM (
  SELECT install_id, CAST(date_trunc('month', {_MS_DAY.format('event_ms')}) AS DATE) AS month,
         arg_max(ver_app, (list_transform(string_split(ver_app, '.'), lambda x: CAST(x AS HUGEINT)), -rank_txt)) AS ver_app
  FROM (SELECT *, dense_rank() OVER (ORDER BY ver_app) AS rank_txt FROM deduped
        WHERE event = 'version' AND install_id IS NOT NULL AND event_ms IS NOT NULL
          AND regexp_matches(ver_app, '^\d+(\.\d+)*$'))
  GROUP BY 1, 2) GROUP BY 1, 2""", _CORE),
    "replay_audit": compose(f"""SELECT CAST(s.ingest_ts AT TIME ZONE 'UTC' AS DATE) AS ingest_date, count(*) AS documents,
  count(d.doc_id) AS kept, count(*) - count(d.doc_id) AS dropped,
  count(DISTINCT CASE WHEN d.doc_id IS NULL THEN s.source END) AS files_replayed
FROM shipped_events s LEFT JOIN deduped d ON d.doc_id = s.doc_id GROUP BY 1""", _CORE),
    "bad_timestamp_quarantine": compose("""SELECT doc_id, install_id, event, event_time,
  CASE WHEN event_time IS NULL THEN 'missing' ELSE 'unparseable' END AS reason
FROM deduped WHERE event_ms IS NULL""", _CORE),
    "flatten_events": compose("SELECT * FROM flat", ["docs", "flat"]),
    "csv_round_trip": compose("SELECT COLUMNS(*)::VARCHAR FROM (SELECT nullif(COLUMNS(*), '') FROM flat)", ["docs", "flat"]),
    "combine_extracts": compose("SELECT COLUMNS(*)::VARCHAR FROM (SELECT nullif(COLUMNS(*), '') FROM flat)", ["docs", "flat"]),
    "extract_where": compose("""SELECT * FROM layout WHERE json_event = 'error' OR beat_version = '5.4.1'""", ["docs", "layout"]),
    "scan_store_mixed": compose("SELECT * FROM layout", ["docs", "layout"]),
    "drop_envelope_fields": compose("SELECT * EXCLUDE (source, json_level) FROM layout", ["docs", "layout"]),
    "extract_by_query": compose("""SELECT f.* FROM flat f""", ["docs", "flat"]).replace(
        "docs AS (SELECT * FROM shipped_events)",
        """docs AS (SELECT * FROM shipped_events WHERE "json"."event" = 'error' OR beat.version = '5.4.1')"""),
    "extract_day": compose(f"SELECT * FROM layout", ["docs", "layout"]).replace(
        "docs AS (SELECT * FROM shipped_events)",
        f"docs AS (SELECT * FROM shipped_events WHERE {_DAY} = DATE '2024-04-15')"),
    "extract_month": compose(f"SELECT * FROM layout", ["docs", "layout"]).replace(
        "docs AS (SELECT * FROM shipped_events)",
        f"docs AS (SELECT * FROM shipped_events WHERE {_DAY} >= DATE '2024-03-01' AND {_DAY} < DATE '2024-04-01')"),
    "extract_partitions": compose(f"SELECT * FROM layout", ["docs", "layout"]).replace(
        "docs AS (SELECT * FROM shipped_events)",
        rf"docs AS (SELECT * FROM shipped_events WHERE regexp_matches(strftime({_DAY}, '%Y.%m.%d'), '^2024\.0.*\.1.*$'))"),
    "extract_period": compose(f"SELECT * FROM flat", ["docs", "flat"]).replace(
        "docs AS (SELECT * FROM shipped_events)",
        f"docs AS (SELECT * FROM shipped_events WHERE {_DAY} >= DATE '2024-04-01' AND {_DAY} < DATE '2024-05-01')"),
    "clean_period_extract": compose(TELEMETRY_SELECT, _CLEAN).replace(
        "docs AS (SELECT * FROM shipped_events)",
        f"docs AS (SELECT * FROM shipped_events WHERE {_DAY} >= DATE '2024-04-01' AND {_DAY} < DATE '2024-05-01')"),
    "scan_log_lines": compose(r"""SELECT line_id, source, landed_ts, host_name, byte_offset, text FROM scanned_lines
WHERE NOT regexp_matches(text, '^\s*$')""", ["scanned_lines"]),
    "scan_feed_records": r"""SELECT record_id, received_ts, CAST(NULL AS VARCHAR) AS source, CAST(NULL AS BIGINT) AS byte_offset,
  message AS text FROM feed_records WHERE NOT regexp_matches(message, '^\s*$')""",
    "merge_inputs": compose("SELECT * FROM flow", ["scanned_lines", "flow"]),
    "rename_payload": compose("SELECT * RENAME (text AS \"json\") FROM flow", ["scanned_lines", "flow"]),
    "decode_payload": compose("""SELECT origin, origin_id,
  CASE WHEN is_object THEN json_extract_string(payload, '$.installID') END AS install_id,
  CASE WHEN is_object THEN json_extract_string(payload, '$.timestamp') END AS event_time,
  CASE WHEN is_object THEN json_extract_string(payload, '$.event') END AS event,
  CASE WHEN is_object THEN json_extract_string(payload, '$.module') END AS module,
  CASE WHEN is_object THEN json_extract_string(payload, '$.level') END AS level,
  CASE WHEN is_object THEN json_extract_string(payload, '$.version') END AS declared_version,
  CASE WHEN is_object THEN json_extract_string(payload, '$.data.session') END AS session_id,
  CASE WHEN is_object THEN json_extract_string(payload, '$.data.userKey') END AS user_key,
  CASE WHEN is_object THEN CAST(coalesce(len(json_keys(payload, '$.data')), 0) AS INTEGER) END AS data_fields,
  CASE WHEN NOT is_object THEN payload END AS corrupt_text
FROM decoded""", ["scanned_lines", "flow", "decoded"]),
    "ingest_daily_store": compose(f"""SELECT origin, origin_id, ingest_ts, {_DAY} AS ingest_date, source, byte_offset, hostname,
  payload, CASE WHEN is_object THEN json_extract_string(payload, '$.installID') END AS install_id,
  CASE WHEN is_object THEN json_extract_string(payload, '$.event') END AS event,
  CASE WHEN is_object THEN json_extract_string(payload, '$.timestamp') END AS event_time,
  NOT is_object AS corrupt
FROM decoded""", ["scanned_lines", "flow", "decoded"]),
    "log_file_health": r"""SELECT file_path, landed_ts, min(host_name) AS host_name, count(*) AS lines,
  count(*) FILTER (WHERE blank) AS blank, count(*) FILTER (WHERE NOT blank AND NOT is_object) AS not_json,
  count(*) FILTER (WHERE crlf) AS crlf,
  arg_max(NOT blank AND NOT is_object, line_no) AS last_line_broken
FROM (SELECT *, regexp_matches(payload, '^\s*$') AS blank,
        coalesce(regexp_matches(payload, '^\s*\{') AND json_valid(payload), false) AS is_object,
        suffix(text, chr(13)) AS crlf
      FROM (SELECT *, CASE WHEN suffix(text, chr(13)) THEN text[1:length(text) - 1] ELSE text END AS payload
            FROM log_lines))
GROUP BY file_path, landed_ts""",
    "feed_resend_audit": r"""WITH r AS (SELECT *, CAST(received_ts AT TIME ZONE 'UTC' AS DATE) AS d,
             regexp_matches(message, '^\s*$') AS blank FROM feed_records),
  firsts AS (SELECT message, arg_min(d, (received_ts, record_id)) AS first_day,
                    min((received_ts, record_id)) AS first_key FROM r WHERE NOT blank GROUP BY message)
SELECT r.d AS received_date, count(*) AS records, count(*) FILTER (WHERE r.blank) AS empty,
  count(*) FILTER (WHERE NOT r.blank AND (r.received_ts, r.record_id) <> f.first_key) AS resent,
  (SELECT count(*) FROM firsts WHERE first_day = r.d) AS unique_messages
FROM r LEFT JOIN firsts f ON f.message = r.message
GROUP BY r.d""",
}

# The streaming jobs must end with the same tables as their batch forms.
ORACLES["stream_ingest_store"] = ORACLES["ingest_daily_store"]
ORACLES["stream_ingest_restart"] = ORACLES["ingest_daily_store"]
ORACLES["stream_refresh_telemetry"] = ORACLES["refresh_telemetry"]

# Natural order: versions compare as integer lists, hardware numbers as
# decimals; values not of that form are ignored, ties keep the lowest text.
_VERSION_KEY = r"""CASE WHEN regexp_matches({c}, '^\d+(\.\d+)*$')
  THEN list_transform(string_split({c}, '.'), lambda x: CAST(x AS HUGEINT)) END"""
_NUMBER_KEY = r"""CASE WHEN regexp_matches({c}, '^[+-]?(\d+(\.\d*)?|\.\d+)$')
  THEN TRY_CAST({c} AS DECIMAL(38, 10)) END"""


def _natural_column(c: str) -> str:
    if c in ("ver_app", "ver_core", "ver_platform", "ver_collector", "os_release"):
        key = _VERSION_KEY.format(c=c)
    elif c in ("cores", "memory", "scale", "os_bits"):
        key = _NUMBER_KEY.format(c=c)
    else:
        return f"max({c}) AS {c}"
    return f"first({c} ORDER BY {key} DESC, {c} ASC) FILTER (WHERE ({key}) IS NOT NULL) AS {c}"


_PROFILE_COLUMNS = ["ver_app", "ver_core", "ver_platform", "ver_collector", "cpu", "cores",
                    "memory", "resolution", "scale", "os_release", "os_edition", "os_bits",
                    "system_mfr", "system_name"]
ORACLES["installation_profiles_natural"] = compose(
    "SELECT install_id, " + ",\n  ".join(_natural_column(c) for c in _PROFILE_COLUMNS)
    + "\nFROM deduped WHERE event IN ('version', 'system-info') GROUP BY install_id", _CORE)

_CHANGES = "SELECT * FROM telemetry WHERE solution_id IS NOT NULL AND name IS NOT NULL AND event_ms IS NOT NULL"
ORACLES |= {
    "settings_after_error": compose(f"""SELECT solution_id, name, count(*) AS changes,
  count(*) FILTER (WHERE follows) AS after_error,
  count(DISTINCT user_key) FILTER (WHERE follows) AS users_after_error, after_error / changes AS share
FROM (SELECT *, EXISTS (SELECT 1 FROM telemetry e WHERE e.event = 'error' AND e.install_id = c.install_id
                          AND e.user_key = c.user_key AND c.event_ms - e.event_ms BETWEEN 1 AND 300000) AS follows
      FROM ({_CHANGES}) c WHERE install_id IS NOT NULL AND user_key IS NOT NULL)
GROUP BY solution_id, name""", _CLEAN),
    "settings_used_together": compose("""SELECT a.solution_id AS solution_a, a.name AS name_a, b.solution_id AS solution_b,
  b.name AS name_b, any_value(a.users) AS users_a, any_value(b.users) AS users_b, count(*) AS users_both,
  count(*) * (SELECT count(DISTINCT user_key) FROM used) / (users_a * users_b) AS lift
FROM used a JOIN used b ON a.user_key = b.user_key AND (a.solution_id, a.name) < (b.solution_id, b.name)
GROUP BY ALL""", _CLEAN + ["used"]),
    "typing_after_change": compose(f"""SELECT solution_id, name, count(*) AS changes,
  count(DISTINCT (install_id, session_id)) AS sessions, avg(ms_before) AS before_ms, avg(ms_after) AS after_ms
FROM (SELECT c.doc_id, any_value(c.solution_id) AS solution_id, any_value(c.name) AS name,
        any_value(c.install_id) AS install_id, any_value(c.session_id) AS session_id,
        avg(k.key_time) FILTER (WHERE k.event_ms < c.event_ms) AS ms_before,
        avg(k.key_time) FILTER (WHERE k.event_ms > c.event_ms) AS ms_after
      FROM ({_CHANGES}) c JOIN telemetry k ON k.install_id = c.install_id AND k.session_id = c.session_id
        AND k.event = 'key' GROUP BY c.doc_id)
WHERE ms_before IS NOT NULL AND ms_after IS NOT NULL GROUP BY solution_id, name""", _CLEAN),
    "user_retention": compose("""SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later,
  any_value(cohort_users) AS cohort_users, count(*) AS active_users, active_users / any_value(cohort_users) AS retention
FROM (SELECT *, count(DISTINCT user_key) OVER (PARTITION BY cohort_week) AS cohort_users
      FROM (SELECT *, min(week) OVER (PARTITION BY user_key) AS cohort_week
            FROM (SELECT DISTINCT user_key, CAST(date_trunc('week', make_timestamp(event_ms * 1000)) AS DATE) AS week
                  FROM telemetry WHERE user_key IS NOT NULL AND event_ms IS NOT NULL)))
GROUP BY cohort_week, week""", _CLEAN),
    "error_groups": compose("""SELECT error_code, error_syscall, regexp_replace(CASE WHEN error_path IS NULL THEN error_message
    ELSE replace(error_message, error_path, '<path>') END, '[0-9]+', '#', 'g') AS fault,
  count(*) AS errors, count(DISTINCT install_id) AS installs, count(DISTINCT user_key) AS users,
  min(event_ms) AS first_ms, max(event_ms) AS last_ms
FROM telemetry WHERE event = 'error' GROUP BY ALL""", _CLEAN),
}
