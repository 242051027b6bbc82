"""Field names of the stored documents and of the engine's flat tables.

Input paths belong to the collector's JSON format; output names are the
engine's own. Everything that maps one to the other is kept here so that a
change of input layout is a change of this file only.
"""

from __future__ import annotations

import re

# Leaves of the collector's ``json.data`` object, in stored order.
DATA_LEAVES = [
    "session", "userKey", "userToken", "button", "distance", "wheel", "key",
    "keyTime", "modifierKeys", "exe", "window", "duration", "solutionID",
    "name", "value", "cpu", "cores", "memory", "resolution", "scale",
    "osBits", "osEdition", "osRelease", "systemMfr", "systemName",
    "collectorVersion", "appVersion", "coreVersion", "platformVersion",
]
# Leaves of ``json.data.error``.
ERROR_LEAVES = [
    "address", "code", "dest", "errno", "hostname", "host", "isError",
    "message", "path", "port", "returnCode", "stack", "syscall",
]
# Top-level leaves of ``json`` besides ``data``, and of the shipper's ``beat``.
HEADER_LEAVES = ["installID", "timestamp", "event", "module", "level", "version"]
BEAT_LEAVES = ["hostname", "name", "version"]

# How many modifier keys a flat extract carries as indexed columns.
MODIFIER_SLOTS = 4


def snake(name: str) -> str:
    """camelCase to snake_case: installID -> install_id, isError -> is_error."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()


def flat_name(path: str) -> str:
    """Flat column name of a dotted leaf path: json.data.userKey -> json_data_user_key."""
    if path == "@timestamp":
        return "at_timestamp"
    if path == "offset":
        return "byte_offset"
    return "_".join(snake(part) for part in path.split("."))


def _data_paths(indexed: bool) -> list[str]:
    paths = []
    for leaf in DATA_LEAVES:
        if leaf == "modifierKeys" and indexed:
            paths += [f"json.data.modifierKeys.{i}" for i in range(MODIFIER_SLOTS)]
        elif leaf == "value" and indexed:
            paths += ["json.data.value", "json.data.value.0"]
        else:
            paths.append(f"json.data.{leaf}")
    paths += [f"json.data.error.{leaf}" for leaf in ERROR_LEAVES]
    return paths


# Dotted leaf paths of a flat, all-text extract (the CSV header), in order.
EXTRACT_PATHS = (
    ["@timestamp", "source", "offset", "type"]
    + [f"beat.{leaf}" for leaf in BEAT_LEAVES]
    + [f"json.{leaf}" for leaf in HEADER_LEAVES]
    + _data_paths(indexed=True)
)
EXTRACT_COLUMNS = [flat_name(p) for p in EXTRACT_PATHS]
PATH_OF_EXTRACT_COLUMN = dict(zip(EXTRACT_COLUMNS, EXTRACT_PATHS))

# Document layout: stored envelope columns, then one column per nested leaf.
DOCUMENT_ENVELOPE = ["doc_id", "ingest_ts", "source", "byte_offset", "input_type"]
DOCUMENT_LEAF_PATHS = (
    [f"beat.{leaf}" for leaf in BEAT_LEAVES]
    + [f"json.{leaf}" for leaf in HEADER_LEAVES]
    + _data_paths(indexed=False)
)
DOCUMENT_COLUMNS = DOCUMENT_ENVELOPE + [flat_name(p) for p in DOCUMENT_LEAF_PATHS]

# Canonical telemetry columns: (name, Spark SQL type). Strings unless stated.
TELEMETRY_SCHEMA = [
    ("doc_id", "bigint"), ("ingest_ts", "timestamp"), ("source", "string"),
    ("byte_offset", "bigint"), ("input_type", "string"), ("hostname", "string"),
    ("shipper_name", "string"), ("install_id", "string"), ("event_time", "string"),
    ("event", "string"), ("module", "string"), ("level", "string"),
    ("schema_version", "string"), ("event_ms", "bigint"), ("session_id", "string"),
    ("user_key", "string"), ("user_token", "string"), ("button", "bigint"),
    ("distance", "bigint"), ("wheel", "string"), ("key", "string"),
    ("key_time", "bigint"), ("modifier_keys", "string"), ("exe", "string"),
    ("window_id", "string"), ("duration", "string"), ("solution_id", "string"),
    ("name", "string"), ("value", "string"), ("value_first", "string"),
    ("cpu", "string"), ("cores", "string"), ("memory", "string"),
    ("resolution", "string"), ("scale", "string"), ("os_bits", "string"),
    ("os_edition", "string"), ("os_release", "string"), ("system_mfr", "string"),
    ("system_name", "string"), ("ver_collector", "string"), ("ver_app", "string"),
    ("ver_core", "string"), ("ver_platform", "string"),
] + [(f"error_{snake(leaf)}", "string") for leaf in ERROR_LEAVES] + [
    ("session_duration", "bigint"),
]
TELEMETRY_COLUMNS = [name for name, _ in TELEMETRY_SCHEMA]

# Telemetry text columns copied from a ``json.data`` leaf whose name differs
# from the plain snake case of the leaf.
DATA_RENAMES = {
    "session": "session_id", "window": "window_id", "solutionID": "solution_id",
    "collectorVersion": "ver_collector", "appVersion": "ver_app",
    "coreVersion": "ver_core", "platformVersion": "ver_platform",
}


def default_mapping() -> dict[str, tuple[str, str]]:
    """Where each telemetry column is stored, and its type: ``{column: (path, type)}``.

    ``shipper_version`` and ``declared_version`` decide the schema version. ``value`` also
    gives ``value_first``, and ``event_time`` also gives ``event_ms``. Copy and change the
    mapping to clean documents of another layout.
    """
    types = dict(TELEMETRY_SCHEMA)
    mapping = {c: (c, types[c]) for c in DOCUMENT_ENVELOPE}
    mapping |= {"hostname": ("beat.hostname", "string"), "shipper_name": ("beat.name", "string"),
                "shipper_version": ("beat.version", "string"), "declared_version": ("json.version", "string"),
                "install_id": ("json.installID", "string"), "event_time": ("json.timestamp", "string")}
    mapping |= {c: (f"json.{c}", "string") for c in ("event", "module", "level")}
    for name in DATA_LEAVES:
        column = DATA_RENAMES.get(name, snake(name))
        mapping[column] = (f"json.data.{name}", types[column])
    return mapping | {f"error_{snake(name)}": (f"json.data.error.{name}", "string") for name in ERROR_LEAVES}


def document_ddl() -> str:
    """Types of all fields that stored documents can have, for reading them without a look
    into the files."""
    def text(names: list[str]) -> str:
        return ", ".join(f"`{n}`: {'array<string>' if n == 'modifierKeys' else 'string'}" for n in names)

    data = f"{text(DATA_LEAVES)}, error: struct<{text(ERROR_LEAVES)}>"
    return (f"doc_id bigint, ingest_ts timestamp, source string, byte_offset bigint, input_type string, "
            f"beat struct<{text(BEAT_LEAVES)}>, json struct<{text(HEADER_LEAVES)}, data: struct<{data}>>")


PROFILE_COLUMNS = ["ver_app", "ver_core", "ver_platform", "ver_collector", "cpu",
                   "cores", "memory", "resolution", "scale", "os_release",
                   "os_edition", "os_bits", "system_mfr", "system_name"]

# Event names that carry meaning for the session logic.
SESSION_START = "SessionStart"
SESSION_STOP = "SessionStop"
RESTART = "Start"
LEGACY_MARKERS = ["SessionBegin", "SessionEnd"]
PROFILE_EVENTS = ["version", "system-info"]
