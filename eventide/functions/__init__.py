"""Column expressions of the engine. All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from eventide.functions.scalars import (
    blank_to_null,
    day_label,
    descending_decimal_key,
    elapsed_seconds,
    epoch_time,
    event_key,
    is_positioned,
    json_in_list,
    local_time,
    modifier_keys,
    only_value,
    parse_as,
    parse_long,
    round_half_away,
    schema_version,
    utc_date,
    utc_date_of_ms,
    version_below,
    version_sort_key,
    descending_text_key,
    whole_json,
)

__all__ = [
    "blank_to_null", "day_label", "descending_decimal_key", "elapsed_seconds",
    "epoch_time", "event_key", "is_positioned", "json_in_list", "local_time", "modifier_keys",
    "only_value", "parse_long", "round_half_away", "schema_version", "utc_date",
    "utc_date_of_ms", "version_below", "version_sort_key", "descending_text_key",
    "whole_json",
]
