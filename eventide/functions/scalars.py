"""Scalar column functions.

Each function takes and returns :class:`pyspark.sql.Column` objects (or
column names) and is composed only of built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MS_PER_DAY = 86_400_000

# An ISO-8601 date-time: date, 'T', time, optional 1-9 digit fraction, then
# 'Z' or a +hh:mm / -hh:mm offset.
ISO_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2}):(\d{2})(\.(\d{1,9}))?"
    r"(Z|([+-])(\d{2}):(\d{2}))\z"
)
# A dot-separated list of non-negative integers, such as 0.10.2.
VERSION_PATTERN = r"^\d+(\.\d+)*\z"
# A plain decimal number, such as 16, 1.25 or -3.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
# An integer, possibly written with a zero fraction (120.0).
INTEGER_PATTERN = r"^([+-]?\d+)(\.0+)?\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: ColumnOrName) -> Column:
    """Empty text becomes NULL; other text is unchanged."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def is_positioned(source: ColumnOrName, offset: ColumnOrName,
                  install: ColumnOrName) -> Column:
    """A document is positioned when file, byte offset and install are known."""
    return _col(source).isNotNull() & _col(offset).isNotNull() & _col(install).isNotNull()


def event_key(source: ColumnOrName, offset: ColumnOrName, install: ColumnOrName,
              doc_id: ColumnOrName) -> Column:
    """Identity of an event for dedup.

    Positioned documents are identified by (file, byte offset, install), so
    re-uploaded copies of one log line share a key. Unpositioned documents are
    their own identity. The parts are JSON-encoded, so no two different part
    tuples spell the same key.
    """
    positioned = F.to_json(F.struct(
        _col(source).alias("source"), _col(offset).alias("offset"),
        _col(install).alias("install")))
    unpositioned = F.to_json(F.struct(_col(doc_id).alias("doc")))
    return F.when(is_positioned(source, offset, install), positioned).otherwise(unpositioned)


def modifier_keys(keys: ColumnOrName) -> Column:
    """The first three modifier keys joined by commas.

    NULL when the list is NULL, empty or starts with NULL; NULL entries among
    the first three are skipped.
    """
    keys = _col(keys)
    return F.when(F.get(keys, 0).isNotNull(), F.concat_ws(",", F.slice(keys, 1, 3)))


def schema_version(shipper_version: ColumnOrName, declared: ColumnOrName) -> Column:
    """Schema version of a document.

    Shipper 5.4.1 only ever carried schema 0.1.0, whatever was declared;
    otherwise the declared version, and 0.2.0 when none is declared.
    """
    return (F.when(_col(shipper_version) == F.lit("5.4.1"), F.lit("0.1.0"))
            .otherwise(F.coalesce(blank_to_null(declared), F.lit("0.2.0"))))


def epoch_time(text: ColumnOrName) -> Column:
    """ISO-8601 timestamp text to epoch milliseconds (UTC).

    Digits beyond milliseconds are truncated. NULL for NULL, empty, malformed
    text and impossible dates or times. Independent of the session time zone.
    """
    t = _col(text)
    # Once the shape is checked, every part sits at a fixed position (the
    # fraction runs from character 21 to the zone), so one regular
    # expression runs per row.
    shaped = t.rlike(ISO_TIME_PATTERN)
    day = F.substring(t, 1, 10).try_cast("date")
    hh = F.substring(t, 12, 2).try_cast("int")
    mi = F.substring(t, 15, 2).try_cast("int")
    ss = F.substring(t, 18, 2).try_cast("int")
    zone_len = F.when(t.endswith("Z"), F.lit(1)).otherwise(F.lit(6))
    fraction = F.when(F.substring(t, 20, 1) == F.lit("."),
                      t.substr(F.lit(21), F.length(t) - 20 - zone_len))
    frac_ms = F.rpad(F.coalesce(fraction, F.lit("")), 3, "0").try_cast("bigint")
    zulu = t.endswith("Z")
    zone = F.substring(t, -6, 6)
    off_h, off_m = F.substring(zone, 2, 2).try_cast("int"), F.substring(zone, 5, 2).try_cast("int")
    sign = F.when(F.substring(zone, 1, 1) == F.lit("-"), F.lit(-1)).otherwise(F.lit(1))
    off_minutes = F.when(zulu, F.lit(0)).otherwise(sign * (off_h * 60 + off_m))
    seconds = F.unix_date(day).cast("bigint") * 86400 + hh * 3600 + mi * 60 + ss
    ms = seconds * 1000 + frac_ms - off_minutes.cast("bigint") * 60000
    valid = (shaped & day.isNotNull() & (hh < 24) & (mi < 60) & (ss < 60)
             & (zulu | ((off_h < 24) & (off_m < 60))))
    return F.when(valid, ms)


def parse_long(text: ColumnOrName) -> Column:
    """Declared integer type: text to bigint, malformed input to NULL.

    Surrounding white space is ignored; an optional sign, decimal digits and
    an optional all-zero fraction (120.0) convert; values outside the signed
    64-bit range, fractions such as 12.5, NaN and other text give NULL.
    """
    trimmed = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    digits = F.regexp_extract(trimmed, INTEGER_PATTERN, 1)
    return F.when(trimmed.rlike(INTEGER_PATTERN), digits.try_cast("bigint"))


def parse_as(text: ColumnOrName, kind: str) -> Column:
    """Text as a declared type: bigint, double, boolean, timestamp or string; NULL if it doesn't fit.

    White space around numbers and truth values is ignored. A double has digits, maybe a sign
    and a fraction, but no exponent; timestamps are read as by :func:`epoch_time`.
    """
    if kind == "bigint":
        return parse_long(text)
    if kind == "timestamp":
        return F.timestamp_millis(epoch_time(text))
    if kind == "string":
        return _col(text)
    trimmed = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    if kind == "double":
        return F.when(trimmed.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), trimmed.try_cast("double"))
    if kind == "boolean":
        return F.when(trimmed.rlike(r"^(?i:true|false)\z"), F.lower(trimmed) == "true")
    raise ValueError(f"no rule for type {kind}")


def version_sort_key(version: ColumnOrName) -> Column:
    """Order-preserving text key of a dot-separated integer version.

    Each component loses its leading zeros and is prefixed with its length,
    so comparing keys as text compares versions element by element with any
    number of digits; a shorter prefix sorts lower. NULL when the text is not
    a version.
    """
    v = _col(version)
    parts = F.transform(
        F.split(v, r"\."),
        lambda p: F.concat(
            F.lpad(F.length(F.regexp_replace(p, r"^0+(?=\d)", "")).cast("string"), 4, "0"),
            F.regexp_replace(p, r"^0+(?=\d)", "")))
    return F.when(v.rlike(VERSION_PATTERN), F.array_join(parts, "."))


def descending_text_key(key: ColumnOrName) -> Column:
    """Reverse the order of a :func:`version_sort_key` key.

    Digits are complemented and a terminator that sorts below every other
    character becomes one that sorts above, so a minimum over this key picks
    the greatest version.
    """
    return F.translate(F.concat(_col(key), F.lit("!")), "0123456789!", "9876543210~")


def descending_decimal_key(text: ColumnOrName) -> Column:
    """Text key of plain decimal text (16, -1.25) that sorts greater numbers first.

    Compares any number of digits exactly; equal numbers share a key. NULL for other text.
    """
    t = _col(text)
    whole = F.regexp_extract(t, r"^[+-]?0*(\d*)", 1)
    fraction = F.regexp_extract(t, r"\.(\d*?)0*\z", 1)
    size = F.concat(F.lpad(F.length(whole).cast("string"), 10, "0"), whole, F.lit("."), fraction)
    negative = t.startswith("-") & (F.concat(whole, fraction) != "")
    return F.when(t.rlike(DECIMAL_PATTERN), F.when(negative, F.concat(F.lit("1"), size, F.lit("!")))
                  .otherwise(F.concat(F.lit("0"), descending_text_key(size))))


def json_in_list(text: ColumnOrName) -> Column:
    """The text parsed as the first element of a list whose end follows; see :func:`whole_json`."""
    return F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(",true]")))


def only_value(parsed: ColumnOrName, text: ColumnOrName) -> Column:
    """The value that ``text`` spells, out of its :func:`json_in_list`; see :func:`whole_json`."""
    parsed, t = _col(parsed), _col(text)
    ends = (F.try_variant_get(parsed, "$[1]", "boolean")
            & F.try_variant_get(parsed, "$[2]", "variant").isNull())
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), t, F.lit(',"end":true}')))
    fits = ~t.rlike(r"true\s*\]") | F.coalesce(F.try_variant_get(in_object, "$.end", "boolean"), F.lit(False))
    return F.when(ends & fits, F.try_variant_get(parsed, "$[0]", "variant"))


def whole_json(text: ColumnOrName) -> Column:
    """The value that a text spells as JSON; NULL if anything else stands beside it.

    Parsing stops after the first value, so the text is read as the first element of a
    list whose end must follow. Only a text that itself goes on with such an end can
    pretend to it; that one breaks an object in which it stands, since a key would have to
    follow there. Needs the session to allow repeated keys in objects.

    The parsed list is used several times, and Spark may parse the text for each. Where that
    counts, make :func:`json_in_list` a column first and apply :func:`only_value` to it.
    """
    return only_value(json_in_list(text), text)


def version_below(version: ColumnOrName, bound: str = "0.3.0",
                  order: str = "text") -> Column:
    """Is the version below ``bound``?

    ``order="text"`` compares code points, so 0.10.0 < 0.3.0; ``"natural"``
    compares dot-separated integers, NULL when either side is not a version.
    """
    if order == "text":
        return _col(version) < F.lit(bound)
    if order == "natural":
        return version_sort_key(version) < version_sort_key(F.lit(bound))
    raise ValueError(f"unknown version order: {order}")


def utc_date(ts: ColumnOrName) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_date_of_ms(ms: ColumnOrName) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def day_label(ts: ColumnOrName) -> Column:
    """Store partition label of an ingest time: its UTC date as yyyy.MM.dd."""
    return F.date_format(utc_date(ts), "yyyy.MM.dd")


def local_time(ms: ColumnOrName, hours: int = -8) -> Column:
    """Epoch milliseconds rendered in a fixed-offset zone, to whole seconds.

    Needs the session time zone to be UTC (see :func:`eventide.session.use_utc`).
    """
    shifted = F.timestamp_millis(_col(ms) + F.lit(hours * 3_600_000))
    return F.date_format(shifted, "yyyy-MM-dd HH:mm:ss")


def round_half_away(ms: ColumnOrName) -> Column:
    """Milliseconds to whole seconds, halves away from zero, in exact integers."""
    d = _col(ms)
    return (F.signum(d).cast("bigint") * F.floor((F.abs(d) + F.lit(500)) / F.lit(1000))).cast("bigint")


def elapsed_seconds(start_ms: ColumnOrName, stop_ms: ColumnOrName,
                    rounded: bool = False) -> Column:
    """Signed seconds from start to stop; optionally rounded half away from zero."""
    diff = _col(stop_ms) - _col(start_ms)
    if rounded:
        return round_half_away(diff)
    return diff / F.lit(1000.0)
