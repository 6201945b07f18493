"""Time parsing and rendering, independent of the session time zone.

Index timestamps are UTC wall-clock values stored as ``timestamp_ntz``.
Incoming times may be epoch seconds, ISO-8601 text with or without an offset,
or placeholders meaning "no time"; anything else is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_RE = r"^-?[0-9]+(\.[0-9]+)?$"
_ISO_RE = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)
_OFFSET_RE = r"([+-])([0-9]{2}):?([0-9]{2})?$"
# Texts that stand for "no time": the value is NULL and the row is accepted.
NO_TIME_TEXTS = ("", "0")


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59, the range a
# timestamp can hold; other epoch values do not parse.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def epoch_seconds_to_ntz(seconds: Column) -> Column:
    """UTC wall clock of epoch seconds (number or digit text), to the microsecond.

    NULL when the value is not a number or lies outside the timestamp range.
    """
    sec = seconds.try_cast("decimal(38,9)")
    in_range = sec.between(F.lit(MIN_EPOCH_SECONDS), F.lit(MAX_EPOCH_SECONDS))
    micros = F.bround(sec * F.lit(1_000_000), 0).try_cast("bigint")
    return F.when(in_range, F.timestamp_add("MICROSECOND", micros, _epoch_ntz()))


def _iso_to_ntz(s: Column) -> Column:
    local_text = F.concat(
        F.regexp_extract(s, _ISO_RE, 1), F.lit(" "), F.regexp_extract(s, _ISO_RE, 2)
    )
    local = local_text.try_cast("timestamp_ntz")
    zone = F.regexp_extract(s, _ISO_RE, 4)
    sign = F.when(F.regexp_extract(zone, _OFFSET_RE, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.coalesce(F.regexp_extract(zone, _OFFSET_RE, 2).try_cast("int"), F.lit(0))
    minutes = F.coalesce(F.regexp_extract(zone, _OFFSET_RE, 3).try_cast("int"), F.lit(0))
    offset = sign * (hours * 60 + minutes)
    return F.timestamp_add("MINUTE", -offset, local)


def parse_time(raw: Column | str) -> Column:
    """Parse a sent time into UTC ``timestamp_ntz``.

    NULL, '' and '0' give NULL; digits with an optional fraction are epoch
    seconds; ISO date-time text with 'T' or a space, optional fraction and an
    optional 'Z' or offset is converted to UTC. Other text also gives NULL;
    use :func:`time_is_invalid` to tell it apart.
    """
    s = F.col(raw) if isinstance(raw, str) else raw
    return (
        F.when(s.isNull() | s.isin(*NO_TIME_TEXTS), F.lit(None).cast("timestamp_ntz"))
        .when(s.rlike(_EPOCH_RE), epoch_seconds_to_ntz(s))
        .when(s.rlike(_ISO_RE), _iso_to_ntz(s))
    )


def time_is_invalid(raw: Column | str) -> Column:
    """True when a sent time is present but cannot be parsed (for example 'NaT')."""
    s = F.col(raw) if isinstance(raw, str) else raw
    present = s.isNotNull() & ~s.isin(*NO_TIME_TEXTS)
    return present & parse_time(s).isNull()


def normalize_time(c: Column | str, data_type: str) -> Column:
    """Bring a time column of any supported type to UTC ``timestamp_ntz``.

    Numbers are epoch seconds, where 0 means no time; strings are parsed by
    :func:`parse_time`; timestamps are kept as wall-clock values.
    """
    col = F.col(c) if isinstance(c, str) else c
    kind = data_type.lower()
    if kind in ("string", "varchar"):
        return parse_time(col)
    if kind.startswith(("int", "bigint", "smallint", "tinyint", "double", "float", "decimal")):
        return epoch_seconds_to_ntz(F.nullif(col, F.lit(0)))
    if kind == "timestamp":
        return F.timestamp_add("MICROSECOND", F.unix_micros(col), _epoch_ntz())
    return col.cast("timestamp_ntz")


def sent_time_problem(c: Column | str, data_type: str) -> Column:
    """True when a time of any supported type is present but :func:`normalize_time` can't read it."""
    col = F.col(c) if isinstance(c, str) else c
    if data_type.lower() in ("string", "varchar"):
        return time_is_invalid(col)
    present = col.isNotNull()
    if not data_type.lower().startswith(("timestamp", "date")):
        present = present & (col != 0)
    return present & normalize_time(col, data_type).isNull()


def format_time(c: Column | str) -> Column:
    """ISO text ``yyyy-MM-ddTHH:mm:ss``, adding ``.ffffff`` only for non-zero microseconds.

    Built from the wall-clock fields, so no time-zone conversion is involved
    (a wall-clock time that a session zone skips at a DST change still
    renders as stored).
    """
    t = F.col(c) if isinstance(c, str) else c

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    seconds = F.extract(F.lit("SECOND"), t)
    whole = F.floor(seconds).cast("int")
    micros = ((seconds - whole) * F.lit(1_000_000)).cast("int")
    base = F.concat(
        F.lpad(F.year(t).cast("string"), 4, "0"), F.lit("-"), two(F.month(t)), F.lit("-"), two(F.dayofmonth(t)),
        F.lit("T"), two(F.hour(t)), F.lit(":"), two(F.minute(t)), F.lit(":"), two(whole),
    )
    return F.when(micros == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
