"""Access-log line parsing, payload sizes and arrival hours.

A log line is headerless ``base_url,endpoint,method,size``. Only the first
and last comma fields are read, after trailing empty fields are dropped, so
endpoints holding commas do not shift the size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size units and their power of 1024: B, KB, MB, GB, TB, PB.
UNIT_POWERS = {"B": 0, "KB": 1, "MB": 2, "GB": 3, "TB": 4, "PB": 5}

SIZE_GRAMMAR = r"\A([0-9]+)([A-Z]+)\z"
MAX_BYTES = 2**63 - 1
HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_fields(line) -> Column:
    """Comma fields with trailing empty ones dropped; NULL when no field is
    non-empty."""
    stripped = F.regexp_replace(_col(line), r",+\z", "")
    return F.when(stripped == "", F.lit(None).cast("array<string>")).otherwise(F.split(stripped, ",", -1))


def size_unit(size_text) -> Column:
    """The unit letters when the size matches digits-then-A-Z, else NULL."""
    s = _col(size_text)
    return F.when(s.rlike(SIZE_GRAMMAR), F.regexp_extract(s, SIZE_GRAMMAR, 2))


def size_to_bytes(size_text) -> Column:
    """Bytes of a size such as ``231KB`` (1024-based units); 0 for other
    upper-case units; NULL for text outside the grammar or values of 2^63 or
    more. Arithmetic is exact in decimal(38,0)."""
    s = _col(size_text)
    ok = s.rlike(SIZE_GRAMMAR)
    digits = F.regexp_extract(s, SIZE_GRAMMAR, 1)
    unit = F.regexp_extract(s, SIZE_GRAMMAR, 2)
    significant = F.regexp_replace(digits, r"\A0+(?=[0-9])", "")
    multiplier = F.try_element_at(
        F.create_map(*[x for u, k in UNIT_POWERS.items() for x in (F.lit(u), F.lit(1024**k).cast("decimal(38,0)"))]),
        unit,
    )
    known = unit.isin(list(UNIT_POWERS))
    amount = F.when(F.length(significant) <= 20, significant).cast("decimal(38,0)")
    value = amount * multiplier
    return (
        F.when(~ok, F.lit(None).cast("bigint"))
        .when(~known, F.lit(0).cast("bigint"))
        .when(value <= F.lit(MAX_BYTES).cast("decimal(38,0)"), value.cast("bigint"))
    )


def hour_start(ts) -> Column:
    """Start of the UTC hour of a timestamp, independent of the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def utc_day(ts) -> Column:
    """UTC date of a timestamp, independent of the session zone."""
    micros = F.unix_micros(_col(ts))
    day = F.call_function("div", micros - F.pmod(micros, F.lit(DAY_MICROS)), F.lit(DAY_MICROS))
    return F.date_from_unix_date(day.cast("int"))


ARRIVAL_PATTERN = r"(?:\A|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/access-([0-9]{2})\.log\z"


def arrival_hour(source_file) -> Column:
    """The UTC hour named by a log file path ``.../YYYY-MM-DD/access-HH.log``;
    NULL when the path names no hour."""
    s = _col(source_file)
    day = F.try_to_date(F.regexp_extract(s, ARRIVAL_PATTERN, 1), "yyyy-MM-dd")
    hh = F.regexp_extract(s, ARRIVAL_PATTERN, 2)
    micros = F.unix_date(day).cast("bigint") * F.lit(DAY_MICROS) + hh.cast("bigint") * F.lit(HOUR_MICROS)
    return F.when(s.rlike(ARRIVAL_PATTERN) & (hh.cast("int") < 24), F.timestamp_micros(micros))


def lateness_hours(request_ts, source_file) -> Column:
    """Whole hours from the request's hour to the arrival hour."""
    arr = F.unix_micros(arrival_hour(source_file))
    req = F.unix_micros(hour_start(request_ts))
    return ((arr - req) / F.lit(HOUR_MICROS)).cast("int")
