"""Timestamp parsing and rendering as column expressions (JVM-side, codegen-friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted instant text: date, 'T', time, optional 1-9 fraction digits, then Z or +HH:MM/-HH:MM.
_INSTANT = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})\z"
# A bare calendar date means midnight UTC.
_DATE = r"^\d{4}-\d{2}-\d{2}\z"
_DAY = 86_400_000_000  # microseconds
_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def parse_instant(col: Column | str) -> Column:
    """Parse ISO-8601 text to a UTC timestamp, one value at a time; anything unreadable is null.

    Fractions longer than microseconds are cut, not rounded. Impossible dates and
    surrounding spaces give null. The result does not depend on the session time zone.
    """
    s = F.col(col) if isinstance(col, str) else col
    base = F.regexp_extract(s, _INSTANT, 1)
    frac = F.rpad(F.substring(F.regexp_extract(s, _INSTANT, 2), 1, 6), 6, "0")
    zone = F.regexp_extract(s, _INSTANT, 3)
    zone = F.when(zone == "Z", F.lit("+00:00")).otherwise(zone)
    full = F.concat(base, F.lit("."), frac, zone)
    as_date = F.concat(s, F.lit("T00:00:00.000000+00:00"))
    text = (
        F.when(s.rlike(_INSTANT), full)
        .when(s.rlike(_DATE), as_date)
    )
    return F.try_to_timestamp(text, F.lit(_PATTERN))


def iso_millis_text(col: Column | str) -> Column:
    """Render a timestamp as UTC text ``yyyy-MM-ddTHH:mm:ss.SSSZ`` (fraction truncated)."""
    ts = F.col(col) if isinstance(col, str) else col
    millis = F.floor(F.pmod(F.unix_micros(ts), F.lit(_DAY)) / 1000)
    clock = F.format_string(
        "T%02d:%02d:%02d.%03dZ", F.floor(millis / 3_600_000), F.floor(millis / 60_000) % 60, F.floor(millis / 1000) % 60, millis % 1000
    )
    return F.concat(utc_date(ts).cast("string"), F.when(ts.isNotNull(), clock))


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    ts = F.col(col) if isinstance(col, str) else col
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(ts) / _DAY).cast("int"))


# Date or date-time text for end dates: optional time part, optional fraction, optional zone.
_LOOSE = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2})?)(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:?\d{2})?\z"


def parse_loose_instant(col: Column | str) -> Column:
    """Parse a date or date-time; a given offset or Z is applied and no offset means UTC."""
    s = F.col(col) if isinstance(col, str) else col
    day = F.regexp_extract(s, _LOOSE, 1)
    clock = F.regexp_extract(s, _LOOSE, 2)
    clock = F.when(clock == "", F.lit("00:00:00")).when(F.length(clock) == 5, F.concat(clock, F.lit(":00"))).otherwise(clock)
    frac = F.rpad(F.substring(F.regexp_extract(s, _LOOSE, 3), 1, 6), 6, "0")
    zone = F.regexp_extract(s, _LOOSE, 4)
    zone = (
        F.when((zone == "") | (zone == "Z"), F.lit("+00:00"))
        .when(F.length(zone) == 5, F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
        .otherwise(zone)
    )
    text = F.when(s.rlike(_LOOSE), F.concat(day, F.lit("T"), clock, F.lit("."), frac, zone))
    return F.try_to_timestamp(text, F.lit(_PATTERN))
