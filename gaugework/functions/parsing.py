"""Lenient parsers for the text columns of raw readings.

Readings arrive as text.  A value that cannot be read becomes null instead of
failing the job, so each parser first checks the text against a strict pattern
and only then casts.  The guard matters: Spark's own cast also accepts forms such
as ``1d``, ``0x1p3``, ``NaN`` or a bare year, which are not readings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A reading: optional sign, digits with an optional fraction or a fraction alone,
# optional exponent; or inf / infinity in any case.
VALUE_PATTERN = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))$"

# A day: ISO date with an optional time of day and an optional offset (ignored).
TIME_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?)"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)

# An instant: ISO date-time with an optional offset; no offset means UTC.
INSTANT_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?)"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The characters that count as white space around a value: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_value(c: Column | str) -> Column:
    """Text reading to double; anything that is not a plain decimal number is null."""
    s = strip_space(c)
    return F.when(s.rlike(VALUE_PATTERN), s.try_cast("double"))


def parse_time(c: Column | str) -> Column:
    """Day text to ``timestamp_ntz``; an offset is ignored, anything else is null."""
    local = F.regexp_extract(strip_space(c), TIME_PATTERN, 1)
    return F.nullif(local, F.lit("")).try_cast("timestamp_ntz")


def _has_offset(s: Column) -> Column:
    """For text that matches ``INSTANT_PATTERN``: whether it ends with an offset.

    ``Z`` ends it, or a sign stands three (``+HH``), five (``+HHMM``) or six (``+HH:MM``) characters
    from the end of text longer than a bare date; the date-time part has no sign
    there, so plain character tests replace a second pattern match.
    """
    def sign_at(k: int) -> Column:
        return F.substring(s, -k, 1).isin("+", "-")
    return F.endswith(s, F.lit("Z")) | ((F.length(s) > 10) & (sign_at(3) | sign_at(5) | sign_at(6)))


def parse_instant(c: Column | str) -> Column:
    """ISO date-time text to a UTC ``timestamp``; text without an offset is read as UTC.

    The offset is always made explicit before the cast (``Z`` is appended where
    none is given), so the result does not depend on the session time zone.
    """
    s = strip_space(c)
    with_zone = F.concat(s, F.when(_has_offset(s), F.lit("")).otherwise(F.lit("Z")))
    with_zone = F.when(F.length(s) == 10, F.concat(s, F.lit("T00:00:00Z"))).otherwise(with_zone)
    # Minutes end at the sixteenth character; the cast wants seconds after them.
    with_zone = F.when((F.length(s) >= 16) & (F.substring(with_zone, 17, 1) != ":"),
                       F.concat(F.substring(with_zone, 1, 16), F.lit(":00"), F.substring(with_zone, 17, 20))).otherwise(with_zone)
    return F.when(s.rlike(INSTANT_PATTERN), with_zone.try_cast("timestamp"))
