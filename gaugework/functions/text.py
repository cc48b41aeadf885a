"""Text helpers: day formatting, token removal, id lists and request time ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugework.functions.parsing import parse_instant


def format_day(c: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd``; null stays null."""
    return F.date_format(c, "yyyy-MM-dd")


def remove_token(c: Column, token: str) -> Column:
    """Remove every literal occurrence of ``token`` (no pattern semantics)."""
    if token == "":
        return c
    return F.replace(c, F.lit(token), F.lit(""))


def join_ids(ids: Column) -> Column:
    """Comma-join an array of ids in array order."""
    return F.array_join(ids, ",")


def time_range_string(as_of: str | Column, days: int) -> Column:
    """``start/end`` for the ``days`` before ``as_of``, both as UTC ``yyyy-MM-ddTHH:mm:ssZ``.

    ``as_of`` is an ISO instant text or a timestamp column.  The instants are built
    as epoch seconds, so the session time zone does not shift them; formatting goes
    through a zone-free timestamp.
    """
    instant = parse_instant(F.lit(as_of)) if isinstance(as_of, str) else as_of
    end = F.unix_seconds(instant)
    start = end - F.lit(int(days) * 86400)

    def fmt(seconds: Column) -> Column:
        return F.date_format(_epoch_to_ntz(seconds), "yyyy-MM-dd'T'HH:mm:ss'Z'")

    return F.concat_ws("/", fmt(start), fmt(end))


def _epoch_to_ntz(seconds: Column) -> Column:
    """Epoch seconds to a ``timestamp_ntz`` holding the UTC wall clock."""
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    secs = F.pmod(seconds, F.lit(86400))
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.floor(secs / 3600).cast("int"), F.floor(F.pmod(secs, 3600) / 60).cast("int"),
        F.pmod(secs, 60).cast("decimal(8,6)"),
    )
