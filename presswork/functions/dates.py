"""Publication-time expressions. The session time zone is UTC (see ``session.use_utc``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 local time followed by an offset such as +0000, -0400 or Z.
ISO_WITH_OFFSET = "yyyy-MM-dd'T'HH:mm:ssXX"
ISO_LOCAL = "yyyy-MM-dd'T'HH:mm:ss"
ISO_Z = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def parse_iso_utc(c: Column | str) -> Column:
    """ISO text with an offset to a timestamp (an instant); NULL when unparsable."""
    return F.try_to_timestamp(F.col(c) if isinstance(c, str) else c, F.lit(ISO_WITH_OFFSET))


def iso_z_text(ts: Column | str) -> Column:
    """A timestamp printed in UTC with a ``Z`` suffix."""
    return F.date_format(ts, ISO_Z)


def pub_day(c: Column | str) -> Column:
    """The calendar day written in the first 19 characters; the offset is ignored."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(F.substring(c, 1, 19), ISO_LOCAL)


def month_label(ts: Column | str) -> Column:
    """Year and month as ``yyyy-MM`` text."""
    return F.date_format(ts, "yyyy-MM")


def previous_month_range(as_of: dt.date) -> tuple[Column, Column]:
    """Half-open ``[start, end)`` bounds of the calendar month before ``as_of``."""
    first = as_of.replace(day=1)
    prev = (first - dt.timedelta(days=1)).replace(day=1)
    start = dt.datetime(prev.year, prev.month, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(first.year, first.month, 1, tzinfo=dt.timezone.utc)
    return F.lit(start), F.lit(end)
