"""Snapshot dates and effective dates.

Snapshot feeds carry dates as text, month/day/four-digit year with one- or
two-digit month and day (``7/15/2014``, ``07/01/2015``). Text order is not date
order, so dates are parsed once and compared as dates. Anything else (``2/30/2016``,
``13/1/2015``, ISO text, blanks) is not a valid snapshot date.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

# month/day/four-digit year; month and day take one or two digits
MDY_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_MDY_RE = re.compile(MDY_TEXT)


def parse_mdy_date(text: Column) -> Column:
    """Date named by ``M/d/yyyy`` text, or NULL when the text is not a real calendar date."""
    return F.when(text.rlike(MDY_TEXT), F.try_to_date(text, "M/d/yyyy"))


def mdy_spellings(date) -> list[str]:
    """Every ``M/d/yyyy`` text that names ``date``: month and day with or without a leading zero.

    A filter on these texts is equivalent to parsing and comparing, but Parquet
    statistics, dictionaries and folder partitions can use it to skip data.
    """
    d = parse_effective_date(date)
    months = {str(d.month), f"{d.month:02d}"}
    days = {str(d.day), f"{d.day:02d}"}
    return sorted(f"{m}/{day}/{d.year:04d}" for m in months for day in days)


def mdy_to_epoch_seconds(text: Column) -> Column:
    """Seconds since the epoch at midnight UTC of an ``M/d/yyyy`` date; NULL when invalid."""
    return F.unix_date(parse_mdy_date(text)).cast("bigint") * 86400


def epoch_to_text(seconds: Column) -> Column:
    """Epoch seconds rendered as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session's time zone."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (start + F.make_dt_interval(secs=seconds)).cast("string")


def parse_effective_date(value) -> dt.date:
    """Read an effective date given as a date, a datetime at midnight, ISO text or strict ``M/d/yyyy``.

    Raises ``ValueError`` for anything else, including impossible dates such as ``13/45/2014``.
    """
    if isinstance(value, dt.datetime):
        if value.time() != dt.time(0):
            raise ValueError(f"effective date {value!r} is not at midnight")
        return value.date()
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str):
        raise ValueError(f"cannot read {value!r} as a date")
    if _MDY_RE.match(value):
        month, day, year = (int(p) for p in value.split("/"))
        return dt.date(year, month, day)
    if re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", value):
        return dt.date.fromisoformat(value)
    raise ValueError(f"cannot read {value!r} as month/day/year or ISO date")


def parse_run_date(value) -> dt.date:
    """An effective date as a job's argument: a date, or text in ``M/d/yyyy`` and no other form."""
    if isinstance(value, str) and not _MDY_RE.match(value):
        raise ValueError(f"cannot read {value!r} as month/day/four-digit year")
    return parse_effective_date(value)


def effective_timestamp(value, data_type: DataType | None = None) -> Column:
    """The effective date at midnight as a literal of ``data_type`` (timestamp without zone by default)."""
    day = parse_effective_date(value)
    lit = F.lit(day.isoformat() + " 00:00:00")
    return lit.cast(data_type or TimestampNTZType())


def as_of_literal(instant, data_type: DataType | None = None) -> Column:
    """A point in time (datetime or ISO text) as a literal of ``data_type``."""
    if isinstance(instant, dt.datetime):
        text = instant.isoformat(sep=" ")
    elif isinstance(instant, dt.date):
        text = instant.isoformat() + " 00:00:00"
    else:
        text = str(instant)
    return F.lit(text).cast(data_type or TimestampNTZType())


def utc_to_zone(ts: Column, zone: str) -> Column:
    """Shift a zone-less timestamp read as UTC into the wall-clock time of ``zone``.

    Short zone IDs follow Java's table, so ``EST`` is a fixed five hours behind UTC
    with no daylight saving. NULL stays NULL.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts)
