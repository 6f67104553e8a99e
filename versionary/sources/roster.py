"""The staff roster feed: dated snapshot files stacked in one table, as landed.

Every column is text except ``loaded_at``. A snapshot date is valid only as
month/day/four-digit year naming a real date; pay rates arrive as free text.
These functions type the feed, quarantine failing rows, pick a snapshot by date
value and keep one row per employee and snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versionary.functions.dates import mdy_spellings, parse_effective_date, parse_mdy_date
from versionary.functions.numbers import lenient_int, plain_decimal
from versionary.operators.dedup import frequent_groups, keep_first

# natural key of an employee
ROSTER_KEY = ["first_name", "last_name", "home_organization"]
# attributes carried by each roster line, in feed order
ROSTER_ATTRIBUTES = ["pay_rate_type", "pay_rate", "title_description", "home_organization_description",
                     "organization_level", "type_of_representation", "gender"]
# raw feed layout
FEED_COLUMNS = ["last_name", "first_name", "pay_rate_type", "pay_rate", "title_description",
                "home_organization", "home_organization_description", "organization_level",
                "type_of_representation", "gender", "run_date", "loaded_at"]
# typed layout: run_date replaced by snapshot_date, pay_rate as int
TYPED_COLUMNS = [c if c != "run_date" else "snapshot_date" for c in FEED_COLUMNS]
DEDUP_COLUMNS = [c for c in TYPED_COLUMNS if c != "loaded_at"]

RUN_DATE_CHECK = "run_date"
PAY_RATE_CHECK = "pay_rate"


def typed_feed(feed: DataFrame) -> DataFrame:
    """Rows with a valid snapshot date, ``snapshot_date`` (date) in place of ``run_date``
    and ``pay_rate`` as int (NULL when not a plain number). Repeated rows stay."""
    snapshot = parse_mdy_date(F.col("run_date"))
    cols = []
    for c in FEED_COLUMNS:
        if c == "run_date":
            cols.append(snapshot.alias("snapshot_date"))
        elif c == "pay_rate":
            cols.append(lenient_int(F.col("pay_rate")).alias("pay_rate"))
        else:
            cols.append(F.col(c))
    return feed.where(snapshot.isNotNull()).select(*cols)


def validation_failures(feed: DataFrame) -> DataFrame:
    """One row per feed row and failed check, with ``reason`` naming the check.

    ``run_date`` fails unless it is a valid month/day/four-digit-year date.
    ``pay_rate`` fails when, trimmed, it is non-empty and not a plain decimal number;
    such rows still enter the typed feed, with a NULL pay rate.
    """
    date_bad = parse_mdy_date(F.col("run_date")).isNull()
    trimmed = F.trim(F.col("pay_rate"))
    pay_bad = F.col("pay_rate").isNotNull() & (trimmed != F.lit("")) & ~plain_decimal(F.col("pay_rate"))
    reasons = F.array_compact(F.array(F.when(date_bad, F.lit(RUN_DATE_CHECK)),
                                      F.when(pay_bad, F.lit(PAY_RATE_CHECK))))
    return (feed.where(date_bad | pay_bad)
            .select(*FEED_COLUMNS, F.explode(reasons).alias("reason")))


def select_snapshot(feed: DataFrame, date) -> DataFrame:
    """Raw feed rows whose ``run_date`` names ``date`` as a value ('4/1/2015' and '04/01/2015' alike)."""
    day = parse_effective_date(date)
    return feed.where(F.col("run_date").isin(mdy_spellings(day)) & (parse_mdy_date(F.col("run_date")) == F.lit(day)))


def best_first() -> list[Column]:
    """Of several rows of an employee and snapshot date, the first in this order counts."""
    return [F.col("loaded_at").desc()] + [F.col(c).asc_nulls_first() for c in DEDUP_COLUMNS]


def dedup_snapshots(typed: DataFrame) -> DataFrame:
    """One row per employee key and snapshot date: the latest landed row.

    Ties in ``loaded_at`` go to the row smallest in the remaining columns, in column
    order, NULLs first, text by code point. Keys compare exactly, NULL equal to NULL.
    """
    return keep_first(typed, ROSTER_KEY + ["snapshot_date"], best_first()).select(*DEDUP_COLUMNS)


def deduplicated_feed(feed: DataFrame) -> DataFrame:
    """The filtered feed the dimension jobs read: typed, then one row per key and date."""
    return dedup_snapshots(typed_feed(feed))


def snapshot(feed: DataFrame, date) -> DataFrame:
    """The deduplicated snapshot of one date, as a merge source.

    The date is matched on its few possible spellings before typing, so the scan
    skips other snapshots where the storage allows it.
    """
    day = parse_effective_date(date)
    return deduplicated_feed(select_snapshot(feed, day)).where(F.col("snapshot_date") == F.lit(day))


def snapshots_after(feed: DataFrame, after: dt.date | str | None) -> DataFrame:
    """Deduplicated snapshots dated strictly after ``after`` (all of them when None)."""
    d = deduplicated_feed(feed)
    if after is None:
        return d
    return d.where(F.col("snapshot_date") > F.lit(parse_effective_date(after)))


def observations_after(feed: DataFrame, after: dt.date | str | None) -> DataFrame:
    """Typed rows of the snapshots dated strictly after ``after`` (all of them when None), for a replay
    that keeps the latest row of each employee and date.

    Repeats stay, except those of employees with very many rows: these are dropped here, before
    the replay's shuffle would bring them all to one task.
    """
    typed = typed_feed(feed)
    if after is not None:
        typed = typed.where(F.col("snapshot_date") > F.lit(parse_effective_date(after)))
    return trim_frequent(typed, feed)


def trim_frequent(typed: DataFrame, counted: DataFrame) -> DataFrame:
    """``typed`` with one row a date for the employees who have very many rows in ``counted``; other repeats stay."""
    frequent = frequent_groups(counted, ROSTER_KEY)
    if frequent is None:
        return typed
    best = keep_first(typed.where(frequent), ROSTER_KEY + ["snapshot_date"], best_first())
    return typed.where(~frequent).unionByName(best)
