"""Publishing a new dimension over the live table, with dated backups and rollback.

Parquet catalog tables cannot be merged into, nor overwritten while being read, so
a run writes the new dimension to a staged table, renames the live table to a
dated backup and renames the staged table to the live name. The two renames are
not atomic, so every step checks what is already done and a rerun with the same
arguments finishes a half-done swap:

* backup present, live present, no staged table: already published, nothing to do;
* no staged table: merge from the live table and write the staged table;
* staged table present: it is complete (the catalog registers a table only after
  its data is written); rename live to the backup unless that happened already,
  then rename the staged table to the live name.

A write killed midway can leave an unregistered folder under the staged name;
the next attempt then stages under a fresh name. One writer per live table is assumed.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.errors import PySparkException

from versionary.functions.dates import parse_effective_date
from versionary.operators.matching import SortedMerge
from versionary.session import scratch_scope
from versionary.sources import roster
from versionary.sources.tables import Workspace


def date_tag(date) -> str:
    """``4/1/2015`` -> ``4_1_2015``: month, day and year without padding."""
    d = parse_effective_date(date)
    return f"{d.month}_{d.day}_{d.year}"


def backup_name(live: str, date) -> str:
    return f"{live}_pre_{date_tag(date)}"


def staged_name(live: str, date) -> str:
    """Name a run stages under first; later attempts add a suffix."""
    return f"{live}_staged_{date_tag(date)}"


def _existing_staged(ws: Workspace, live: str, date) -> str | None:
    base = staged_name(live, date)
    return min((t for t in ws.tables() if t == base or t.startswith(base + "_")), default=None)


def _write_staged(ws: Workspace, df: DataFrame, live: str, date) -> str:
    name = staged_name(live, date)
    buckets = ws.buckets(live)
    try:
        ws.create(df, name, buckets=buckets)
    except PySparkException as e:
        if "LOCATION_ALREADY_EXISTS" not in str(e):
            raise
        name = f"{name}_{uuid.uuid4().hex[:12]}"
        ws.create(df, name, buckets=buckets)
    return name


def publish(ws: Workspace, live: str, date, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Replace ``live`` with ``build(live)``, keeping the previous table as ``<live>_pre_<M_D_YYYY>``.

    The new table is stored in the same buckets as the live one, if that has any.
    Safe to rerun after a stop at any point; a date already published is not merged again.
    """
    backup = backup_name(live, date)
    staged = _existing_staged(ws, live, date)
    if staged is None:
        if ws.exists(backup):
            if ws.exists(live):
                return ws.read(live)
            raise RuntimeError(f"{backup} exists but neither {live} nor a staged table does")
        staged = _write_staged(ws, build(ws.read(live)), live, date)
    if ws.exists(live):
        if ws.exists(backup):
            raise RuntimeError(f"{live}, {backup} and {staged} all exist; resolve by hand")
        ws.rename(live, backup)
    ws.rename(staged, live)
    return ws.read(live)


def _dates(ws: Workspace, pattern: str) -> list[dt.date]:
    found = (re.fullmatch(pattern + r"_(\d{1,2})_(\d{1,2})_(\d{4})(?:_[0-9a-f]{12})?", name) for name in ws.tables())
    return sorted({dt.date(int(m[3]), int(m[1]), int(m[2])) for m in found if m})


def backup_dates(ws: Workspace, live: str) -> list[dt.date]:
    """The dates of the published runs that can be undone, earliest first."""
    return _dates(ws, re.escape(live) + "_pre")


def staged_dates(ws: Workspace, live: str) -> list[dt.date]:
    """The dates of runs that were staged but not published yet."""
    return _dates(ws, re.escape(live) + "_staged")


def rollback(ws: Workspace, live: str, since=None) -> DataFrame:
    """Undo the published runs dated ``since`` or later, or all of them: restore the backup taken
    before the earliest one and drop the later backups.

    The later backups go first, newest first, so a rerun after a stop at any point finds
    the same earliest backup.
    Backups are ordered by the date in their names, not by the text. With no such backup
    the live table is left as it is.
    """
    undone = [date for date in backup_dates(ws, live) if since is None or date >= parse_effective_date(since)]
    if not undone:
        return ws.read(live)
    for date in reversed(undone[1:]):
        ws.drop(backup_name(live, date))
    ws.drop(live)
    ws.rename(backup_name(live, undone[0]), live)
    return ws.read(live)


def staff_publish(spark, folder, date: str = "4/1/2015", workspace: Workspace | None = None) -> DataFrame:
    """Merge the roster snapshot of ``date`` into the live ``staff_dim`` and publish it.

    A workspace without any staff table is first given the folder's ``staff_dim`` as
    its live table.
    """
    from versionary.plans.staff import STAFF_SPEC, roster_feed, staff_dim

    ws = workspace or Workspace(spark)
    if not any(t == "staff_dim" or t.startswith("staff_dim_") for t in ws.tables()):
        ws.create(staff_dim(spark, folder), "staff_dim")

    def build(live: DataFrame) -> DataFrame:
        source = roster.snapshot(roster_feed(spark, folder), date)
        return SortedMerge(live, source, STAFF_SPEC, date).result()

    with scratch_scope(spark):
        return publish(ws, "staff_dim", date, build)


def dimension_publish(spark, folder, workspace: Workspace | None = None):
    """Publish the 4/1/2015 merge as the live employee dimension, keeping a dated backup."""
    return staff_publish(spark, folder, "4/1/2015", workspace)
