"""Merging snapshots as they arrive, also when one arrives after snapshots of later dates.

Every merge keeps the table it replaces as a dated backup. A late snapshot first rolls the live
table back to the backup taken before the earliest run of a later date; then it and the dates
undone are merged in date order. The backups say which dates are applied, so a job that was
stopped goes on where it stood.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionary.functions.dates import parse_effective_date
from versionary.operators.matching import BucketedMerge, SortedMerge
from versionary.plans import publish
from versionary.plans.staff import (BUCKET_ROWS, LAST_RUN_DATE, STAFF_SPEC, bucketed_staff_dim, merge_stored_snapshot,
                                    roster_feed_typed, staff_dim)
from versionary.session import scratch_scope
from versionary.sources import roster
from versionary.sources.tables import Workspace

MERGE, ROLLBACK = "merge", "rollback"


def arrival_order(typed: DataFrame, after) -> list[dt.date]:
    """The snapshot dates later than ``after``, in the order in which their first rows landed; ties by date."""
    landed = (typed.where(F.col("snapshot_date") > F.lit(parse_effective_date(after)))
              .groupBy("snapshot_date").agg(F.min("loaded_at").alias("first")))
    return [r["snapshot_date"] for r in landed.orderBy("first", "snapshot_date").collect()]  # one row a date


def finish_stopped_run(ws: Workspace, live: str) -> None:
    """Bring back a live table that a stopped publication or rollback left without its name."""
    if ws.exists(live):
        return
    staged = publish.staged_dates(ws, live)
    if staged:
        publish.publish(ws, live, staged[0], lambda table: table)  # its rows are written; only names are missing
    else:
        publish.rollback(ws, live, publish.backup_dates(ws, live)[-1])


def apply_arrivals(ws: Workspace, live: str, dates: Iterable[dt.date],
                   merge: Callable[[DataFrame, dt.date], SortedMerge]) -> list[tuple[str, dt.date, int]]:
    """Merge the snapshots of ``dates`` into ``live`` as they arrive.

    Returns what was done: ``(action, date, rows of the live table afterwards)``; for a rollback,
    the date of the run whose backup is restored. Dates that are applied already are left out.
    """
    done = []

    def build(date: dt.date) -> Callable[[DataFrame], DataFrame]:
        return lambda table: merge(table, date).result()

    finish_stopped_run(ws, live)
    for arrived in dates:
        applied = publish.backup_dates(ws, live)
        if arrived in applied:
            continue
        undone = [date for date in applied if date > arrived]
        if undone:
            done.append((ROLLBACK, undone[0], publish.rollback(ws, live, undone[0]).count()))
        for date in [arrived, *undone]:
            with scratch_scope(ws.spark):
                done.append((MERGE, date, publish.publish(ws, live, date, build(date)).count()))
    return done


def store_arrived(ws: Workspace, date: dt.date, buckets: int) -> str:
    """Store the deduplicated snapshot of ``date`` in buckets by natural key; returns the new table's name.

    Its rows are moved once, straight to their buckets, and repeats are dropped there.
    """
    rows = ws.read("roster_feed_typed").where(F.col("snapshot_date") == F.lit(date))
    placed = roster.trim_frequent(rows, rows).repartition(buckets, *roster.ROSTER_KEY)
    table = f"roster_arrived_{uuid.uuid4().hex[:12]}"
    ws.create(roster.dedup_snapshots(placed), table, buckets=(buckets, roster.ROSTER_KEY))
    return table


def late_snapshot_rerun(spark: SparkSession, folder: str, after=LAST_RUN_DATE, workspace: Workspace | None = None) -> DataFrame:
    """Apply the roster snapshots to the live employee dimension in the order of their arrival; one row an action.

    Each snapshot counts as complete when it arrives. The final dimension stays live as
    ``staff_dim`` in the workspace, and equals applying all snapshots in date order. It is stored in
    buckets by natural key, so its rows stay where they are in every merge.
    """
    ws = workspace or Workspace(spark)
    if not any(t == "staff_dim" or t.startswith("staff_dim_") for t in ws.tables()):
        rows = staff_dim(spark, folder).count()
        bucketed_staff_dim(spark, folder, ws, max(spark.sparkContext.defaultParallelism, -(-rows // BUCKET_ROWS)))
    if not ws.exists("roster_feed_typed"):
        roster_feed_typed(spark, folder, ws)
    dates = arrival_order(ws.read("roster_feed_typed"), after)
    arrived = []

    def merge(table: DataFrame, date: dt.date) -> SortedMerge:
        stored = ws.buckets("staff_dim")
        if stored is None or stored[1] != STAFF_SPEC.target_keys:  # a live table from elsewhere
            return merge_stored_snapshot(ws, table, date)
        arrived.append(store_arrived(ws, date, stored[0]))
        return BucketedMerge(table, ws.read(arrived[-1]), STAFF_SPEC, date, stored[0], stored=True)

    try:
        steps = apply_arrivals(ws, "staff_dim", dates, merge)
    finally:
        for table in arrived:
            ws.drop(table)
    return spark.createDataFrame([(n, *step) for n, step in enumerate(steps, 1)],
                                 "step bigint, action string, snapshot_date date, live_rows bigint")
