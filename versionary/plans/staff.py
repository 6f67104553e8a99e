"""The employee dimension: roster feed in, versioned staff dimension out.

Natural key (first_name, last_name, home_organization). Type 2: pay rate type,
pay rate, title, organization level, representation, gender. Type 1: the home
organization's description. Each function takes a session and the folder that
holds ``roster_feed`` and ``staff_dim``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionary.functions.dates import parse_effective_date
from versionary.operators import integrity, views
from versionary.operators.diff import bag_diff
from versionary.operators.keys import max_key_frame
from versionary.operators.matching import BucketedMerge, SortedMerge
from versionary.operators.merge import ACTIONS, HISTORY, INSERT, TYPE2, Merge, initial_load
from versionary.operators.replay import replay
from versionary.session import scratch_scope
from versionary.sources import roster
from versionary.sources.tables import TableFolder, Workspace
from versionary.spec import POLICY_TYPE1, POLICY_TYPE2, Attribute, DimensionSpec

STAFF_SPEC = DimensionSpec(
    keys=(("first_name", "first_name"), ("last_name", "last_name"), ("home_organization", "home_organization")),
    attributes=(
        Attribute("pay_rate_type", "pay_rate_type", POLICY_TYPE2),
        Attribute("pay_rate", "pay_rate", POLICY_TYPE2),
        Attribute("title_description", "title_description", POLICY_TYPE2),
        Attribute("home_organization_description", "home_organization_description", POLICY_TYPE1),
        Attribute("organization_level", "organization_level", POLICY_TYPE2),
        Attribute("type_of_representation", "type_of_representation", POLICY_TYPE2),
        Attribute("gender", "gender", POLICY_TYPE2),
    ),
    name="staff", source_table="roster_feed", target_table="staff_dim", output_table="staff_dim_next",
)

MERGE_DATE = "4/1/2015"
INITIAL_LOAD_DATE = "7/15/2014"
LAST_RUN_DATE = "11/26/2014"
# the member looked up by the history and feed lookups
LOOKUP_MEMBER = {"first_name": "POSITION", "last_name": "VACANT"}
AS_OF_INSTANT = dt.datetime(2014, 9, 1)


def _folder(spark: SparkSession, folder: str) -> TableFolder:
    return TableFolder(spark, folder)


def staff_dim(spark: SparkSession, folder: str) -> DataFrame:
    return _folder(spark, folder).read("staff_dim")


def roster_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _folder(spark, folder).read("roster_feed")


def staff_merge(spark: SparkSession, folder: str, date: str = MERGE_DATE, dim: DataFrame | None = None) -> Merge:
    """The merge of one deduplicated roster snapshot into the staff dimension.

    Source keys are unique by construction (one row per key and date), so only the
    dimension's open rows are checked for repeats.
    """
    feed = roster_feed(spark, folder)
    source = roster.snapshot(feed, date)
    target = staff_dim(spark, folder) if dim is None else dim
    return Merge(target, source, STAFF_SPEC, date, check_source=False)


# -- dimension views -------------------------------------------------------

def max_surrogate_key(spark, folder):
    """The largest key over all rows, open and closed (0 when empty): where new keys continue."""
    return max_key_frame(staff_dim(spark, folder))


def current_members(spark, folder):
    """The current version of every employee: rows with no end date."""
    return views.current(staff_dim(spark, folder))


def member_history(spark, folder, member=None):
    """Every version of one employee name, by organization (NULLs first) then version."""
    return views.history(staff_dim(spark, folder), member or LOOKUP_MEMBER, ["home_organization", "version"])


def dimension_as_of(spark, folder, instant=AS_OF_INSTANT):
    """The dimension as it stood at a past instant: each member's version valid then."""
    return views.as_of(staff_dim(spark, folder), instant)


def closed_only_members(spark, folder):
    """Employees whose rows are all closed: their next appearance opens a fresh version 1."""
    return views.closed_only_members(staff_dim(spark, folder), STAFF_SPEC.target_keys)


def dimension_preview(spark, folder, n: int = 50):
    """Up to ``n`` dimension rows for a manual check, each member's rows together."""
    cols = ["key", "last_name", "first_name", "pay_rate", "title_description", "home_organization",
            "version", "begin_date", "end_date", "most_recent"]
    return views.preview(staff_dim(spark, folder), cols, ["last_name", "first_name", "home_organization"], n,
                         tiebreak=["version", "key"])


def dimension_integrity_check(spark, folder):
    """Every row that breaks a dimension invariant, with the rule it breaks."""
    return integrity.integrity_violations(staff_dim(spark, folder), STAFF_SPEC.target_keys)


def type2_change_log(spark, folder):
    """The version chain as a log of Type 2 changes: who, when, which attribute, old and new."""
    return integrity.type2_change_log(staff_dim(spark, folder), STAFF_SPEC.target_keys, STAFF_SPEC.type2)


# -- feed ------------------------------------------------------------------

def snapshot_select(spark, folder, date="2015-04-01"):
    """Raw roster rows of one snapshot date, matched by date value rather than text."""
    return roster.select_snapshot(roster_feed(spark, folder), date)


def member_feed_lookup(spark, folder, member=None):
    """Raw roster lines of one employee name across all snapshots, valid dates or not."""
    rows = views.lookup(roster_feed(spark, folder), member or LOOKUP_MEMBER)
    return rows.select("last_name", "first_name", "pay_rate", "title_description", "home_organization")


def roster_feed_typed(spark, folder, workspace: Workspace | None = None):
    """The typed feed, written as a table: valid snapshot dates parsed, pay rate as int."""
    ws = workspace or Workspace(spark)
    return ws.replace(roster.typed_feed(roster_feed(spark, folder)), "roster_feed_typed",
                      partition_by=["snapshot_date"]).select(*roster.TYPED_COLUMNS)


def roster_feed_validation(spark, folder, workspace: Workspace | None = None):
    """Failing feed rows with the check they fail, written to a quarantine table."""
    ws = workspace or Workspace(spark)
    return ws.replace(roster.validation_failures(roster_feed(spark, folder)), "roster_feed_quarantine")


def roster_snapshot_dedup(spark, folder, workspace: Workspace | None = None):
    """One row per employee and snapshot date (the latest landed), replacing the filtered feed table."""
    ws = workspace or Workspace(spark)
    return ws.replace(roster.deduplicated_feed(roster_feed(spark, folder)), "roster_feed_filtered",
                      partition_by=["snapshot_date"]).select(*roster.DEDUP_COLUMNS)


def staff_initial_load(spark, folder, workspace: Workspace | None = None):
    """A new dimension from the 7/15/2014 snapshot: keys 1..n in natural-key order, all open at version 1."""
    source = roster.snapshot(roster_feed(spark, folder), INITIAL_LOAD_DATE)
    ws = workspace or Workspace(spark)
    with scratch_scope(spark):
        return ws.replace(initial_load(source, STAFF_SPEC, INITIAL_LOAD_DATE, check_source=False), "staff_dim")


# -- one merge -------------------------------------------------------------

def staff_dimension_merge(spark, folder, workspace: Workspace | None = None):
    """Apply the 4/1/2015 snapshot and write the complete new dimension as a new table."""
    ws = workspace or Workspace(spark)
    source = roster.snapshot(roster_feed(spark, folder), MERGE_DATE)
    with scratch_scope(spark):
        return ws.create(SortedMerge(staff_dim(spark, folder), source, STAFF_SPEC, MERGE_DATE).result(), STAFF_SPEC.output_table)


#: About so many dimension rows share a bucket.
BUCKET_ROWS = 100_000


def bucketed_staff_dim(spark: SparkSession, folder: str, ws: Workspace, buckets: int) -> DataFrame:
    """The whole employee dimension as a table in buckets by natural key, one file each."""
    rows = staff_dim(spark, folder).repartition(buckets, *STAFF_SPEC.target_keys)
    return ws.create(rows, "staff_dim", buckets=(buckets, STAFF_SPEC.target_keys))


def dimension_bucketed_merge(spark, folder, buckets: int = 16, workspace: Workspace | None = None):
    """Apply the 4/1/2015 snapshot to a dimension stored in buckets by natural key.

    The dimension's rows stay in their buckets, and the new dimension is written in the same
    ones, so the next merge can start from it.
    """
    ws = workspace or Workspace(spark)
    dim = bucketed_staff_dim(spark, folder, ws, buckets)
    with scratch_scope(spark):
        merged = BucketedMerge(dim, roster.snapshot(roster_feed(spark, folder), MERGE_DATE), STAFF_SPEC, MERGE_DATE, buckets)
        return ws.create(merged.result(), STAFF_SPEC.output_table, buckets=(buckets, STAFF_SPEC.target_keys))


def merge_stored_snapshot(ws: Workspace, dim: DataFrame, date, feed_table: str = "roster_feed_typed") -> SortedMerge:
    """The merge of one date of a typed feed that is stored partitioned by ``snapshot_date``; no other date is read.

    Repeats are dropped after the rows were dealt by employee: a task that reads files would have to
    sort all their rows for it, however many these are.
    """
    rows = ws.read(feed_table).where(F.col("snapshot_date") == F.lit(parse_effective_date(date)))
    dealt = roster.trim_frequent(rows, rows).repartition(*roster.ROSTER_KEY)
    return SortedMerge(dim, roster.dedup_snapshots(dealt), STAFF_SPEC, date)


def staff_dimension_merge_partitioned(spark, folder, workspace: Workspace | None = None):
    """Store the typed feed partitioned by snapshot date, then apply its 4/1/2015 partition to the dimension."""
    ws = workspace or Workspace(spark)
    roster_feed_typed(spark, folder, ws)
    with scratch_scope(spark):
        return ws.create(merge_stored_snapshot(ws, staff_dim(spark, folder), MERGE_DATE).result(), STAFF_SPEC.output_table)


def scd_classify(spark, folder):
    """Each employee key of the merge labelled insert, absent, type2, type1 or unchanged."""
    m = staff_merge(spark, folder)
    return m.classified.select(*STAFF_SPEC.target_keys, "action")


def _kept(spark, folder, action):
    m = staff_merge(spark, folder)
    return m.existing_rows().where(F.col("action") == action).drop("action")


def scd_retain_absent(spark, folder):
    """Open rows of members missing from the snapshot, carried forward still open."""
    return _kept(spark, folder, "absent")


def scd_unchanged(spark, folder):
    """Open rows whose snapshot row matches on every tracked attribute, carried forward."""
    return _kept(spark, folder, "unchanged")


def scd_type1_overwrite(spark, folder):
    """Open rows overwritten in place from the snapshot (only Type 1 attributes differed)."""
    return _kept(spark, folder, "type1")


def scd_type2_expire(spark, folder):
    """Open rows closed at the effective date because a Type 2 attribute changed."""
    return _kept(spark, folder, TYPE2)


def _new(spark, folder, action):
    m = staff_merge(spark, folder)
    return m.new_rows.where(F.col("action") == action).select(*STAFF_SPEC.layout)


def scd_insert_new(spark, folder):
    """Version-1 rows opened for employees without an open row, keyed as the merge keys them."""
    return _new(spark, folder, INSERT)


def scd_type2_new_version(spark, folder):
    """Successor rows opened for employees whose Type 2 attributes changed."""
    return _new(spark, folder, TYPE2)


def surrogate_keys(spark, folder):
    """The new keys of the merge: one per insert or new version, dense after the largest key."""
    m = staff_merge(spark, folder)
    return m.new_rows.select(*STAFF_SPEC.target_keys, "action", "key")


def scd_history_passthrough(spark, folder):
    """Closed rows, passed through the merge untouched."""
    return staff_merge(spark, folder).history


def scd_typed_change_detect(spark, folder):
    """For employees on both sides: which tracked attributes differ, in spec order."""
    return staff_merge(spark, folder).changed_attributes()


def merge_change_summary(spark, folder):
    """Per merge case: employees affected and output rows emitted (all six cases, zeros included)."""
    m = staff_merge(spark, folder)
    actions = m.classified.select("action").unionByName(m.history.select(F.lit(HISTORY).alias("action")))
    counts = actions.agg(*[F.count_if(F.col("action") == a).cast("bigint").alias(a) for a in ACTIONS])
    stacked = ", ".join(f"'{a}', `{a}`" for a in ACTIONS)
    rows = counts.selectExpr(f"stack({len(ACTIONS)}, {stacked}) as (action, members)")
    return rows.select("action", "members",
                       (F.col("members") * F.when(F.col("action") == TYPE2, 2).otherwise(1)).cast("bigint")
                       .alias("rows_out"))


def merge_untouched_rows(spark, folder):
    """Dimension rows the merge leaves exactly as they were (bag intersection of before and after)."""
    before = staff_dim(spark, folder)
    return before.intersectAll(staff_merge(spark, folder).result().select(*before.columns))


def merge_replaced_rows(spark, folder):
    """Dimension rows the merge replaces: present before, absent after (bag difference)."""
    before = staff_dim(spark, folder)
    return before.exceptAll(staff_merge(spark, folder).result().select(*before.columns))


def table_diff(spark, folder):
    """Rows that differ between the dimension before and after the merge, as a bag, with their side."""
    before = staff_dim(spark, folder)
    after = staff_merge(spark, folder).result()
    return bag_diff(before, after.select(*before.columns))


# -- many snapshots --------------------------------------------------------

def replayed_dimension(spark, folder, after: str = LAST_RUN_DATE) -> DataFrame:
    """The dimension after every snapshot dated later than its last run."""
    observations = roster.observations_after(roster_feed(spark, folder), after)
    return replay(observations, STAFF_SPEC, "snapshot_date", staff_dim(spark, folder), latest="loaded_at")


def staff_snapshot_replay(spark, folder, after: str = LAST_RUN_DATE, workspace: Workspace | None = None):
    """Every snapshot dated after the dimension's last run, applied in date order in one pass;
    only the final dimension is written."""
    ws = workspace or Workspace(spark)
    with scratch_scope(spark):
        return ws.create(replayed_dimension(spark, folder, after), "staff_dim_replayed")


def rebuilt_dimension(spark, folder) -> DataFrame:
    """The dimension rebuilt from the feed alone: the first snapshot loads it, every later one merges."""
    observations = roster.observations_after(roster_feed(spark, folder), None)
    return replay(observations, STAFF_SPEC, "snapshot_date", None, latest="loaded_at")


def staff_history_rebuild(spark, folder, workspace: Workspace | None = None):
    """The employee dimension rebuilt from the feed alone; only the final dimension is written."""
    ws = workspace or Workspace(spark)
    with scratch_scope(spark):
        return ws.create(rebuilt_dimension(spark, folder), "staff_dim_rebuilt")
