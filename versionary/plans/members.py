"""Reports on members: their versions at a date, their pay, who left, and who is split by spelling.

Each function takes a session and the folder that holds ``roster_feed`` and ``staff_dim``.
Natural keys compare exactly, NULL equal to NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from versionary.functions.dates import epoch_to_text, mdy_to_epoch_seconds
from versionary.operators import views
from versionary.operators.diff import bag_diff
from versionary.plans import account, staff
from versionary.session import materialize
from versionary.sources import roster
from versionary.sources.tables import Workspace

KEY = roster.ROSTER_KEY
FIRST_DAY, LAST_DAY = dt.date(2014, 7, 15), dt.date(2016, 12, 31)
#: Equal lines that one task writes at a time.
COPIES = 100_000


def member_version_lookup(spark: SparkSession, folder: str, copies: int = COPIES) -> DataFrame:
    """Every roster line with the version of its employee valid at the line's snapshot date.

    Lines of one employee and date are equal here, so they are counted, looked up once, and repeated
    in the end; beyond ``copies`` lines, several tasks share the repeating. Lines without a valid
    version stay, with NULLs.
    """
    dim = staff.staff_dim(spark, folder)
    # a struct is never NULL and its NULL fields are equal, so a merge join leaves its rows in place for the grouping
    member = F.struct(*KEY).alias("__member")
    asked = (roster.typed_feed(staff.roster_feed(spark, folder)).groupBy(*KEY, "snapshot_date").agg(F.count("*").alias("__n"))
             .select(member, "snapshot_date", "__n"))
    rest = [c for c in dim.columns if c not in KEY]
    versions = dim.select(member.alias("__of"), F.struct(*[dim[c] for c in ["begin_date", "version", "key"]],
                                                         F.struct(*rest).alias("row")).alias("__version"), "begin_date", "end_date")
    at = F.col("snapshot_date").cast(dim.schema["begin_date"].dataType)
    valid = (F.col("begin_date") <= at) & (F.col("end_date").isNull() | (at < F.col("end_date")))
    found = (asked.join(versions.hint("merge"), (F.col("__member") == F.col("__of")) & valid, "left")
             .groupBy("__member", "snapshot_date", "__n").agg(F.max("__version")["row"].alias("__row")))
    many = (found.where(F.col("__n") > copies)
            .withColumn("__from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("__n") - 1, F.lit(copies).cast("bigint"))))
            .withColumn("__n", F.least(F.col("__n") - F.col("__from"), F.lit(copies))).drop("__from")
            .repartition(spark.sparkContext.defaultParallelism))
    return (found.where(F.col("__n") <= copies).unionByName(many)
            .withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("__n"))))
            .select(*[F.col("__member")[c].alias(c) for c in KEY], "snapshot_date", *[F.col("__row")[c].alias(c) for c in rest]))


def pay_by_organization_year(spark: SparkSession, folder: str, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """Pay per organization and calendar year, each version weighted by its valid days from ``first`` to ``last``."""
    dim = staff.rebuilt_dimension(spark, folder)
    begin = F.greatest(F.col("begin_date").cast("date"), F.lit(first))
    after = F.lit(last + dt.timedelta(days=1))
    end = F.least(F.coalesce(F.col("end_date").cast("date"), after), after)
    valid = dim.withColumns({"__begin": begin, "__end": end}).where("__begin < __end")
    years = valid.withColumn("year", F.explode(F.sequence(F.year("__begin"), F.year(F.date_sub("__end", 1)))))
    days = F.datediff(F.least("__end", F.make_date(F.col("year") + 1, F.lit(1), F.lit(1))),
                      F.greatest("__begin", F.make_date("year", F.lit(1), F.lit(1)))).cast("bigint")
    weighted = years.withColumn("__days", days)
    paid = F.when(F.col("pay_rate").isNotNull(), F.col("__days"))
    return weighted.groupBy("year", "home_organization", "pay_rate_type").agg(
        F.sum("__days").alias("employee_days"),
        (F.sum(F.col("pay_rate") * F.col("__days")) / F.sum(paid)).cast("double").alias("average_pay_rate"))


def departed_open_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members still open after every snapshot was applied, though the newest one lacks them.

    ``last_seen`` is the last snapshot with the member, ``missed_snapshots`` how many came since.
    """
    feed = roster.typed_feed(staff.roster_feed(spark, folder))
    seen = feed.groupBy(*[F.col(c).alias(f"__{c}") for c in KEY]).agg(F.max("snapshot_date").alias("last_seen"))
    dates = feed.select("snapshot_date").distinct()
    # one row a calendar date, and one for members that no snapshot has
    since = dates.select(F.col("snapshot_date").alias("__date"), (F.row_number().over(
        Window.orderBy(F.col("snapshot_date").desc())) - 1).cast("bigint").alias("missed_snapshots"))
    since = since.unionByName(dates.agg(F.lit(None).cast("date").alias("__date"), F.count("*").alias("missed_snapshots")))
    members = views.current(staff.replayed_dimension(spark, folder)).select("key", *KEY, "begin_date")
    same = F.lit(True)
    for c in KEY:
        same = same & F.col(c).eqNullSafe(F.col(f"__{c}"))
    return (members.join(seen, same, "left")
            .join(F.broadcast(since), F.col("last_seen").eqNullSafe(F.col("__date")))
            .where("missed_snapshots > 0")
            .select("key", *KEY, "begin_date", "last_seen", "missed_snapshots"))


def member_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Members whose natural keys differ only in letter case or outer blanks, with when each spelling was in use."""
    folded = [f"folded_{c}" for c in KEY]
    spellings = roster.typed_feed(staff.roster_feed(spark, folder)).groupBy(*KEY).agg(
        F.count("*").alias("feed_rows"), F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"))
    named = spellings.withColumns({f: F.upper(F.trim(F.col(c))) for f, c in zip(folded, KEY)})
    # one row a spelling, so a window holds only the spellings of one member
    return (named.withColumn("__n", F.count("*").over(Window.partitionBy(*folded))).where("__n > 1")
            .select(*KEY, *folded, "feed_rows", "first_snapshot", "last_snapshot"))


def merge_rerun_check(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows a merge changes, and that a second run with the same source changes none."""
    out = None
    for name, before, run in (
            ("staff_dim", staff.staff_dim(spark, folder), lambda dim: staff.staff_merge(spark, folder, dim=dim)),
            ("account_dim", account.account_dim(spark, folder), lambda dim: account.account_merge(spark, folder, dim=dim))):
        for number in (1, 2):
            after = materialize(run(before).result())
            n = F.count("*")
            row = bag_diff(before, after).agg(F.lit(name).alias("dimension"), F.lit(number).alias("run"),
                                              n.alias("differing_rows"), (n == 0).alias("is_empty"))
            out = row if out is None else out.unionByName(row)
            before = after
    return out


def dimension_by_member(spark: SparkSession, folder: str, workspace: Workspace | None = None) -> DataFrame:
    """The whole dimension written so that all versions of a member lie together in one part, sorted by member."""
    rows = staff.staff_dim(spark, folder).select(
        "key", "last_name", "first_name", "pay_rate", "title_description", "home_organization", "version",
        "begin_date", "end_date", "most_recent")
    ws = workspace or Workspace(spark)
    return ws.replace(views.cluster_by(rows, ["last_name", "first_name", "home_organization"]), "staff_dim_by_member")


def run_date_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of a snapshot date in the feed with the instant it stands for, in any session time zone."""
    texts = staff.roster_feed(spark, folder).groupBy("run_date").agg(F.count("*").alias("feed_rows"))
    return (texts.withColumn("epoch_seconds", mdy_to_epoch_seconds(F.col("run_date")))
            .withColumn("begin_date", epoch_to_text(F.col("epoch_seconds"))))
