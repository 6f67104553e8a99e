"""Feed analytics: how snapshots differ, conflict, land late, and how many members they hold.

All jobs read the raw roster feed and use only rows whose snapshot date is valid.
Natural keys compare exactly, NULL equal to NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from versionary.functions.compare import changed_names
from versionary.functions.dates import mdy_spellings, parse_effective_date, parse_mdy_date
from versionary.plans.staff import rebuilt_dimension, roster_feed
from versionary.sources import roster

KEY = roster.ROSTER_KEY
ATTRIBUTES = roster.ROSTER_ATTRIBUTES


def dated_feed(feed: DataFrame) -> DataFrame:
    """Raw feed rows with a valid snapshot date, text untouched, plus ``snapshot_date``."""
    d = parse_mdy_date(F.col("run_date"))
    return feed.where(d.isNotNull()).withColumn("snapshot_date", d)


def snapshot_diff(spark: SparkSession, folder: str, old: str = "2016-01-01", new: str = "2016-04-01") -> DataFrame:
    """Two consecutive deduplicated snapshots compared: who joined, who left, whose attributes changed.

    One aggregation by natural key over both dates' rows, instead of a self-join.
    """
    o, n = parse_effective_date(old), parse_effective_date(new)
    feed = roster_feed(spark, folder).where(F.col("run_date").isin(mdy_spellings(o) + mdy_spellings(n)))
    rows = roster.deduplicated_feed(feed).where(F.col("snapshot_date").isin(o, n))
    values = F.struct(*[F.col(a) for a in ATTRIBUTES])
    sides = rows.groupBy(*KEY).agg(
        F.first(F.when(F.col("snapshot_date") == F.lit(o), values), ignorenulls=True).alias("__old"),
        F.first(F.when(F.col("snapshot_date") == F.lit(n), values), ignorenulls=True).alias("__new"))
    names = changed_names([(a, F.col("__old")[a], F.col("__new")[a]) for a in ATTRIBUTES])
    both = F.col("__old").isNotNull() & F.col("__new").isNotNull()
    change = (F.when(F.col("__old").isNull(), F.lit("joined"))
              .when(F.col("__new").isNull(), F.lit("left"))
              .when(F.size(names) > 0, F.lit("changed"))
              .otherwise(F.lit("same")))
    return sides.select(*KEY, change.alias("change"),
                        F.when(both, names).otherwise(F.array().cast("array<string>")).alias("changed_attributes"))


def snapshot_key_conflicts(spark, folder):
    """Keys that appear with differing raw values within one snapshot: all rows and distinct rows."""
    rows = dated_feed(roster_feed(spark, folder))
    return (rows.groupBy("snapshot_date", *KEY)
            .agg(F.count(F.lit(1)).alias("feed_rows"),
                 F.count_distinct(F.struct(*[F.col(a) for a in ATTRIBUTES])).alias("distinct_rows"))
            .where(F.col("distinct_rows") >= 2))


def late_feed_rows(spark, folder):
    """Rows that landed after some later snapshot had started landing."""
    rows = dated_feed(roster_feed(spark, folder))
    firsts = rows.groupBy("snapshot_date").agg(F.min("loaded_at").alias("__first"))
    # one row per snapshot date, so this window is small whatever the feed size
    after = Window.orderBy(F.col("snapshot_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = firsts.select("snapshot_date", F.min("__first").over(after).alias("__later_first"))
    # one row a calendar date is small at any feed size, and the feed stays where it is
    return (rows.join(F.broadcast(later), "snapshot_date")
            .where(F.col("loaded_at") > F.col("__later_first"))
            .select(*roster.FEED_COLUMNS, "snapshot_date"))


def feed_snapshot_profile(spark, folder):
    """Per snapshot: rows, distinct members, repeats, missing pay rates and the landing window."""
    typed = roster.typed_feed(roster_feed(spark, folder))
    prof = typed.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("feed_rows"),
        F.count_distinct(F.struct(*[F.col(k) for k in KEY])).alias("members"),
        F.count_if(F.col("pay_rate").isNull()).alias("null_pay_rate"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))
    return prof.select("snapshot_date", "feed_rows", "members",
                       (F.col("feed_rows") - F.col("members")).alias("repeated_rows"),
                       F.col("null_pay_rate").cast("bigint").alias("null_pay_rate"),
                       "first_loaded_at", "last_loaded_at")


def organization_headcount_history(spark, folder):
    """Members on the rebuilt dimension per organization at each snapshot date.

    A version adds one member on its begin date and takes one away on its end date; summing these
    up by date gives the headcount from each date to the next, without a row for each member and date.
    """
    events = rebuilt_dimension(spark, folder).select("home_organization", F.inline(F.array(
        F.struct(F.col("begin_date").cast("date").alias("since"), F.lit(1).alias("n")),
        F.struct(F.col("end_date").cast("date").alias("since"), F.lit(-1).alias("n")))))
    changes = events.where(F.col("since").isNotNull()).groupBy("home_organization", "since").agg(F.sum("n").alias("n"))
    by_date = Window.partitionBy("home_organization").orderBy("since")  # a row for each snapshot date at most
    counts = changes.select("home_organization", "since", F.lead("since").over(by_date).alias("until"), F.sum("n").over(by_date).alias("members"))
    dates = roster.typed_feed(roster_feed(spark, folder)).select("snapshot_date").distinct()
    within = (F.col("snapshot_date") >= F.col("since")) & (F.col("until").isNull() | (F.col("snapshot_date") < F.col("until")))
    # one row a calendar date is small at any feed size
    return counts.where("members > 0").join(F.broadcast(dates), within).select("snapshot_date", "home_organization", "members")


def approx_members_per_organization(spark, folder, lg_config_k: int = 14):
    """Estimated distinct (first, last name) pairs per organization and snapshot date.

    DataSketches HLL sketches are built map-side and merged, so a large organization
    never gathers its names in one place. Small groups stay in the sketch's exact
    list and set modes; large ones have a relative standard error of about
    1.04 / sqrt(2 ** lg_config_k), 0.8% at the default, well inside 5%. The name pair
    is encoded as a JSON array so NULLs keep their position.
    """
    rows = dated_feed(roster_feed(spark, folder))
    member = F.to_json(F.array("first_name", "last_name"))
    return (rows.groupBy("snapshot_date", "home_organization")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(member, lg_config_k)).cast("double")
                 .alias("members_estimate")))
