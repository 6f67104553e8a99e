"""Snapshots that arrive late, and merges from stored feeds: the same dimension as in date order."""

import datetime as dt
from collections import Counter

import pytest

from tests.compare import assert_same, bag
from versionary.operators.matching import BucketedMerge, SortedMerge
from versionary.operators.merge import MergeError, merge
from versionary.plans import arrivals, publish, staff, staff_sql
from versionary.sources import roster
from versionary.sources.tables import Workspace
from versionary.spec import DimensionSpec

SPEC = DimensionSpec.simple(["k", "l"], type2=["a"], type1=["b"])
DIM = "key bigint, k string, l string, a string, b string, begin_date timestamp_ntz, end_date timestamp_ntz, version int, most_recent string"
D0 = dt.datetime(2020, 1, 1)
DATES = [dt.date(2021, m, 1) for m in (1, 2, 3, 4)]


def snapshots(spark):
    """Made-up snapshots: values that change from date to date, members that come and go, null key parts."""
    return {date: spark.createDataFrame(
        [(k, None if k in "bd" else "x", f"{k}{n // (i + 1)}", str(n)) for i, k in enumerate("abcde") if (i + n) % 4],
        "k string, l string, a string, b string") for n, date in enumerate(DATES)}


def start(spark):
    return spark.createDataFrame([(7, "a", "x", "a0", "0", D0, None, 1, "Y"), (3, "b", None, "old", None, D0, None, 2, "Y"),
                                  (2, "b", None, "older", None, D0, D0, 1, "N")], DIM)


def in_date_order(spark):
    dim, given = start(spark), snapshots(spark)
    for date in DATES:
        dim = merge(dim, given[date], SPEC, date)
    return bag(dim.collect())


ARRIVED = [DATES[0], DATES[2], DATES[3], DATES[1]]


def test_a_late_snapshot_is_merged_in_its_place(spark):
    ws, given = Workspace(spark), snapshots(spark)
    ws.create(start(spark), "dim")
    steps = arrivals.apply_arrivals(ws, "dim", ARRIVED, lambda table, date: SortedMerge(table, given[date], SPEC, date))
    assert [step[:2] for step in steps] == [("merge", DATES[0]), ("merge", DATES[2]), ("merge", DATES[3]), ("rollback", DATES[2]),
                                           ("merge", DATES[1]), ("merge", DATES[2]), ("merge", DATES[3])]
    assert bag(ws.read("dim").collect()) == in_date_order(spark) and steps[-1][2] == ws.read("dim").count()
    assert publish.backup_dates(ws, "dim") == DATES
    assert steps[3][2] == steps[0][2]


# between the renames of a publication, and before, within and after the rollback
@pytest.mark.parametrize("stop", [1, 7, 8, 11])
def test_a_stopped_job_goes_on(spark, stop, monkeypatch):
    ws, given = Workspace(spark), snapshots(spark)
    ws.create(start(spark), "dim")

    def run():
        arrivals.apply_arrivals(ws, "dim", ARRIVED, lambda table, date: SortedMerge(table, given[date], SPEC, date))

    left = [stop]

    def stopping(method):
        def call(*args):
            if not left[0]:
                raise KeyboardInterrupt
            left[0] -= 1
            return method(*args)
        return call

    with monkeypatch.context() as patch:
        patch.setattr(ws, "drop", stopping(ws.drop))
        patch.setattr(ws, "rename", stopping(ws.rename))
        try:
            run()
        except KeyboardInterrupt:
            pass
    run()
    assert bag(ws.read("dim").collect()) == in_date_order(spark)


def test_late_roster_snapshots_end_where_the_replay_ends(spark, sf0001):
    ws = Workspace(spark)
    steps = arrivals.late_snapshot_rerun(spark, sf0001, workspace=ws).collect()
    assert Counter(s.action for s in steps)["rollback"] >= 1  # 4/1/2016 lands after 7/1/2016
    assert [s.step for s in steps] == list(range(1, len(steps) + 1))
    assert bag(ws.read("staff_dim").collect()) == bag(staff.replayed_dimension(spark, sf0001).collect())


@pytest.mark.parametrize("buckets", [3, 8])
def test_a_bucketed_dimension_stays_in_its_buckets(spark, sf001, buckets):
    ws = Workspace(spark)
    out = staff.dimension_bucketed_merge(spark, sf001, buckets, ws)
    assert_same(out, sf001, staff_sql.STAFF_DIMENSION_MERGE)
    for table in ("staff_dim", "staff_dim_next"):
        about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {ws.qualified(table)}").collect()}
        assert about["Num Buckets"] == str(buckets) and about["Bucket Columns"] == "[`first_name`, `last_name`, `home_organization`]"
    source = roster.snapshot(staff.roster_feed(spark, sf001), staff.MERGE_DATE)
    merged = BucketedMerge(ws.read("staff_dim_next"), source, staff.STAFF_SPEC, staff.MERGE_DATE, buckets)
    plan = merged.result()._jdf.queryExecution().executedPlan().toString()
    # only the source and the new rows are moved, to the buckets
    assert plan.count("Exchange") == plan.count(f", {buckets}), REPARTITION_BY_NUM") == 2
    assert bag(merged.result().collect()) == bag(out.collect())  # a second merge starts from the output and changes nothing


def test_an_arrived_snapshot_is_merged_where_the_dimension_lies(spark, sf0001):
    ws, day = Workspace(spark), dt.date(2015, 4, 1)
    dim = staff.bucketed_staff_dim(spark, sf0001, ws, 4)
    staff.roster_feed_typed(spark, sf0001, ws)
    source = ws.read(arrivals.store_arrived(ws, day, 4))
    merged = BucketedMerge(dim, source, staff.STAFF_SPEC, day, 4, stored=True).result()
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count(", 4), REPARTITION_BY_NUM") == 1  # only the names of new rows are moved
    assert_same(merged, sf0001, staff_sql.STAFF_DIMENSION_MERGE)
    publish.publish(ws, "staff_dim", day, lambda table: merged)
    assert ws.buckets("staff_dim") == (4, staff.STAFF_SPEC.target_keys)


def test_a_stored_feed_is_read_for_one_date_only(spark, sf001):
    ws = Workspace(spark)
    assert_same(staff.staff_dimension_merge_partitioned(spark, sf001, ws), sf001, staff_sql.STAFF_DIMENSION_MERGE)
    match = staff.merge_stored_snapshot(ws, staff.staff_dim(spark, sf001), staff.MERGE_DATE)
    plan = match.classified._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan and "= 2015-04-01)]" in plan
    other = ws.read("roster_feed_typed").where("snapshot_date = '2015-04-01'").inputFiles()
    assert other and all("snapshot_date=2015-04-01" in path for path in other)
    before = bag(match.classified.collect())
    spark.sql(f"ALTER TABLE {ws.qualified('roster_feed_typed')} DROP PARTITION (snapshot_date = '2016-07-01')")
    again = staff.merge_stored_snapshot(ws, staff.staff_dim(spark, sf001), staff.MERGE_DATE)
    assert bag(again.classified.collect()) == before


def test_a_stored_feed_is_not_sorted_where_it_is_read(spark, sf0001):
    ws = Workspace(spark)
    staff.roster_feed_typed(spark, sf0001, ws)
    source = staff.merge_stored_snapshot(ws, staff.staff_dim(spark, sf0001), staff.MERGE_DATE).source
    after, read = source._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert "Sort" in after and "Sort" not in read


def test_sorted_merges_refuse_repeated_keys_before_they_write(spark):
    twice = spark.createDataFrame([("a", "x", "1", "1"), ("a", "x", "2", "1")], "k string, l string, a string, b string")
    with pytest.raises(MergeError, match='source: ."a","x"'):
        SortedMerge(start(spark), twice, SPEC, "2021-01-01").result()
    open_twice = start(spark).union(spark.createDataFrame([(9, "b", None, "old", None, D0, None, 3, "Y")], DIM))
    for source in (twice.limit(0), twice.limit(1).selectExpr("'b' k", "string(null) l", "a", "b")):
        with pytest.raises(MergeError, match="open dimension rows"):
            SortedMerge(open_twice, source, SPEC, "2021-01-01").result()
        with pytest.raises(MergeError, match="open dimension rows"):
            BucketedMerge(open_twice, source, SPEC, "2021-01-01", 4).result()


def test_a_match_needs_one_shuffle(spark, sf001):
    source = roster.snapshot(staff.roster_feed(spark, sf001), staff.MERGE_DATE)
    found = SortedMerge(staff.staff_dim(spark, sf001), source, staff.STAFF_SPEC, staff.MERGE_DATE)
    plan = found.classified._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2  # one keeps the feed's latest rows, one brings both sides together
