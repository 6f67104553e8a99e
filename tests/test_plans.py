"""Physical plans: no Python evaluation, no single-partition exchange of row data, pushdown reaches the scan."""

import pytest

from versionary.operators.merge import Merge
from versionary.plans import staff
from versionary.sources import roster


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _assert_distributed(plan: str):
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


@pytest.fixture(scope="module")
def merge(spark, sf001):
    feed = staff.roster_feed(spark, sf001)
    return Merge(staff.staff_dim(spark, sf001), roster.snapshot(feed, staff.MERGE_DATE), staff.STAFF_SPEC,
                 staff.MERGE_DATE, check_source=False)


def test_classification_plan(merge):
    plan = _plan(merge.classified)
    _assert_distributed(plan)
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan or "BroadcastHashJoin" in plan
    assert "IsNull(end_date)" in plan  # the open-row filter reaches the parquet scan


def test_result_plan(merge):
    _assert_distributed(_plan(merge.result()))


def test_new_rows_are_numbered_without_one_task(merge):
    _assert_distributed(_plan(merge.new_rows))


def test_replay_plan(spark, sf001):
    _assert_distributed(_plan(staff.rebuilt_dimension(spark, sf001)))


def test_dedup_trims_groups_before_the_shuffle(spark, sf001):
    from versionary.sources import roster
    plan = _plan(roster.deduplicated_feed(staff.roster_feed(spark, sf001)))
    _assert_distributed(plan)
    assert "WindowGroupLimit" in plan


def test_lookup_pushes_filters_and_prunes_columns(spark, sf001):
    plan = _plan(staff.member_feed_lookup(spark, sf001))
    assert "PushedFilters: [IsNotNull(first_name), IsNotNull(last_name), EqualTo(first_name,POSITION)" in plan
    read_schema = plan[plan.index("ReadSchema: "):]
    assert read_schema.startswith("ReadSchema: struct<last_name:string,first_name:string,pay_rate:string,"
                                  "title_description:string,home_organizat")
    assert "run_date" not in read_schema and "loaded_at" not in read_schema


def test_snapshot_date_reaches_the_scan(spark, sf001):
    from versionary.sources import roster
    plan = _plan(roster.snapshot(staff.roster_feed(spark, sf001), "4/1/2015"))
    assert "In(run_date, [04/01/2015,04/1/2015,4/01/2015,4/1/2015])" in plan
