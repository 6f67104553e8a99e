"""Staff dimension jobs against independently written reference SQL, on regular and odd tables."""

import pytest

from tests.compare import assert_same, duck_rows
from versionary.operators.merge import MergeError
from versionary.plans import staff, staff_sql
from versionary.sources.tables import Workspace

CASES = [
    ("roster_feed_typed", staff_sql.ROSTER_FEED_TYPED),
    ("roster_feed_validation", staff_sql.ROSTER_FEED_VALIDATION),
    ("roster_snapshot_dedup", staff_sql.ROSTER_SNAPSHOT_DEDUP),
    ("snapshot_select", staff_sql.SNAPSHOT_SELECT),
    ("max_surrogate_key", staff_sql.MAX_SURROGATE_KEY),
    ("current_members", staff_sql.CURRENT_MEMBERS),
    ("dimension_as_of", staff_sql.DIMENSION_AS_OF),
    ("closed_only_members", staff_sql.CLOSED_ONLY_MEMBERS),
    ("member_feed_lookup", staff_sql.MEMBER_FEED_LOOKUP),
    ("type2_change_log", staff_sql.TYPE2_CHANGE_LOG),
    ("dimension_integrity_check", staff_sql.DIMENSION_INTEGRITY_CHECK),
    ("staff_dimension_merge", staff_sql.STAFF_DIMENSION_MERGE),
    ("scd_classify", staff_sql.SCD_CLASSIFY),
    ("scd_retain_absent", staff_sql.SCD_RETAIN_ABSENT),
    ("scd_unchanged", staff_sql.SCD_UNCHANGED),
    ("scd_type1_overwrite", staff_sql.SCD_TYPE1_OVERWRITE),
    ("scd_type2_expire", staff_sql.SCD_TYPE2_EXPIRE),
    ("scd_insert_new", staff_sql.SCD_INSERT_NEW),
    ("scd_type2_new_version", staff_sql.SCD_TYPE2_NEW_VERSION),
    ("scd_history_passthrough", staff_sql.SCD_HISTORY_PASSTHROUGH),
    ("surrogate_keys", staff_sql.SURROGATE_KEYS),
    ("scd_typed_change_detect", staff_sql.SCD_TYPED_CHANGE_DETECT),
    ("merge_change_summary", staff_sql.MERGE_CHANGE_SUMMARY),
    ("table_diff", staff_sql.TABLE_DIFF),
    ("staff_initial_load", staff_sql.STAFF_INITIAL_LOAD),
    ("merge_untouched_rows", staff_sql.MERGE_UNTOUCHED_ROWS),
    ("merge_replaced_rows", staff_sql.MERGE_REPLACED_ROWS),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(staff, name)(spark, sf001), sf001, sql)


MERGE_BASED = {"staff_dimension_merge", "scd_classify", "scd_retain_absent", "scd_unchanged",
               "scd_type1_overwrite", "scd_type2_expire", "scd_insert_new", "scd_type2_new_version",
               "scd_history_passthrough", "surrogate_keys", "scd_typed_change_detect", "merge_change_summary",
               "table_diff", "merge_untouched_rows", "merge_replaced_rows"}

REPEATED_OPEN_KEYS = """
SELECT count(*) FROM (SELECT first_name, last_name, home_organization FROM staff_dim
                      WHERE end_date IS NULL GROUP BY ALL HAVING count(*) > 1)
"""


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql):
    repeated = duck_rows(odd, REPEATED_OPEN_KEYS)[1][0][0]
    if name in MERGE_BASED and repeated:
        # a member with two open rows cannot be merged: the job must refuse before writing
        with pytest.raises(MergeError):
            getattr(staff, name)(spark, odd).collect()
        return
    assert_same(getattr(staff, name)(spark, odd), odd, sql)


def test_member_history_is_ordered(spark, sf001):
    assert_same(staff.member_history(spark, sf001), sf001, staff_sql.MEMBER_HISTORY, ordered=True)


def test_merge_output_table_is_not_overwritten(spark, sf0001):
    ws = Workspace(spark)
    staff.staff_dimension_merge(spark, sf0001, workspace=ws)
    with pytest.raises(Exception):
        staff.staff_dimension_merge(spark, sf0001, workspace=ws)


def test_cluster_by_keeps_members_together(spark, sf001):
    from pyspark.sql import functions as F
    from versionary.operators.views import cluster_by
    keys = ["last_name", "first_name", "home_organization"]
    clustered = cluster_by(staff.staff_dim(spark, sf001), keys).withColumn("part", F.spark_partition_id())
    rows = clustered.collect()
    parts = {}
    for r in rows:
        parts.setdefault(tuple(r[k] for k in keys), set()).add(r["part"])
    assert all(len(p) == 1 for p in parts.values())
    previous = {}
    seen_blocks = set()
    for r in rows:
        member = tuple(r[k] for k in keys)
        if previous.get(r["part"]) != member:
            assert (r["part"], member) not in seen_blocks
            seen_blocks.add((r["part"], member))
            previous[r["part"]] = member
