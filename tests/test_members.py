"""Member reports against reference SQL, and against day-by-day counts over a dimension."""

import duckdb
import pytest

from tests.compare import assert_same, bag
from versionary.plans import members, members_sql, staff

CASES = [
    ("member_version_lookup", members_sql.MEMBER_VERSION_LOOKUP),
    ("member_spelling_variants", members_sql.MEMBER_SPELLING_VARIANTS),
    ("run_date_epochs", members_sql.RUN_DATE_EPOCHS),
    ("dimension_by_member", members_sql.DIMENSION_BY_MEMBER),
]

PAY_BY_DAY = """
SELECT CAST(year(day) AS INTEGER) AS year, home_organization, pay_rate_type, count(*) AS employee_days, avg(pay_rate) AS average_pay_rate
FROM (SELECT CAST(unnest(generate_series(TIMESTAMP '2014-07-15', TIMESTAMP '2016-12-31', INTERVAL 1 DAY)) AS DATE) AS day)
JOIN dim ON begin_date <= day AND (end_date IS NULL OR day < end_date) GROUP BY ALL
"""

DEPARTED = """
WITH feed AS (SELECT first_name, last_name, home_organization, CAST(try_strptime(run_date, '%m/%d/%Y') AS DATE) AS d
              FROM roster_feed WHERE regexp_full_match(run_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')),
open AS (SELECT key, first_name, last_name, home_organization, begin_date,
                (SELECT max(d) FROM feed f WHERE f.first_name IS NOT DISTINCT FROM dim.first_name
                  AND f.last_name IS NOT DISTINCT FROM dim.last_name
                  AND f.home_organization IS NOT DISTINCT FROM dim.home_organization) AS last_seen
         FROM dim WHERE end_date IS NULL)
SELECT *, (SELECT count(DISTINCT d) FROM feed WHERE last_seen IS NULL OR d > last_seen) AS missed FROM open WHERE missed > 0
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, sql):
    folder = request.getfixturevalue(folder)
    assert_same(getattr(members, name)(spark, folder), folder, sql)


@pytest.mark.parametrize("job,dimension,sql", [
    (members.pay_by_organization_year, staff.rebuilt_dimension, PAY_BY_DAY),
    (members.departed_open_members, staff.replayed_dimension, DEPARTED)], ids=["pay", "departed"])
def test_reports_over_a_dimension(spark, sf0001, tmp_path, job, dimension, sql):
    dimension(spark, sf0001).write.parquet(str(tmp_path / "dim"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW dim AS SELECT * FROM read_parquet('{tmp_path}/dim/*.parquet')")
    con.execute(f"CREATE VIEW roster_feed AS SELECT * FROM read_parquet('{sf0001}/roster_feed.parquet')")
    rounded = lambda rows: bag(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)
    assert rounded(job(spark, sf0001).collect()) == rounded(con.execute(sql).fetchall())


def test_second_merge_changes_nothing(spark, sf0001):
    rows = {(r["dimension"], r["run"]): (r["differing_rows"], r["is_empty"]) for r in members.merge_rerun_check(spark, sf0001).collect()}
    assert len(rows) == 4
    for name in ("staff_dim", "account_dim"):
        assert rows[name, 1][0] > 0 and not rows[name, 1][1]
        assert rows[name, 2] == (0, True)


def test_employees_with_very_many_lines_keep_them_all(spark, sf0001):
    rows = bag(members.member_version_lookup(spark, sf0001).collect())
    assert max(rows.values()) > 2
    assert bag(members.member_version_lookup(spark, sf0001, copies=2).collect()) == rows


def test_version_lookup_reads_the_feed_into_one_join(spark, sf0001):
    plan = members.member_version_lookup(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 2  # one for usual members, one for those with very many lines
