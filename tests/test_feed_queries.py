"""Feed analytics against reference SQL; the estimate against exact counts."""

import pytest

from tests.compare import assert_same, duck_rows
from versionary.plans import feed, feed_sql

CASES = [
    ("snapshot_diff", feed_sql.SNAPSHOT_DIFF),
    ("snapshot_key_conflicts", feed_sql.SNAPSHOT_KEY_CONFLICTS),
    ("late_feed_rows", feed_sql.LATE_FEED_ROWS),
    ("feed_snapshot_profile", feed_sql.FEED_SNAPSHOT_PROFILE),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(feed, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(feed, name)(spark, odd), odd, sql)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_member_estimates_within_five_percent(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    _, exact = duck_rows(folder, feed_sql.EXACT_MEMBERS_PER_ORGANIZATION)
    exact = {(d, org): n for d, org, n in exact}
    got = {(r[0], r[1]): r[2] for r in feed.approx_members_per_organization(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, n, got[k])


HEADCOUNT_FROM_DIMENSION = """
WITH dates AS (SELECT DISTINCT CAST(try_strptime(run_date, '%m/%d/%Y') AS DATE) AS d FROM roster_feed
               WHERE regexp_full_match(run_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 AND try_strptime(run_date, '%m/%d/%Y') IS NOT NULL)
SELECT d AS snapshot_date, home_organization, count(DISTINCT (first_name, last_name, home_organization)) AS members
FROM dates JOIN rebuilt ON begin_date <= d AND (end_date IS NULL OR end_date > d)
GROUP BY ALL
"""


def test_headcount_history_counts_valid_members(spark, sf0001, tmp_path):
    from versionary.plans.staff import rebuilt_dimension
    rebuilt = str(tmp_path / "rebuilt.parquet")
    rebuilt_dimension(spark, sf0001).write.parquet(rebuilt)
    import duckdb
    con = duckdb.connect()
    con.execute(f"CREATE VIEW roster_feed AS SELECT * FROM read_parquet('{sf0001}/roster_feed.parquet')")
    con.execute(f"CREATE VIEW rebuilt AS SELECT * FROM read_parquet('{rebuilt}/*.parquet')")
    expected = {tuple(r) for r in con.execute(HEADCOUNT_FROM_DIMENSION).fetchall()}
    got = {tuple(r) for r in feed.organization_headcount_history(spark, sf0001).collect()}
    assert got == expected
