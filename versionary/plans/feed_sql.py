"""Reference SQL (DuckDB dialect) for the feed analytics, over ``roster_feed``."""

from versionary.plans.staff_sql import DEDUP_CTE

DATED_FEED_CTE = """
dated AS (
  SELECT *, CAST(try_strptime(run_date, '%m/%d/%Y') AS DATE) AS snapshot_date FROM roster_feed
  WHERE regexp_full_match(run_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND try_strptime(run_date, '%m/%d/%Y') IS NOT NULL)"""

SNAPSHOT_DIFF = "WITH" + DEDUP_CTE + """,
o AS (SELECT *, TRUE AS present FROM dedup WHERE snapshot_date = DATE '2016-01-01'),
n AS (SELECT *, TRUE AS present FROM dedup WHERE snapshot_date = DATE '2016-04-01'),
j AS (
  SELECT coalesce(o.first_name, n.first_name) AS fn, coalesce(o.last_name, n.last_name) AS ln,
         coalesce(o.home_organization, n.home_organization) AS org, o.present AS op, n.present AS np,
         list_filter([
           CASE WHEN o.pay_rate_type IS DISTINCT FROM n.pay_rate_type THEN 'pay_rate_type' END,
           CASE WHEN o.pay_rate IS DISTINCT FROM n.pay_rate THEN 'pay_rate' END,
           CASE WHEN o.title_description IS DISTINCT FROM n.title_description THEN 'title_description' END,
           CASE WHEN o.home_organization_description IS DISTINCT FROM n.home_organization_description
                THEN 'home_organization_description' END,
           CASE WHEN o.organization_level IS DISTINCT FROM n.organization_level THEN 'organization_level' END,
           CASE WHEN o.type_of_representation IS DISTINCT FROM n.type_of_representation
                THEN 'type_of_representation' END,
           CASE WHEN o.gender IS DISTINCT FROM n.gender THEN 'gender' END], lambda x: x IS NOT NULL) AS names
  FROM o FULL OUTER JOIN n
    ON o.first_name IS NOT DISTINCT FROM n.first_name AND o.last_name IS NOT DISTINCT FROM n.last_name
   AND o.home_organization IS NOT DISTINCT FROM n.home_organization)
SELECT fn AS first_name, ln AS last_name, org AS home_organization,
       CASE WHEN op IS NULL THEN 'joined' WHEN np IS NULL THEN 'left'
            WHEN len(names) > 0 THEN 'changed' ELSE 'same' END AS change,
       CASE WHEN op AND np THEN names ELSE CAST([] AS VARCHAR[]) END AS changed_attributes
FROM j
"""

SNAPSHOT_KEY_CONFLICTS = "WITH" + DATED_FEED_CTE + """
SELECT snapshot_date, first_name, last_name, home_organization, count(*) AS feed_rows,
       count(DISTINCT (pay_rate_type, pay_rate, title_description, home_organization_description,
                       organization_level, type_of_representation, gender)) AS distinct_rows
FROM dated GROUP BY ALL HAVING distinct_rows >= 2
"""

LATE_FEED_ROWS = "WITH" + DATED_FEED_CTE + """,
firsts AS (SELECT snapshot_date, min(loaded_at) AS first_loaded FROM dated GROUP BY ALL)
SELECT d.* FROM dated d
WHERE d.loaded_at > (SELECT min(first_loaded) FROM firsts f WHERE f.snapshot_date > d.snapshot_date)
"""

FEED_SNAPSHOT_PROFILE = "WITH" + DEDUP_CTE.split(",\ndedup AS")[0] + """
SELECT snapshot_date, count(*) AS feed_rows,
       count(DISTINCT (first_name, last_name, home_organization)) AS members,
       count(*) - count(DISTINCT (first_name, last_name, home_organization)) AS repeated_rows,
       count(*) FILTER (WHERE pay_rate IS NULL) AS null_pay_rate,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM typed GROUP BY ALL
"""

# exact counts, to check the estimates against
EXACT_MEMBERS_PER_ORGANIZATION = "WITH" + DATED_FEED_CTE + """
SELECT snapshot_date, home_organization, count(DISTINCT (first_name, last_name)) AS members
FROM dated GROUP BY ALL
"""
