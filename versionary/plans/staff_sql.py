"""Reference SQL (DuckDB dialect) stating what the staff jobs return.

Each constant is a complete query over the base tables ``roster_feed`` and
``staff_dim``, written independently of the Spark code as a union of the merge
cases, so that tests can compare the two.
"""

TYPED_FEED_CTE = r"""
typed AS (
  SELECT last_name, first_name, pay_rate_type,
         CASE WHEN regexp_full_match(trim(pay_rate), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(regexp_extract(trim(pay_rate), '^[+-]?[0-9]+') AS INTEGER) END AS pay_rate,
         title_description, home_organization, home_organization_description, organization_level,
         type_of_representation, gender,
         CAST(try_strptime(run_date, '%m/%d/%Y') AS DATE) AS snapshot_date, loaded_at
  FROM roster_feed
  WHERE regexp_full_match(run_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND try_strptime(run_date, '%m/%d/%Y') IS NOT NULL
)"""

DEDUP_CTE = TYPED_FEED_CTE + r""",
dedup AS (
  SELECT last_name, first_name, pay_rate_type, pay_rate, title_description, home_organization,
         home_organization_description, organization_level, type_of_representation, gender, snapshot_date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY first_name, last_name, home_organization, snapshot_date
      ORDER BY loaded_at DESC, last_name ASC NULLS FIRST, first_name ASC NULLS FIRST,
               pay_rate_type ASC NULLS FIRST, pay_rate ASC NULLS FIRST, title_description ASC NULLS FIRST,
               home_organization ASC NULLS FIRST, home_organization_description ASC NULLS FIRST,
               organization_level ASC NULLS FIRST, type_of_representation ASC NULLS FIRST,
               gender ASC NULLS FIRST) AS rn
    FROM typed) ranked
  WHERE rn = 1
)"""

ROSTER_FEED_TYPED = "WITH" + TYPED_FEED_CTE + "\nSELECT * FROM typed"

ROSTER_SNAPSHOT_DEDUP = "WITH" + DEDUP_CTE + "\nSELECT * FROM dedup"

ROSTER_FEED_VALIDATION = r"""
WITH checked AS (
  SELECT *,
    NOT coalesce(regexp_full_match(run_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 AND try_strptime(run_date, '%m/%d/%Y') IS NOT NULL, FALSE) AS bad_date,
    coalesce(trim(pay_rate) <> '' AND NOT regexp_full_match(trim(pay_rate), '[+-]?[0-9]+(\.[0-9]+)?'), FALSE)
      AS bad_pay
  FROM roster_feed)
SELECT last_name, first_name, pay_rate_type, pay_rate, title_description, home_organization,
       home_organization_description, organization_level, type_of_representation, gender, run_date, loaded_at,
       'run_date' AS reason FROM checked WHERE bad_date
UNION ALL
SELECT last_name, first_name, pay_rate_type, pay_rate, title_description, home_organization,
       home_organization_description, organization_level, type_of_representation, gender, run_date, loaded_at,
       'pay_rate' AS reason FROM checked WHERE bad_pay
"""

SNAPSHOT_SELECT = r"""
SELECT * FROM roster_feed
WHERE regexp_full_match(run_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
  AND CAST(try_strptime(run_date, '%m/%d/%Y') AS DATE) = DATE '2015-04-01'
"""

MAX_SURROGATE_KEY = "SELECT CAST(coalesce(max(key), 0) AS BIGINT) AS max_key FROM staff_dim"

CURRENT_MEMBERS = "SELECT * FROM staff_dim WHERE end_date IS NULL"

STAFF_DIM_AS_GIVEN = "SELECT * FROM staff_dim"

MEMBER_HISTORY = """
SELECT * FROM staff_dim WHERE first_name = 'POSITION' AND last_name = 'VACANT'
ORDER BY home_organization ASC NULLS FIRST, version
"""

DIMENSION_AS_OF = """
SELECT * FROM staff_dim
WHERE begin_date <= TIMESTAMP '2014-09-01 00:00:00'
  AND (end_date IS NULL OR TIMESTAMP '2014-09-01 00:00:00' < end_date)
"""

CLOSED_ONLY_MEMBERS = """
SELECT first_name, last_name, home_organization, count(*) AS versions, max(end_date) AS last_end_date
FROM staff_dim GROUP BY ALL HAVING count(*) FILTER (WHERE end_date IS NULL) = 0
"""

MEMBER_FEED_LOOKUP = """
SELECT last_name, first_name, pay_rate, title_description, home_organization FROM roster_feed
WHERE first_name = 'POSITION' AND last_name = 'VACANT'
"""

# one row per matched pair (v, v+1) and changed Type 2 attribute
TYPE2_CHANGE_LOG = """
WITH pairs AS (
  SELECT n.first_name, n.last_name, n.home_organization, n.begin_date AS changed_on,
         o.key AS old_key, n.key AS new_key,
         [('pay_rate_type', o.pay_rate_type, n.pay_rate_type),
          ('pay_rate', CAST(o.pay_rate AS VARCHAR), CAST(n.pay_rate AS VARCHAR)),
          ('title_description', o.title_description, n.title_description),
          ('organization_level', o.organization_level, n.organization_level),
          ('type_of_representation', o.type_of_representation, n.type_of_representation),
          ('gender', o.gender, n.gender)] AS entries
  FROM staff_dim o JOIN staff_dim n
    ON o.first_name IS NOT DISTINCT FROM n.first_name AND o.last_name IS NOT DISTINCT FROM n.last_name
   AND o.home_organization IS NOT DISTINCT FROM n.home_organization
   AND n.version = o.version + 1 AND o.end_date = n.begin_date),
flat AS (SELECT *, unnest(entries) AS e FROM pairs)
SELECT first_name, last_name, home_organization, changed_on, e[1] AS attribute, e[2] AS old_value,
       e[3] AS new_value, old_key, new_key
FROM flat WHERE e[2] IS DISTINCT FROM e[3]
"""

DIMENSION_INTEGRITY_CHECK = """
WITH d AS (
  SELECT *, end_date IS NULL OR end_date > begin_date AS nonempty,
         coalesce(end_date, TIMESTAMP '9999-12-31 23:59:59') AS end_or_max FROM staff_dim),
flags AS (
  SELECT d.*,
    (SELECT count(*) FROM staff_dim x WHERE x.key = d.key) > 1 AS dup,
    d.end_date IS NULL AND (SELECT count(*) FROM staff_dim x
       WHERE x.first_name IS NOT DISTINCT FROM d.first_name AND x.last_name IS NOT DISTINCT FROM d.last_name
         AND x.home_organization IS NOT DISTINCT FROM d.home_organization AND x.end_date IS NULL) > 1 AS multi,
    d.end_date < d.begin_date AS bad_interval,
    d.nonempty AND EXISTS (SELECT 1 FROM d x
       WHERE x.first_name IS NOT DISTINCT FROM d.first_name AND x.last_name IS NOT DISTINCT FROM d.last_name
         AND x.home_organization IS NOT DISTINCT FROM d.home_organization AND x.key IS DISTINCT FROM d.key
         AND x.nonempty AND x.begin_date < d.end_or_max AND d.begin_date < x.end_or_max) AS overlap,
    (d.end_date IS NOT NULL AND d.most_recent = 'Y') OR (d.end_date IS NULL AND d.most_recent IS DISTINCT FROM 'Y')
      AS flag_bad,
    (SELECT NOT (min(version) = 1 AND max(version) = count(*) AND count(DISTINCT version) = count(*))
       FROM staff_dim x
       WHERE x.first_name IS NOT DISTINCT FROM d.first_name AND x.last_name IS NOT DISTINCT FROM d.last_name
         AND x.home_organization IS NOT DISTINCT FROM d.home_organization) AS gap
  FROM d)
SELECT * EXCLUDE (nonempty, end_or_max, dup, multi, bad_interval, overlap, flag_bad, gap) FROM (
  SELECT *, 'duplicate_key' AS rule FROM flags WHERE dup
  UNION ALL SELECT *, 'multiple_open' FROM flags WHERE multi
  UNION ALL SELECT *, 'bad_interval' FROM flags WHERE bad_interval
  UNION ALL SELECT *, 'overlap' FROM flags WHERE overlap
  UNION ALL SELECT *, 'flag_mismatch' FROM flags WHERE flag_bad
  UNION ALL SELECT *, 'version_gap' FROM flags WHERE gap)
"""

# the 4/1/2015 merge, case by case
MERGE_CTE = DEDUP_CTE + r""",
src AS (SELECT *, TRUE AS present FROM dedup WHERE snapshot_date = DATE '2015-04-01'),
o AS (SELECT * FROM staff_dim WHERE end_date IS NULL),
j AS (
  SELECT o.key AS d_key, o.first_name AS d_first_name, o.last_name AS d_last_name,
         o.home_organization AS d_home_organization, o.pay_rate_type AS d_pay_rate_type, o.pay_rate AS d_pay_rate,
         o.title_description AS d_title_description,
         o.home_organization_description AS d_home_organization_description,
         o.organization_level AS d_organization_level, o.type_of_representation AS d_type_of_representation,
         o.gender AS d_gender, o.begin_date AS d_begin_date, o.end_date AS d_end_date, o.version AS d_version,
         o.most_recent AS d_most_recent,
         s.present AS s_present, s.first_name AS s_first_name, s.last_name AS s_last_name,
         s.home_organization AS s_home_organization, s.pay_rate_type AS s_pay_rate_type, s.pay_rate AS s_pay_rate,
         s.title_description AS s_title_description,
         s.home_organization_description AS s_home_organization_description,
         s.organization_level AS s_organization_level, s.type_of_representation AS s_type_of_representation,
         s.gender AS s_gender
  FROM o FULL OUTER JOIN src s
    ON o.first_name IS NOT DISTINCT FROM s.first_name AND o.last_name IS NOT DISTINCT FROM s.last_name
   AND o.home_organization IS NOT DISTINCT FROM s.home_organization),
c AS (
  SELECT *,
    CASE WHEN d_key IS NULL THEN s_first_name ELSE d_first_name END AS first_name,
    CASE WHEN d_key IS NULL THEN s_last_name ELSE d_last_name END AS last_name,
    CASE WHEN d_key IS NULL THEN s_home_organization ELSE d_home_organization END AS home_organization,
    CASE WHEN d_key IS NULL THEN 'insert'
         WHEN s_present IS NULL THEN 'absent'
         WHEN d_pay_rate_type IS DISTINCT FROM s_pay_rate_type OR d_pay_rate IS DISTINCT FROM s_pay_rate
           OR d_title_description IS DISTINCT FROM s_title_description
           OR d_organization_level IS DISTINCT FROM s_organization_level
           OR d_type_of_representation IS DISTINCT FROM s_type_of_representation
           OR d_gender IS DISTINCT FROM s_gender THEN 'type2'
         WHEN d_home_organization_description IS DISTINCT FROM s_home_organization_description THEN 'type1'
         ELSE 'unchanged' END AS action
  FROM j),
new_rows AS (
  SELECT CAST((SELECT coalesce(max(key), 0) FROM staff_dim)
              + row_number() OVER (ORDER BY first_name ASC NULLS FIRST, last_name ASC NULLS FIRST,
                                            home_organization ASC NULLS FIRST) AS BIGINT) AS key,
         first_name, last_name, home_organization, s_pay_rate_type AS pay_rate_type, s_pay_rate AS pay_rate,
         s_title_description AS title_description,
         s_home_organization_description AS home_organization_description,
         s_organization_level AS organization_level, s_type_of_representation AS type_of_representation,
         s_gender AS gender, TIMESTAMP '2015-04-01 00:00:00' AS begin_date, CAST(NULL AS TIMESTAMP) AS end_date,
         CAST(CASE WHEN action = 'insert' THEN 1 ELSE d_version + 1 END AS INTEGER) AS version,
         'Y' AS most_recent, action
  FROM c WHERE action IN ('insert', 'type2')),
kept AS (
  SELECT d_key AS key, d_first_name AS first_name, d_last_name AS last_name,
         d_home_organization AS home_organization, d_pay_rate_type AS pay_rate_type, d_pay_rate AS pay_rate,
         d_title_description AS title_description,
         d_home_organization_description AS home_organization_description,
         d_organization_level AS organization_level, d_type_of_representation AS type_of_representation,
         d_gender AS gender, d_begin_date AS begin_date, d_end_date AS end_date, d_version AS version,
         d_most_recent AS most_recent, action
  FROM c WHERE action IN ('absent', 'unchanged')
  UNION ALL
  SELECT d_key, d_first_name, d_last_name, d_home_organization, s_pay_rate_type, s_pay_rate,
         s_title_description, s_home_organization_description, s_organization_level,
         s_type_of_representation, s_gender, d_begin_date, d_end_date, d_version, d_most_recent, action
  FROM c WHERE action = 'type1'
  UNION ALL
  SELECT d_key, d_first_name, d_last_name, d_home_organization, d_pay_rate_type, d_pay_rate,
         d_title_description, d_home_organization_description, d_organization_level,
         d_type_of_representation, d_gender, d_begin_date, TIMESTAMP '2015-04-01 00:00:00', d_version, 'N', action
  FROM c WHERE action = 'type2'),
history AS (SELECT * FROM staff_dim WHERE end_date IS NOT NULL)"""

STAFF_DIMENSION_MERGE = "WITH" + MERGE_CTE + """
SELECT * EXCLUDE (action) FROM kept
UNION ALL SELECT * EXCLUDE (action) FROM new_rows
UNION ALL SELECT * FROM history
"""

SCD_CLASSIFY = "WITH" + MERGE_CTE + "\nSELECT first_name, last_name, home_organization, action FROM c"
SCD_RETAIN_ABSENT = "WITH" + MERGE_CTE + "\nSELECT * EXCLUDE (action) FROM kept WHERE action = 'absent'"
SCD_UNCHANGED = "WITH" + MERGE_CTE + "\nSELECT * EXCLUDE (action) FROM kept WHERE action = 'unchanged'"
SCD_TYPE1_OVERWRITE = "WITH" + MERGE_CTE + "\nSELECT * EXCLUDE (action) FROM kept WHERE action = 'type1'"
SCD_TYPE2_EXPIRE = "WITH" + MERGE_CTE + "\nSELECT * EXCLUDE (action) FROM kept WHERE action = 'type2'"
SCD_INSERT_NEW = "WITH" + MERGE_CTE + "\nSELECT * EXCLUDE (action) FROM new_rows WHERE action = 'insert'"
SCD_TYPE2_NEW_VERSION = "WITH" + MERGE_CTE + "\nSELECT * EXCLUDE (action) FROM new_rows WHERE action = 'type2'"
SCD_HISTORY_PASSTHROUGH = "WITH" + MERGE_CTE + "\nSELECT * FROM history"
SURROGATE_KEYS = "WITH" + MERGE_CTE + \
    "\nSELECT first_name, last_name, home_organization, action, key FROM new_rows"

SCD_TYPED_CHANGE_DETECT = "WITH" + MERGE_CTE + """
SELECT first_name, last_name, home_organization,
  list_filter([
    CASE WHEN d_pay_rate_type IS DISTINCT FROM s_pay_rate_type THEN 'pay_rate_type' END,
    CASE WHEN d_pay_rate IS DISTINCT FROM s_pay_rate THEN 'pay_rate' END,
    CASE WHEN d_title_description IS DISTINCT FROM s_title_description THEN 'title_description' END,
    CASE WHEN d_home_organization_description IS DISTINCT FROM s_home_organization_description
         THEN 'home_organization_description' END,
    CASE WHEN d_organization_level IS DISTINCT FROM s_organization_level THEN 'organization_level' END,
    CASE WHEN d_type_of_representation IS DISTINCT FROM s_type_of_representation
         THEN 'type_of_representation' END,
    CASE WHEN d_gender IS DISTINCT FROM s_gender THEN 'gender' END], lambda x: x IS NOT NULL) AS changed
FROM c WHERE d_key IS NOT NULL AND s_present
"""

MERGE_CHANGE_SUMMARY = "WITH" + MERGE_CTE + """,
actions(action) AS (VALUES ('insert'), ('absent'), ('type2'), ('type1'), ('unchanged'), ('history')),
counted AS (
  SELECT action, count(*) AS n FROM c GROUP BY action
  UNION ALL SELECT 'history', count(*) FROM history)
SELECT a.action, CAST(coalesce(sum(n), 0) AS BIGINT) AS members,
       CAST(coalesce(sum(n), 0) * CASE WHEN a.action = 'type2' THEN 2 ELSE 1 END AS BIGINT) AS rows_out
FROM actions a LEFT JOIN counted USING (action) GROUP BY a.action
"""

TABLE_DIFF = "WITH" + MERGE_CTE + """,
merged AS (
  SELECT * EXCLUDE (action) FROM kept
  UNION ALL SELECT * EXCLUDE (action) FROM new_rows
  UNION ALL SELECT * FROM history),
tagged AS (SELECT *, 1 AS sign FROM staff_dim UNION ALL SELECT *, -1 AS sign FROM merged),
summed AS (SELECT * EXCLUDE (sign), sum(sign) AS n FROM tagged GROUP BY ALL HAVING sum(sign) <> 0)
SELECT * EXCLUDE (n, i), CASE WHEN n > 0 THEN 'left' ELSE 'right' END AS side
FROM summed, range(CAST(abs(n) AS BIGINT)) t(i)
"""

STAFF_INITIAL_LOAD = "WITH" + DEDUP_CTE + """
SELECT CAST(row_number() OVER (ORDER BY first_name ASC NULLS FIRST, last_name ASC NULLS FIRST,
                                        home_organization ASC NULLS FIRST) AS BIGINT) AS key,
       first_name, last_name, home_organization, pay_rate_type, pay_rate, title_description,
       home_organization_description, organization_level, type_of_representation, gender,
       TIMESTAMP '2014-07-15 00:00:00' AS begin_date, CAST(NULL AS TIMESTAMP) AS end_date,
       1 AS version, 'Y' AS most_recent
FROM dedup WHERE snapshot_date = DATE '2014-07-15'
"""

MERGE_UNTOUCHED_ROWS = "WITH" + MERGE_CTE + """,
merged AS (
  SELECT * EXCLUDE (action) FROM kept
  UNION ALL SELECT * EXCLUDE (action) FROM new_rows
  UNION ALL SELECT * FROM history)
SELECT * FROM staff_dim INTERSECT ALL SELECT * FROM merged
"""

MERGE_REPLACED_ROWS = "WITH" + MERGE_CTE + """,
merged AS (
  SELECT * EXCLUDE (action) FROM kept
  UNION ALL SELECT * EXCLUDE (action) FROM new_rows
  UNION ALL SELECT * FROM history)
SELECT * FROM staff_dim EXCEPT ALL SELECT * FROM merged
"""
