"""Reference SQL (DuckDB dialect) for the account jobs, over ``account_stage`` and ``account_dim``."""

ACCOUNT_MERGE_CTE = """
stage AS (SELECT DISTINCT account_number, first_name, last_name, city, children, salary, double_test,
                          timestamp_test, TRUE AS present FROM account_stage),
o AS (SELECT * FROM account_dim WHERE end_date IS NULL),
c AS (
  SELECT o.key AS d_key, o.account_number AS d_account_number, o.first_name AS d_first_name,
         o.last_name AS d_last_name, o.city AS d_city, o.children AS d_children, o.salary AS d_salary,
         o.double_test AS d_double_test, o.begin_date AS d_begin_date, o.end_date AS d_end_date,
         o.version AS d_version, o.most_recent AS d_most_recent,
         s.present AS s_present, s.account_number AS s_account_number, s.first_name AS s_first_name,
         s.last_name AS s_last_name, s.city AS s_city, s.children AS s_children, s.salary AS s_salary,
         s.double_test AS s_double_test,
         CASE WHEN o.key IS NULL THEN s.account_number ELSE o.account_number END AS account_number,
         CASE WHEN o.key IS NULL THEN 'insert'
              WHEN s.present IS NULL THEN 'absent'
              WHEN o.first_name IS DISTINCT FROM s.first_name OR o.last_name IS DISTINCT FROM s.last_name
                OR o.city IS DISTINCT FROM s.city OR o.children IS DISTINCT FROM s.children
                OR o.salary IS DISTINCT FROM s.salary THEN 'type2'
              WHEN o.double_test IS DISTINCT FROM s.double_test THEN 'type1'
              ELSE 'unchanged' END AS action
  FROM o FULL OUTER JOIN stage s ON o.account_number IS NOT DISTINCT FROM s.account_number)"""

ACCOUNT_DIMENSION_MERGE = "WITH" + ACCOUNT_MERGE_CTE + """
SELECT d_key AS key, d_account_number AS account_number, d_first_name AS first_name, d_last_name AS last_name,
       d_city AS city, d_children AS children, d_salary AS salary, d_double_test AS double_test,
       d_begin_date AS begin_date, d_end_date AS end_date, d_version AS version, d_most_recent AS most_recent
FROM c WHERE action IN ('absent', 'unchanged')
UNION ALL
SELECT d_key, d_account_number, s_first_name, s_last_name, s_city, s_children, s_salary, s_double_test,
       d_begin_date, d_end_date, d_version, d_most_recent FROM c WHERE action = 'type1'
UNION ALL
SELECT d_key, d_account_number, d_first_name, d_last_name, d_city, d_children, d_salary, d_double_test,
       d_begin_date, TIMESTAMP '2014-12-26 00:00:00', d_version, 'N' FROM c WHERE action = 'type2'
UNION ALL
SELECT CAST((SELECT coalesce(max(key), 0) FROM account_dim)
            + row_number() OVER (ORDER BY account_number ASC NULLS FIRST) AS BIGINT),
       account_number, s_first_name, s_last_name, s_city, s_children, s_salary, s_double_test,
       TIMESTAMP '2014-12-26 00:00:00', CAST(NULL AS TIMESTAMP),
       CAST(CASE WHEN action = 'insert' THEN 1 ELSE d_version + 1 END AS INTEGER), 'Y'
FROM c WHERE action IN ('insert', 'type2')
UNION ALL
SELECT * FROM account_dim WHERE end_date IS NOT NULL
"""

ACCOUNT_INITIAL_LOAD = """
SELECT CAST(row_number() OVER (ORDER BY account_number ASC NULLS FIRST) AS BIGINT) AS key,
       account_number, first_name, last_name, city, children, salary, double_test,
       TIMESTAMP '2014-12-26 00:00:00' AS begin_date, CAST(NULL AS TIMESTAMP) AS end_date,
       1 AS version, 'Y' AS most_recent
FROM (SELECT DISTINCT account_number, first_name, last_name, city, children, salary, double_test, timestamp_test
      FROM account_stage)
"""
