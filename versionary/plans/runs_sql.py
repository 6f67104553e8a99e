"""Reference SQL (DuckDB dialect) for spec validation and the run log, over ``spec_fields`` and
``merge_runs``; source columns come from the catalog's column listing."""

SPEC_VALIDATION = """
WITH rows AS (SELECT DISTINCT * FROM spec_fields),
cols AS (SELECT table_name, column_name FROM information_schema.columns),
flags AS (
  SELECT spec_name,
    count(*) FILTER (WHERE role = 'key') = 0 AS no_keys,
    count(*) FILTER (WHERE role IS NULL OR role NOT IN ('key', 'field')) > 0 AS bad_role,
    count(*) FILTER (WHERE role = 'field' AND policy IS NOT NULL AND policy NOT IN ('1', '2')) > 0 AS bad_policy,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM cols c WHERE c.table_name = r.source_table
                                                        AND c.column_name = r.source_field)) > 0 AS unknown_column,
    count(target_field) > count(DISTINCT target_field) AS duplicate_target
  FROM rows r GROUP BY spec_name),
codes AS (
  SELECT spec_name, list_sort(list_filter([
    CASE WHEN no_keys THEN 'no_keys' END, CASE WHEN bad_role THEN 'bad_role' END,
    CASE WHEN bad_policy THEN 'bad_policy' END, CASE WHEN unknown_column THEN 'unknown_column' END,
    CASE WHEN duplicate_target THEN 'duplicate_target' END], lambda x: x IS NOT NULL)) AS errors
  FROM flags)
SELECT spec_name, len(errors) = 0 AS is_valid, errors FROM codes
"""

SCHEDULED_MERGE_RUNS = """
WITH checks AS (""" + SPEC_VALIDATION + """)
SELECT run_id, spec_name,
       CASE WHEN regexp_full_match(run_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(run_date, '%m/%d/%Y') AS DATE) END AS effective_date,
       CASE WHEN NOT coalesce(enabled, FALSE) THEN 'skipped'
            WHEN NOT regexp_full_match(run_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              OR try_strptime(run_date, '%m/%d/%Y') IS NULL OR NOT coalesce(c.is_valid, FALSE) THEN 'rejected'
            ELSE 'applied' END AS status
FROM merge_runs LEFT JOIN checks c USING (spec_name)
"""
