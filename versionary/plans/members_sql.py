"""Reference SQL (DuckDB dialect) for the member reports."""

_DATED = """
dated AS (SELECT *, CAST(try_strptime(run_date, '%m/%d/%Y') AS DATE) AS snapshot_date FROM roster_feed
          WHERE regexp_full_match(run_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            AND try_strptime(run_date, '%m/%d/%Y') IS NOT NULL)
"""

MEMBER_VERSION_LOOKUP = f"""
WITH {_DATED},
lines AS (SELECT row_number() OVER () AS line, first_name, last_name, home_organization, snapshot_date FROM dated),
found AS (SELECT l.line, d.*, row_number() OVER (PARTITION BY l.line ORDER BY begin_date DESC, version DESC, key DESC) AS place
          FROM lines l JOIN staff_dim d ON l.first_name IS NOT DISTINCT FROM d.first_name
           AND l.last_name IS NOT DISTINCT FROM d.last_name AND l.home_organization IS NOT DISTINCT FROM d.home_organization
           AND d.begin_date <= l.snapshot_date AND (d.end_date IS NULL OR l.snapshot_date < d.end_date))
SELECT l.first_name, l.last_name, l.home_organization, l.snapshot_date, f.key, f.pay_rate_type, f.pay_rate,
       f.title_description, f.home_organization_description, f.organization_level, f.type_of_representation, f.gender,
       f.begin_date, f.end_date, f.version, f.most_recent
FROM lines l LEFT JOIN found f ON l.line = f.line AND f.place = 1
"""

MEMBER_SPELLING_VARIANTS = f"""
WITH {_DATED},
spellings AS (SELECT first_name, last_name, home_organization, upper(trim(first_name, ' ')) AS folded_first_name,
                     upper(trim(last_name, ' ')) AS folded_last_name,
                     upper(trim(home_organization, ' ')) AS folded_home_organization, count(*) AS feed_rows,
                     min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot
              FROM dated GROUP BY ALL)
SELECT * FROM spellings
QUALIFY count(*) OVER (PARTITION BY folded_first_name, folded_last_name, folded_home_organization) > 1
"""

RUN_DATE_EPOCHS = f"""
WITH {_DATED}, valid AS (SELECT DISTINCT run_date, snapshot_date FROM dated)
SELECT r.run_date, count(*) AS feed_rows, CAST(epoch(any_value(snapshot_date)) AS BIGINT) AS epoch_seconds,
       strftime(any_value(snapshot_date), '%Y-%m-%d %H:%M:%S') AS begin_date
FROM roster_feed r LEFT JOIN valid v ON r.run_date = v.run_date GROUP BY r.run_date
"""

DIMENSION_BY_MEMBER = """
SELECT key, last_name, first_name, pay_rate, title_description, home_organization, version, begin_date, end_date, most_recent
FROM staff_dim
"""
