"""Reference SQL (DuckDB dialect) for the order snapshot and line item jobs."""

ORDER_SNAPSHOT_DEDUP = """
SELECT o_custkey, o_orderpriority, o_totalprice, o_orderstatus, snapshot_date
FROM (SELECT *, CAST(date_trunc('year', o_orderdate) AS DATE) AS snapshot_date,
             row_number() OVER (PARTITION BY o_custkey, year(o_orderdate)
                                ORDER BY o_orderdate DESC, o_orderkey DESC) AS rn
      FROM orders) ranked
WHERE rn = 1
"""

ORDER_INITIAL_LOAD = """
WITH snaps AS (""" + ORDER_SNAPSHOT_DEDUP + """),
first AS (SELECT * FROM snaps WHERE snapshot_date = (SELECT min(snapshot_date) FROM snaps))
SELECT CAST(row_number() OVER (ORDER BY o_custkey ASC NULLS FIRST) AS BIGINT) AS key, o_custkey,
       o_orderpriority, o_totalprice, o_orderstatus, CAST(snapshot_date AS TIMESTAMP) AS begin_date,
       CAST(NULL AS TIMESTAMP) AS end_date, 1 AS version, 'Y' AS most_recent
FROM first
"""

LINEITEM_COMPOSITE_DEDUP = """
SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax,
       l_returnflag, l_linestatus, l_shipdate
FROM (SELECT *, row_number() OVER (
        PARTITION BY l_orderkey, l_linenumber
        ORDER BY l_partkey ASC NULLS FIRST, l_suppkey ASC NULLS FIRST, l_quantity ASC NULLS FIRST,
                 l_extendedprice ASC NULLS FIRST, l_discount ASC NULLS FIRST, l_tax ASC NULLS FIRST,
                 l_returnflag ASC NULLS FIRST, l_linestatus ASC NULLS FIRST, l_shipdate ASC NULLS FIRST) AS rn
      FROM lineitem) ranked
WHERE rn = 1
"""
