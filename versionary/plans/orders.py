"""Customer-order history: yearly snapshots cut from an orders table, loaded and replayed.

Key ``o_custkey``; Type 2 ``o_orderpriority``; Type 1 ``o_totalprice``; untracked
``o_orderstatus``. A customer's yearly snapshot row is its last order of the year.
Also the composite-key deduplication of line items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionary.operators.dedup import ascending_rest, keep_first
from versionary.operators.merge import initial_load
from versionary.operators.replay import replay
from versionary.sources.tables import TableFolder
from versionary.spec import POLICY_TYPE1, POLICY_TYPE2, Attribute, DimensionSpec

ORDER_SPEC = DimensionSpec(
    keys=(("o_custkey", "o_custkey"),),
    attributes=(
        Attribute("o_orderpriority", "o_orderpriority", POLICY_TYPE2),
        Attribute("o_totalprice", "o_totalprice", POLICY_TYPE1),
        Attribute("o_orderstatus", "o_orderstatus", None),
    ),
    name="customer_orders",
)


def yearly_snapshots(orders: DataFrame) -> DataFrame:
    """One row per customer and calendar year: the latest order (ties to the larger order key),
    dated January 1 of the year."""
    year_start = F.trunc(F.to_date(F.col("o_orderdate")), "year")
    ranked = keep_first(orders.withColumn("snapshot_date", year_start), ["o_custkey", "snapshot_date"],
                        [F.col("o_orderdate").desc(), F.col("o_orderkey").desc()])
    return ranked.select("o_custkey", "o_orderpriority", "o_totalprice", "o_orderstatus", "snapshot_date")


def order_snapshot_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The orders table cut into yearly customer snapshots."""
    return yearly_snapshots(TableFolder(spark, folder).read("orders"))


def order_initial_load(spark, folder):
    """A customer-order dimension from the earliest yearly snapshot: keys 1..n by customer."""
    orders = TableFolder(spark, folder).read("orders")
    ordered = F.to_date(F.col("o_orderdate"))
    first = orders.agg(F.min(ordered)).first()[0]
    if first is None:
        return initial_load(yearly_snapshots(orders).drop("snapshot_date"), ORDER_SPEC, "1970-01-01")
    # only the first year's orders are ranked
    earliest = yearly_snapshots(orders.where(ordered < F.lit(first.replace(first.year + 1, 1, 1)))).drop("snapshot_date")
    return initial_load(earliest, ORDER_SPEC, first.replace(month=1, day=1), check_source=False)


def order_history_replay(spark, folder):
    """All yearly snapshots replayed in date order from an empty dimension."""
    return replay(order_snapshot_dedup(spark, folder), ORDER_SPEC, "snapshot_date", None,
                  check_observations=False)


def dedup_composite(lineitem: DataFrame) -> DataFrame:
    """One line item per (order, line number): the smallest in the remaining columns, in table order."""
    keys = ["l_orderkey", "l_linenumber"]
    return keep_first(lineitem, keys, ascending_rest(lineitem, keys)).select(*lineitem.columns)


def lineitem_composite_dedup(spark, folder):
    """Line items deduplicated on their composite key with a deterministic survivor."""
    return dedup_composite(TableFolder(spark, folder).read("lineitem"))
