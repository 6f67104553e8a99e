"""Bag difference of two tables.

A row found ``a`` times on the left and ``b`` times on the right is reported
``|a - b|`` times with side 'left' when ``a > b``, else 'right'. Both tables are
tagged +1 / -1 and summed per distinct row in one aggregation (partial sums on the
map side), so repeated rows count and NULL equals NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bag_diff(left: DataFrame, right: DataFrame, side_column: str = "side") -> DataFrame:
    cols = left.columns
    right = right.select(*cols)
    signed = (left.withColumn("__sign", F.lit(1).cast("bigint"))
              .unionByName(right.withColumn("__sign", F.lit(-1).cast("bigint"))))
    net = signed.groupBy(*cols).agg(F.sum("__sign").alias("__net")).where(F.col("__net") != 0)
    return (net.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.abs(F.col("__net")).cast("int"))))
            .select(*cols, F.when(F.col("__net") > 0, F.lit("left")).otherwise(F.lit("right")).alias(side_column)))
