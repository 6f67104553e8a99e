"""Keep one row per group, chosen by an explicit order.

``row_number() == 1`` over a window lets Spark insert a partial group limit ahead
of the shuffle, so each map task sends at most one row per group: a key that holds
a large share of the rows is trimmed before it reaches a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, partition_by: Sequence[str | Column], order_by: Sequence[Column]) -> DataFrame:
    """One row per ``partition_by`` group: the first under ``order_by``.

    Grouping treats NULL as equal to NULL. Give a total order (fall back on every
    remaining column) so the survivor does not depend on partitioning or input order.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


#: Groups of more rows than this must not enter a shuffle whole; a sketch of so many entries finds them.
FREQUENT_ROWS, SKETCH_ENTRIES = 100_000, 16_384


def frequent_groups(df: DataFrame, group_by: Sequence[str], rows: int = FREQUENT_ROWS) -> Column | None:
    """A condition that holds for the rows of groups with more than ``rows`` rows; None without such groups.

    A sketch of bounded size counts the groups by hash, so the condition may hold for a few others too.
    """
    group = F.xxhash64(*group_by)
    top = df.select(group.alias("g")).agg(F.expr(f"approx_top_k(g, 1000, {SKETCH_ENTRIES})").alias("top")).first()["top"]
    frequent = [t["item"] for t in top or [] if t["count"] > rows]
    return group.isin(frequent) if frequent else None


def ascending_rest(df: DataFrame, exclude: Sequence[str]) -> list[Column]:
    """Every column not in ``exclude``, ascending with NULLs first, in column order."""
    return [F.col(f"`{c}`").asc_nulls_first() for c in df.columns if c not in set(exclude)]
