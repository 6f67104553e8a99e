"""Dense, repeatable surrogate keys without funnelling rows through one task.

New rows are numbered ``start + 1 .. start + n`` in a caller-given total order.
Rows are range-partitioned on that order and sorted within partitions; each row
records its partition and its position there. After one write to the checkpoint
folder fixes that layout (range bounds are sampled, so a recomputation could move
rows), the per-partition counts, one number per partition, are turned into offsets:
key = start + rows in earlier partitions + position + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versionary.session import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def max_key(dim: DataFrame, key_column: str = "key") -> int:
    """Largest surrogate key over every row, open and closed; 0 for an empty dimension."""
    value = dim.agg(F.max(F.col(key_column))).first()[0]
    return int(value) if value is not None else 0


def max_key_frame(dim: DataFrame, key_column: str = "key") -> DataFrame:
    """The largest key as a one-row frame ``max_key`` (bigint), 0 when there are no rows."""
    return dim.agg(F.coalesce(F.max(F.col(key_column)).cast("bigint"), F.lit(0).cast("bigint")).alias("max_key"))


def row_positions() -> Column:
    """Each row's position in its partition, from 0."""
    return F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))


MAX_ROWS_PER_PARTITION = 4_000_000
MIN_ROWS_PER_PARTITION = 50_000


def _partitions(df: DataFrame, partitions: int | None) -> int:
    """How many range partitions to number ``df`` in.

    The shuffle-partition setting, lowered so small inputs do not scatter into many
    tiny files, and raised so no partition holds more than ``MAX_ROWS_PER_PARTITION``
    rows (an initial load numbers every row of a snapshot).
    """
    if partitions:
        return partitions
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.count()
    wanted = min(configured, -(-rows // MIN_ROWS_PER_PARTITION))
    return max(1, wanted, -(-rows // MAX_ROWS_PER_PARTITION))


def assign_dense_keys(df: DataFrame, order_by: Sequence[Column], start: int,
                      key_column: str = "key", key_type: str = "bigint",
                      partitions: int | None = None) -> DataFrame:
    """Add ``key_column`` numbering the rows ``start + 1 ..`` in ``order_by`` order.

    ``order_by`` must be a total order over the rows (for a merge: the natural key,
    unique among new rows); ties would be numbered in an arbitrary order.
    """
    n = _partitions(df, partitions)
    body = df.drop(key_column) if key_column in df.columns else df
    placed = (body.repartitionByRange(n, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("__part", F.spark_partition_id())
              .withColumn("__pos", row_positions()))
    fixed = materialize(placed)
    # one row per range partition: bounded by n, whatever the data size
    counts = sorted((r["__part"], r["__n"]) for r in
                    fixed.groupBy("__part").agg(F.count(F.lit(1)).alias("__n")).collect())
    offsets = [0] * (max((p for p, _ in counts), default=-1) + 1)
    running = 0
    for p, c in counts:
        offsets[p] = running
        running += c
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("__part") + 1) \
        if offsets else F.lit(0).cast("bigint")
    key = (F.lit(start).cast("bigint") + offset + F.col("__pos") + F.lit(1)).cast(key_type)
    return fixed.withColumn(key_column, key).drop("__part", "__pos")
