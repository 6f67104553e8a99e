"""Read-only views over a dimension: current rows, a past instant, one member's history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versionary.functions.dates import as_of_literal


def _c(name: str) -> Column:
    return F.col("`" + name + "`")


def current(dim: DataFrame, end_column: str = "end_date") -> DataFrame:
    """Open rows (``end_date`` NULL), whatever their current-flag says."""
    return dim.where(_c(end_column).isNull())


def as_of(dim: DataFrame, instant, begin_column: str = "begin_date", end_column: str = "end_date") -> DataFrame:
    """Rows valid at ``instant``: ``begin <= t < end`` (open rows have no end).

    Validity is half-open, so a zero-length version is never valid.
    """
    t = as_of_literal(instant, dim.schema[begin_column].dataType)
    return dim.where((_c(begin_column) <= t) & (_c(end_column).isNull() | (t < _c(end_column))))


def lookup(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Rows whose columns equal the given values exactly (a NULL column never matches)."""
    cond = None
    for name, value in values.items():
        test = _c(name) == F.lit(value)
        cond = test if cond is None else cond & test
    return df.where(cond) if cond is not None else df


def history(dim: DataFrame, values: Mapping[str, object], order_by: Sequence[str]) -> DataFrame:
    """Every version of the matching members, in a total order (NULLs first)."""
    return lookup(dim, values).orderBy(*[_c(c).asc_nulls_first() for c in order_by])


def preview(dim: DataFrame, columns: Sequence[str], member: Sequence[str], n: int = 50,
            tiebreak: Sequence[str] = ()) -> DataFrame:
    """Up to ``n`` rows with each member's rows next to each other.

    A top-n by member: every partition keeps its own first ``n`` before one small
    merge, so the whole table is never sorted or gathered.
    """
    order = [_c(c).asc_nulls_first() for c in list(member) + list(tiebreak)]
    return dim.select(*[_c(c) for c in columns]).orderBy(*order).limit(n)


def cluster_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Co-locate rows by ``columns`` and sort them within each partition; no total order.

    Each member's rows end up together in one partition, next to each other, which is
    what a per-member reader (or a writer producing member-clustered files) needs,
    at the cost of one shuffle and no global sort.
    """
    cols = [_c(c) for c in columns]
    return df.repartition(*cols).sortWithinPartitions(*[c.asc_nulls_first() for c in cols])


def closed_only_members(dim: DataFrame, keys: Sequence[str], end_column: str = "end_date") -> DataFrame:
    """Members (NULL equal to NULL) whose rows are all closed: rows count and last end date."""
    return (dim.groupBy(*[_c(k) for k in keys])
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.max(_c(end_column)).alias("last_end_date"),
                 F.count_if(_c(end_column).isNull()).alias("__open"))
            .where(F.col("__open") == 0)
            .drop("__open"))
