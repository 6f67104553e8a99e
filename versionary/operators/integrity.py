"""Invariant checks and change logs over a versioned dimension.

Members are natural keys with NULL equal to NULL. A member's rows in a dimension
grow by at most one per merge run, so windows per member stay small even when
one member is far more frequent than the rest in the feeds.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versionary.functions.compare import differs

DUPLICATE_KEY = "duplicate_key"
MULTIPLE_OPEN = "multiple_open"
BAD_INTERVAL = "bad_interval"
OVERLAP = "overlap"
FLAG_MISMATCH = "flag_mismatch"
VERSION_GAP = "version_gap"

_FAR_FUTURE = "9999-12-31 23:59:59.999999"


def _c(name: str) -> Column:
    return F.col("`" + name + "`")


def integrity_violations(dim: DataFrame, keys: Sequence[str], key_column: str = "key",
                         begin: str = "begin_date", end: str = "end_date", version: str = "version",
                         current: str = "most_recent", rule_column: str = "rule") -> DataFrame:
    """One row per dimension row and broken rule, with ``rule`` naming it.

    duplicate_key: the surrogate key is on another row too. multiple_open: the member
    has two or more open rows (each is flagged). bad_interval: end before begin.
    overlap: another row of the member shares an instant of ``[begin, end)``; empty
    intervals share none. flag_mismatch: 'Y' on a closed row or not 'Y' on an open one.
    version_gap: the member's versions are not exactly 1..n (all its rows flagged).
    """
    member = Window.partitionBy(*[_c(k) for k in keys])
    by_key = Window.partitionBy(_c(key_column))
    end_or_max = F.coalesce(_c(end), F.lit(_FAR_FUTURE).cast(dim.schema[end].dataType))
    nonempty = end_or_max > _c(begin)
    ordered = member.orderBy(F.when(nonempty, F.lit(0)).otherwise(F.lit(1)), _c(begin), _c(key_column))
    prior_max_end = F.max(F.when(nonempty, end_or_max)).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    next_begin = F.lead(F.when(nonempty, _c(begin))).over(ordered)

    flagged = dim.select(
        *dim.columns,
        (F.count(F.lit(1)).over(by_key) > 1).alias("__dup"),
        (F.count_if(_c(end).isNull()).over(member) > 1).alias("__multi_open"),
        F.count(F.lit(1)).over(member).alias("__n"),
        F.min(_c(version)).over(member).alias("__vmin"),
        F.max(_c(version)).over(member).alias("__vmax"),
        F.size(F.collect_set(_c(version)).over(member)).alias("__vdistinct"),
        (nonempty & ((F.coalesce(prior_max_end > _c(begin), F.lit(False))) |
                     F.coalesce(next_begin < end_or_max, F.lit(False)))).alias("__overlap"),
    )
    gap = ~((F.col("__vmin") == 1) & (F.col("__vmax") == F.col("__n")) & (F.col("__vdistinct") == F.col("__n")))
    flag_bad = (_c(end).isNotNull() & (_c(current) == F.lit("Y"))) | (_c(end).isNull() & ~_c(current).eqNullSafe(F.lit("Y")))
    rules = F.array_compact(F.array(
        F.when(F.col("__dup"), F.lit(DUPLICATE_KEY)),
        F.when(F.col("__multi_open") & _c(end).isNull(), F.lit(MULTIPLE_OPEN)),
        F.when(_c(end) < _c(begin), F.lit(BAD_INTERVAL)),
        F.when(F.col("__overlap"), F.lit(OVERLAP)),
        F.when(flag_bad, F.lit(FLAG_MISMATCH)),
        F.when(gap, F.lit(VERSION_GAP)),
    ))
    return flagged.select(*dim.columns, F.explode(rules).alias(rule_column))


def type2_change_log(dim: DataFrame, keys: Sequence[str], type2: Sequence[str], key_column: str = "key",
                     begin: str = "begin_date", end: str = "end_date", version: str = "version") -> DataFrame:
    """One row per consecutive version pair of a member and Type 2 attribute that changed.

    A pair is rows with versions v and v+1 where the first's end equals the second's
    begin. Values are rendered as text (NULL stays NULL); ``changed_on`` is the later
    row's begin date.
    """
    old = dim.select(*[_c(k).alias(f"__ok{i}") for i, k in enumerate(keys)],
                     (_c(version) + 1).alias("__next_version"), _c(end).alias("__old_end"),
                     _c(key_column).alias("old_key"), *[_c(a).alias(f"__old_{a}") for a in type2])
    new = dim.select(*[_c(k) for k in keys], _c(version).alias("__version"), _c(begin).alias("changed_on"),
                     _c(key_column).alias("new_key"), *[_c(a).alias(f"__new_{a}") for a in type2])
    cond = [old[f"__ok{i}"].eqNullSafe(new[k]) for i, k in enumerate(keys)]
    cond += [old["__next_version"] == new["__version"], old["__old_end"] == new["changed_on"]]
    pairs = old.join(new, reduce(lambda a, b: a & b, cond), "inner")
    entries = F.array(*[
        F.struct(F.lit(a).alias("attribute"),
                 F.col(f"__old_{a}").cast("string").alias("old_value"),
                 F.col(f"__new_{a}").cast("string").alias("new_value"),
                 differs(F.col(f"__old_{a}"), F.col(f"__new_{a}")).alias("__changed"))
        for a in type2])
    return (pairs.select(*[_c(k) for k in keys], "changed_on", "old_key", "new_key",
                         F.inline(entries))
            .where(F.col("__changed"))
            .select(*[_c(k) for k in keys], "changed_on", "attribute", "old_value", "new_value",
                    "old_key", "new_key"))
