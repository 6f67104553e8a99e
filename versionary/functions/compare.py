"""NULL-safe, exact comparison of typed values.

Values are compared column by column with ``<=>``: NULL equals NULL, NULL differs
from any value, text compares exactly (case, blanks, accents). Nothing is
concatenated or hashed, so ``('ab', 'c')`` and ``('a', 'bc')`` differ. Maps are
compared by their sorted entries, since ``<=>`` rejects map values.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType


def _comparable(c: Column, data_type: DataType | None) -> Column:
    if isinstance(data_type, MapType):
        return F.array_sort(F.map_entries(c))
    return c


def same(a: Column, b: Column, data_type: DataType | None = None) -> Column:
    return _comparable(a, data_type).eqNullSafe(_comparable(b, data_type))


def differs(a: Column, b: Column, data_type: DataType | None = None) -> Column:
    return ~same(a, b, data_type)


def any_differs(pairs: Iterable[tuple[Column, Column]] | Iterable[tuple[Column, Column, DataType]]) -> Column:
    """True when any pair differs; False for an empty list (no attribute, no change)."""
    tests = [differs(*p) for p in pairs]
    if not tests:
        return F.lit(False)
    return reduce(lambda x, y: x | y, tests)


def changed_names(named_pairs: Sequence[tuple[str, Column, Column]]) -> Column:
    """Array of the names whose pair differs, in the order given; empty when none do."""
    if not named_pairs:
        return F.array().cast("array<string>")
    flagged = [F.when(differs(a, b), F.lit(name)) for name, a, b in named_pairs]
    return F.array_compact(F.array(*flagged))
