"""Small column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def sample_bound(size: int, rows: int) -> int:
    """The 64-bit hash up to which about ``size`` of so many rows lie."""
    return -(1 << 63) + min(size, max(rows, 1)) * ((1 << 64) - 1) // max(rows, 1)


def sampled(df: DataFrame, id_col: str, size: int, seed: int) -> DataFrame:
    """About ``size`` rows, chosen by a hash of the id; all if there are fewer."""
    return df.where(F.xxhash64(F.lit(seed), id_col) <= sample_bound(size, df.count()))
