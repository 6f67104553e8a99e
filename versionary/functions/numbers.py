"""Lenient conversion of numbers landed as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# optional sign, digits, optional fraction
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def plain_decimal(text: Column) -> Column:
    """True when the text, trimmed of blanks, is a plain decimal number."""
    return F.trim(text).rlike(PLAIN_DECIMAL)


def lenient_int(text: Column) -> Column:
    """Integer value of decimal text, truncated toward zero.

    ``'12.7'`` gives 12 and ``'-12.7'`` gives -12. Blank, non-numeric text
    (``'N/A'``, ``'61,000'``), NULL and values outside the int range give NULL.
    """
    trimmed = F.trim(text)
    whole = F.regexp_extract(trimmed, r"^([+-]?[0-9]+)", 1)
    return F.when(trimmed.rlike(PLAIN_DECIMAL), whole.try_cast("int"))
