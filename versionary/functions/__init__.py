"""Column expressions used across the jobs: date parsing, lenient numbers, NULL-safe comparison."""

from versionary.functions.compare import any_differs, changed_names, differs, same
from versionary.functions.dates import (
    as_of_literal,
    effective_timestamp,
    epoch_to_text,
    mdy_spellings,
    mdy_to_epoch_seconds,
    parse_effective_date,
    parse_mdy_date,
    utc_to_zone,
)
from versionary.functions.numbers import lenient_int, plain_decimal

__all__ = [
    "any_differs", "changed_names", "differs", "same",
    "as_of_literal", "effective_timestamp", "epoch_to_text", "mdy_spellings", "mdy_to_epoch_seconds",
    "parse_effective_date", "parse_mdy_date", "utc_to_zone",
    "lenient_int", "plain_decimal",
]
