"""Type migration: rewrite a table with new types, added columns and a new column order.

The random test columns are drawn once and stored, so every later read sees the
same values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versionary.functions.dates import utc_to_zone
from versionary.plans.staff import roster_feed, staff_dim
from versionary.sources import roster
from versionary.sources.tables import Workspace

ZONE = "EST"  # a fixed five hours behind UTC


def random_test_columns(seed: int | None = None) -> dict[str, Column]:
    """``double_test`` uniform in [0, 1) and ``decimal_test`` = 100 * an independent draw, as decimal(10,2)."""
    first = F.rand(seed)
    second = F.rand(None if seed is None else seed + 1)
    return {"double_test": first, "decimal_test": (second * 100).cast("decimal(10,2)")}


def migrate(df: DataFrame, changes: Mapping[str, Column], order: Sequence[str]) -> DataFrame:
    """Replace or add the given columns, then select ``order``."""
    return df.withColumns(dict(changes)).select(*order)


STAFF_DIM_ORDER = ["key", "first_name", "last_name", "home_organization", "pay_rate_type", "pay_rate",
                   "double_test", "decimal_test", "title_description", "home_organization_description",
                   "organization_level", "type_of_representation", "gender", "begin_date", "end_date",
                   "version", "most_recent"]
ROSTER_ORDER = ["first_name", "last_name", "home_organization", "pay_rate_type", "pay_rate", "double_test",
                "decimal_test", "title_description", "home_organization_description", "organization_level",
                "type_of_representation", "gender", "snapshot_date"]


def staff_dim_type_migration(spark, folder, workspace: Workspace | None = None, seed: int | None = None):
    """The dimension with validity dates shifted from UTC to fixed UTC-5 and two random test columns,
    written as a new table."""
    dim = staff_dim(spark, folder)
    changes = {"begin_date": utc_to_zone(F.col("begin_date"), ZONE),
               "end_date": utc_to_zone(F.col("end_date"), ZONE), **random_test_columns(seed)}
    ws = workspace or Workspace(spark)
    return ws.create(migrate(dim, changes, STAFF_DIM_ORDER), "staff_dim_v3")


def roster_type_migration(spark, folder, workspace: Workspace | None = None, seed: int | None = None):
    """The filtered feed in the typed source layout with two random test columns, written as a new table."""
    filtered = roster.deduplicated_feed(roster_feed(spark, folder))
    ws = workspace or Workspace(spark)
    return ws.create(migrate(filtered, random_test_columns(seed), ROSTER_ORDER), "roster_feed_filtered_v3")
