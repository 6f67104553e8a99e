"""The account dimension: an account stage snapshot merged into an account dimension.

Natural key ``account_number`` (ten digits as text; a leading blank makes another
member). Type 2: names, city, children and salary; Type 1: ``double_test``. The
stage's ``timestamp_test`` is mapped to nothing and never reaches the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionary.operators.matching import SortedMerge
from versionary.operators.merge import Merge, check_unique_keys, initial_load
from versionary.session import scratch_scope
from versionary.sources.tables import TableFolder, Workspace
from versionary.spec import POLICY_TYPE1, POLICY_TYPE2, Attribute, DimensionSpec

ACCOUNT_SPEC = DimensionSpec(
    keys=(("account_number", "account_number"),),
    attributes=(
        Attribute("first_name", "first_name", POLICY_TYPE2),
        Attribute("last_name", "last_name", POLICY_TYPE2),
        Attribute("city", "city", POLICY_TYPE2),
        Attribute("children", "children", POLICY_TYPE2),
        Attribute("salary", "salary", POLICY_TYPE2),
        Attribute("double_test", "double_test", POLICY_TYPE1),
    ),
    name="account", source_table="account_stage", target_table="account_dim", output_table="account_dim_next",
)

EFFECTIVE_DATE = "2014-12-26"


def stage_rows(stage: DataFrame) -> DataFrame:
    """The stage with exact repeats counted once; two different rows for one account remain
    and make the merge fail."""
    return stage.dropDuplicates()


def account_stage(spark: SparkSession, folder: str) -> DataFrame:
    return stage_rows(TableFolder(spark, folder).read("account_stage"))


def account_dim(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder).read("account_dim")


def account_merge(spark: SparkSession, folder: str, date: str = EFFECTIVE_DATE,
                  spec: DimensionSpec = ACCOUNT_SPEC, dim: DataFrame | None = None) -> Merge:
    target = account_dim(spark, folder) if dim is None else dim
    return Merge(target, account_stage(spark, folder), spec, date)


def account_dimension_merge(spark, folder, workspace: Workspace | None = None):
    """Apply the account stage at 2014-12-26 and write the new dimension as a new table."""
    ws = workspace or Workspace(spark)
    with scratch_scope(spark):
        merged = SortedMerge(account_dim(spark, folder), account_stage(spark, folder), ACCOUNT_SPEC, EFFECTIVE_DATE)
        return ws.create(merged.result(), ACCOUNT_SPEC.output_table)


def account_initial_load(spark, folder):
    """A new account dimension from the stage alone: keys 1..n by account number, all open at version 1."""
    stage = account_stage(spark, folder)
    check_unique_keys({"account stage": stage.select("account_number")}, ["account_number"])
    return initial_load(stage, ACCOUNT_SPEC, EFFECTIVE_DATE, check_source=False)


def untracked_carry(m: Merge) -> DataFrame:
    """For members on both sides: whether a tracked change fired, and the untracked values
    of the member's open row after the merge (the source's when fired, else the dimension's)."""
    fired = F.col("action").isin("type1", "type2")
    both = m.classified.where(F.col("__dim").isNotNull() & F.col("__src").isNotNull())
    return both.select(
        *m.spec.target_keys, fired.alias("fired"),
        *[F.when(fired, F.col("__src")[u]).otherwise(F.col("__dim")[u]).alias(u) for u in m.spec.untracked])
