"""Specs kept as rows of a table: load one, and check all of them before any job runs.

A spec table has one row per key or attribute: ``spec_name``, ``source_table``,
``target_table``, ``output_table``, ``role`` ('key' or 'field'), ``ordinal``,
``source_field``, ``target_field`` and ``policy`` ('1', '2', or NULL for untracked).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from versionary.spec import DimensionSpec, SpecError

NO_KEYS = "no_keys"
BAD_ROLE = "bad_role"
BAD_POLICY = "bad_policy"
UNKNOWN_COLUMN = "unknown_column"
DUPLICATE_TARGET = "duplicate_target"

_COLUMNS_SCHEMA = StructType([StructField("table_name", StringType()), StructField("column_name", StringType())])


def source_columns(spark: SparkSession, spec_fields: DataFrame,
                   columns_of: Callable[[str], list[str] | None]) -> DataFrame:
    """(table_name, column_name) for every source table the specs name, from table schemas only."""
    tables = [r[0] for r in spec_fields.select("source_table").distinct().collect() if r[0] is not None]
    rows = [(t, c) for t in tables for c in (columns_of(t) or [])]
    return spark.createDataFrame(rows, _COLUMNS_SCHEMA)


def validate_specs(spec_fields: DataFrame, columns: DataFrame) -> DataFrame:
    """One row per spec: ``spec_name``, ``is_valid`` and ``errors`` (sorted distinct codes).

    Exact copies of a spec row count once. Codes: no_keys, bad_role, bad_policy (a
    field policy that is neither NULL nor exactly '1' or '2'), unknown_column (a
    source field missing from its source table, case-sensitive) and duplicate_target
    (two rows share a target field). Key-row policies are ignored.
    """
    rows = spec_fields.dropDuplicates()
    known = columns.select(F.col("table_name").alias("__t"), F.col("column_name").alias("__c"),
                           F.lit(True).alias("__known"))
    joined = rows.join(known, (rows["source_table"] == known["__t"]) & (rows["source_field"] == known["__c"]),
                       "left")
    role = F.col("role")
    policy = F.col("policy")
    per_spec = joined.groupBy("spec_name").agg(
        F.count_if(role == F.lit("key")).alias("__keys"),
        F.count_if(role.isNull() | ~role.isin("key", "field")).alias("__bad_role"),
        F.count_if((role == F.lit("field")) & policy.isNotNull() & ~policy.isin("1", "2")).alias("__bad_policy"),
        F.count_if(F.col("__known").isNull()).alias("__unknown"),
        (F.count("target_field") - F.count_distinct("target_field")).alias("__dup_target"),
    )
    errors = F.array_sort(F.array_compact(F.array(
        F.when(F.col("__keys") == 0, F.lit(NO_KEYS)),
        F.when(F.col("__bad_role") > 0, F.lit(BAD_ROLE)),
        F.when(F.col("__bad_policy") > 0, F.lit(BAD_POLICY)),
        F.when(F.col("__unknown") > 0, F.lit(UNKNOWN_COLUMN)),
        F.when(F.col("__dup_target") > 0, F.lit(DUPLICATE_TARGET)),
    )))
    return per_spec.select("spec_name", (F.size(errors) == 0).alias("is_valid"), errors.alias("errors"))


def load_spec(spec_fields: DataFrame, name: str) -> DimensionSpec:
    """The named spec, read from its rows (one spec is a handful of configuration rows)."""
    rows = spec_fields.where(F.col("spec_name") == F.lit(name)).dropDuplicates().collect()
    if not rows:
        raise SpecError(f"no spec named {name!r}")
    return DimensionSpec.from_rows(r.asDict() for r in rows)
