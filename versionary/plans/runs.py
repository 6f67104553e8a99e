"""Spec-driven runs: validate specs, merge by spec name and date, and run a schedule of merges.

Specs live in the ``spec_fields`` table and schedules in ``merge_runs``. Each spec
names its source, target and output tables; a source table is turned into a merge
source by a preparer (the roster feed becomes that date's deduplicated snapshot,
the account stage is taken whole with exact repeats counted once).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionary.functions.dates import parse_mdy_date, parse_run_date
from versionary.operators.matching import SortedMerge
from versionary.operators.specs import load_spec, source_columns, validate_specs
from versionary.plans.account import stage_rows
from versionary.sources import roster
from versionary.session import scratch_scope
from versionary.sources.tables import TableFolder, Workspace, quote
from versionary.spec import DimensionSpec, SpecError

SKIPPED, REJECTED, APPLIED = "skipped", "rejected", "applied"

# how each source table becomes the source of one merge at a given date
SOURCE_PREPARERS: dict[str, Callable[[DataFrame, object], DataFrame]] = {
    "roster_feed": lambda feed, date: roster.snapshot(feed, date),
    "account_stage": lambda stage, date: stage_rows(stage),
}


def spec_checks(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    spec_fields = tables.read("spec_fields")
    return validate_specs(spec_fields, source_columns(spark, spec_fields, tables.columns))


def spec_validation(spark, folder):
    """Every spec checked before any job runs: keys present, known roles and policies,
    existing source columns, distinct target names."""
    return spec_checks(spark, folder)


def prepared_spec(spark: SparkSession, folder: str, name: str) -> DimensionSpec:
    """The named spec, after it passed validation; raises ``SpecError`` otherwise."""
    checks = spec_checks(spark, folder).where(F.col("spec_name") == F.lit(name)).collect()
    if not checks:
        raise SpecError(f"no spec named {name!r}")
    if not checks[0]["is_valid"]:
        raise SpecError(f"spec {name!r} is invalid: {', '.join(checks[0]['errors'])}")
    return load_spec(TableFolder(spark, folder).read("spec_fields"), name)


def merge_source(tables: TableFolder, spec: DimensionSpec, date) -> DataFrame:
    prepare = SOURCE_PREPARERS.get(spec.source_table)
    if prepare is None:
        raise SpecError(f"no way to prepare source table {spec.source_table!r}")
    return prepare(tables.read(spec.source_table), date)


def run_merge(spark: SparkSession, folder: str, spec: DimensionSpec, date, workspace: Workspace,
              target: DataFrame | None = None, replace: bool = False) -> DataFrame:
    tables = TableFolder(spark, folder)
    dim = tables.read(spec.target_table) if target is None else target
    write = workspace.replace if replace else workspace.create
    with scratch_scope(spark):
        return write(SortedMerge(dim, merge_source(tables, spec, date), spec, date).result(), spec.output_table)


def merge_by_spec(spark, folder, spec_name: str = "staff", date: str = "4/1/2015",
                  workspace: Workspace | None = None):
    """Validate the spec and the date, merge the spec's source into its target and write
    its output table (failing if it exists). Nothing is read or written when either is invalid."""
    parse_run_date(date)
    spec = prepared_spec(spark, folder, spec_name)
    return run_merge(spark, folder, spec, date, workspace or Workspace(spark))


def merge_by_json(spark: SparkSession, spec_text: str, date: str, partitions: int | None = None) -> DataFrame:
    """Merge the catalog tables that a JSON spec names, at an effective date, and write its output table.

    A malformed spec or date stops the job before anything is read. Source rows that are equal in
    the spec's columns count once; different rows for one key, a repeated open key or an existing
    output table stop it before anything is written. ``partitions`` is the number of parts written.
    """
    spec = DimensionSpec.from_json(spec_text)
    parse_run_date(date)
    if not (spec.source_table and spec.target_table and spec.output_table):
        raise SpecError("a spec needs a source, a target and an output table")
    database, _, table = spec.output_table.rpartition(".")
    workspace = Workspace(spark, database or spark.catalog.currentDatabase())
    if workspace.exists(table):
        raise SpecError(f"output table {spec.output_table!r} exists")
    columns = [*spec.source_keys, *[a.source for a in spec.attributes]]
    source = spark.table(spec.source_table).select(*[quote(c) for c in columns]).distinct()
    with scratch_scope(spark):
        return workspace.create(SortedMerge(spark.table(spec.target_table), source, spec, date).result(), table, partitions)


def run_schedule(spark: SparkSession, folder: str, workspace: Workspace) -> DataFrame:
    """The outcome of every scheduled run, after applying the enabled, valid ones.

    A run is skipped unless enabled; rejected when its date is not a valid
    month/day/year date, its spec is missing or invalid; otherwise applied. All specs
    are validated first. Applied runs of one spec go in date order, each merging into
    the previous run's output (the spec's target for the first) and writing the
    spec's output table. The log is written at the end, also when a merge fails, and then
    lacks the runs that did not happen.
    """
    tables = TableFolder(spark, folder)
    runs = tables.read("merge_runs")
    checks = spec_checks(spark, folder).select("spec_name", "is_valid")
    date = parse_mdy_date(F.col("run_date"))
    log = (runs.join(checks, "spec_name", "left")
           .select("run_id", "spec_name", date.alias("effective_date"),
                   F.when(~F.coalesce(F.col("enabled"), F.lit(False)), F.lit(SKIPPED))
                   .when(date.isNull() | ~F.coalesce(F.col("is_valid"), F.lit(False)), F.lit(REJECTED))
                   .otherwise(F.lit(APPLIED)).alias("status")))
    # the schedule itself: a few rows per spec and date, read to launch the merges in order
    due = log.where(F.col("status") == APPLIED).orderBy("spec_name", "effective_date", "run_id").collect()
    outputs: dict[str, DataFrame] = {}
    done = []
    try:
        for run in due:
            spec = load_spec(tables.read("spec_fields"), run["spec_name"])
            outputs[spec.name] = run_merge(spark, folder, spec, run["effective_date"], workspace,
                                           target=outputs.get(spec.name), replace=True)
            done.append(run["run_id"])
    finally:
        finished = workspace.replace(log.where((F.col("status") != APPLIED) | F.col("run_id").isin(done)), "merge_run_log")
    return finished


def scheduled_merge_runs(spark, folder, workspace: Workspace | None = None):
    """Run the enabled scheduled merges in date order and log each run's outcome."""
    return run_schedule(spark, folder, workspace or Workspace(spark))
