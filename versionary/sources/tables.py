"""Table access: a folder of Parquet tables, and catalog databases for job outputs."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TableFolder:
    """Tables stored as ``<root>/<name>.parquet``, read lazily so Catalyst prunes and pushes down."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def columns(self, name: str) -> list[str] | None:
        """Column names from the table's schema (no data is read); None when the table is missing."""
        try:
            return self.read(name).columns
        except Exception:  # a missing path surfaces as an analysis error
            return None

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@contextmanager
def _settings(session: SparkSession, values: dict[str, str]):
    """Session settings for the writes inside the block; earlier values come back afterwards."""
    before = {name: session.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            session.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            session.conf.set(name, value)


#: A task keeps a file open for each of so many partitions, and sorts its rows by partition only beyond that.
OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


class Workspace:
    """A catalog database that holds a job's tables.

    Writes go through ``saveAsTable`` so the catalog knows every output. Without a
    name, a fresh database is created, which keeps repeated runs from colliding.
    """

    def __init__(self, spark: SparkSession, database: str | None = None):
        self.spark = spark
        self.database = database or f"versionary_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(self.database)}")

    def qualified(self, table: str) -> str:
        return f"{quote(self.database)}.{quote(table)}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def tables(self) -> list[str]:
        return [t.name for t in self.spark.catalog.listTables(self.database)]

    def read(self, table: str) -> DataFrame:
        """The table, or the one it was about to replace if a run stopped in between."""
        previous = f"{table}_previous"
        if not self.exists(table) and self.exists(previous):
            return self.spark.table(self.qualified(previous))
        return self.spark.table(self.qualified(table))

    def buckets(self, table: str) -> tuple[int, list[str]] | None:
        """How many buckets the table is stored in, and by which columns; None for a table without buckets."""
        about = {r["col_name"]: r["data_type"] for r in self.spark.sql(f"DESCRIBE EXTENDED {self.qualified(table)}").collect()}
        columns = [c.name for c in self.spark.catalog.listColumns(self.qualified(table)) if c.isBucket]
        return (int(about["Num Buckets"]), columns) if columns else None

    def create(self, df: DataFrame, table: str, partitions: int | None = None,
               partition_by: list[str] | None = None, buckets: tuple[int, list[str]] | None = None) -> DataFrame:
        """Write ``df`` as a new Parquet table; fails if the table exists.

        ``partitions`` sets the number of output partitions; ``partition_by`` lays the
        table out in folders by those columns (they move to the end of the schema);
        ``buckets`` splits it into so many buckets by those columns, sorted by them.
        """
        return self._write(df, table, "errorifexists", partitions, partition_by, buckets)

    def replace(self, df: DataFrame, table: str, partitions: int | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the table, replacing an earlier one of that name.

        The rows are written under a fresh name first, so ``df`` may read the table it
        replaces, and a write that fails leaves the earlier table as it was. Only then do
        the names change; a run stopped between the two renames leaves the earlier table
        as ``<table>_previous``, which ``read`` falls back to.
        """
        staged, previous = f"{table}_staged_{uuid.uuid4().hex[:12]}", f"{table}_previous"
        self._write(df, staged, "errorifexists", partitions, partition_by)
        if self.exists(table):
            self.drop(previous)
            self.rename(table, previous)
        self.rename(staged, table)
        self.drop(previous)
        return self.read(table)

    def _write(self, df, table, mode, partitions, partition_by, buckets=None):
        if partitions:
            df = df.repartition(partitions)
        writer = df.write.format("parquet").mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if buckets:
            writer = writer.bucketBy(buckets[0], *buckets[1]).sortBy(*buckets[1])
        with _settings(df.sparkSession, OPEN_FILES if partition_by and not buckets else {}):
            writer.saveAsTable(self.qualified(table))
        return self.read(table)

    def overwrite_partition(self, df: DataFrame, table: str, column: str, value) -> None:
        """Replace one partition of a table partitioned by ``column`` with ``df``'s rows for ``value``.

        A static partition overwrite: other partitions are left as they are.
        """
        session = df.sparkSession  # a streaming batch carries its own session; its views live there
        view = f"versionary_part_{uuid.uuid4().hex}"
        cols = [c for c in self.read(table).columns if c != column]
        df.where(F.col(column) == F.lit(value)).select(*cols).createOrReplaceTempView(view)
        try:
            session.sql(f"INSERT OVERWRITE TABLE {self.qualified(table)} "
                        f"PARTITION ({quote(column)} = {_sql_literal(value)}) SELECT * FROM {quote(view)}")
        finally:
            session.catalog.dropTempView(view)

    def rename(self, old: str, new: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(old)} RENAME TO {self.qualified(new)}")
        if any(c.isPartition for c in self.spark.catalog.listColumns(self.qualified(new))):
            # not every catalog moves the partitions' folders along with the table's
            self.spark.sql(f"MSCK REPAIR TABLE {self.qualified(new)} SYNC PARTITIONS")

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")


def _sql_literal(value) -> str:
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP'{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
