"""Merges that match open rows and source rows by sorting them together.

Both sides are put under each other and sorted by natural key, the open row first. A row then
sees its partner, or a repeated key, right next to it: the match and the check for repeats share
one shuffle. Grouping takes NULL as equal to NULL, so plain key columns do, and a dimension that
is stored in buckets by these columns stays where it is.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versionary.operators.keys import assign_dense_keys
from versionary.operators.merge import INSERT, TYPE2, Merge, MergeError, _c, _order
from versionary.session import materialize
from versionary.spec import DimensionSpec

_REPEATED = "natural key occurs more than once in the "


class SortedMerge(Merge):
    """A merge whose match finds repeated keys on the way; ``result`` raises ``MergeError`` before it returns."""

    def __init__(self, dim: DataFrame, source: DataFrame, spec: DimensionSpec, as_of):
        super().__init__(dim, source, spec, as_of, check_source=False, check_dimension=False)

    def _placed(self, side: DataFrame) -> DataFrame:
        return side

    @cached_property
    def classified(self) -> DataFrame:
        """As for any merge; an action that belongs to a repeated key is an error when it is computed."""
        keys = [_c(k) for k in self.spec.target_keys]
        source = self.__dict__.get("fixed_source", self.source)
        of_dim, of_source = F.struct(*[_c(c) for c in self.dim.columns]), F.struct(*[_c(c) for c in source.columns])
        no_source, no_dim = (F.lit(None).cast(rows.select(c.alias("s")).schema["s"].dataType)
                             for rows, c in ((source, of_source), (self.dim, of_dim)))
        d = self.open_rows.select(*keys, F.lit(0).alias("__side"), of_dim.alias("__dim"), no_source.alias("__src"))
        s = source.select(*keys, F.lit(1).alias("__side"), no_dim.alias("__dim"), of_source.alias("__src"))
        ordered = Window.partitionBy(*keys).orderBy("__side")
        before = F.lag("__side").over(ordered)
        # the placed side comes first: Spark then sees that a dimension in the same buckets need not move
        paired = self._placed(s).unionByName(d).select(
            *keys, "__side", before.alias("__before"), "__dim",
            F.when(F.col("__side") == 0, F.lead("__src").over(ordered)).otherwise(F.col("__src")).alias("__src"))
        one_each = ~((F.col("__side") == 1) & F.coalesce(F.col("__before") == 0, F.lit(False)))
        where = F.when(F.col("__side") == 0, F.lit("open dimension rows")).otherwise(F.lit("source"))
        named = F.to_json(F.array(*[k.cast("string") for k in keys]))
        action = F.when(F.col("__side") == F.col("__before"), F.raise_error(F.concat(F.lit(_REPEATED), where, F.lit(": "), named)))
        return paired.where(one_each).select(*keys, action.otherwise(self._action()).alias("action"), "__dim", "__src")

    def _write(self, frame: DataFrame) -> DataFrame:
        try:
            return materialize(frame)
        except PySparkException as error:
            found = str(error).partition(_REPEATED)[2]
            if not found:
                raise
            raise MergeError(_REPEATED + found.splitlines()[0]) from error

    @cached_property
    def stable(self) -> DataFrame:
        return self._write(self.classified)


class BucketedMerge(SortedMerge):
    """A merge into a dimension that is stored in ``buckets`` by its natural key.

    Only source rows and the natural keys of new rows are moved, each to the bucket of its key; a
    source that is ``stored`` in the same buckets stays there too. The result lies in these
    buckets, so it is written without moving either.
    """

    def __init__(self, dim: DataFrame, source: DataFrame, spec: DimensionSpec, as_of, buckets: int, stored: bool = False):
        super().__init__(dim, source, spec, as_of)
        self.buckets = buckets
        self.stored = stored
        if not stored:
            self.source = self.fixed_source  # it is matched twice

    def _to_buckets(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self.buckets, *[_c(k) for k in self.spec.target_keys])

    def _placed(self, side: DataFrame) -> DataFrame:
        return side if self.stored else self._to_buckets(side)

    @cached_property
    def numbers(self) -> DataFrame:
        """The natural keys of the rows that need a key, each with its key as ``__number``."""
        keys = [_c(k) for k in self.spec.target_keys]
        members = self._write(self.classified.where(F.col("action").isin(INSERT, TYPE2)).select(*keys))
        return assign_dense_keys(members, _order(self.spec.target_keys), self.max_key, key_column="__number")

    @cached_property
    def numbered(self) -> DataFrame:
        """The classified rows, matched again instead of copied, with ``__number`` where a new row needs a key."""
        keys = [_c(k) for k in self.spec.target_keys]
        rows = self.classified
        empty = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("action", "__dim", "__src")]
        numbers = self._to_buckets(self.numbers).select(*keys, *empty, "__number")
        both = numbers.unionByName(rows.withColumn("__number", F.lit(None).cast("bigint")))
        number = F.max("__number").over(Window.partitionBy(*keys))
        return both.withColumn("__number", number).where(F.col("action").isNotNull())

    @cached_property
    def new_rows(self) -> DataFrame:
        rows = self.numbered.where(F.col("action").isin(INSERT, TYPE2))
        return rows.select(*self._new_columns(F.col("__number")), "action")

    def result(self) -> DataFrame:
        kept = F.when(F.col("action") != INSERT, F.struct(*self._existing_columns()))
        new = F.when(F.col("action").isin(INSERT, TYPE2), F.struct(*self._new_columns(F.col("__number"))))
        rows = self.numbered.select(F.explode(F.array_compact(F.array(kept, new))).alias("__row"))
        return rows.select(*[F.col("__row")[c].alias(c) for c in self.spec.layout]).unionByName(self.history)
