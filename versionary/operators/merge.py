"""Apply one source snapshot to a dimension with Type 1 / Type 2 policies.

Only open dimension rows (``end_date`` NULL) meet the source, by NULL-safe
equality on the natural key, in one full outer join. Each side is packed in a
struct, so no columns need renaming, and a non-NULL struct marks that the side is
present. The first matching case wins:

* ``insert``    key only in the source: a new key, version 1, open from T.
* ``absent``    key only in the dimension: the open row stays as it is, still open.
* ``type2``     some Type 2 attribute differs: the open row closes at T with its old
                values and flag 'N'; a new row with the source values opens at T
                with version + 1 and a new key.
* ``type1``     only Type 1 attributes differ: every attribute of the open row is
                overwritten from the source; key and control columns are kept.
* ``unchanged`` the open row passes as it is.

Closed rows never join and pass through untouched. Untracked attributes never
trigger a change but are refreshed whenever one fires. New keys continue densely
from the largest key of the whole dimension, in natural-key order, NULLs first.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from versionary.functions.compare import any_differs, changed_names
from versionary.functions.dates import effective_timestamp
from versionary.operators.keys import assign_dense_keys, max_key
from versionary.session import materialize
from versionary.spec import DimensionSpec

INSERT, ABSENT, TYPE2, TYPE1, UNCHANGED, HISTORY = "insert", "absent", "type2", "type1", "unchanged", "history"
ACTIONS = [INSERT, ABSENT, TYPE2, TYPE1, UNCHANGED, HISTORY]


class MergeError(ValueError):
    """The inputs break a merge rule (repeated keys, a change dated before its version)."""


def _c(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def check_unique_keys(frames: dict[str, DataFrame], keys: list[str]) -> None:
    """Raise when any frame holds a natural key (NULL equal to NULL) more than once.

    One aggregation over the key columns of all frames; map-side partial counts keep
    a hot key from piling onto one reducer.
    """
    tagged = [df.select(F.lit(label).alias("__side"), *[_c(k) for k in keys]) for label, df in frames.items()]
    union = reduce(lambda a, b: a.unionByName(b), tagged)
    dup = (union.groupBy("__side", *[_c(k) for k in keys]).count()
           .where(F.col("count") > 1).limit(1).collect())
    if dup:
        row = dup[0]
        raise MergeError(f"natural key {tuple(row[k] for k in keys)} occurs {row['count']} times in the "
                         f"{row['__side']}")


def dimension_facts(dim: DataFrame, keys: list[str], key_column: str = "key",
                    end_column: str = "end_date") -> int:
    """Check that no member has two open rows; return the largest key (0 when empty).

    One scan of the key and end columns and one aggregation by member (partial on
    the map side) answer both questions; the offending member is looked up only
    when the check fails.
    """
    per_member = dim.groupBy(*[_c(k) for k in keys]).agg(
        F.count_if(_c(end_column).isNull()).alias("__open"), F.max(_c(key_column)).alias("__max"))
    facts = per_member.agg(F.max("__open").alias("open"), F.max("__max").alias("max_key")).first()
    if facts["open"] is not None and facts["open"] > 1:
        row = per_member.where(F.col("__open") > 1).limit(1).collect()[0]
        raise MergeError(f"natural key {tuple(row[k] for k in keys)} occurs {row['__open']} times in the "
                         f"open dimension rows")
    return int(facts["max_key"] or 0)


def _order(keys: list[str]) -> list[Column]:
    return [_c(k).asc_nulls_first() for k in keys]


class Merge:
    """One merge of ``source`` into ``dim`` at effective date ``as_of``.

    The source is written once to the checkpoint folder when it is checked for repeated
    keys, so its lineage (a feed deduplication, say) runs once. The parts are lazy where
    they can be: ``classified`` needs no keys; ``new_rows`` and ``result`` number new rows.
    """

    def __init__(self, dim: DataFrame, source: DataFrame, spec: DimensionSpec, as_of,
                 check_source: bool = True, check_dimension: bool = True):
        self.spec = spec
        self.dim = spec.project_dimension(dim)
        self.source = spec.project_source(source, self.dim.schema)
        self.time_type = self.dim.schema[spec.begin_column].dataType
        self.as_of = effective_timestamp(as_of, self.time_type)
        self.as_of_text = str(as_of)
        if check_dimension:
            self.__dict__["max_key"] = dimension_facts(self.dim, spec.target_keys, spec.key_column, spec.end_column)
        if check_source:
            check_unique_keys({"source": self.fixed_source}, spec.target_keys)

    @cached_property
    def fixed_source(self) -> DataFrame:
        """The projected source, written once."""
        return materialize(self.source)

    # -- inputs ------------------------------------------------------------
    @property
    def open_rows(self) -> DataFrame:
        return self.dim.where(_c(self.spec.end_column).isNull())

    @property
    def history(self) -> DataFrame:
        """Closed rows: never joined, passed through untouched."""
        return self.dim.where(_c(self.spec.end_column).isNotNull())

    # -- classification ----------------------------------------------------
    @cached_property
    def classified(self) -> DataFrame:
        """One row per natural key with an open row or a source row: the key columns,
        ``action``, and the two sides as structs ``__dim`` / ``__src`` (NULL when absent)."""
        spec = self.spec
        tk = spec.target_keys
        d = self.open_rows.select(*[_c(k).alias(f"__dk{i}") for i, k in enumerate(tk)],
                                  F.struct(*[_c(c) for c in self.dim.columns]).alias("__dim"))
        # the written source when it exists; otherwise the classified rows' own write covers it
        src = self.__dict__.get("fixed_source", self.source)
        s = src.select(*[_c(k).alias(f"__sk{i}") for i, k in enumerate(tk)],
                       F.struct(*[_c(c) for c in src.columns]).alias("__src"))
        cond = reduce(lambda a, b: a & b, [d[f"__dk{i}"].eqNullSafe(s[f"__sk{i}"]) for i in range(len(tk))])
        joined = d.join(s, cond, "full")
        keys = [F.when(F.col("__dim").isNotNull(), F.col(f"__dk{i}")).otherwise(F.col(f"__sk{i}")).alias(k)
                for i, k in enumerate(tk)]
        return joined.select(*keys, self._action().alias("action"), "__dim", "__src")

    def _pairs(self, names):
        types = self.dim.schema
        return [(F.col("__dim")[n], F.col("__src")[n], types[n].dataType) for n in names]

    def _action(self) -> Column:
        return (F.when(F.col("__dim").isNull(), F.lit(INSERT))
                .when(F.col("__src").isNull(), F.lit(ABSENT))
                .when(any_differs(self._pairs(self.spec.type2)), F.lit(TYPE2))
                .when(any_differs(self._pairs(self.spec.type1)), F.lit(TYPE1))
                .otherwise(F.lit(UNCHANGED)))

    def changed_attributes(self, frame: DataFrame | None = None) -> DataFrame:
        """For keys on both sides: ``changed``, the tracked attributes that differ, in spec order."""
        frame = self.classified if frame is None else frame
        named = [(n, F.col("__dim")[n], F.col("__src")[n]) for n in self.spec.tracked]
        return (frame.where(F.col("__dim").isNotNull() & F.col("__src").isNotNull())
                .select(*self.spec.target_keys, changed_names(named).alias("changed")))

    # -- emitted rows ------------------------------------------------------
    def _dated(self, value: Column) -> Column:
        """``value``, or an error where a change is dated before the row it changes."""
        spec = self.spec
        late = F.col("action").isin(TYPE1, TYPE2) & (F.col("__dim")[spec.begin_column] > self.as_of)
        msg = F.concat(F.lit(f"effective date {self.as_of_text} is before begin_date "),
                       F.col("__dim")[spec.begin_column].cast("string"), F.lit(" of key "),
                       F.col("__dim")[spec.key_column].cast("string"))
        return F.when(late, F.raise_error(msg)).otherwise(value)

    def existing_rows(self, frame: DataFrame | None = None) -> DataFrame:
        """Rows that keep their key: absent, unchanged, Type 1 overwrites and closed Type 2 rows."""
        frame = self.classified if frame is None else frame
        return frame.where(F.col("action") != INSERT).select(*self._existing_columns(), "action")

    def _existing_columns(self) -> list[Column]:
        spec = self.spec
        a = F.col("action")
        dim = F.col("__dim")
        src = F.col("__src")
        cols = [dim[spec.key_column].alias(spec.key_column)]
        cols += [_c(k) for k in spec.target_keys]
        cols += [F.when(a == TYPE1, src[n]).otherwise(dim[n]).alias(n) for n in spec.target_attributes]
        cols += [
            self._dated(dim[spec.begin_column]).alias(spec.begin_column),
            F.when(a == TYPE2, self.as_of).otherwise(dim[spec.end_column]).alias(spec.end_column),
            dim[spec.version_column].alias(spec.version_column),
            F.when(a == TYPE2, F.lit("N")).otherwise(dim[spec.current_column]).alias(spec.current_column),
        ]
        return cols

    def unkeyed_new_rows(self, frame: DataFrame | None = None) -> DataFrame:
        """Rows that need a new key: inserts and new Type 2 versions, key still NULL."""
        frame = self.classified if frame is None else frame
        return frame.where(F.col("action").isin(INSERT, TYPE2)).select(*self._new_columns(F.lit(None)), "action")

    def _new_columns(self, key: Column) -> list[Column]:
        spec = self.spec
        a = F.col("action")
        dim = F.col("__dim")
        src = F.col("__src")
        key_type = self.dim.schema[spec.key_column].dataType
        version_type = self.dim.schema[spec.version_column].dataType
        cols = [key.cast(key_type).alias(spec.key_column)]
        cols += [_c(k) for k in spec.target_keys]
        cols += [src[n].alias(n) for n in spec.target_attributes]
        cols += [
            self._dated(self.as_of).alias(spec.begin_column),
            F.lit(None).cast(self.dim.schema[spec.end_column].dataType).alias(spec.end_column),
            F.when(a == INSERT, F.lit(1)).otherwise(dim[spec.version_column] + 1).cast(version_type)
            .alias(spec.version_column),
            F.lit("Y").alias(spec.current_column),
        ]
        return cols

    @cached_property
    def stable(self) -> DataFrame:
        """The classified rows for numbering and output, written once."""
        return materialize(self.classified)

    @cached_property
    def max_key(self) -> int:
        return max_key(self.dim, self.spec.key_column)

    @cached_property
    def new_rows(self) -> DataFrame:
        """Inserts and new versions with keys ``max + 1 ..`` in natural-key order; keeps ``action``."""
        unkeyed = self.unkeyed_new_rows(self.stable)
        key_type = self.dim.schema[self.spec.key_column].dataType.simpleString()
        return assign_dense_keys(unkeyed, _order(self.spec.target_keys), self.max_key,
                                 key_column=self.spec.key_column, key_type=key_type)

    def result(self) -> DataFrame:
        """The complete new dimension in layout order."""
        layout = self.spec.layout
        kept = self.existing_rows(self.stable).select(*[_c(c) for c in layout])
        new = self.new_rows.select(*[_c(c) for c in layout])
        return kept.unionByName(new).unionByName(self.history)


def merge(dim: DataFrame, source: DataFrame, spec: DimensionSpec, as_of, **checks) -> DataFrame:
    """The new dimension after applying ``source`` at ``as_of`` (see the module notes)."""
    return Merge(dim, source, spec, as_of, **checks).result()


def classify(dim: DataFrame, source: DataFrame, spec: DimensionSpec, as_of=None, **checks) -> DataFrame:
    """One row per natural key with its action, without numbering or writing anything."""
    m = Merge(dim, source, spec, as_of or "1970-01-01", **checks)
    return m.classified.select(*spec.target_keys, "action")


def dimension_schema(spec: DimensionSpec, attribute_types: StructType,
                     key_type=LongType(), time_type=TimestampNTZType()) -> StructType:
    """Schema of a new dimension: bigint key, attributes typed as given, zone-less timestamps."""
    fields = [StructField(spec.key_column, key_type)]
    fields += [StructField(c, attribute_types[c].dataType) for c in spec.target_keys + spec.target_attributes]
    fields += [StructField(spec.begin_column, time_type), StructField(spec.end_column, time_type),
               StructField(spec.version_column, IntegerType()), StructField(spec.current_column, StringType())]
    return StructType(fields)


def initial_load(source: DataFrame, spec: DimensionSpec, as_of, check_source: bool = True) -> DataFrame:
    """A new dimension from one snapshot: keys 1..n in natural-key order, every member open at version 1.

    Equal to merging the snapshot into an empty dimension.
    """
    src = spec.project_source(source)
    if check_source:
        check_unique_keys({"source": src}, spec.target_keys)
    schema = dimension_schema(spec, src.schema)
    t = effective_timestamp(as_of, schema[spec.begin_column].dataType)
    rows = src.select(
        *[_c(c) for c in spec.target_keys + spec.target_attributes],
        t.alias(spec.begin_column),
        F.lit(None).cast(schema[spec.end_column].dataType).alias(spec.end_column),
        F.lit(1).alias(spec.version_column),
        F.lit("Y").alias(spec.current_column))
    # written once: numbering samples and counts its input, which must not rerun the source
    keyed = assign_dense_keys(materialize(rows), _order(spec.target_keys), 0, key_column=spec.key_column)
    return keyed.select(*[_c(c) for c in spec.layout])
