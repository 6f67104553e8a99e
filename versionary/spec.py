"""The dimension spec: which columns form the natural key and how each attribute is tracked.

A spec maps source columns to dimension columns. Each attribute has a policy:
Type 1 (overwrite the open row in place), Type 2 (close the open row and open a
new version) or untracked (never triggers a change, refreshed whenever one fires).
Columns not named in the spec are dropped on both sides.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SpecError(ValueError):
    """A spec that cannot drive a merge (no keys, unknown policy, clashing names...)."""


POLICY_TYPE1 = 1
POLICY_TYPE2 = 2


@dataclass(frozen=True)
class Attribute:
    source: str
    target: str
    policy: int | None = None  # POLICY_TYPE1, POLICY_TYPE2 or None for untracked

    def __post_init__(self):
        if self.policy not in (POLICY_TYPE1, POLICY_TYPE2, None):
            raise SpecError(f"attribute {self.target!r}: policy must be 1, 2 or absent, got {self.policy!r}")


def parse_policy(value) -> int | None:
    """Read a policy as written in a spec: exactly '1' or '2', or absent for untracked."""
    if value is None:
        return None
    if isinstance(value, int) and not isinstance(value, bool) and value in (POLICY_TYPE1, POLICY_TYPE2):
        return value
    if isinstance(value, str) and value in ("1", "2"):
        return int(value)
    raise SpecError(f"unknown policy {value!r}; use '1', '2' or leave it out")


@dataclass(frozen=True)
class DimensionSpec:
    keys: tuple[tuple[str, str], ...]
    attributes: tuple[Attribute, ...]
    name: str | None = None
    source_table: str | None = None
    target_table: str | None = None
    output_table: str | None = None
    key_column: str = "key"
    begin_column: str = "begin_date"
    end_column: str = "end_date"
    version_column: str = "version"
    current_column: str = "most_recent"

    def __post_init__(self):
        object.__setattr__(self, "keys", tuple((str(s), str(t)) for s, t in self.keys))
        object.__setattr__(self, "attributes", tuple(self.attributes))
        if not self.keys:
            raise SpecError("a spec needs at least one natural key column")
        targets = [t for _, t in self.keys] + [a.target for a in self.attributes]
        controls = self.control_columns
        seen = set()
        for t in targets + controls:
            if t in seen:
                raise SpecError(f"column name {t!r} is used twice in the dimension")
            seen.add(t)
        sources = [s for s, _ in self.keys] + [a.source for a in self.attributes]
        if len(set(sources)) != len(sources):
            raise SpecError("a source column is mapped twice")

    # -- names -------------------------------------------------------------
    @property
    def control_columns(self) -> list[str]:
        return [self.key_column, self.begin_column, self.end_column, self.version_column, self.current_column]

    @property
    def source_keys(self) -> list[str]:
        return [s for s, _ in self.keys]

    @property
    def target_keys(self) -> list[str]:
        return [t for _, t in self.keys]

    @property
    def target_attributes(self) -> list[str]:
        return [a.target for a in self.attributes]

    @property
    def type1(self) -> list[str]:
        return [a.target for a in self.attributes if a.policy == POLICY_TYPE1]

    @property
    def type2(self) -> list[str]:
        return [a.target for a in self.attributes if a.policy == POLICY_TYPE2]

    @property
    def tracked(self) -> list[str]:
        return [a.target for a in self.attributes if a.policy is not None]

    @property
    def untracked(self) -> list[str]:
        return [a.target for a in self.attributes if a.policy is None]

    @property
    def layout(self) -> list[str]:
        """Dimension column order: key, natural key, attributes, then the four control columns."""
        return [self.key_column, *self.target_keys, *self.target_attributes,
                self.begin_column, self.end_column, self.version_column, self.current_column]

    # -- projections -------------------------------------------------------
    def project_source(self, source: DataFrame, target_schema: StructType | None = None) -> DataFrame:
        """Select the mapped source columns under their dimension names.

        With a dimension schema, values are cast to the dimension's types so that keys
        join and attributes compare on equal terms (a decimal(5,1) 1.0 equals 1.00).
        """
        missing = [s for s in self.source_keys + [a.source for a in self.attributes] if s not in source.columns]
        if missing:
            raise SpecError(f"source lacks columns {missing}")
        cols: list[Column] = []
        for s, t in list(self.keys) + [(a.source, a.target) for a in self.attributes]:
            c = F.col(_quote(s))
            if target_schema is not None and t in target_schema.fieldNames():
                want = target_schema[t].dataType
                if source.schema[s].dataType != want:
                    c = c.cast(want)
            cols.append(c.alias(t))
        return source.select(*cols)

    def project_dimension(self, dim: DataFrame) -> DataFrame:
        """Select the dimension's spec columns in layout order, dropping the rest."""
        missing = [c for c in self.layout if c not in dim.columns]
        if missing:
            raise SpecError(f"dimension lacks columns {missing}")
        return dim.select(*[F.col(_quote(c)) for c in self.layout])

    # -- constructors ------------------------------------------------------
    @classmethod
    def from_json(cls, text_or_obj) -> "DimensionSpec":
        """Read the JSON layout: keys as ``[{source: target}]``, fields as
        ``[{sourceField, targetField, type}]``; ``type`` "1" or "2", absent for untracked."""
        obj = json.loads(text_or_obj) if isinstance(text_or_obj, str) else dict(text_or_obj)
        keys = []
        for entry in obj.get("keys") or []:
            if len(entry) != 1:
                raise SpecError(f"key entry {entry!r} must map one source column to one target column")
            (s, t), = entry.items()
            keys.append((s, t))
        attrs = []
        for f in obj.get("fields") or []:
            if "sourceField" not in f or "targetField" not in f:
                raise SpecError(f"field entry {f!r} needs sourceField and targetField")
            attrs.append(Attribute(f["sourceField"], f["targetField"], parse_policy(f.get("type"))))
        return cls(keys=tuple(keys), attributes=tuple(attrs),
                   source_table=_qualified(obj, "sourceDatabase", "sourceTable"),
                   target_table=_qualified(obj, "targetDatabase", "targetTable"),
                   output_table=_qualified(obj, "targetDatabase", "outputTable"))

    @classmethod
    def from_rows(cls, rows: Iterable[Mapping]) -> "DimensionSpec":
        """Build a spec from spec-table rows (role, ordinal, source_field, target_field, policy)."""
        rows = [dict(r) for r in rows]
        if not rows:
            raise SpecError("no spec rows")
        bad_roles = {r.get("role") for r in rows} - {"key", "field"}
        if bad_roles:
            raise SpecError(f"unknown roles {sorted(map(str, bad_roles))}")
        keys = sorted((r for r in rows if r["role"] == "key"), key=lambda r: r["ordinal"])
        fields = sorted((r for r in rows if r["role"] == "field"), key=lambda r: r["ordinal"])
        first = rows[0]
        return cls(
            keys=tuple((r["source_field"], r["target_field"]) for r in keys),
            attributes=tuple(Attribute(r["source_field"], r["target_field"], parse_policy(r.get("policy")))
                             for r in fields),
            name=first.get("spec_name"),
            source_table=first.get("source_table"),
            target_table=first.get("target_table"),
            output_table=first.get("output_table"),
        )

    @classmethod
    def simple(cls, keys: Sequence[str], type2: Sequence[str] = (), type1: Sequence[str] = (),
               untracked: Sequence[str] = (), **kw) -> "DimensionSpec":
        """A spec whose source and dimension use the same names; attributes in the order given."""
        attrs = [Attribute(c, c, POLICY_TYPE2) for c in type2] + [Attribute(c, c, POLICY_TYPE1) for c in type1] + \
                [Attribute(c, c, None) for c in untracked]
        return cls(keys=tuple((k, k) for k in keys), attributes=tuple(attrs), **kw)


def _qualified(obj, db_field, table_field):
    table = obj.get(table_field)
    if table is None:
        return None
    db = obj.get(db_field)
    return f"{db}.{table}" if db else table


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
