"""versionary: slowly changing dimensions maintained as Spark DataFrame jobs.

A dimension keeps one row per version of a member. Given a source snapshot,
a declarative spec and an effective date, the merge inserts new members,
overwrites Type 1 attributes in place, versions Type 2 attributes and numbers
new rows with dense, repeatable surrogate keys. Around the merge the package
offers snapshot typing and deduplication, initial loads, one-pass replay of
many snapshots, type migration, table comparison, views over the dimension,
and publishing with rollback on catalog tables.
"""

from versionary.spec import Attribute, DimensionSpec, SpecError

__all__ = ["Attribute", "DimensionSpec", "SpecError"]
