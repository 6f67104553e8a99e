"""One-pass replay against the brute-force fold: one merge per snapshot date, in date order."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import bag
from versionary.operators.merge import Merge, initial_load
from versionary.plans import staff
from versionary.session import materialize
from versionary.sources import roster
from versionary.spec import DimensionSpec


def fold(spark, dim, observations, spec, date_column):
    dates = sorted(r[0] for r in observations.select(date_column).distinct().collect())
    for d in dates:
        snap = observations.where(F.col(date_column) == F.lit(d)).drop(date_column)
        if dim is None:
            dim = initial_load(snap, spec, d)
        else:
            dim = Merge(dim, snap, spec, d).result()
        dim = materialize(dim)
    return dim


def test_staff_rebuild_equals_fold(spark, sf0001):
    obs = roster.deduplicated_feed(staff.roster_feed(spark, sf0001))
    expected = fold(spark, None, obs, staff.STAFF_SPEC, "snapshot_date")
    actual = staff.rebuilt_dimension(spark, sf0001)
    assert bag(actual.collect()) == bag(expected.collect())


SPEC = DimensionSpec.simple(["k1", "k2"], type2=["a"], type1=["b"], untracked=["u"])


def _obs(spark, rows):
    return spark.createDataFrame(rows, "k1 string, k2 string, a string, b int, u string, d date")
