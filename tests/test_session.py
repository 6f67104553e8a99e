"""Materialised intermediates: written to the checkpoint folder, removed by the scope that wrote them."""

import os

from versionary.plans import staff
from versionary.session import materialize, scratch_scope
from versionary.sources.tables import Workspace


def _listing(spark):
    root = spark.sparkContext.getCheckpointDir().replace("file:", "")
    return {n for n in os.listdir(root) if n.startswith("versionary-")}, root


def test_scope_removes_only_what_it_wrote(spark):
    kept = materialize(spark.range(5))
    before, _ = _listing(spark)
    with scratch_scope(spark):
        inner = materialize(spark.range(10))
        assert inner.count() == 10
        assert len(_listing(spark)[0] - before) == 1
    assert _listing(spark)[0] == before
    assert kept.count() == 5


def test_written_merge_leaves_no_intermediates(spark, sf0001):
    before, _ = _listing(spark)
    out = staff.staff_dimension_merge(spark, sf0001, workspace=Workspace(spark))
    assert out.count() > 0
    assert _listing(spark)[0] == before
