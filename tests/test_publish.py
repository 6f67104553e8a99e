"""Publishing over a live table: dated backup, idempotent reruns, rollback to the earliest backup."""

import datetime as dt

import pytest

from tests.compare import bag
from versionary.plans import publish
from versionary.sources.tables import Workspace

T = dt.datetime


def _dim(spark, rows):
    return spark.createDataFrame(rows, "key bigint, k string, a string, begin_date timestamp_ntz, "
                                       "end_date timestamp_ntz, version int, most_recent string")


def test_publish_keeps_backup_and_rerun_changes_nothing(spark):
    ws = Workspace(spark)
    ws.create(_dim(spark, [(1, "x", "A", T(2020, 1, 1), None, 1, "Y")]), "dim")
    calls = []

    def build(live):
        calls.append(1)
        return live.selectExpr("key + 10 AS key", "k", "a", "begin_date", "end_date", "version", "most_recent")

    first = bag(publish.publish(ws, "dim", "4/1/2015", build).collect())
    assert first == bag([(11, "x", "A", T(2020, 1, 1), None, 1, "Y")])
    assert bag(ws.read("dim_pre_4_1_2015").collect()) == bag([(1, "x", "A", T(2020, 1, 1), None, 1, "Y")])
    again = bag(publish.publish(ws, "dim", "4/1/2015", build).collect())
    assert again == first and len(calls) == 1
    assert not [t for t in ws.tables() if "staged" in t]


def test_rollback_restores_earliest_backup_by_date(spark):
    ws = Workspace(spark)
    rows = {name: [(i, "x", name, T(2020, 1, 1), None, 1, "Y")] for i, name in enumerate(
        ["dim", "dim_pre_10_1_2015", "dim_pre_4_1_2015", "dim_pre_7_1_2015"])}
    for name, r in rows.items():
        ws.create(_dim(spark, r), name)
    restored = publish.rollback(ws, "dim")
    assert bag(restored.collect()) == bag(rows["dim_pre_4_1_2015"])
    assert sorted(ws.tables()) == ["dim"]
    assert bag(publish.rollback(ws, "dim").collect()) == bag(rows["dim_pre_4_1_2015"])


@pytest.mark.parametrize("steps", range(6))
def test_rollback_stopped_after_any_step_finishes_on_a_rerun(spark, steps, monkeypatch):
    ws = Workspace(spark)
    for k, name in enumerate(["dim", "dim_pre_10_1_2015", "dim_pre_4_1_2015", "dim_pre_7_1_2015"]):
        ws.create(_dim(spark, [(k, "x", name, T(2020, 1, 1), None, 1, "Y")]), name)
    left = [steps]

    def stopping(method):
        def run(*args):
            if not left[0]:
                raise KeyboardInterrupt
            left[0] -= 1
            return method(*args)
        return run

    with monkeypatch.context() as patch:
        patch.setattr(ws, "drop", stopping(ws.drop))
        patch.setattr(ws, "rename", stopping(ws.rename))
        try:
            publish.rollback(ws, "dim")
        except KeyboardInterrupt:
            pass
    assert [r.a for r in publish.rollback(ws, "dim").collect()] == ["dim_pre_4_1_2015"]
    assert ws.tables() == ["dim"]
