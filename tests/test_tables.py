"""Replacing catalog tables: an earlier table survives a failed write, and may be read by its successor."""

import pytest

from versionary.sources.tables import Workspace


def test_replace_may_read_the_table_it_replaces(spark):
    ws = Workspace(spark)
    ws.replace(spark.range(3), "t")
    ws.replace(ws.read("t").selectExpr("id + 10 AS id"), "t")
    assert sorted(r.id for r in ws.read("t").collect()) == [10, 11, 12]
    assert ws.tables() == ["t"]


def test_partitioned_table_is_replaced_whole(spark):
    ws = Workspace(spark)
    for n in (4, 2):
        ws.replace(spark.range(n).selectExpr("id", "id % 2 AS part"), "t", partition_by=["part"])
        assert ws.read("t").count() == n and ws.read("t").where("part = 1").count() == n // 2


def test_failed_write_keeps_the_earlier_table(spark):
    ws = Workspace(spark)
    ws.replace(spark.range(3), "t")
    with pytest.raises(Exception, match="made to fail"):
        ws.replace(spark.range(3).selectExpr("raise_error('made to fail') AS id"), "t")
    assert ws.read("t").count() == 3
    ws.replace(spark.range(5), "t")
    assert ws.read("t").count() == 5


def test_stop_between_renames_leaves_the_earlier_table_readable(spark):
    ws = Workspace(spark)
    ws.replace(spark.range(3), "t")
    ws.rename("t", "t_previous")
    assert ws.read("t").count() == 3
    ws.replace(ws.read("t").where("id > 0"), "t")
    assert ws.read("t").count() == 2 and ws.tables() == ["t"]


def test_partitioned_rows_are_written_without_sorting_them(spark, monkeypatch):
    name, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    writer = type(spark.range(1).write)
    save = writer.saveAsTable
    monkeypatch.setattr(writer, "saveAsTable", lambda *a, **k: (seen.append(int(spark.conf.get(name))), save(*a, **k))[1])
    before, ws = spark.conf.get(name), Workspace(spark)
    ws.create(spark.range(100).selectExpr("id", "id % 70 AS part"), "t", partition_by=["part"])
    assert seen[0] > 0 and spark.conf.get(name) == before
    assert sorted((r.id, r.part) for r in ws.read("t").collect()) == [(n, n % 70) for n in range(100)]
