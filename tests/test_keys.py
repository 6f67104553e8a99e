"""Dense key numbering across many range partitions."""

import random

import pytest
from pyspark.sql import functions as F

from versionary.operators.keys import assign_dense_keys, max_key, max_key_frame


@pytest.mark.parametrize("partitions", [1, 3, 7, 16])
def test_keys_follow_the_order_whatever_the_partitioning(spark, partitions):
    names = [f"n{i:05d}" for i in range(2000)] + [None]
    shuffled = names[:]
    random.Random(partitions).shuffle(shuffled)
    df = spark.createDataFrame([(n, i) for i, n in enumerate(shuffled)], "name string, payload int").repartition(5)
    keyed = assign_dense_keys(df, [F.col("name").asc_nulls_first()], 100, partitions=partitions)
    got = sorted(((r["key"], r["name"]) for r in keyed.collect()), key=lambda kv: kv[0])
    assert [k for k, _ in got] == list(range(101, 101 + len(names)))
    assert [n for _, n in got] == [None] + sorted(n for n in names if n is not None)
    assert keyed.schema["key"].dataType.simpleString() == "bigint"


def test_empty_input_and_max_key(spark):
    empty = spark.createDataFrame([], "name string, key bigint")
    assert assign_dense_keys(empty, [F.col("name")], 5).count() == 0
    assert max_key(empty) == 0
    assert max_key_frame(empty).first()["max_key"] == 0
