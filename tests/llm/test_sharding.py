"""Shards of near-equal size: their laws, on made-up rows."""

import random

import pytest

from versionary.llm import sharding


def sizes(rows, shards):
    out = [0] * shards
    for r in rows:
        out[r.shard] += len((r.text or "").encode()) + sharding.ROW_BYTES
    return out


def check_slots(rows, shards):
    for shard in range(shards):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("part_bytes", [1 << 30, 2_000])
def test_shards_are_near_equal_and_slots_have_no_gaps(spark, part_bytes):
    rnd = random.Random(2)
    texts = ["é" * rnd.randint(0, 200) + str(n) for n in range(3000)] + ["a text that many rows share"] * 1500 + [None, "", ""]
    docs = spark.createDataFrame([(n, t, "own", n) for n, t in enumerate(texts)], "doc_id long, text string, shard string, _key long")
    found = sharding.equal_shards(docs.repartition(5), 7, part_bytes=part_bytes)
    assert found.columns == ["doc_id", "text", "_key", "shard", "slot"]
    rows = found.collect()
    assert sorted((r.doc_id, r.text, r._key) for r in rows) == [(n, t, n) for n, t in enumerate(texts)]
    check_slots(rows, 7)
    each = sizes(rows, 7)
    mean = sum(each) / 7
    # both cuts of a shard lie within the tolerance of their place, or half of the longest row from it
    assert all(abs(size - mean) <= 2 * max(sharding.TOLERANCE * mean, 210) for size in each)
    # equal texts stand together: only those of the large group are in several shards
    assert len({r.shard for r in rows if r.text == ""}) == 1


def test_rows_that_repeat_in_all_columns_are_spread_too(spark):
    rows = sharding.equal_shards(spark.createDataFrame([(1, "same")] * 4000, "doc_id long, text string").repartition(3), 4).collect()
    each = sizes(rows, 4)
    assert max(each) < 1.1 * min(each)
    check_slots(rows, 4)


def test_few_rows_one_huge_text_and_none(spark):
    schema = "doc_id long, text string"
    rows = sharding.equal_shards(spark.createDataFrame([(None, "x" * 500_000), (2, "y"), (3, None)], schema), 5).collect()
    assert len(rows) == 3
    check_slots(rows, 5)
    assert sharding.equal_shards(spark.createDataFrame([], schema), 5).count() == 0


def test_cuts_lie_where_the_bytes_are(spark):
    keys = [(k << 40, 10 + k % 3) for k in range(5000)]
    cuts = sharding.find_cuts(spark.createDataFrame(keys, "key long, size long"), 4, tolerance=0.0)
    total = sum(size for _, size in keys)
    for n, cut in enumerate(cuts, 1):
        assert abs(sum(size for key, size in keys if key < cut) - n * total / 4) <= 6
