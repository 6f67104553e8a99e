"""Merge rules on small hand-built tables: the golden case and one test per edge case."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from versionary.operators.diff import bag_diff
from versionary.operators.merge import Merge, MergeError, classify, initial_load, merge
from versionary.spec import DimensionSpec, SpecError

T = dt.datetime


def test_every_case_in_one_merge(spark):
    # library members, made up for the test: plan and branch are versioned, points are overwritten
    spec = DimensionSpec.simple(["card"], type2=["plan", "branch"], type1=["points"])
    since, now = T(2019, 3, 4), T(2021, 9, 30)
    dim = spark.createDataFrame([
        (11, "quiet", "basic", "north", 5, since, None, 1, "Y"),
        (12, "moved", "basic", "north", 70, T(2018, 1, 1), since, 1, "N"),
        (13, "moved", "family", "north", 70, since, None, 2, "Y"),
        (17, "earned", "student", "east", 0, since, None, 1, "Y"),
        (20, "gone", "basic", "west", 8, since, None, 1, "Y"),
    ], "key bigint, card string, plan string, branch string, points int, begin_date timestamp_ntz, "
       "end_date timestamp_ntz, version int, most_recent string")
    src = spark.createDataFrame([("quiet", "basic", "north", 5, 1), ("moved", "family", "south", 71, 2),
                                 ("earned", "student", "east", 40, 3), ("fresh", "basic", "west", 1, 4)],
                                "card string, plan string, branch string, points int, visits int")
    assert _rows_by_key(merge(dim, src, spec, "9/30/2021")) == [
        (11, "quiet", "basic", "north", 5, since, None, 1, "Y"),
        (12, "moved", "basic", "north", 70, T(2018, 1, 1), since, 1, "N"),
        (13, "moved", "family", "north", 70, since, now, 2, "N"),
        (17, "earned", "student", "east", 40, since, None, 1, "Y"),
        (20, "gone", "basic", "west", 8, since, None, 1, "Y"),
        (21, "fresh", "basic", "west", 1, now, None, 1, "Y"),
        (22, "moved", "family", "south", 71, now, None, 3, "Y"),
    ]


def _rows_by_key(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[0])


SPEC = DimensionSpec.simple(["k"], type2=["a"], type1=["b"], untracked=["u"])
SMALL_DIM = "key bigint, k string, a string, b int, u string, begin_date timestamp_ntz, end_date timestamp_ntz, " \
            "version int, most_recent string"
SMALL_SRC = "k string, a string, b int, u string"
D1, D2, D3 = T(2020, 1, 1), T(2020, 6, 1), T(2021, 1, 1)


def _dim(spark, rows, schema=SMALL_DIM):
    return spark.createDataFrame(rows, schema)


def _src(spark, rows, schema=SMALL_SRC):
    return spark.createDataFrame(rows, schema)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_type1_and_type2_together_keeps_old_type1_on_closed_row(spark):
    dim = _dim(spark, [(1, "x", "A", 1, "u", D1, None, 1, "Y")])
    out = merge(dim, _src(spark, [("x", "B", 2, "v")]), SPEC, "2021-01-01")
    assert _rows(out) == [(1, "x", "A", 1, "u", D1, D3, 1, "N"), (2, "x", "B", 2, "v", D3, None, 2, "Y")]


def test_type1_change_touches_only_the_open_row(spark):
    dim = _dim(spark, [(1, "x", "A", 1, "u", D1, D2, 1, "N"), (2, "x", "A", 1, "u", D2, None, 2, "Y")])
    out = merge(dim, _src(spark, [("x", "A", 9, "v")]), SPEC, "2021-01-01")
    assert _rows(out) == [(1, "x", "A", 1, "u", D1, D2, 1, "N"), (2, "x", "A", 9, "v", D2, None, 2, "Y")]


def test_untracked_change_alone_changes_nothing(spark):
    dim = _dim(spark, [(1, "x", "A", 1, "u", D1, None, 1, "Y")])
    out = merge(dim, _src(spark, [("x", "A", 1, "other")]), SPEC, "2021-01-01")
    assert _rows(out) == _rows(dim)


def test_member_with_only_closed_rows_is_inserted_at_version_1(spark):
    dim = _dim(spark, [(7, "x", "A", 1, "u", D1, D2, 3, "N")])
    out = merge(dim, _src(spark, [("x", "A", 1, "u")]), SPEC, "2021-01-01")
    assert _rows(out) == [(7, "x", "A", 1, "u", D1, D2, 3, "N"), (8, "x", "A", 1, "u", D3, None, 1, "Y")]


def test_empty_source_and_repeated_snapshot_leave_dimension_unchanged(spark):
    dim = _dim(spark, [(1, "x", "A", 1, "u", D1, None, 1, "Y"), (2, "y", "B", 2, "u", D1, None, 1, "Y")])
    empty = _src(spark, [])
    assert _rows(merge(dim, empty, SPEC, "2021-01-01")) == _rows(dim)
    src = _src(spark, [("x", "C", 1, "u"), ("z", "Z", 0, None)])
    once = merge(dim, src, SPEC, "2021-01-01")
    twice = merge(once, src, SPEC, "2021-01-01")
    assert _rows(once) == _rows(twice)


def test_no_concatenation_collisions_and_null_is_not_text(spark):
    spec = DimensionSpec.simple(["k"], type2=["p", "q"])
    dim = spark.createDataFrame([(1, "x", "ab", "c", D1, None, 1, "Y"), (2, "y", None, "z", D1, None, 1, "Y")],
                                "key bigint, k string, p string, q string, begin_date timestamp_ntz, "
                                "end_date timestamp_ntz, version int, most_recent string")
    src = spark.createDataFrame([("x", "a", "bc"), ("y", "null", "z")], "k string, p string, q string")
    got = {r["k"]: r["action"] for r in classify(dim, src, spec).collect()}
    assert got == {"x": "type2", "y": "type2"}


@pytest.mark.parametrize("dtype,zero", [("int", 0), ("double", 0.0), ("decimal(10,2)", Decimal("0.00"))])
def test_null_against_zero_is_a_change_null_against_null_is_not(spark, dtype, zero):
    spec = DimensionSpec.simple(["k"], type1=["v"])
    dim = spark.createDataFrame([(1, "a", None, D1, None, 1, "Y"), (2, "b", zero, D1, None, 1, "Y"),
                                 (3, "c", None, D1, None, 1, "Y")],
                                f"key bigint, k string, v {dtype}, begin_date timestamp_ntz, end_date timestamp_ntz, "
                                "version int, most_recent string")
    src = spark.createDataFrame([("a", zero), ("b", None), ("c", None)], f"k string, v {dtype}")
    got = {r["k"]: r["action"] for r in classify(dim, src, spec).collect()}
    assert got == {"a": "type1", "b": "type1", "c": "unchanged"}


def test_other_types_change_only_when_values_differ(spark):
    spec = DimensionSpec.simple(["k"], type2=["n", "flag", "ts", "arr", "m"])
    schema = "n bigint, flag boolean, ts timestamp_ntz, arr array<int>, m map<string,int>"
    dim = spark.createDataFrame([
        (1, "same", 5, True, D1, [1, 2], {"a": 1, "b": 2}, D1, None, 1, "Y"),
        (2, "diff", 5, True, D1, [1, 2], {"a": 1}, D1, None, 1, "Y"),
    ], f"key bigint, k string, {schema}, begin_date timestamp_ntz, end_date timestamp_ntz, version int, "
       "most_recent string")
    src = spark.createDataFrame([("same", 5, True, D1, [1, 2], {"b": 2, "a": 1}),
                                 ("diff", 5, True, D1, [1, 2], {"a": 2})], f"k string, {schema}")
    got = {r["k"]: r["action"] for r in classify(dim, src, spec).collect()}
    assert got == {"same": "unchanged", "diff": "type2"}


def test_repeated_source_key_and_repeated_open_row_are_errors(spark):
    dim = _dim(spark, [(1, "x", "A", 1, "u", D1, None, 1, "Y")])
    with pytest.raises(MergeError):
        merge(dim, _src(spark, [("y", "A", 1, "u"), ("y", "B", 1, "u")]), SPEC, "2021-01-01")
    twice_open = _dim(spark, [(1, "x", "A", 1, "u", D1, None, 1, "Y"), (2, "x", "B", 1, "u", D1, None, 1, "Y")])
    with pytest.raises(MergeError):
        merge(twice_open, _src(spark, []), SPEC, "2021-01-01")


def test_null_natural_key_is_one_member_across_runs(spark):
    spec = DimensionSpec.simple(["k1", "k2"], type2=["a"])
    schema = "key bigint, k1 string, k2 string, a string, begin_date timestamp_ntz, end_date timestamp_ntz, " \
             "version int, most_recent string"
    dim = spark.createDataFrame([], schema)
    src = spark.createDataFrame([(None, None, "A"), ("x", None, "B")], "k1 string, k2 string, a string")
    once = merge(dim, src, spec, "2021-01-01")
    twice = merge(once, src, spec, "2021-06-01")
    assert twice.count() == 2 and _rows(once) == _rows(twice)


def test_empty_dimension_numbers_from_one_in_key_order(spark):
    out = merge(_dim(spark, []), _src(spark, [("b", "A", 1, None), (None, "A", 1, None), ("a", "A", 1, None)]),
                SPEC, "2021-01-01")
    assert sorted((r["key"], r["k"]) for r in out.collect()) == [(1, None), (2, "a"), (3, "b")]


def test_keys_do_not_depend_on_partitioning(spark):
    rows = [(f"m{i:04d}", "A", i, None) for i in range(300)]
    base = _dim(spark, [(10, "m0001", "Z", 1, None, D1, None, 1, "Y")])
    one = merge(base.coalesce(1), _src(spark, rows).coalesce(1), SPEC, "2021-01-01")
    many = merge(base.repartition(8), _src(spark, list(reversed(rows))).repartition(8), SPEC, "2021-01-01")
    assert _rows(one) == _rows(many)
    keys = sorted(r["key"] for r in one.where(F.col("key") > 10).collect())
    assert keys == list(range(11, 11 + len(keys)))


def test_change_dated_before_begin_is_an_error_and_same_day_gives_empty_interval(spark):
    dim = _dim(spark, [(1, "x", "A", 1, "u", D2, None, 1, "Y")])
    with pytest.raises(Exception, match="before begin_date"):
        merge(dim, _src(spark, [("x", "B", 1, "u")]), SPEC, "2020-01-01").collect()
    with pytest.raises(Exception, match="before begin_date"):
        merge(dim, _src(spark, [("x", "A", 2, "u")]), SPEC, "2020-01-01").collect()
    out = merge(dim, _src(spark, [("x", "B", 1, "u")]), SPEC, "2020-06-01")
    assert (1, "x", "A", 1, "u", D2, D2, 1, "N") in _rows(out)


def test_source_is_cast_to_dimension_types(spark):
    spec = DimensionSpec.simple(["k"], type2=["v"])
    dim = spark.createDataFrame([(1, "x", Decimal("1.00"), D1, None, 1, "Y")],
                                "key bigint, k string, v decimal(10,2), begin_date timestamp_ntz, "
                                "end_date timestamp_ntz, version int, most_recent string")
    src = spark.createDataFrame([("x", Decimal("1.0"))], "k string, v decimal(5,1)")
    assert [r["action"] for r in classify(dim, src, spec).collect()] == ["unchanged"]


def test_effective_date_forms(spark):
    dim = _dim(spark, [])
    assert merge(dim, _src(spark, [("x", "A", 1, "u")]), SPEC, "7/15/2014").first()["begin_date"] == T(2014, 7, 15)
    with pytest.raises(ValueError):
        merge(dim, _src(spark, [("x", "A", 1, "u")]), SPEC, "13/45/2014")


def test_bad_specs_fail_before_any_job():
    with pytest.raises(SpecError):
        DimensionSpec.from_json('{"keys": [{"k": "k"}], "fields": [{"sourceField": "a", "targetField": "a", '
                                '"type": "3"}]}')
    with pytest.raises(SpecError):
        DimensionSpec.from_json('{"keys": [], "fields": []}')
    with pytest.raises(SpecError):
        DimensionSpec.simple(["k"], type2=["a"], type1=["a"])


def test_unknown_source_column_is_an_error(spark):
    with pytest.raises(SpecError):
        merge(_dim(spark, []), spark.createDataFrame([("x",)], "k string"), SPEC, "2021-01-01")


def test_diff_counts_repeated_rows(spark):
    base = _dim(spark, [(1, "x", "A", 1, "u", D1, None, 1, "Y"), (2, "y", "B", 2, None, D1, None, 1, "Y")])
    extra = base.unionByName(base.where("key = 2"))
    assert bag_diff(base, base).count() == 0
    out = bag_diff(base, extra).collect()
    assert len(out) == 1 and out[0]["side"] == "right" and out[0]["key"] == 2


def test_bigint_keys_continue_past_int_range(spark):
    big = 2 ** 31 + 5
    out = merge(_dim(spark, [(big, "x", "A", 1, "u", D1, None, 1, "Y")]), _src(spark, [("y", "A", 1, "u")]),
                SPEC, "2021-01-01")
    assert sorted(r["key"] for r in out.collect()) == [big, big + 1]


def test_initial_load_equals_merge_into_empty(spark):
    src = _src(spark, [("b", "A", 1, None), ("a", "B", 2, "u")])
    loaded = initial_load(src, SPEC, "2021-01-01")
    merged = merge(_dim(spark, []), src, SPEC, "2021-01-01")
    assert _rows(loaded) == _rows(merged)


def test_classify_needs_no_key_numbering(spark):
    m = Merge(_dim(spark, [(1, "x", "A", 1, "u", D1, None, 1, "Y")]), _src(spark, [("x", "B", 1, "u")]), SPEC,
              "2021-01-01")
    assert [r["action"] for r in m.classified.collect()] == ["type2"]
    assert "stable" not in m.__dict__ and "new_rows" not in m.__dict__
