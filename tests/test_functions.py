"""Column functions on small made-up values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from versionary.functions.dates import (epoch_to_text, mdy_spellings, mdy_to_epoch_seconds, parse_effective_date,
                                        parse_mdy_date, utc_to_zone)
from versionary.functions.numbers import lenient_int, plain_decimal


def test_parse_mdy_date(spark):
    cases = {"4/1/2015": dt.date(2015, 4, 1), "07/01/2015": dt.date(2015, 7, 1), "2/29/2016": dt.date(2016, 2, 29),
             "2/30/2016": None, "13/1/2015": None, "2015-10-01": None, "": None, " 4/1/2015": None,
             "4/1/15": None, "4/1/20150": None, "0/1/2015": None}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "r string")
    got = {r["r"]: r["d"] for r in df.select("r", parse_mdy_date(F.col("r")).alias("d")).collect()}
    assert got == {**cases, None: None}


def test_lenient_int(spark):
    cases = {"12.7": 12, "-12.7": -12, "x": None, " 61000 ": 61000, "61,000": None, "N/A": None, "": None,
             "99999999999": None, "+7": 7, "1.": None}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "p string")
    got = {r["p"]: r["i"] for r in df.select("p", lenient_int(F.col("p")).alias("i")).collect()}
    assert got == {**cases, None: None}


def test_effective_dates():
    assert parse_effective_date("7/15/2014") == dt.date(2014, 7, 15)
    assert parse_effective_date("2014-07-15") == dt.date(2014, 7, 15)
    with pytest.raises(ValueError):
        parse_effective_date("13/45/2014")


def test_utc_to_fixed_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2015, 4, 1),), (None,)], "t timestamp_ntz")
    got = [r[0] for r in df.select(utc_to_zone(F.col("t"), "EST")).collect()]
    assert got == [dt.datetime(2015, 3, 31, 19, 0), None]


def test_epoch_round_trip_and_spellings(spark):
    df = spark.createDataFrame([("7/15/2014",), ("07/15/2014",), ("2/30/2016",)], "r string")
    for zone in ("America/New_York", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r[0] for r in df.select(epoch_to_text(mdy_to_epoch_seconds(F.col("r")))).collect()]
        assert got == ["2014-07-15 00:00:00", "2014-07-15 00:00:00", None]
    assert mdy_spellings("4/1/2015") == ["04/01/2015", "04/1/2015", "4/01/2015", "4/1/2015"]
    assert mdy_spellings("12/25/2015") == ["12/25/2015"]


def test_number_followed_by_a_line_break_is_no_number(spark):
    row = spark.createDataFrame([("61000\n",)], "pay string").select(plain_decimal(F.col("pay")), lenient_int(F.col("pay"))).first()
    assert tuple(row) == (False, None)
