"""Boundary values of the calendar, duration, bucket and text expressions."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from leavewise.functions.calendar import add_months_keep_end, ay_fall, ay_label, fractional_days, semester
from leavewise.functions.measures import annual_rate, spell_bucket, total_bucket
from leavewise.functions.missing import at_least, differs, less_than
from leavewise.functions.text import proper_case

BUCKETS = [
    # days, rate, spell bucket, total bucket
    (None, None, None, 0.0),
    (-5, -0.014, 0.0, 0.0),
    (61, 0.167, 0.0, 0.0),
    (62, 0.170, 0.5, 0.0),
    (63, 0.173, 0.5, 0.5),
    (216, 0.592, 0.5, 0.5),
    (217, 0.595, 1.0, 1.0),
    (427, 1.170, 1.0, 1.0),
    (428, 1.173, 1.5, 1.5),
    (581, 1.592, 1.5, 1.5),
    (582, 1.595, 2.0, 2.0),
    (1887, 5.170, 5.0, 5.0),
    (1888, 5.173, None, 5.0),
    (1989, 5.449, None, 5.0),
    (1990, 5.452, None, 5.5),
    (2172, 5.951, None, 6.0),
]


def test_leave_buckets(spark):
    df = spark.createDataFrame([(b[0],) for b in BUCKETS], "days int")
    out = df.select(
        "days", annual_rate("days").alias("rate"),
    ).select("days", "rate", spell_bucket("rate").alias("spell"), total_bucket("rate").alias("total"))
    got = {r["days"]: (r["rate"], r["spell"], r["total"]) for r in out.collect()}
    for days, rate, spell, total in BUCKETS:
        assert got[days] == (rate, spell, total), days


def test_calendar_labels(spark):
    rows = [(datetime(2020, 6, 30),), (datetime(2020, 7, 1),), (datetime(2020, 8, 1),), (None,)]
    df = spark.createDataFrame(rows, "d timestamp_ntz")
    out = df.select(
        ay_label(ay_fall("d", 7)).alias("event_ay"),
        semester("d", 7, None).alias("roster_sem"),
        ay_label(ay_fall("d", 8)).alias("leave_ay"),
        semester("d", 8, "FALL").alias("leave_sem"),
    ).collect()
    assert [tuple(r) for r in out] == [
        ("2019 - 2020", "SPRING", "2019 - 2020", "SPRING"),
        ("2020 - 2021", "FALL", "2019 - 2020", "SPRING"),
        ("2020 - 2021", "FALL", "2020 - 2021", "FALL"),
        (None, None, None, "FALL"),
    ]


@pytest.mark.parametrize("start, months, expected", [
    (datetime(2018, 2, 28, 10, 30), 72, datetime(2024, 2, 29, 10, 30)),
    (datetime(2016, 2, 29), 72, datetime(2022, 2, 28)),
    (datetime(2018, 2, 27), 72, datetime(2024, 2, 27)),
    (datetime(2019, 8, 31), 60, datetime(2024, 8, 31)),
    (datetime(2019, 1, 30), 13, datetime(2020, 2, 29)),
])
def test_add_months_keeps_month_end_and_time(spark, start, months, expected):
    df = spark.createDataFrame([(start,)], "d timestamp_ntz")
    assert df.select(add_months_keep_end("d", months)).first()[0] == expected


def test_fractional_days(spark):
    df = spark.createDataFrame([(datetime(2020, 1, 1, 18), datetime(2020, 1, 2, 6))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(fractional_days("a", "b")).first()[0] == 0.5


def test_proper_case(spark):
    df = spark.createDataFrame([("BIO-CHEM/ECOLOGY (U.S.) WOMEN'S",), ("EARTH-SKY/SEA (N.W.) LAB",),
                                ("A\tB",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(proper_case("s")).collect()]
    assert got == ["Bio-Chem/Ecology (U.S.) Women's", "Earth-Sky/Sea (N.W.) Lab", "A\tB", "", None]


def test_missing_values_rank_lowest(spark):
    df = spark.createDataFrame([(1, 2), (None, 2), (2, None), (None, None)], "a int, b int")
    out = df.select(less_than("a", "b"), at_least("a", "b"), differs("a", "b")).collect()
    assert [tuple(r) for r in out] == [
        (True, False, True), (True, False, True), (False, True, True), (False, True, False),
    ]
