"""Per-key numbering and running totals, spread over the months of a key."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from leavewise.functions.calendar import micros_since_epoch
from leavewise.operators.ordering import first_per_key, last_per_key, number_rows, running_totals
from leavewise.operators.relational import anti_join_not_in


def _rows():
    base = datetime(2000, 1, 1)
    rows = []
    # One hot key with many rows, repeated copies and undated rows.
    for i in range(400):
        rows.append(("hot", base + timedelta(days=i % 97), f"p{i % 7}"))
    for _ in range(30):
        rows.append(("hot", base, "p0"))
    rows += [("hot", None, "p1"), ("hot", None, "p1")]
    rows += [("cold", base, "x"), ("cold", None, "y"), (None, base, "z"), (None, base, "z")]
    return rows


def _expected(df):
    w = Window.partitionBy("k").orderBy(F.col("d").asc_nulls_last(), F.col("p").asc_nulls_last())
    return df.withColumn("n", F.row_number().over(w))


def test_numbering_matches_plain_window(spark):
    df = spark.createDataFrame(_rows(), "k string, d timestamp_ntz, p string")
    split = number_rows(df, ["k"], ["d", "p"], "n", micros_since_epoch("d"))
    assert sorted(map(tuple, split.collect()), key=str) == sorted(
        map(tuple, _expected(df).collect()), key=str)


def test_running_totals_match_plain_window(spark):
    df = spark.createDataFrame(_rows(), "k string, d timestamp_ntz, p string").withColumn("v", F.lit(1))
    plain = _expected(df).withColumnRenamed("n", "c")
    split = running_totals(df, ["k"], ["d", "p"], {"c": "v"}, micros_since_epoch("d"))
    def key(r):
        return (str(r["k"]), str(r["d"]), r["p"], r["c"])

    assert sorted(map(key, plain.collect())) == sorted(map(key, split.collect()))


def test_first_and_last_per_key(spark):
    df = spark.createDataFrame(
        [(1, datetime(2001, 1, 1), "a"), (1, None, "b"), (1, datetime(2000, 1, 1), "c"), (2, None, "d")],
        "k int, d timestamp_ntz, p string")
    first = {r["k"]: r["p"] for r in first_per_key(df, ["k"], ["d", "p"]).collect()}
    last = {r["k"]: (r["p"], r["n"]) for r in last_per_key(df, ["k"], ["d", "p"], "n").collect()}
    assert first == {1: "c", 2: "d"}
    assert last == {1: ("b", 3), 2: ("d", 1)}


def test_not_in_follows_sql_null_rules(spark):
    rows = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    only_values = spark.createDataFrame([(2,)], "k int")
    with_null = spark.createDataFrame([(2,), (None,)], "k int")
    empty = spark.createDataFrame([], "k int")

    def got(excluded):
        return sorted(str(r[0]) for r in anti_join_not_in(rows, "k", excluded, "k").collect())

    assert got(only_values) == ["1"]
    assert got(with_null) == []
    assert got(empty) == ["1", "2", "None"]
