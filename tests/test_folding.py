"""Lookups with many matches stay lists until the last shuffle, with the same rows in the end."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from leavewise import queries
from leavewise.operators.folding import fold_join, row_count, unfolded
from leavewise.operators.ordering import number_table
from leavewise.operators.relational import duplicate_audit, null_safe_join
from leavewise.plans import analytics
from leavewise.policy import DEFAULT_POLICY
from leavewise.sources.tables import Sources

from conftest import assert_same_rows, data_dir, rows_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def names(spark):
    # Made up: department A has two names, one of them missing, and so has a missing department.
    return spark.createDataFrame(
        [("A", "x"), ("A", None), ("A", "x"), (None, "y"), (None, "z"), ("B", "x")], "dept string, name string")


@pytest.fixture
def staff(spark):
    return spark.createDataFrame([(1, "A"), (2, None), (3, "C"), (4, "B")], "id int, dept string")


def test_folded_join_unfolds_to_the_plain_join(staff, names):
    folded = fold_join(staff, names, ["dept"], "name")
    assert folded.count() == staff.count()
    plain = null_safe_join(staff, names.distinct(), ["dept"], "left")
    assert_same_rows(rows_of(unfolded(folded).select("id", "dept", "name")), rows_of(plain.select("id", "dept", "name")))
    assert folded.agg(F.sum(row_count(folded))).first()[0] == plain.count()


def test_folded_table_is_numbered_by_the_rows_it_stands_for(staff, names):
    rows = number_table(fold_join(staff, names, ["dept"], "name"), [F.col("id").desc()], "n").collect()
    assert [r["n"] for r in rows] == list(range(1, 7))
    assert [r["id"] for r in rows] == [4, 3, 2, 2, 1, 1]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_no_roster_row_occurs_twice(spark, scale):
    assert set(rows_of(queries.final_roster_of(Sources(spark, data_dir(scale)), DEFAULT_POLICY)).values()) == {1}


def test_counting_repeated_employees_reads_only_their_ids(spark, tmp_path):
    spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), (None, 1), (None, 2)], "eid string, other int").write.parquet(str(tmp_path / "roster"))
    audit = duplicate_audit(spark.read.parquet(str(tmp_path / "roster")), "eid")
    assert rows_of(audit.select("eid", "other", "count")) == Counter([("a", 1, 2), ("a", 2, 2)])
    plan = _plan(audit.agg(F.count(F.lit(1)), F.countDistinct("eid")))
    assert "other" not in plan


def test_rollup_counts_people_once_at_each_level(spark):
    rows = [("C", "D", "a", 1, n) for n in range(3)] + [("C", None, "a", 0, 1), (None, None, None, 1, 1)]
    final = spark.createDataFrame(rows, "collegedesc string, divisiondesc string, eid string, eligible_in_current_ay int, other int")
    rollup = analytics.college_rollup(final)
    assert rows_of(rollup) == Counter([
        ("C", "D", 0, 1, 1), ("C", None, 0, 1, 0), (None, None, 0, 0, 0), ("C", None, 1, 1, 1), (None, None, 1, 0, 0), (None, None, 2, 1, 1)])
