"""Small inputs, made up for these tests, that go wrong easily."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql.types import StructType

from leavewise import queries
from leavewise.functions.measures import total_days
from leavewise.operators.components import connected_components
from leavewise.plans.analytics import college_rollup
from leavewise.plans.quality import job_history_checks
from leavewise.sources.extracts import read_csv_extract, write_csv_extract


def test_csv_extracts_keep_every_text(spark, tmp_path):
    texts = [" a", "a ", "", None, 'say "hi"', "back\\slash", "two\nlines", "comma, tab\t", "ünï", '"', "\\"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, t string")
    path = str(tmp_path / "extract")
    write_csv_extract(df, path)
    back = read_csv_extract(spark, path, StructType.fromDDL("n int, t string"))
    assert [r["t"] for r in back.orderBy("n").collect()] == texts


def test_leave_totals_do_not_depend_on_partitions(spark):
    days = [(i * 7919 % 1000) / 7 + 0.1 for i in range(2_000)]
    df = spark.createDataFrame([(round(d * 86_400_000_000) / 86_400_000_000,) for d in days], "d double")
    totals = {df.repartition(n).agg(total_days("d")).first()[0] for n in (1, 3, 16)}
    assert len(totals) == 1


def test_blank_job_codes_are_quarantined(spark):
    day = datetime(2020, 1, 1)
    rows = [(day, day, c) for c in ("\t", " \n", "", None, "1100")]
    df = spark.createDataFrame(rows, "job_effective_date timestamp_ntz, job_expiration_date timestamp_ntz, job_jb_code string")
    assert [r["reason"] for r in job_history_checks(df).collect()] == ["NO_JOB_CODE"] * 4 + [None]


def test_an_empty_roster_has_an_overall_row(spark):
    empty = spark.createDataFrame([], "eid string, collegedesc string, divisiondesc string, eligible_in_current_ay int")
    assert [tuple(r) for r in college_rollup(empty).collect()] == [(None, None, 2, 0, 0)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 1), (200, 201), (201, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200}


def test_components_that_are_stars_already_need_no_round(spark, monkeypatch):
    links = spark.createDataFrame([(1, i) for i in range(2, 30)] + [(40, 41)], "a int, b int")
    written, checkpoint = [], type(links).checkpoint
    monkeypatch.setattr(type(links), "checkpoint", lambda self, *args: written.append(1) or checkpoint(self, *args))
    assert connected_components(links).count() == 31 and len(written) == 1
