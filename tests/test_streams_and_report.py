"""Streams, incremental upserts and the published report equal their batch results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from leavewise import queries
from leavewise.policy import DEFAULT_POLICY
from leavewise.schemas import SOURCE_SCHEMAS
from leavewise.sources.extracts import read_csv_extract, read_published, write_csv_extract

from conftest import assert_same_rows, data_dir, rows_of


def _split_by_load_year(spark, root, name, out):
    """Copies of the source table into one file per load year, so a stream sees several batches."""
    df = spark.read.schema(SOURCE_SCHEMAS[name]).parquet(os.path.join(root, f"{name}.parquet"))
    folder = os.path.join(out, name)
    years = sorted(r[0] for r in df.select(F.year("row_loaded_at")).distinct().collect() if r[0])
    for i, year in enumerate(years):
        part = df.where(F.year("row_loaded_at") == year)
        if i == len(years) - 1:
            part = df.where(F.year("row_loaded_at").isNull() | (F.year("row_loaded_at") == year))
        part.coalesce(1).write.parquet(os.path.join(folder, f"load={i:03d}"))
    # The stream reads plain files: move them into one folder level.
    flat = os.path.join(out, "flat", name)
    os.makedirs(flat)
    for i in range(len(years)):
        src = os.path.join(folder, f"load={i:03d}")
        for f in sorted(os.listdir(src)):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(flat, f"{i:03d}-{f}"))
    return os.path.join(out, "flat")


def test_incremental_summary_equals_full_summary(spark, tmp_path):
    root = data_dir("sf0.001")
    got = queries.leave_summary_incremental_merge(spark, root, state_root=str(tmp_path))
    assert_same_rows(rows_of(got), rows_of(queries.leave_summary(spark, root)))


def test_csv_extracts_round_trip(spark, tmp_path):
    root = data_dir("odd")
    for fn, schema_name in ((queries.eligibility_extract, "ELIGIBILITY_EXTRACT"),
                            (queries.leave_spells, "LEAVE_SPELLS")):
        from leavewise import schemas
        df = fn(spark, root)
        path = str(tmp_path / schema_name)
        write_csv_extract(df, path)
        back = read_csv_extract(spark, path, getattr(schemas, schema_name))
        assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]
        assert_same_rows(rows_of(back), rows_of(df))


@pytest.mark.parametrize("name", ["relevant_leave", "leave_summary", "final_roster"])
def test_year_tables_are_published(spark, tmp_path, name):
    returned = rows_of(getattr(queries, name)(spark, data_dir("sf0.001"), 2023, str(tmp_path)))
    assert returned and rows_of(read_published(spark, str(tmp_path), name, 2023)) == returned


@pytest.mark.parametrize("name", ["eligibility_extract", "leave_spells"])
def test_extracts_are_csv_folders_with_a_header(spark, tmp_path, name):
    returned = getattr(queries, name)(spark, data_dir("sf0.001"), str(tmp_path))
    files = list((tmp_path / name).glob("*/*.csv"))
    assert files and {f.read_text().split("\n")[0] for f in files} == {",".join(returned.columns)}
