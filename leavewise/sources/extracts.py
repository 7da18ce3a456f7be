"""CSV extracts and published report tables.

The two extracts (eligibility and leave) are handed over as CSV folders with a
header row, the way an analyst exports query results. They are read back with
their declared schemas, never inferred: the header must match the schema
(``enforceSchema=false``), timestamps keep their microseconds, the open year
3999 survives, and a malformed line fails the read instead of turning into
nulls. A null is written as ``\\N`` and an empty text as two quotes; a field left bare
is read as null. White space and line breaks inside a text survive.

Report tables are Parquet folders, written by a *run* into a new folder of its own.
Nobody reads them until the run is finished, which adds one small file to the list of
finished runs; from then on its tables are the published ones of its years, all at
once. A stopped run changes nothing that readers see, a rerun replaces the year
whole, even by an empty table, and other years stay as they are.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

FINISHED_RUNS = "name string, report_year int, run string, finished_at long"

_CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "nullValue": "\\N",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_extract(df: DataFrame, path: str, order: Sequence[Column] | None = None) -> None:
    """Writes ``df`` as a CSV folder with a header row; ``path`` must be new.

    With ``order`` the rows are sorted globally first (a range-partitioned
    sort, so part files follow one another in order); sorting happens only
    here, at the export, never inside the jobs.
    """
    if order:
        df = df.orderBy(*order)
    df.write.options(**_CSV_OPTIONS).csv(path)


def hand_over(df: DataFrame, root: str, name: str, schema: StructType, order: Sequence[Column] | None = None) -> DataFrame:
    """Writes ``df`` as a new CSV extract ``root/name/<run>`` and returns it as read back.

    Without ``order`` the rows keep the order in which ``df`` has them.
    """
    path = os.path.join(root, name, new_run())
    write_csv_extract(df, path, order)
    return read_csv_extract(df.sparkSession, path, schema)


def read_csv_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads a CSV extract with a declared schema; a mismatching header is an error."""
    return (spark.read.schema(schema).options(**_CSV_OPTIONS)
            .option("emptyValue", "").option("multiLine", "true")
            .option("enforceSchema", "false").option("mode", "FAILFAST").csv(path))


def new_run() -> str:
    """Name of a new run, which no other run has."""
    return uuid.uuid4().hex


def _run_table(root: str, run: str, name: str) -> str:
    return os.path.join(root, "runs", run, name)


def store_table(df: DataFrame, root: str, run: str, name: str) -> DataFrame:
    """Writes table ``name`` of a run, with its column ``report_year``, and reads it back."""
    path = _run_table(root, run, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def finish_run(spark: SparkSession, root: str, run: str, names: Sequence[str], years: Sequence[int]) -> None:
    """Makes tables ``names`` of a run the published ones of ``years``, all at once."""
    now = time.time_ns()
    rows = [(name, year, run, now) for name in names for year in years]
    finished = spark.createDataFrame(rows, FINISHED_RUNS).coalesce(1)
    finished.write.mode("append").parquet(os.path.join(root, "finished"))


def publish_table(df: DataFrame, root: str, name: str, year: int) -> DataFrame:
    """Publishes ``df`` as the rows of ``year`` in report table ``name``; returns them as stored."""
    run = new_run()
    stored = store_table(df.withColumn("report_year", F.lit(year)), root, run, name)
    finish_run(df.sparkSession, root, run, [name], [year])
    return stored.drop("report_year")


def read_published(spark: SparkSession, root: str, name: str, year: int | None = None) -> DataFrame:
    """Reads report table ``name``; with ``year``, only that year, without the year column."""
    finished = spark.read.schema(FINISHED_RUNS).parquet(os.path.join(root, "finished"))
    wanted = F.col("name") == name
    if year is not None:
        wanted = wanted & (F.col("report_year") == year)
    latest = finished.where(wanted).groupBy("report_year").agg(F.max_by("run", "finished_at").alias("run"))
    # One row for each year.
    years_of: dict[str, list[int]] = {}
    for row in latest.collect():
        years_of.setdefault(row["run"], []).append(row["report_year"])
    if not years_of:
        raise ValueError(f"{name} is not published" + ("" if year is None else f" for {year}"))
    parts = [spark.read.parquet(_run_table(root, run, name)).where(F.col("report_year").isin(years))
             for run, years in years_of.items()]
    found = reduce(DataFrame.unionByName, parts)
    return found if year is None else found.drop("report_year")


def work_folder(spark: SparkSession) -> str:
    """The shared folder for intermediate and published output: ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return folder
