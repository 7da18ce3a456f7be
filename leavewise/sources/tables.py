"""Reading the source tables.

Every source is read as Parquet with its declared schema. Snapshot tables are
filtered on ``snapshot_year`` right at the scan, so the predicate reaches the
Parquet reader (row-group skipping, or directory pruning when the table is
partitioned by year).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leavewise.schemas import SOURCE_SCHEMAS


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``file``, ``folder`` or None, as the store that Spark reads has it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(target):
        return None
    return "file" if store.getFileStatus(target).isFile() else "folder"


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of source table ``name`` under ``root``: a ``.parquet`` file or folder."""
    single = os.path.join(root, f"{name}.parquet")
    return single if path_kind(spark, single) else os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(spark, root, name))


@dataclass(frozen=True)
class Sources:
    """The seven source tables of one run, read lazily from a root folder.

    Tables can also be supplied directly, e.g. a filtered or streamed copy of
    ``career_events``; any table left as ``None`` is read from ``root``.
    """

    spark: SparkSession
    root: str | None = None
    overrides: tuple[tuple[str, DataFrame], ...] = ()

    def table(self, name: str) -> DataFrame:
        for key, df in self.overrides:
            if key == name:
                return df
        if self.root is None:
            raise ValueError(f"no root folder and no DataFrame given for {name}")
        return read_table(self.spark, self.root, name)

    def snapshot(self, name: str, year: int) -> DataFrame:
        return self.table(name).where(F.col("snapshot_year") == F.lit(year))

    def with_table(self, name: str, df: DataFrame) -> "Sources":
        rest = tuple((k, v) for k, v in self.overrides if k != name)
        return Sources(self.spark, self.root, rest + ((name, df),))

    @property
    def career_events(self) -> DataFrame:
        return self.table("career_events")

    @property
    def person_ids(self) -> DataFrame:
        return self.table("person_ids")

    @property
    def tenure(self) -> DataFrame:
        return self.table("tenure")

    @property
    def job_history(self) -> DataFrame:
        return self.table("job_history")

    @property
    def hr_personal(self) -> DataFrame:
        return self.table("hr_personal")

    def personnel(self, year: int) -> DataFrame:
        return self.snapshot("personnel_snapshots", year)

    def appointments(self, year: int) -> DataFrame:
        return self.snapshot("appointment_snapshots", year)
