"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words of 64 bits in the bitmap of :func:`likely_in`.
BITMAP_WORDS = 1 << 18


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, from ``spark.checkpoint.dir``.

    Only where the session names none (a laptop, a test) a new local one is made.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = tempfile.mkdtemp(prefix="corpus-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def stored(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the shared folder and reads it back.

    Later steps then neither repeat its work nor depend on the executors that
    did it. The files stay until the shared folder is cleared.
    """
    path = f"{shared_folder(df.sparkSession)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def likely_in(df: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` without most of the rows whose ``columns`` are not among those of ``keys``.

    No row that is among them is lost, so a join that follows gives the same result but
    shuffles less. The keys are marked in a bitmap of fixed size, which every task gets.
    """
    place = F.pmod(F.xxhash64(*columns), F.lit(BITMAP_WORDS * 64))
    word, bit = F.floor(place / 64).alias("_word"), (place % 64).cast("int").alias("_bit")
    marked = keys.select(word, bit).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    found = df.select("*", word, bit).join(F.broadcast(marked), "_word").where(F.getbit("_bits", F.col("_bit")) == 1)
    return found.select(*df.columns)


def fold(id_column: str, folds: int) -> Column:
    """Fold of a row: CRC-32 of its id as text, modulo ``folds``; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds, F.lit(0))


def sample(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), chosen by a hash of ``keys``."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(*keys, F.lit(17)), F.lit(1_000_003)) < int(1_000_003 * rows / total))
