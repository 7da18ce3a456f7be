"""Keeping the stored leave summary current, one load of job history at a time.

Job history arrives in loads ordered by ``row_loaded_at``. After each load
only the employees it touched are recomputed: their leave summary rows are
replaced (or removed) in the stored table, which is partitioned by a hash
bucket of the employee id so that an upsert rewrites just the touched buckets.
A progress table records each finished load, so a restarted job skips them;
replaying a load is harmless because the upsert is idempotent. Rows without a load
time belong to the first load. Employee ids are compared as in the summary: trailing
blanks do not count, and blank ids are missing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leavewise.functions.calendar import micros_since_epoch
from leavewise.functions.text import blank_to_null
from leavewise.operators.relational import null_safe_join
from leavewise.plans import eligibility, leave, roster
from leavewise.policy import DEFAULT_POLICY, Policy
from leavewise.schemas import LEAVE_SUMMARY_COLUMNS, _schema
from leavewise.sources.tables import Sources, path_kind


# The only cut-off of a history without any load time.
EARLIEST = "1900-01-01 00:00:00"


def load_cutoffs(job_history: DataFrame, loads: int) -> list[str]:
    """Load-time boundaries splitting the history into ``loads`` loads of similar size.

    None for an empty history.
    """
    micros = job_history.select(micros_since_epoch("row_loaded_at").alias("m"))
    cuts = micros.approxQuantile("m", [i / loads for i in range(1, loads)], 0.001)
    ends = sorted({int(c) for c in cuts})
    rows, top = job_history.agg(F.count(F.lit(1)), F.max("row_loaded_at")).first()
    if not rows:
        return []
    stamps = [F.timestamp_micros(F.lit(c)) for c in ends]
    values = job_history.sparkSession.range(1).select(
        *[s.cast("timestamp_ntz").cast("string").alias(f"c{i}") for i, s in enumerate(stamps)]).first()
    out = [values[i] for i in range(len(ends))] if ends else []
    out.append(str(top or EARLIEST))
    return out


# Stored summary rows with their bucket; read with this schema so that an
# empty table (no leave yet) reads as empty instead of failing.
STORED = _schema(
    "eid STRING, employee_name STRING, total_days_on_leave DOUBLE, annual_rate DOUBLE, "
    "rounded_annual_rate DOUBLE, accrued_leave INT, _bucket INT"
)


def _bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def incremental_leave_summary(sources: Sources, state_root: str, policy: Policy = DEFAULT_POLICY,
                              loads: int = 4, buckets: int = 32) -> DataFrame:
    """Applies the job-history loads in order and returns the stored summary."""
    spark: SparkSession = sources.spark
    stored = os.path.join(state_root, "leave_summary")
    progress = os.path.join(state_root, "progress")
    history = sources.job_history
    cutoffs = load_cutoffs(history, loads)

    # The latest load time applied; rows loaded later are still to come.
    applied = None
    if path_kind(spark, progress):
        applied = spark.read.parquet(progress).agg(F.max(F.col("cutoff").cast("timestamp_ntz")).cast("string")).first()[0]

    active = roster.active_roster(eligibility.eligibility_extract_of(sources, policy), sources, policy)
    active = active.checkpoint()
    previous = None if applied is None else F.lit(applied).cast("timestamp_ntz")
    for cutoff in cutoffs:
        upper = F.lit(cutoff).cast("timestamp_ntz")
        if applied is not None and cutoff <= applied:
            continue
        arrived = F.coalesce(F.col("row_loaded_at") <= upper, F.lit(True))
        in_load = arrived if previous is None else F.col("row_loaded_at").between(previous, upper) & (F.col("row_loaded_at") != previous)
        with_eid = history.withColumn("eid", blank_to_null("employee_id"))
        touched = with_eid.where(in_load).select("eid").distinct()
        loaded = null_safe_join(with_eid.where(arrived), touched, ["eid"], "left_semi").drop("eid")
        spells = leave.leave_spells(loaded, policy)
        relevant = leave.relevant_leave(spells, active, sources.hr_personal, policy)
        fresh = leave.leave_summary(relevant, policy).withColumn("_bucket", _bucket("eid", buckets))
        buckets_hit = touched.select(_bucket("eid", buckets).alias("_bucket")).distinct()
        if path_kind(spark, stored):
            kept = spark.read.schema(STORED).parquet(stored).join(buckets_hit, "_bucket", "left_semi")
            kept = null_safe_join(kept, touched, ["eid"], "left_anti")
            merged = kept.select(*LEAVE_SUMMARY_COLUMNS, "_bucket").unionByName(fresh)
        else:
            merged = fresh
        # Cut the lineage before overwriting the table the rows were read from.
        merged = merged.checkpoint()
        hit = [r[0] for r in buckets_hit.collect()]
        present = {r[0] for r in merged.select("_bucket").distinct().collect()}
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_bucket").parquet(stored))
        for b in hit:
            folder = os.path.join(stored, f"_bucket={b}")
            if b not in present and path_kind(spark, folder):
                merged.limit(0).drop("_bucket").write.mode("overwrite").parquet(folder)
        spark.createDataFrame([(cutoff,)], "cutoff string").write.mode(
            "append").parquet(progress)
        previous = upper
    if not path_kind(spark, stored):
        return spark.createDataFrame([], STORED).select(*LEAVE_SUMMARY_COLUMNS)
    return spark.read.schema(STORED).parquet(stored).select(*LEAVE_SUMMARY_COLUMNS)
