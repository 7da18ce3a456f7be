"""Checks of the source data that explain surprising report rows.

The report multiplies rows on repeated keys and drops people whose ids do not
cross over; these jobs list where and why, and split unusable rows off into
quarantine tables before leave and eligibility are computed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from leavewise.plans import lookups
from leavewise.operators.components import connected_components
from leavewise.policy import DEFAULT_POLICY, Policy
from leavewise.schemas import SOURCE_TABLES
from leavewise.sources.tables import Sources


def missing_crosswalk(events: DataFrame, person_ids: DataFrame) -> DataFrame:
    """Faculty ids with career events but no employee id in the crosswalk."""
    known = person_ids.where(F.col("emplid").isNotNull()).select("fis_id").distinct()
    rows = events.where(F.col("fis_id").isNotNull()).join(known, "fis_id", "left_anti")
    return rows.groupBy("fis_id").agg(F.count(F.lit(1)).alias("events"))


def crosswalk_conflicts(person_ids: DataFrame) -> DataFrame:
    """Faculty ids with several employee ids and employee ids with several faculty ids."""
    pairs = person_ids.where(F.col("fis_id").isNotNull() & F.col("emplid").isNotNull()).select(
        "fis_id", "emplid").distinct()
    by_fis = pairs.groupBy("fis_id").agg(
        F.count(F.lit(1)).alias("partners"),
        F.array_join(F.array_sort(F.collect_list("emplid")), ",").alias("partner_list"),
    ).select(F.lit("fis_id").alias("id_kind"), F.col("fis_id").cast("string").alias("id_value"),
             "partners", "partner_list")
    by_emp = pairs.groupBy("emplid").agg(
        F.count(F.lit(1)).alias("partners"),
        F.array_join(F.transform(F.array_sort(F.collect_list("fis_id")), lambda x: x.cast("string")),
                     ",").alias("partner_list"),
    ).select(F.lit("emplid").alias("id_kind"), F.col("emplid").alias("id_value"),
             "partners", "partner_list")
    return by_fis.unionByName(by_emp).where(F.col("partners") >= 2)


def tenure_multiplicity(tenure: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Faculty ids with more than one tenure row."""
    homes = lookups.recode_department(tenure, "tenure_locus", policy)
    per = homes.groupBy("fis_id").agg(
        F.count(F.lit(1)).alias("tenure_rows"),
        F.countDistinct("tenure_locus").alias("distinct_loci"),
    )
    return per.where(F.col("tenure_rows") > 1)


def name_conflicts(names: DataFrame) -> DataFrame:
    """Employees with two or more distinct (right-trimmed) names."""
    per = names.where(F.col("employee_name").isNotNull()).groupBy("employee_id").agg(
        F.countDistinct(F.rtrim("employee_name")).alias("names"))
    return per.where(F.col("names") >= 2)


def duplicate_source_rows(sources: Sources) -> DataFrame:
    """Rows, distinct rows and exact repeats of each source table."""
    parts = []
    for name in SOURCE_TABLES:
        df = sources.table(name)
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        parts.append(per_row.agg(
            F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        ).select(F.lit(name).alias("table_name"),
                 F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "distinct_rows"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def source_null_profile(sources: Sources) -> DataFrame:
    """Null and blank-text counts of every column of every source table.

    One aggregation pass per table computes all of its columns' counts, which
    are then turned into one row per column with ``stack``.
    """
    parts = []
    for name in SOURCE_TABLES:
        df = sources.table(name)
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for f in df.schema.fields:
            aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n_{f.name}"))
            if isinstance(f.dataType, StringType):
                blank = F.col(f.name).rlike(r"^\s*$")
                aggs.append(F.count(F.when(blank, 1)).alias(f"e_{f.name}"))
            else:
                aggs.append(F.lit(0).cast("long").alias(f"e_{f.name}"))
        counted = df.agg(*aggs)
        entries = ", ".join(f"'{f.name}', n_{f.name}, e_{f.name}" for f in df.schema.fields)
        stacked = counted.selectExpr(
            "_rows", f"stack({len(df.schema.fields)}, {entries}) AS (column_name, nulls, empty_text)")
        parts.append(stacked.select(
            F.lit(name).alias("table_name"), "column_name", F.col("_rows").alias("rows"),
            F.col("nulls").cast("long"), F.col("empty_text").cast("long")))
    return reduce(DataFrame.unionByName, parts)


def job_history_checks(job_history: DataFrame) -> DataFrame:
    """Every job-history row with the first failing check, or a null reason."""
    reason = (F.when(F.col("job_expiration_date").isNull(), F.lit("NO_EXPIRATION"))
              .when(F.col("job_expiration_date") < F.col("job_effective_date"), F.lit("END_BEFORE_START"))
              .when(F.col("job_jb_code").isNull() | F.col("job_jb_code").rlike(r"^\s*$"),
                    F.lit("NO_JOB_CODE")))
    return job_history.withColumn("reason", reason)


def career_event_checks(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every career event with the first failing check, or a null reason."""
    reason = (F.when(F.col("fis_id").isNull(), F.lit("NO_FACULTY_ID"))
              .when(F.col("event_begin_date").isNull(), F.lit("NO_BEGIN_DATE"))
              .when(F.col("event_end_date") < F.col("event_begin_date"), F.lit("END_BEFORE_BEGIN"))
              .when(~F.coalesce(F.col("event_desc").isin(*policy.standard_event_descs), F.lit(False)),
                    F.lit("NONSTANDARD_DESC")))
    return events.withColumn("reason", reason)


def split_quarantine(checked: DataFrame, valid_path: str, quarantine_path: str) -> DataFrame:
    """Writes passing rows to ``valid_path`` and failing ones (with reason) to ``quarantine_path``.

    Both writes replace earlier output. Returns the quarantined rows as read
    back, so the caller sees exactly what was stored.
    """
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(valid_path)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    return checked.sparkSession.read.parquet(quarantine_path)


def person_identity_clusters(person_ids: DataFrame) -> DataFrame:
    """Connected components of faculty and employee ids linked through the crosswalk.

    One row per id that is not null. ``cluster_id`` is the smallest faculty id of the
    component and ``cluster_size`` the number of its faculty ids; an employee id that is
    paired with no faculty id has a null cluster of size 0.
    """
    faculty = F.concat(F.lit("fis_id "), F.col("fis_id").cast("string"))
    employee = F.concat(F.lit("emplid "), "emplid")
    found = connected_components(person_ids.select(faculty.alias("a"), employee.alias("b")))
    nodes = person_ids.select(
        F.explode(F.array(
            F.struct(F.lit("fis_id").alias("node_kind"), F.col("fis_id").cast("string").alias("node_value"), faculty.alias("node"), "fis_id"),
            F.struct(F.lit("emplid").alias("node_kind"), F.col("emplid").alias("node_value"), employee.alias("node"), F.lit(None).cast("long").alias("fis_id")),
        )).alias("n")
    ).select("n.*").where("node IS NOT NULL").distinct()
    # An id without a link is a component of its own.
    placed = nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = placed.groupBy("component").agg(F.min("fis_id").alias("cluster_id"), F.count("fis_id").alias("cluster_size"))
    return placed.join(sizes, "component").select("node_kind", "node_value", "cluster_id", "cluster_size")
