"""Queries with an open or approximate answer, checked against brute force.

Sampling, sketches and graph labelling have no single SQL answer to compare
with, so each test recomputes the exact answer in plain Python from the small
test tables and checks the documented promise: the sample is drawn from the
right rows and has the right size, a sketch lies within its error bound, the
components are those of a union-find.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from leavewise import queries
from leavewise.plans.quality import person_identity_clusters

from conftest import data_dir

SCALES = ["sf0.001", "odd"]


def _components(edges, fis_ids):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for f in fis_ids:
        find(("fis_id", f))
    for f, e in edges:
        a, b = find(("fis_id", f)), find(("emplid", e))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    out = {}
    for nodes in members.values():
        fis = [v for kind, v in nodes if kind == "fis_id"]
        for kind, v in nodes:
            out[(kind, str(v))] = (min(fis), len(fis))
    return out


def _clusters_of(df):
    return {(r.node_kind, r.node_value): (r.cluster_id, r.cluster_size) for r in df.collect()}


@pytest.mark.parametrize("scale", SCALES)
def test_identity_clusters_match_union_find(spark, scale):
    rows = spark.read.parquet(f"{data_dir(scale)}/person_ids.parquet").select("fis_id", "emplid").collect()
    edges = {(r.fis_id, r.emplid) for r in rows if r.fis_id is not None and r.emplid is not None}
    fis_ids = {r.fis_id for r in rows if r.fis_id is not None}
    assert _clusters_of(queries.person_identity_clusters(spark, data_dir(scale))) == _components(edges, fis_ids)


def test_identity_clusters_long_chain(spark):
    # A path f1-e1-f2-e2-...-f9 needs several rounds; a lone faculty id and a row
    # without faculty id are included.
    pairs = [(i, f"e{i}") for i in range(1, 9)] + [(i + 1, f"e{i}") for i in range(1, 9)]
    pairs += [(100, None), (None, "e100")]
    df = spark.createDataFrame(pairs, "fis_id long, emplid string")
    got = _clusters_of(person_identity_clusters(df))
    edges = {(f, e) for f, e in pairs if f is not None and e is not None}
    assert got == _components(edges, {f for f, _ in pairs if f is not None}) | {("emplid", "e100"): (None, 0)}
    assert got[("fis_id", "9")] == (1, 9)
    assert got[("fis_id", "100")] == (100, 1)


@pytest.mark.parametrize("scale", SCALES)
def test_review_sample_size_and_membership(spark, scale):
    root = data_dir(scale)
    pairs = {(r.collegedesc, r.eid) for r in queries.final_roster(spark, root)
             .where(F.col("eid").isNotNull()).select("collegedesc", "eid").collect()}
    per_college = defaultdict(int)
    for college, _ in pairs:
        per_college[college] += 1
    first = [(r.collegedesc, r.eid) for r in queries.review_sample_by_college(spark, root).collect()]
    assert len(first) == len(set(first))
    assert set(first) <= pairs
    got = defaultdict(int)
    for college, _ in first:
        got[college] += 1
    assert dict(got) == {c: min(20, n) for c, n in per_college.items()}
    again = {(r.collegedesc, r.eid) for r in queries.review_sample_by_college(spark, root).collect()}
    assert again == set(first)


def _value_at_rank(values, q):
    return values[max(1, math.ceil(q * len(values))) - 1]


def _close_enough(got, values, q):
    """``got`` is a group value whose rank is within 1 % of the exact one, or within 5 % of its value."""
    n = len(values)
    exact_rank = max(1, math.ceil(q * n))
    exact = values[exact_rank - 1]
    if exact != 0 and abs(got - exact) <= 0.05 * abs(exact):
        return True
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - exact_rank) <= 0.01 * n for r in ranks) or got == exact


@pytest.mark.parametrize("scale", SCALES)
def test_leave_quantiles_within_bounds(spark, scale):
    root = data_dir(scale)
    groups = defaultdict(list)
    for r in queries.leave_spells(spark, root).select("job_jb_code", "duration_days").collect():
        if r.duration_days is not None:
            groups[r.job_jb_code].append(r.duration_days)
    out = {r.job_jb_code: r for r in queries.approx_leave_duration_quantiles(spark, root).collect()}
    assert set(out) == set(groups)
    for code, values in groups.items():
        values.sort()
        row = out[code]
        assert row.spells == len(values)
        for q, got in ((0.5, row.p50_days), (0.9, row.p90_days), (0.99, row.p99_days)):
            assert _close_enough(got, values, q), (code, q, got)


@pytest.mark.parametrize("scale", SCALES)
def test_faculty_per_department_within_five_percent(spark, scale):
    root = data_dir(scale)
    exact = defaultdict(set)
    for r in spark.read.parquet(f"{root}/personnel_snapshots.parquet").select(
            "snapshot_year", "deptid", "eid").collect():
        exact[(r.snapshot_year, r.deptid)]
        if r.eid is not None:
            exact[(r.snapshot_year, r.deptid)].add(r.eid)
    got = {(r.snapshot_year, r.deptid): r.approx_employees
           for r in queries.approx_faculty_per_department(spark, root).collect()}
    assert set(got) == set(exact)
    for key, eids in exact.items():
        assert abs(got[key] - len(eids)) <= 0.05 * len(eids), (key, got[key], len(eids))


@pytest.mark.parametrize("scale", SCALES)
def test_open_leave_estimate_uses_comparable_medians(spark, scale):
    root = data_dir(scale)
    spells = queries.leave_spells(spark, root).collect()

    def is_open(r):
        return r.job_expiration_date is None or r.expire_year == 3999

    closed = [r for r in spells if not is_open(r) and r.duration_days is not None and r.duration_days > 0]
    by_code_sem, by_code = defaultdict(list), defaultdict(list)
    for r in closed:
        by_code_sem[(r.job_jb_code, r.semester)].append(r.duration_days)
        by_code[r.job_jb_code].append(r.duration_days)
    every = sorted(r.duration_days for r in closed)
    expected = []
    for r in spells:
        if not is_open(r):
            continue
        if (r.job_jb_code, r.semester) in by_code_sem and r.job_jb_code is not None and r.semester is not None:
            basis, values = "JOB_CODE_AND_SEMESTER", by_code_sem[(r.job_jb_code, r.semester)]
        elif r.job_jb_code in by_code and r.job_jb_code is not None:
            basis, values = "JOB_CODE", by_code[r.job_jb_code]
        elif every:
            basis, values = "ALL_CLOSED", every
        else:
            basis, values = None, []
        values = sorted(values)
        median = _value_at_rank(values, 0.5) if values else None
        expected.append((r.eid, r.leaverecord, basis, len(values), median))
    got = [(r.eid, r.leaverecord, r.basis, r.comparable_spells, r.median_days)
           for r in queries.open_leave_end_estimate(spark, root).collect()]
    assert sorted(got, key=_order) == sorted(expected, key=_order)


def _order(row):
    return tuple((x is None, str(x)) for x in row)
