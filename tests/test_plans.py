"""Physical plans: the shapes the jobs rely on at scale.

Checked on the optimized plans, with broadcasting switched off where a small test table
would otherwise hide the join strategy that large tables get.
"""

from __future__ import annotations

import pytest

from starload import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_bucketed_staging_join_reads_buckets_without_a_shuffle(spark, data_root, no_broadcast):
    df = jobs.write_bucketed_staging(spark, f"{data_root}/sf0.001")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert "Exchange" not in plan


def test_red_list_prunes_columns_and_pushes_filters(spark, data_root):
    plan = _plan(jobs.patient_red_list(spark, f"{data_root}/sf0.001"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for scan in scans:
        read_schema = scan.split("ReadSchema: ")[1]
        assert "city" not in read_schema and "lab_name" not in read_schema
        assert "PushedFilters: [IsNotNull(" in scan


@pytest.mark.parametrize("name", [
    "refresh_warehouse", "star_join", "daily_test_volume", "column_profile", "patient_entity_groups",
    "landing_file_verdicts", "fact_with_current_patient",
])
def test_no_python_in_the_plan(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
