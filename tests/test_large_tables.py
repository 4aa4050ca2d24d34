"""What keeps the jobs within bounds on large tables: spread results, steps that run once, small reads."""

from __future__ import annotations

import re
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.operators import entities
from starload.plans.refresh import write_bucketed_staging
from starload.schemas import PATIENT_COLUMNS, PATIENT_TYPES, TEST_COLUMNS, TEST_TYPES, struct_of
from starload.session import apply_recommended_conf

EXTRA = [T.StructField("src_file", T.StringType()), T.StructField("arrived_at", T.TimestampType())]
TESTS = T.StructType(struct_of(TEST_COLUMNS, TEST_TYPES).fields + EXTRA)
PATIENTS = T.StructType(struct_of(PATIENT_COLUMNS, PATIENT_TYPES).fields + EXTRA)


def _rows(spark, schema: T.StructType, key: str, n: int):
    """``n`` rows that are NULL but for their key."""
    values = [F.col("id").cast("long") if f.name == key else F.lit(None).cast(f.dataType) for f in schema]
    return spark.range(n).select(*[v.alias(f.name) for v, f in zip(values, schema, strict=True)])


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_names_are_folded_once(spark):
    people = spark.range(1).select("id", *[F.col("id").cast("string").alias(c) for c in ("first_name", "last_name", "address")])
    keys = entities.fuzzy_match_keys(people)
    assert _plan(keys).count("translate(") == 3


def test_shuffles_start_with_more_parts_than_the_session_asks_for(spark):
    apply_recommended_conf(spark)
    once = spark.range(9).select((F.col("id") % 5).alias("n")).distinct()
    assert once.count() == 5
    parts = re.search(r"hashpartitioning\(.*, (\d+)\)", once._jdf.queryExecution().executedPlan().toString())
    assert int(parts[1]) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_tests_of_a_bucket_are_not_sorted_for_the_join(spark, tmp_path):
    tests, patients = _rows(spark, TESTS, "patient_id", 9), _rows(spark, PATIENTS, "id", 6)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = write_bucketed_staging(spark, tests, patients, f"bucketed_{uuid.uuid4().hex[:12]}", str(tmp_path / "b"), 4)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 6
        assert "ShuffledHashJoin" in plan and "Exchange" not in plan and "Sort " not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
