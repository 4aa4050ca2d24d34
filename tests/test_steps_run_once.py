"""Repeated tests are removed once, as that shuffles every whole row."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from starload.operators import records
from tests.test_large_tables import PATIENTS, TESTS, _plan, _rows


def test_hot_patients_are_looked_up_in_the_tests_as_delivered(spark, monkeypatch):
    looked_at = []
    monkeypatch.setattr(records, "hot_keys", lambda df, key: looked_at.append(df) or [])
    tests, patients = _rows(spark, TESTS, "patient_id", 3), _rows(spark, PATIENTS, "id", 3)
    records.clean_tests(tests.drop("arrived_at"), patients)
    resends = tests.withColumns({"delivered_at": F.col("arrived_at"), "delivery_id": F.lit(1)})
    records.as_of(tests, resends, patients, "2024-07-01 00:00:00")
    assert len(looked_at) == 2 and not any("Aggregate" in _plan(df) for df in looked_at)


def test_repeated_tests_are_removed_where_they_meet_their_patient(spark):
    tests, patients = _rows(spark, TESTS, "patient_id", 3), _rows(spark, PATIENTS, "id", 2)
    tests = tests.union(tests)
    resends = tests.limit(0).withColumns({"delivered_at": F.col("arrived_at"), "delivery_id": F.lit(1)})
    listed = tests.withColumn("arrived_at", F.lit("2024-01-01").cast("timestamp"))
    for rows in (records.clean_tests(tests.drop("arrived_at"), patients), records.as_of(listed, resends, patients, "2024-07-01")):
        assert sorted(r.patient_id for r in rows.collect()) == [0, 1, 2]
        assert not re.search(r"hashpartitioning\([^)]*ap_lo", rows._jdf.queryExecution().executedPlan().toString())
