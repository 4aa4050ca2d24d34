"""Cholesterol screening: per-patient totals over the fact and the red list.

A patient's total over the fact equals (sum of its tests' cholesterol) times (number
of its patient rows), because every test is repeated once per patient row. So the
totals are computed from two per-patient aggregates, each partially aggregated before
its shuffle, and joined one row to one row: the fact itself is never built and a hot
patient id adds no work to any single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def patient_row_counts(patients: DataFrame) -> DataFrame:
    """``(patient_id, k)``: how many patient rows carry each non-NULL id."""
    return (
        patients.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("patient_id"))
        .agg(F.count(F.lit(1)).alias("k"))
    )


def cholesterol_totals(tests: DataFrame, patients: DataFrame) -> DataFrame:
    """``(patient_id, total_cholesterol, n_tests)`` per patient present in the fact."""
    per_test = (
        tests.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.sum("cholesterol").alias("s"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    j = per_test.join(patient_row_counts(patients), "patient_id")
    return j.select(
        "patient_id",
        (F.col("s") * F.col("k")).cast("long").alias("total_cholesterol"),
        (F.col("n") * F.col("k")).cast("long").alias("n_tests"),
    )


def totals_from_fact(fact: DataFrame) -> DataFrame:
    """Sum of non-NULL cholesterol per patient over stored fact rows (NULL if none)."""
    return fact.groupBy("patient_id").agg(
        F.sum("cholesterol").cast("long").alias("total_cholesterol"),
        F.count(F.lit(1)).alias("n_tests"),
    )


def limit_groups(totals: DataFrame, limit: int | None = 100) -> DataFrame:
    """The ``limit`` groups with the lowest patient_id; every group when limit is None."""
    if limit is None:
        return totals
    return totals.orderBy("patient_id").limit(limit)


def threshold_filter(totals: DataFrame, threshold: int = 10) -> DataFrame:
    """Totals strictly above ``threshold``; a NULL total is never flagged."""
    return totals.where(F.col("total_cholesterol") > F.lit(threshold))


def red_list(totals: DataFrame, limit: int | None = 100, threshold: int = 10) -> DataFrame:
    """Limit first, then threshold: the screening the hourly monitoring reports."""
    return threshold_filter(limit_groups(totals, limit), threshold).select(
        "patient_id", "total_cholesterol"
    )


def patient_red_list(tests: DataFrame, patients: DataFrame, limit: int | None = 100,
                     threshold: int = 10) -> DataFrame:
    return red_list(cholesterol_totals(tests, patients), limit, threshold)


def red_list_by_doctor(tests: DataFrame, patients: DataFrame, current: DataFrame,
                       threshold: int = 10) -> DataFrame:
    """Every flagged patient with the doctor of the patient's current record."""
    flagged = patient_red_list(tests, patients, None, threshold)
    doctors = current.select(F.col("id").alias("patient_id"), "doc_id", "doc_name", "clinic")
    return flagged.join(doctors, "patient_id", "left").select(
        "patient_id", "total_cholesterol", "doc_id", "doc_name", "clinic"
    )


def red_list_first_flagged(tests_with_arrival: DataFrame, patients: DataFrame,
                           threshold: int = 10) -> DataFrame:
    """For each patient whose running total passes ``threshold``, the delivery that did it.

    Rows are grouped per (patient, arrival) first, so the running sum is a window over
    arrivals of one patient, not over its raw rows. The patient-row multiplicity k
    scales every delivery's sum.
    """
    per_arrival = (
        tests_with_arrival.where(F.col("patient_id").isNotNull() & F.col("arrived_at").isNotNull())
        .groupBy("patient_id", "arrived_at")
        .agg(F.sum("cholesterol").alias("s"), F.min("src_file").alias("src_file"))
        .join(patient_row_counts(patients), "patient_id")
        .withColumn("s", F.col("s") * F.col("k"))
    )
    from pyspark.sql import Window

    w = Window.partitionBy("patient_id").orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, 0)
    running = per_arrival.withColumn("running", F.sum("s").over(w))
    crossed = running.where(F.col("running") > threshold)
    first = crossed.groupBy("patient_id").agg(
        F.min_by(F.struct("arrived_at", "src_file"), "arrived_at").alias("f")
    )
    final = per_arrival.groupBy("patient_id").agg(F.sum("s").cast("long").alias("final_total"))
    return first.join(final, "patient_id").select(
        "patient_id", F.col("f.arrived_at").alias("first_flagged_at"),
        F.col("f.src_file").alias("src_file"), "final_total",
    )


# DuckDB statements of the same results over the feed tables, used to test the jobs.
FACT_JOIN_SQL = """
SELECT t.ap_hi, t.ap_lo, t.cholesterol, t.gluc, t.smoke, t.alco, t.active, t.cardio,
       t.lab_id, t.patient_id, p.doc_id, t.date
FROM test_feed t JOIN patient_feed p ON t.patient_id = p.id
"""

CHOLESTEROL_TOTALS_SQL = f"""
SELECT patient_id, CAST(SUM(cholesterol) AS BIGINT) AS total_cholesterol,
       CAST(COUNT(*) AS BIGINT) AS n_tests
FROM ({FACT_JOIN_SQL}) f GROUP BY patient_id
"""

PATIENT_RED_LIST_SQL = f"""
SELECT patient_id, total_cholesterol FROM (
  SELECT patient_id, total_cholesterol FROM ({CHOLESTEROL_TOTALS_SQL}) s
  ORDER BY patient_id LIMIT 100
) WHERE total_cholesterol > 10
"""

RED_LIST_ALL_SQL = f"""
SELECT patient_id, total_cholesterol FROM ({CHOLESTEROL_TOTALS_SQL}) s WHERE total_cholesterol > 10
"""

FIRST_ARRIVAL_SQL = """
SELECT file_name, MIN(arrived_at) AS arrived_at,
       arg_min(sender, arrived_at) AS sender, arg_min(feed, arrived_at) AS feed
FROM feed_files GROUP BY file_name
"""

PATIENT_LATEST_SQL = f"""
SELECT id, age, sex, height, weight, first_name, last_name, address, clinic, doc_name,
       doc_id, src_file, arrived_at FROM (
  SELECT p.*, a.arrived_at, ROW_NUMBER() OVER (
    PARTITION BY p.id ORDER BY a.arrived_at DESC NULLS LAST, p.src_file DESC,
      p.age DESC NULLS LAST, p.sex DESC NULLS LAST, p.height DESC NULLS LAST,
      p.weight DESC NULLS LAST, p.first_name DESC NULLS LAST, p.last_name DESC NULLS LAST,
      p.address DESC NULLS LAST, p.clinic DESC NULLS LAST, p.doc_name DESC NULLS LAST,
      p.doc_id DESC NULLS LAST) AS rn
  FROM patient_feed p LEFT JOIN ({FIRST_ARRIVAL_SQL}) a ON p.src_file = a.file_name
  WHERE p.id IS NOT NULL
) WHERE rn = 1
"""

RED_LIST_BY_DOCTOR_SQL = f"""
SELECT r.patient_id, r.total_cholesterol, c.doc_id, c.doc_name, c.clinic
FROM ({RED_LIST_ALL_SQL}) r LEFT JOIN ({PATIENT_LATEST_SQL}) c ON r.patient_id = c.id
"""

RED_LIST_FIRST_FLAGGED_SQL = f"""
WITH k AS (SELECT id, COUNT(*) AS k FROM patient_feed WHERE id IS NOT NULL GROUP BY id),
per_arrival AS (
  SELECT t.patient_id, a.arrived_at, SUM(t.cholesterol) * k.k AS s, MIN(t.src_file) AS src_file
  FROM test_feed t JOIN ({FIRST_ARRIVAL_SQL}) a ON t.src_file = a.file_name
  JOIN k ON t.patient_id = k.id
  GROUP BY t.patient_id, a.arrived_at, k.k
),
running AS (
  SELECT *, SUM(s) OVER (PARTITION BY patient_id ORDER BY arrived_at
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM per_arrival
)
SELECT f.patient_id, f.first_flagged_at, f.src_file, t.final_total FROM (
  SELECT patient_id, arg_min(arrived_at, arrived_at) AS first_flagged_at,
         arg_min(src_file, arrived_at) AS src_file
  FROM running WHERE run > 10 GROUP BY patient_id
) f JOIN (SELECT patient_id, CAST(SUM(s) AS BIGINT) AS final_total FROM per_arrival GROUP BY patient_id) t
  USING (patient_id)
"""
