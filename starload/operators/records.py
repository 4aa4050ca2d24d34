"""Tables of single tests for analysts: cleaned, or as they were known at a past moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.dates import TEST_DAY_SQL, test_day
from starload.operators.dimensions import LAB_CANONICAL_NAMES_SQL, lab_canonical_names
from starload.operators.joins import default_salts, hot_keys, salted_join
from starload.operators.monitoring import FIRST_ARRIVAL_SQL, PATIENT_LATEST_SQL
from starload.operators.patients import patient_latest
from starload.schemas import TEST_COLUMNS

AP_HI, AP_LO = "between 40 and 300", "between 20 and 200"
CODES, FLAGS = "in (1, 2, 3)", "in (0, 1)"
# Which readings and attributes are plausible; others become NULL.
PLAUSIBLE = {
    "ap_hi": AP_HI, "ap_lo": AP_LO, "cholesterol": CODES, "gluc": CODES,
    "smoke": FLAGS, "alco": FLAGS, "active": FLAGS, "cardio": FLAGS,
    "height": "between 100 and 230", "weight": "between 20 and 300", "sex": "in (1, 2)",
}
CLEAN_COLUMNS = [
    "patient_id", "day", "ap_hi", "ap_lo", "cholesterol", "gluc", "smoke", "alco", "active", "cardio", "lab_id",
    "lab_name", "city", "doc_id", "age", "sex", "height", "weight", "src_file",
]
SWAPPED = f"ap_lo > ap_hi and ap_lo {AP_HI} and ap_hi {AP_LO}"
# An age that must be in days, in years.
YEARS = "case when age > 150 then cast(floor(age / 365.25) as smallint) else age end"


def _plausible(column: str) -> Column:
    return F.when(F.expr(f"{column} {PLAUSIBLE[column]}"), F.col(column)).alias(column)


def _with_patient(tests: DataFrame, patients: DataFrame, delivered: DataFrame) -> DataFrame:
    """Each distinct test with the attributes of its patient's row, one per id; NULL if there is none.

    Patients with very many tests are looked up in the tests as ``delivered``, so that ``tests`` is computed only once.
    """
    about = patients.select("id", "age", "sex", "height", "weight", "doc_id")
    return salted_join(tests, about, "patient_id", "id", hot_keys(delivered, "patient_id"), default_salts(tests), "left", once=True)


def clean_tests(tests: DataFrame, current: DataFrame) -> DataFrame:
    """Every delivered test once, with repaired readings, one name per laboratory and the patient's ``current`` row.

    Pressures that were swapped are put right, ages in days become years, and values that can't be are NULL.
    """
    labs = lab_canonical_names(tests).select(F.col("lab_id").alias("_lab"), "lab_name", "city")
    repaired = _with_patient(tests, current, tests).drop("lab_name", "city").withColumns({
        "ap_hi": F.expr(f"if({SWAPPED}, ap_lo, ap_hi)"), "ap_lo": F.expr(f"if({SWAPPED}, ap_hi, ap_lo)"), "day": test_day("date"),
        "age": F.expr(YEARS)})
    # Laboratory ids are 16-bit numbers, so there are at most 65,536 names.
    whole = repaired.join(F.broadcast(labs), F.col("lab_id") == F.col("_lab"), "left").drop("_lab")
    return whole.select(*[_plausible(c) if c in PLAUSIBLE else F.col(c) for c in CLEAN_COLUMNS])


def as_of(tests_with_arrival: DataFrame, resends: DataFrame, patients_with_arrival: DataFrame, moment: str) -> DataFrame:
    """The distinct tests and their patients' attributes as known at the UTC time ``moment``.

    A file sent again by then holds what its latest delivery says; other files count from their first arrival.
    Patient files that the manifest doesn't list count as always known. Later deliveries never change a row.
    """
    at = F.lit(moment).cast("timestamp")
    columns = ["src_file", *TEST_COLUMNS]
    known = resends.where(F.col("delivered_at") <= at)
    latest = known.groupBy("src_file").agg(F.max(F.struct("delivered_at", "delivery_id")).alias("d")).select("src_file", "d.*")
    corrected = known.join(latest, ["src_file", "delivered_at", "delivery_id"], "left_semi").select(*columns)
    first = tests_with_arrival.where(F.col("arrived_at") <= at).join(latest, "src_file", "left_anti").select(*columns)
    patients = patient_latest(patients_with_arrival.where(F.col("arrived_at").isNull() | (F.col("arrived_at") <= at)))
    return _with_patient(first.union(corrected), patients, tests_with_arrival).select(
        *columns, "age", "sex", "height", "weight", "doc_id")


# DuckDB statements of the same results over the feed tables, used to test the jobs.
CLEAN_TESTS_SQL = f"""
WITH t AS (
  SELECT * REPLACE (CASE WHEN {SWAPPED} THEN ap_lo ELSE ap_hi END AS ap_hi,
                    CASE WHEN {SWAPPED} THEN ap_hi ELSE ap_lo END AS ap_lo), {TEST_DAY_SQL} AS day
  FROM (SELECT DISTINCT * FROM test_feed)
),
j AS (
  SELECT t.* EXCLUDE (lab_name, city), l.lab_name, l.city, p.doc_id, p.sex, p.height, p.weight, {YEARS} AS age
  FROM t LEFT JOIN ({LAB_CANONICAL_NAMES_SQL}) l ON t.lab_id = l.lab_id LEFT JOIN ({PATIENT_LATEST_SQL}) p ON t.patient_id = p.id
)
SELECT {", ".join(f"CASE WHEN {c} {PLAUSIBLE[c]} THEN {c} END AS {c}" if c in PLAUSIBLE else c for c in CLEAN_COLUMNS)} FROM j
"""


def as_of_sql(moment: str = "2024-07-01 00:00:00") -> str:
    at = f"TIMESTAMPTZ '{moment}+00'"
    columns = ", ".join(["src_file", *TEST_COLUMNS])
    return f"""
WITH arrival AS ({FIRST_ARRIVAL_SQL}),
known AS (SELECT * FROM test_resends WHERE delivered_at <= {at}),
t AS (
  SELECT {columns} FROM (SELECT *, RANK() OVER (PARTITION BY src_file ORDER BY delivered_at DESC, delivery_id DESC) AS r FROM known) WHERE r = 1
  UNION
  SELECT {columns} FROM test_feed WHERE src_file NOT IN (SELECT src_file FROM known)
    AND src_file IN (SELECT file_name FROM arrival WHERE arrived_at <= {at})
),
p AS ({PATIENT_LATEST_SQL.replace("WHERE p.id IS NOT NULL", f"WHERE p.id IS NOT NULL AND (a.arrived_at IS NULL OR a.arrived_at <= {at})")})
SELECT t.*, p.age, p.sex, p.height, p.weight, p.doc_id FROM t LEFT JOIN p ON t.patient_id = p.id
"""
