"""One current profile per patient: who they are and their last known reading of each kind.

Everything that a profile holds is the greatest of something: the latest record, the latest day with a valid
reading and the greatest reading of that day. Profiles of several batches of files therefore merge by
``max``, in any order and also if a batch comes twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.dates import TEST_DAY_SQL, test_day
from starload.operators.monitoring import PATIENT_LATEST_SQL
from starload.operators.records import AP_HI, AP_LO, CODES
from starload.schemas import PATIENT_PROFILE, PROFILE_RECORD

PROFILE_COLUMNS = [
    "patient_id", "first_name", "last_name", "age", "sex", "doc_id", "ap_hi", "ap_lo", "pressure_day",
    "cholesterol", "cholesterol_day", "gluc", "gluc_day", "last_day",
]
VALID_PRESSURE = f"ap_hi {AP_HI} and ap_lo {AP_LO} and ap_lo <= ap_hi"

# A day and its readings as one number, so that the latest day and then the greatest reading is a plain
# maximum. Valid pressures have at most three digits and codes have one.
PRESSURE = "unix_date({day}) * 1000000L + ap_hi * 1000L + ap_lo"
CODE = "unix_date({day}) * 10L + {code}"


def _greatest(rows: DataFrame) -> DataFrame:
    """One row per patient with the greatest value of each other column."""
    return rows.groupBy("patient_id").agg(*[F.max(c).alias(c) for c in rows.columns if c != "patient_id"])


def _day(packed: str, unit: int) -> Column:
    return F.date_from_unix_date(F.floor(F.col(packed) / F.lit(unit)).cast("int"))


def _digits(packed: str, unit: int, size: int) -> Column:
    return F.floor(F.pmod(F.col(packed), F.lit(unit * size)) / F.lit(unit)).cast("short")


def _packed(profiles: DataFrame) -> DataFrame:
    """Stored profiles in the form in which they merge."""
    return profiles.select(
        "patient_id", "record", F.expr(PRESSURE.format(day="pressure_day")).alias("pressure"),
        F.expr(CODE.format(day="cholesterol_day", code="cholesterol")).alias("chol"),
        F.expr(CODE.format(day="gluc_day", code="gluc")).alias("glucose"), "last_day")


def merge_profiles(tests: DataFrame, patients_with_arrival: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """``profiles`` with newly arrived tests and patient rows merged in, shaped like the table of profiles.

    Patients that have tests but no record yet are kept with a NULL ``record``, so those tests count once it comes.
    """
    dated = tests.where("patient_id is not null").withColumn("day", test_day("date")).where("day is not null")
    readings = _greatest(dated.select(
        "patient_id", F.when(F.expr(VALID_PRESSURE), F.expr(PRESSURE.format(day="day"))).alias("pressure"),
        F.when(F.expr(f"cholesterol {CODES}"), F.expr(CODE.format(day="day", code="cholesterol"))).alias("chol"),
        F.when(F.expr(f"gluc {CODES}"), F.expr(CODE.format(day="day", code="gluc"))).alias("glucose"),
        F.col("day").alias("last_day")))
    records = patients_with_arrival.where("id is not null").select(
        F.col("id").alias("patient_id"), F.struct(*PROFILE_RECORD.fieldNames()).alias("record"))
    rows = readings.unionByName(records, allowMissingColumns=True)
    if profiles is not None:
        rows = rows.unionByName(_packed(profiles))
    return _greatest(rows).select(
        "patient_id", "record",
        _digits("pressure", 1000, 1000).alias("ap_hi"), _digits("pressure", 1, 1000).alias("ap_lo"),
        _day("pressure", 1_000_000).alias("pressure_day"),
        _digits("chol", 1, 10).alias("cholesterol"), _day("chol", 10).alias("cholesterol_day"),
        _digits("glucose", 1, 10).alias("gluc"), _day("glucose", 10).alias("gluc_day"), "last_day",
    ).select(*PATIENT_PROFILE.columns)


def known_profiles(profiles: DataFrame) -> DataFrame:
    """The profiles of patients that have a record, for applications."""
    return profiles.where("record is not null").select("*", "record.*").select(*PROFILE_COLUMNS)


# DuckDB statement of the profiles over the feed tables, used to test the job.
def _latest_sql(columns: str, valid: str) -> str:
    order = ", ".join(f"{c} DESC" for c in ["day", *columns.split(", ")])
    return (f"SELECT patient_id, day, {columns} FROM dated WHERE {valid} "
            f"QUALIFY ROW_NUMBER() OVER (PARTITION BY patient_id ORDER BY {order}) = 1")


PATIENT_PROFILE_SQL = f"""
WITH dated AS (SELECT * FROM (SELECT *, {TEST_DAY_SQL} AS day FROM test_feed) WHERE day IS NOT NULL)
SELECT r.id AS patient_id, r.first_name, r.last_name, r.age, r.sex, r.doc_id,
       p.ap_hi, p.ap_lo, p.day AS pressure_day, c.cholesterol, c.day AS cholesterol_day, g.gluc, g.day AS gluc_day, l.last_day
FROM ({PATIENT_LATEST_SQL}) r
LEFT JOIN ({_latest_sql("ap_hi, ap_lo", "ap_hi BETWEEN 40 AND 300 AND ap_lo BETWEEN 20 AND 200 AND ap_lo <= ap_hi")}) p ON p.patient_id = r.id
LEFT JOIN ({_latest_sql("cholesterol", "cholesterol IN (1, 2, 3)")}) c ON c.patient_id = r.id
LEFT JOIN ({_latest_sql("gluc", "gluc IN (1, 2, 3)")}) g ON g.patient_id = r.id
LEFT JOIN (SELECT patient_id, MAX(day) AS last_day FROM dated GROUP BY patient_id) l ON l.patient_id = r.id
"""
