"""The full refresh of the warehouse and the loads it is made of.

``refresh_warehouse`` is one scheduled run: reset the six tables, stage both feeds,
append the fact with ids, load the three dimensions, then report the red list.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.functions.dates import TEST_DAY_SQL, test_day
from starload.functions.guards import require_not_null
from starload.operators.dimensions import dim_doctor, dim_laboratory, dim_patient
from starload.operators.fact import fact_join, number_rows
from starload.operators.monitoring import red_list, totals_from_fact
from starload.operators.patients import merge_history, patient_history
from starload.operators.profiles import merge_profiles
from starload.plans.warehouse import Warehouse
from starload.schemas import BLOODTEST, PATIENT_COLUMNS, PATIENT_HISTORY, PATIENT_PROFILE, TEST_COLUMNS
from starload.session import scratch_path, stored


def load_fact_bloodtest(wh: Warehouse, tests: DataFrame, patients: DataFrame) -> DataFrame:
    """Append the fact join of ``tests`` and ``patients`` with ids continuing the table's.

    A NULL date fails the load before anything reaches the table. Returns the rows added.
    """
    start = wh.next_id()
    rows = require_not_null(fact_join(tests, patients), ["date"], "bloodtest")
    numbered = number_rows(wh.spark, rows, scratch_path(wh.spark, "fact"), start)
    wh.append(BLOODTEST.name, numbered)
    return wh.table(BLOODTEST.name).where(F.col("bloodtest_id") >= start).select(*numbered.columns)


def load_dimension(wh: Warehouse, name: str, rows: DataFrame, mode: str = "append") -> DataFrame:
    """Load one dimension by append or replace; returns the rows of this load."""
    wh.load(name, rows, mode)
    return wh.validated(name, rows)


def stage_feeds(wh: Warehouse, tests: DataFrame, patients: DataFrame) -> None:
    wh.append("staging_logs", tests.select(*TEST_COLUMNS))
    wh.append("staging_patient", patients.select(*PATIENT_COLUMNS))


def refresh_warehouse(wh: Warehouse, tests: DataFrame, patients: DataFrame,
                      limit: int | None = 100, threshold: int = 10) -> DataFrame:
    """One full run; returns the red list computed from the stored fact."""
    wh.reset()
    stage_feeds(wh, tests, patients)
    staged_tests = wh.table("staging_logs")
    staged_patients = wh.table("staging_patient")
    load_fact_bloodtest(wh, staged_tests, staged_patients)
    wh.append("patient", dim_patient(staged_patients))
    wh.append("doctor", dim_doctor(staged_patients))
    wh.append("laboratory", dim_laboratory(staged_tests))
    return red_list(totals_from_fact(wh.table("bloodtest")), limit, threshold)


def update_history(wh: Warehouse, patients_with_arrival: DataFrame) -> DataFrame:
    """Merge newly arrived patient rows into the table of patient versions; returns the table."""
    if wh.exists(PATIENT_HISTORY.name):
        rows = merge_history(wh.table(PATIENT_HISTORY.name), patients_with_arrival)
    else:
        wh.create(PATIENT_HISTORY)
        rows = patient_history(patients_with_arrival)
    wh.replace(PATIENT_HISTORY.name, rows)
    return wh.table(PATIENT_HISTORY.name)


def update_profiles(wh: Warehouse, tests: DataFrame, patients_with_arrival: DataFrame) -> DataFrame:
    """Merge newly arrived tests and patient rows into the table of patient profiles; returns the table."""
    stored_profiles = None
    if wh.exists(PATIENT_PROFILE.name):
        stored_profiles = wh.table(PATIENT_PROFILE.name)
    else:
        wh.create(PATIENT_PROFILE)
    wh.replace(PATIENT_PROFILE.name, merge_profiles(tests, patients_with_arrival, stored_profiles))
    return wh.table(PATIENT_PROFILE.name)


def write_bucketed_staging(spark: SparkSession, tests: DataFrame, patients: DataFrame,
                           database: str, location: str, buckets: int) -> DataFrame:
    """Store both staging tables bucketed by patient key and sorted as declared.

    Returns the fact join of the two stored tables, which reads matching buckets side
    by side: neither input is shuffled again. Of a bucket only the patients' keys are held in memory, as the
    tests aren't sorted by patient and would have to be sorted for a merge.
    """
    wh = Warehouse(spark, database, location, buckets=buckets)
    for name in ("staging_logs", "staging_patient"):
        wh.drop(name)
        wh.create(wh.spec(name))
    stage_feeds(wh, tests, patients)
    return fact_join(wh.table("staging_logs"), wh.table("staging_patient").hint("shuffle_hash"), hot=[])


def backfill_fact_range(tests: DataFrame, patients: DataFrame, path: str,
                        from_day: str = "2024-01-01", to_day: str = "2024-12-31") -> DataFrame:
    """Rebuild the fact rows of test days ``from_day .. to_day`` in the day-partitioned table at ``path``.

    The new rows are computed in full before the table changes. Every day of the range is
    then overwritten, also those that have no rows any more; other days stay as they were.
    Returns the table's rows of the range (read with partition pruning).
    """
    spark = tests.sparkSession
    in_range = F.col("day").between(F.lit(from_day).cast("date"), F.lit(to_day).cast("date"))
    chosen = tests.withColumn("day", test_day("date")).where(in_range).drop("day")
    rows = stored(fact_join(chosen, patients).withColumn("day", test_day("date")), "backfill")
    emptied = _days(_fact_by_day(spark, path, rows.schema).where(in_range)) - _days(rows)
    (
        rows.hint("rebalance", "day").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day").parquet(path)
    )
    for day in sorted(emptied):
        rows.drop("day").limit(0).write.mode("overwrite").parquet(f"{path}/day={day}")
    return _fact_by_day(spark, path, rows.schema).where(in_range)


def _fact_by_day(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _days(rows: DataFrame) -> set:
    return {r.day for r in rows.select("day").distinct().collect()}


# DuckDB statement of the backfill's default range over the feed tables, used to test it.
BACKFILL_2024_SQL = f"""
WITH t AS (SELECT *, {TEST_DAY_SQL} AS day FROM test_feed)
SELECT t.ap_hi, t.ap_lo, t.cholesterol, t.gluc, t.smoke, t.alco, t.active, t.cardio, t.lab_id,
       t.patient_id, p.doc_id, t.date, t.day
FROM t JOIN patient_feed p ON t.patient_id = p.id
WHERE t.day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""
