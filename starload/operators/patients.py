"""Current and historical patient records, built from deliveries in arrival order.

A patient record's arrival is the earliest delivery of its file; a record from a
file missing from the manifest counts as the earliest of all. All choices are
aggregates over one patient id (``max`` of a struct) or windows over the versions of
one id, so they run with partial aggregation and never gather a feed in one task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.joins import default_salts, hot_keys, salted_join
from starload.schemas import PATIENT_COLUMNS
from starload.session import stored

FEED_COLUMNS = PATIENT_COLUMNS + ["src_file"]
ATTRIBUTES = [c for c in PATIENT_COLUMNS if c != "id"]


def _version_order_struct() -> F.Column:
    """Orders rows of one id: listed arrivals after unlisted, later arrival, greater
    file name, then the greatest row in table order (NULL lowest)."""
    return F.struct(
        F.col("arrived_at").isNotNull().alias("_listed"),
        F.col("arrived_at").alias("_arrival"),
        F.col("src_file").alias("_file"),
        *[F.col(c).alias(f"_{c}") for c in FEED_COLUMNS if c != "src_file"],
        *[F.col(c) for c in FEED_COLUMNS],
        F.col("arrived_at"),
    )


def patient_latest(patients_with_arrival: DataFrame) -> DataFrame:
    """One row per non-NULL id: its latest delivered version and that version's arrival."""
    rows = patients_with_arrival.where(F.col("id").isNotNull())
    best = rows.groupBy(F.col("id").alias("_id")).agg(F.max(_version_order_struct()).alias("b"))
    return best.select(*[F.col(f"b.{c}").alias(c) for c in FEED_COLUMNS + ["arrived_at"]])


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``current`` (both shaped like patient_latest).

    A stored row is replaced when an update for its id is later or equal under the
    version order, so applying the same batch twice changes nothing.
    """
    return patient_latest(current.unionByName(updates))


def update_current(updates: DataFrame, path: str) -> DataFrame:
    """Merge ``updates`` (shaped like patient_latest) into the table of current patients at ``path``.

    The merged rows are computed in full before the table is overwritten. Returns the table.
    """
    spark = updates.sparkSession
    try:
        updates = merge_latest(spark.read.parquet(path), updates)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    stored(updates, "current-patients").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _one_row_per_file(rows: DataFrame) -> DataFrame:
    """One row per (id, file) as in patient_latest, with the file's earliest arrival."""
    best = rows.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("_id"), F.col("src_file").alias("_sf")).agg(
        F.max(_version_order_struct()).alias("b"), F.min("arrived_at").alias("_first"))
    return best.select(*[F.col(f"b.{c}").alias(c) for c in FEED_COLUMNS], F.col("_first").alias("arrived_at"))


def _intervals(per_file: DataFrame) -> DataFrame:
    """One row per version of an id with its validity and ``seen``, the files that held it and their arrivals."""
    w = Window.partitionBy("id").orderBy(F.col("arrived_at").asc_nulls_first(), "src_file")
    attrs = F.struct(*[F.col(c) for c in ATTRIBUTES])
    prev_attrs = F.lag(attrs).over(w)
    marked = per_file.withColumn("_new", F.when(prev_attrs.isNull() | ~attrs.eqNullSafe(prev_attrs), 1).otherwise(0))
    file = F.struct("arrived_at", "src_file")
    versions = marked.withColumn("_version", F.sum("_new").over(w)).groupBy("id", "_version").agg(
        F.first(attrs).alias("_a"), F.sort_array(F.collect_list(file)).alias("seen"))
    following = F.lead(F.col("seen")[0]["arrived_at"]).over(Window.partitionBy("id").orderBy("_version"))
    return versions.select(
        "id", *[F.col(f"_a.{c}").alias(c) for c in ATTRIBUTES],
        F.col("seen")[0]["arrived_at"].alias("valid_from"), following.alias("valid_to"),
        following.isNull().alias("is_current"), "seen",
    )


def patient_history(patients_with_arrival: DataFrame) -> DataFrame:
    """Validity intervals of each patient's attributes: one row per version.

    One row is kept per (id, file), as in patient_latest; consecutive rows of one id
    with equal attributes (NULL equal to NULL) continue the same version. ``seen`` lists each version's files.
    """
    return _intervals(_one_row_per_file(patients_with_arrival))


def merge_history(history: DataFrame, patients_with_arrival: DataFrame) -> DataFrame:
    """``history`` (shaped like patient_history) with newly arrived patient rows merged in.

    Only the patients named in the new rows are worked out again. A late file may split a version in two, as
    ``seen`` tells which files held it before and after. Files may come in any order and more than once.
    """
    rows = patients_with_arrival.where(F.col("id").isNotNull()).select(*FEED_COLUMNS, "arrived_at")
    named = rows.select("id").distinct()
    known = history.join(named, "id", "left_semi").withColumn("file", F.explode("seen")).select(
        *PATIENT_COLUMNS, "file.src_file", "file.arrived_at")
    return history.join(named, "id", "left_anti").unionByName(patient_history(known.unionByName(rows)))


def fact_with_current_patient(tests: DataFrame, current: DataFrame) -> DataFrame:
    """Each test joined once to its patient's current record (one row per id)."""
    cur = current.select("id", "doc_id", "age", "sex")
    t = tests.where(F.col("patient_id").isNotNull()).select(
        "ap_hi", "ap_lo", "cholesterol", "gluc", "smoke", "alco", "active", "cardio",
        "lab_id", "patient_id", "date",
    )
    return salted_join(t, cur, "patient_id", "id", hot_keys(t, "patient_id"), default_salts(t)).select(
        "ap_hi", "ap_lo", "cholesterol", "gluc", "smoke", "alco", "active", "cardio",
        "lab_id", "patient_id", "date", "doc_id", "age", "sex",
    )


# DuckDB statements of the same results over the feed tables, used to test the jobs.
_ARRIVAL_SQL = "SELECT file_name, MIN(arrived_at) AS arrived_at FROM feed_files GROUP BY file_name"
_TIE_ORDER = (
    "a.arrived_at DESC NULLS LAST, p.src_file DESC, p.age DESC NULLS LAST, p.sex DESC NULLS LAST, "
    "p.height DESC NULLS LAST, p.weight DESC NULLS LAST, p.first_name DESC NULLS LAST, "
    "p.last_name DESC NULLS LAST, p.address DESC NULLS LAST, p.clinic DESC NULLS LAST, "
    "p.doc_name DESC NULLS LAST, p.doc_id DESC NULLS LAST"
)

PATIENT_HISTORY_SQL = f"""
WITH per_file AS (
  SELECT * FROM (
    SELECT p.*, a.arrived_at, ROW_NUMBER() OVER (PARTITION BY p.id, p.src_file ORDER BY {_TIE_ORDER}) AS rn
    FROM patient_feed p LEFT JOIN ({_ARRIVAL_SQL}) a ON p.src_file = a.file_name
    WHERE p.id IS NOT NULL
  ) WHERE rn = 1
),
marked AS (
  SELECT *, LAG((age, sex, height, weight, first_name, last_name, address, clinic, doc_name, doc_id))
            OVER (PARTITION BY id ORDER BY arrived_at NULLS FIRST, src_file) AS prev
  FROM per_file
),
versions AS (
  SELECT * FROM marked
  WHERE prev IS NULL OR prev IS DISTINCT FROM
        (age, sex, height, weight, first_name, last_name, address, clinic, doc_name, doc_id)
)
SELECT id, age, sex, height, weight, first_name, last_name, address, clinic, doc_name, doc_id,
       arrived_at AS valid_from,
       LEAD(arrived_at) OVER (PARTITION BY id ORDER BY arrived_at NULLS FIRST, src_file) AS valid_to,
       LEAD(arrived_at) OVER (PARTITION BY id ORDER BY arrived_at NULLS FIRST, src_file) IS NULL AS is_current
FROM versions
"""

FACT_WITH_CURRENT_PATIENT_SQL = f"""
WITH cur AS (
  SELECT * FROM (
    SELECT p.*, ROW_NUMBER() OVER (PARTITION BY p.id ORDER BY {_TIE_ORDER}) AS rn
    FROM patient_feed p LEFT JOIN ({_ARRIVAL_SQL}) a ON p.src_file = a.file_name
    WHERE p.id IS NOT NULL
  ) WHERE rn = 1
)
SELECT t.ap_hi, t.ap_lo, t.cholesterol, t.gluc, t.smoke, t.alco, t.active, t.cardio, t.lab_id,
       t.patient_id, t.date, c.doc_id, c.age, c.sex
FROM test_feed t JOIN cur c ON t.patient_id = c.id
"""
