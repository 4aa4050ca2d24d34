"""Dimension rows derived from the staged feeds, and reports on conflicting keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.text import strip_space, trim_lower
from starload.schemas import DOCTOR_COLUMNS, LABORATORY_COLUMNS, PATIENT_DIM_COLUMNS


def dim_patient(patients: DataFrame) -> DataFrame:
    """One row per patient record: ``id`` renamed ``patient_id``; repeats are kept."""
    return patients.withColumnRenamed("id", "patient_id").select(*PATIENT_DIM_COLUMNS)


def dim_doctor(patients: DataFrame) -> DataFrame:
    """Distinct ``(doc_id, doc_name, clinic)`` triples, compared exactly (NULL equals NULL)."""
    return patients.select(*DOCTOR_COLUMNS).distinct()


def dim_laboratory(tests: DataFrame) -> DataFrame:
    """Distinct ``(lab_id, lab_name, city)`` triples over all staged tests."""
    return tests.select(*LABORATORY_COLUMNS).distinct()


def key_conflicts(rows: DataFrame, key: str, name_col: str, other_col: str) -> DataFrame:
    """Keys with more than one exact ``(name, other)`` pair, with normalised variant counts.

    Pairs are first reduced to distinct (key, pair) rows with partial aggregation, so a
    busy key does not put its raw rows into one task.
    """
    keyed = rows.where(F.col(key).isNotNull())
    pairs = keyed.groupBy(key, name_col, other_col).agg(F.count(F.lit(1)).alias("n"))
    per_key = pairs.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.count_distinct(
            F.struct(trim_lower(name_col).alias("a"), trim_lower(other_col).alias("b"))
        ).alias("n_variants_normalized_raw"),
        F.sum("n").alias("n_rows"),
    )
    return per_key.where(F.col("n_variants") > 1).select(
        key, "n_variants", F.col("n_variants_normalized_raw").alias("n_variants_normalized"), "n_rows"
    )


def doctor_key_conflicts(patients: DataFrame) -> DataFrame:
    return key_conflicts(patients, "doc_id", "doc_name", "clinic")


def lab_key_conflicts(tests: DataFrame) -> DataFrame:
    return key_conflicts(tests, "lab_id", "lab_name", "city")


def _vote(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Per key, the trimmed value on most rows, ties to the smallest; blanks do not vote."""
    v = strip_space(value)
    votes = (
        rows.select(key, v.alias("v"))
        .where(F.col("v").isNotNull() & (F.col("v") != ""))
        .groupBy(key, "v").agg(F.count(F.lit(1)).alias("c"))
    )
    # The winner has the most votes; among equals, the smallest value. max over
    # (count, reversed order) is expressed as min over (-count, value).
    best = votes.groupBy(key).agg(F.min(F.struct((-F.col("c")).alias("nc"), F.col("v"))).alias("b"))
    return best.select(key, F.col("b.v").alias(value))


def lab_canonical_names(tests: DataFrame) -> DataFrame:
    """One name and one city per laboratory id: the most frequent trimmed spelling."""
    labs = tests.where(F.col("lab_id").isNotNull())
    stats = (
        labs.groupBy("lab_id", "lab_name", "city").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("lab_id").agg(F.count(F.lit(1)).alias("n_spellings"), F.sum("n").alias("n_rows"))
    )
    names = _vote(labs, "lab_id", "lab_name")
    cities = _vote(labs, "lab_id", "city")
    return (
        stats.join(names, "lab_id", "left").join(cities, "lab_id", "left")
        .select("lab_id", "lab_name", "city", "n_spellings", F.col("n_rows").cast("long"))
    )


def doctor_current(patients_with_arrival: DataFrame) -> DataFrame:
    """Per doctor id, the greatest (doc_name, clinic) pair of its latest-arriving rows."""
    rows = patients_with_arrival.where(F.col("doc_id").isNotNull())
    latest = rows.groupBy("doc_id").agg(
        F.max(F.struct(
            F.coalesce(F.col("arrived_at").isNotNull(), F.lit(False)).alias("listed"),
            F.col("arrived_at"), F.col("doc_name"), F.col("clinic"),
        )).alias("m"),
        F.count_distinct("id").alias("n_patients"),
    )
    return latest.select(
        "doc_id", F.col("m.doc_name").alias("doc_name"), F.col("m.clinic").alias("clinic"),
        F.col("m.arrived_at").alias("arrived_at"), "n_patients",
    )


# DuckDB statements of the same results over the feed tables, used to test the jobs.
DIM_PATIENT_SQL = """
SELECT id AS patient_id, first_name, last_name, age, sex, height, weight, address FROM patient_feed
"""

DIM_DOCTOR_SQL = "SELECT DISTINCT doc_id, doc_name, clinic FROM patient_feed"

DIM_LABORATORY_SQL = "SELECT DISTINCT lab_id, lab_name, city FROM test_feed"


def _norm_sql(c: str) -> str:
    return f"lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"


def _conflicts_sql(table: str, key: str, name: str, other: str) -> str:
    return f"""
SELECT {key}, CAST(COUNT(DISTINCT ({name}, {other})) AS BIGINT) AS n_variants,
       CAST(COUNT(DISTINCT ({_norm_sql(name)}, {_norm_sql(other)})) AS BIGINT) AS n_variants_normalized,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM {table} WHERE {key} IS NOT NULL GROUP BY {key}
HAVING COUNT(DISTINCT ({name}, {other})) > 1
"""


DOCTOR_KEY_CONFLICTS_SQL = _conflicts_sql("patient_feed", "doc_id", "doc_name", "clinic")
LAB_KEY_CONFLICTS_SQL = _conflicts_sql("test_feed", "lab_id", "lab_name", "city")


def _vote_sql(value: str) -> str:
    trimmed = f"regexp_replace({value}, '^\\s+|\\s+$', '', 'g')"
    return f"""
SELECT lab_id, v AS {value} FROM (
  SELECT lab_id, v, ROW_NUMBER() OVER (PARTITION BY lab_id ORDER BY c DESC, v) AS rn FROM (
    SELECT lab_id, {trimmed} AS v, COUNT(*) AS c FROM test_feed
    WHERE lab_id IS NOT NULL AND {value} IS NOT NULL AND {trimmed} <> ''
    GROUP BY lab_id, v
  )
) WHERE rn = 1
"""


LAB_CANONICAL_NAMES_SQL = f"""
SELECT s.lab_id, n.lab_name, c.city, s.n_spellings, s.n_rows FROM (
  SELECT lab_id, CAST(COUNT(DISTINCT (lab_name, city)) AS BIGINT) AS n_spellings,
         CAST(COUNT(*) AS BIGINT) AS n_rows
  FROM test_feed WHERE lab_id IS NOT NULL GROUP BY lab_id
) s LEFT JOIN ({_vote_sql("lab_name")}) n USING (lab_id)
  LEFT JOIN ({_vote_sql("city")}) c USING (lab_id)
"""

DOCTOR_CURRENT_SQL = """
WITH a AS (SELECT file_name, MIN(arrived_at) AS arrived_at FROM feed_files GROUP BY file_name),
r AS (SELECT p.*, a.arrived_at FROM patient_feed p LEFT JOIN a ON p.src_file = a.file_name
      WHERE p.doc_id IS NOT NULL)
SELECT b.doc_id, b.doc_name, b.clinic, b.arrived_at, n.n_patients FROM (
  SELECT doc_id, doc_name, clinic, arrived_at, ROW_NUMBER() OVER (
    PARTITION BY doc_id ORDER BY arrived_at DESC NULLS LAST, doc_name DESC NULLS LAST,
    clinic DESC NULLS LAST) AS rn FROM r
) b JOIN (SELECT doc_id, CAST(COUNT(DISTINCT id) AS BIGINT) AS n_patients FROM r GROUP BY doc_id) n
  USING (doc_id) WHERE rn = 1
"""
