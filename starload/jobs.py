"""Runnable jobs: each takes a Spark session and the folder holding the feed tables.

Every job reads the Parquet feeds it needs from ``folder`` (``test_feed``,
``patient_feed``, ``feed_files``, ``landing_lines``, ``quality_rules``) and returns a
DataFrame; jobs that maintain tables write them under the session's checkpoint
folder (``spark.checkpoint.dir``), which must be shared by all executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators import (
    analytics, deliveries, dimensions, entities, fact, features, labs, models, monitoring, patients, profiles, quality,
    records, similar, star,
)
from starload.plans import refresh
from starload.plans.file_warehouse import FileWarehouse
from starload.plans.warehouse import Warehouse
from starload.sources import landing
from starload.sources.feeds import read_table, with_arrival
from starload.session import apply_recommended_conf, scratch_path, stored

DEFAULT_NULL_CHECKS = [
    ("patient", "patient_id"), ("patient", "weight"), ("patient", "address"),
    ("bloodtest", "cholesterol"), ("bloodtest", "date"),
]


def _feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    apply_recommended_conf(spark)
    return read_table(spark, folder, "test_feed"), read_table(spark, folder, "patient_feed")


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    path = scratch_path(spark, name)
    database = "starload_" + path.rsplit("-", 1)[-1][:12]
    return Warehouse(spark, database, path)


def _current_patients(spark: SparkSession, folder: str) -> DataFrame:
    pf = read_table(spark, folder, "patient_feed")
    ff = read_table(spark, folder, "feed_files")
    return patients.patient_latest(with_arrival(pf, ff))


# ---- the warehouse run and its loads ----------------------------------------------

def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of a fresh warehouse from both feeds; returns the red list."""
    tests, pats = _feeds(spark, folder)
    return refresh.refresh_warehouse(_warehouse(spark, "warehouse"), tests, pats)


def _fresh_warehouse(spark: SparkSession, name: str) -> Warehouse:
    wh = _warehouse(spark, name)
    wh.reset()
    return wh


def load_fact_bloodtest(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append the fact of both feeds to ``warehouse``, by default a new one; returns the rows added."""
    tests, pats = _feeds(spark, folder)
    return refresh.load_fact_bloodtest(warehouse or _fresh_warehouse(spark, "fact"), tests, pats)


def load_dim_patient(spark: SparkSession, folder: str, mode: str = "append",
                     warehouse: Warehouse | None = None) -> DataFrame:
    """Load the patient dimension by ``append`` or ``replace``; returns the rows of this load."""
    _, pats = _feeds(spark, folder)
    wh = warehouse or _fresh_warehouse(spark, "dims")
    return refresh.load_dimension(wh, "patient", dimensions.dim_patient(pats), mode)


def load_dim_doctor(spark: SparkSession, folder: str, mode: str = "append",
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Load the doctor dimension by ``append`` or ``replace``; returns the rows of this load."""
    _, pats = _feeds(spark, folder)
    wh = warehouse or _fresh_warehouse(spark, "dims")
    return refresh.load_dimension(wh, "doctor", dimensions.dim_doctor(pats), mode)


def load_dim_laboratory(spark: SparkSession, folder: str, mode: str = "append",
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Load the laboratory dimension by ``append`` or ``replace``; returns the rows of this load."""
    tests, _ = _feeds(spark, folder)
    wh = warehouse or _fresh_warehouse(spark, "dims")
    return refresh.load_dimension(wh, "laboratory", dimensions.dim_laboratory(tests), mode)


def write_bucketed_staging(spark: SparkSession, folder: str) -> DataFrame:
    tests, pats = _feeds(spark, folder)
    path = scratch_path(spark, "bucketed")
    database = "starload_b_" + path.rsplit("-", 1)[-1][:12]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return refresh.write_bucketed_staging(spark, tests, pats, database, path, buckets)


def backfill_fact_range(spark: SparkSession, folder: str, from_day: str = "2024-01-01",
                        to_day: str = "2024-12-31", table: str | None = None) -> DataFrame:
    """Rebuild the test days ``from_day .. to_day`` of the fact table at ``table``, by default a new one."""
    tests, pats = _feeds(spark, folder)
    return refresh.backfill_fact_range(tests, pats, table or scratch_path(spark, "fact-by-day"), from_day, to_day)


def _file_warehouse(spark: SparkSession, folder: str) -> FileWarehouse:
    """A new warehouse that holds the staged feeds of ``folder``."""
    wh = FileWarehouse(spark, scratch_path(spark, "file-warehouse"))
    wh.add_files(*_feeds(spark, folder))
    return wh


def hourly_warehouse_run(spark: SparkSession, folder: str, warehouse: FileWarehouse | None = None) -> DataFrame:
    """Load the raw files in ``landing_lines`` into ``warehouse``; returns the fact rows that they add.

    Without a warehouse, a new one is first filled with the staged feeds.
    """
    return (warehouse or _file_warehouse(spark, folder)).load_landing_files(_landing(spark, folder))


def apply_corrected_files(spark: SparkSession, folder: str, warehouse: FileWarehouse | None = None) -> DataFrame:
    """Replace the tests of the files in ``test_resends`` by their latest delivery; returns what changed.

    Without a warehouse, a new one is first filled with the staged feeds.
    """
    wh = warehouse or _file_warehouse(spark, folder)
    return wh.correct_files(read_table(spark, folder, "test_resends"))


# ---- screening -----------------------------------------------------------------------

def patient_red_list(spark: SparkSession, folder: str) -> DataFrame:
    tests, pats = _feeds(spark, folder)
    return monitoring.patient_red_list(tests, pats)


def cholesterol_totals(spark: SparkSession, folder: str) -> DataFrame:
    tests, pats = _feeds(spark, folder)
    return monitoring.cholesterol_totals(tests, pats)


def red_list_by_doctor(spark: SparkSession, folder: str) -> DataFrame:
    tests, pats = _feeds(spark, folder)
    return monitoring.red_list_by_doctor(tests, pats, _current_patients(spark, folder))


def red_list_first_flagged(spark: SparkSession, folder: str) -> DataFrame:
    tests, pats = _feeds(spark, folder)
    ff = read_table(spark, folder, "feed_files")
    return monitoring.red_list_first_flagged(with_arrival(tests, ff), pats)


# ---- the fact join -------------------------------------------------------------------

def star_join(spark: SparkSession, folder: str) -> DataFrame:
    return star.star_join(*_feeds(spark, folder))


def orphan_tests(spark: SparkSession, folder: str) -> DataFrame:
    tests, pats = _feeds(spark, folder)
    return fact.orphan_tests(tests, pats)


def fact_drop_summary(spark: SparkSession, folder: str) -> DataFrame:
    tests, pats = _feeds(spark, folder)
    return fact.fact_drop_summary(tests, pats)


# ---- quality -------------------------------------------------------------------------

def null_count(spark: SparkSession, folder: str) -> DataFrame:
    tests, pats = _feeds(spark, folder)
    return quality.null_count_report({"test_feed": tests, "patient_feed": pats})


def _star_views(tests: DataFrame, pats: DataFrame) -> dict[str, DataFrame]:
    bloodtest = fact.fact_join(tests, pats)
    return {
        "staging_logs": tests,
        "staging_patient": pats,
        "patient": dimensions.dim_patient(pats),
        "doctor": dimensions.dim_doctor(pats),
        "laboratory": dimensions.dim_laboratory(tests),
        "bloodtest": bloodtest,
    }


def null_report(spark: SparkSession, folder: str, pairs=None) -> DataFrame:
    """NULL counts of the ``pairs`` of table and column, written as a report."""
    tests, pats = _feeds(spark, folder)
    return stored(quality.check_no_nulls(_star_views(tests, pats), pairs or DEFAULT_NULL_CHECKS), "null-report")


def check_no_nulls(spark: SparkSession, folder: str, pairs=None) -> DataFrame:
    """Null gate: write the report, then raise naming the first of ``pairs`` that has NULLs."""
    pairs = pairs or DEFAULT_NULL_CHECKS
    report = null_report(spark, folder, pairs)
    quality.raise_on_failure(report, pairs)
    return report


def rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome of each rule of ``quality_rules`` on the star schema, written as a report."""
    tests, pats = _feeds(spark, folder)
    views = _star_views(tests, pats)
    rules = read_table(spark, folder, "quality_rules")
    if not rules.where("table_name = 'bloodtest' and column_name = 'bloodtest_id'").isEmpty():
        views["bloodtest"] = fact.number_rows(spark, views["bloodtest"], scratch_path(spark, "fact"))
    return stored(quality.run_expectations(spark, rules, views), "rule-report")


def check_expectations(spark: SparkSession, folder: str) -> DataFrame:
    """Quality gate: write the report of all rules, then raise if a rule of severity ``fail`` fails."""
    report = rule_report(spark, folder)
    quality.raise_on_failed_rules(report)
    return report


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    tests, pats = _feeds(spark, folder)
    bloodtest = fact.number_rows(spark, fact.fact_join(tests, pats), scratch_path(spark, "fact"))
    return (
        quality.primary_key_violations(dimensions.dim_doctor(pats), "doc_id", "doctor")
        .unionByName(quality.primary_key_violations(dimensions.dim_laboratory(tests), "lab_id", "laboratory"))
        .unionByName(quality.primary_key_violations(bloodtest, "bloodtest_id", "bloodtest"))
    )


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    tests, pats = _feeds(spark, folder)
    return quality.width_checks([
        ("patient", "first_name", 100, pats, "first_name"),
        ("patient", "last_name", 100, pats, "last_name"),
        ("patient", "address", 500, pats, "address"),
        ("doctor", "doc_name", 300, pats, "doc_name"),
        ("doctor", "clinic", 300, pats, "clinic"),
        ("laboratory", "lab_name", 300, tests, "lab_name"),
        ("laboratory", "city", 300, tests, "city"),
    ])


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    tests, pats = _feeds(spark, folder)
    return quality.column_profile(tests, "test_feed").unionByName(
        quality.column_profile(pats, "patient_feed")
    )


def implausible_vitals(spark: SparkSession, folder: str) -> DataFrame:
    tests, _ = _feeds(spark, folder)
    return quality.implausible_vitals(tests)


def implausible_patient_values(spark: SparkSession, folder: str) -> DataFrame:
    _, pats = _feeds(spark, folder)
    return quality.implausible_patient_values(pats)


# ---- dimensions and patients ---------------------------------------------------------

def doctor_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    _, pats = _feeds(spark, folder)
    return dimensions.doctor_key_conflicts(pats)


def lab_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    tests, _ = _feeds(spark, folder)
    return dimensions.lab_key_conflicts(tests)


def lab_canonical_names(spark: SparkSession, folder: str) -> DataFrame:
    tests, _ = _feeds(spark, folder)
    return dimensions.lab_canonical_names(tests)


def doctor_current(spark: SparkSession, folder: str) -> DataFrame:
    _, pats = _feeds(spark, folder)
    ff = read_table(spark, folder, "feed_files")
    return dimensions.doctor_current(with_arrival(pats, ff))


def patient_latest(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the patient feed into the table of current patients at ``table``, by default a new one."""
    _feeds(spark, folder)
    return patients.update_current(_current_patients(spark, folder), table or scratch_path(spark, "patients"))


def patient_history_scd2(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the patient feed into the table ``patient_history`` of ``warehouse``, by default a new one.

    Returns all versions of all patients.
    """
    _, pats = _feeds(spark, folder)
    rows = with_arrival(pats, read_table(spark, folder, "feed_files"))
    return refresh.update_history(warehouse or _warehouse(spark, "history"), rows).drop("seen")


def patient_profile(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge both feeds into the table ``patient_profile`` of ``warehouse``, by default a new one.

    Returns the profiles of all patients with a record.
    """
    tests, pats = _feeds(spark, folder)
    rows = with_arrival(pats, read_table(spark, folder, "feed_files"))
    return profiles.known_profiles(refresh.update_profiles(warehouse or _warehouse(spark, "profiles"), tests, rows))


def fact_with_current_patient(spark: SparkSession, folder: str) -> DataFrame:
    tests, _ = _feeds(spark, folder)
    return patients.fact_with_current_patient(tests, _current_patients(spark, folder))


# ---- raw landing files ---------------------------------------------------------------

def _landing(spark: SparkSession, folder: str) -> DataFrame:
    from starload.schemas import LANDING_LINES

    apply_recommended_conf(spark)
    return spark.read.schema(LANDING_LINES).parquet(f"{folder.rstrip('/')}/landing_lines.parquet")


def landing_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every landing line a strict load rejects; returns the stored quarantine."""
    bad = landing.bad_lines(_landing(spark, folder))
    path = scratch_path(spark, "quarantine")
    bad.write.parquet(path)
    return spark.read.parquet(path).select("file_name", "line_no", "reason")


def landing_file_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return landing.file_verdicts(_landing(spark, folder))


def schema_drift_keys(spark: SparkSession, folder: str) -> DataFrame:
    return landing.drift_keys(_landing(spark, folder))


def _stage_files(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    lines = landing.lines_of_feed(_landing(spark, folder), feed)
    return _append_accepted(spark, *landing.accepted_records(lines, feed), scratch_path(spark, f"staging-{feed}"))


def _append_accepted(spark: SparkSession, records: DataFrame, rejected: DataFrame, table: str) -> DataFrame:
    """Append the records of accepted files to a staging table and list rejected files beside it."""
    added = stored(records, "accepted")
    added.write.mode("append").parquet(table)
    rejected.write.mode("append").parquet(f"{table}-rejected")
    return added


def stage_json_files(spark: SparkSession, path: str, feed: str = "bloodtests", root: str | None = None,
                     table: str | None = None) -> DataFrame:
    """Append the files under ``path`` to the staging table at ``table``; returns the records added.

    ``feed`` (bloodtests or patients) fixes columns and rules. File names are given below ``root``.
    Files with a bad line are left out and listed in the folder ``{table}-rejected``.
    """
    apply_recommended_conf(spark)
    records, rejected = landing.stage_json_files(spark, path, feed, root)
    return _append_accepted(spark, records, rejected, table or scratch_path(spark, f"staging-{feed}"))


def stage_test_files(spark: SparkSession, folder: str) -> DataFrame:
    return _stage_files(spark, folder, "bloodtests")


def stage_patient_files(spark: SparkSession, folder: str) -> DataFrame:
    return _stage_files(spark, folder, "patients")


# ---- deliveries ----------------------------------------------------------------------

def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    apply_recommended_conf(spark)
    return read_table(spark, folder, "feed_files")


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.redelivered_files(_manifest(spark, folder))


def dedup_test_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Store the test feed without exact repeats; returns the stored rows."""
    tests, _ = _feeds(spark, folder)
    return stored(deliveries.dedup_test_feed(tests), "tests-once")


def duplicate_test_rows(spark: SparkSession, folder: str) -> DataFrame:
    tests, _ = _feeds(spark, folder)
    return deliveries.duplicate_test_rows(tests)


def manifest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    tests, pats = _feeds(spark, folder)
    return deliveries.manifest_reconciliation(_manifest(spark, folder), tests, pats)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    tests, _ = _feeds(spark, folder)
    return deliveries.late_arrivals(tests, _manifest(spark, folder))


def delivery_lag_stats(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.delivery_lag_stats(_manifest(spark, folder))


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.feed_freshness(_manifest(spark, folder))


def date_encoding_report(spark: SparkSession, folder: str) -> DataFrame:
    tests, _ = _feeds(spark, folder)
    return deliveries.date_encoding_report(tests, _manifest(spark, folder))


def tests_before_patient(spark: SparkSession, folder: str) -> DataFrame:
    tests, pats = _feeds(spark, folder)
    return deliveries.tests_before_patient(tests, pats, _manifest(spark, folder))


def sender_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    tests, pats = _feeds(spark, folder)
    return deliveries.sender_quality_scorecard(tests, _manifest(spark, folder), pats)


# ---- analytics -----------------------------------------------------------------------

def _fact_current(spark: SparkSession, folder: str) -> DataFrame:
    tests, _ = _feeds(spark, folder)
    return patients.fact_with_current_patient(tests, _current_patients(spark, folder))


def daily_test_volume(spark: SparkSession, folder: str) -> DataFrame:
    tests, _ = _feeds(spark, folder)
    return analytics.daily_test_volume(tests)


def lab_monthly_stats(spark: SparkSession, folder: str) -> DataFrame:
    tests, _ = _feeds(spark, folder)
    return analytics.lab_monthly_stats(tests)


def doctor_panel_stats(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.doctor_panel_stats(_fact_current(spark, folder))


def risk_factor_cube(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.risk_factor_cube(_fact_current(spark, folder))


def top_labs_by_volume(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    tests, _ = _feeds(spark, folder)
    return analytics.top_labs_by_volume(tests, k)


def busiest_patients(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    tests, _ = _feeds(spark, folder)
    return analytics.busiest_patients(tests, k)


def cholesterol_gluc_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    tests, _ = _feeds(spark, folder)
    return analytics.cholesterol_gluc_crosstab(tests)


def patient_daily_timeline(spark: SparkSession, folder: str) -> DataFrame:
    tests, _ = _feeds(spark, folder)
    return analytics.patient_daily_timeline(tests)


def cholesterol_rise_alerts(spark: SparkSession, folder: str) -> DataFrame:
    tests, _ = _feeds(spark, folder)
    return analytics.cholesterol_rise_alerts(analytics.patient_daily_timeline(tests))


def lab_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    tests, _ = _feeds(spark, folder)
    return analytics.lab_volume_anomalies(tests)


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    tests, _ = _feeds(spark, folder)
    return analytics.monthly_cohort_retention(tests)


def approx_distinct_patients_per_lab(spark: SparkSession, folder: str) -> DataFrame:
    tests, _ = _feeds(spark, folder)
    return analytics.approx_distinct_patients_per_lab(tests)


def approx_pressure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    tests, _ = _feeds(spark, folder)
    return analytics.approx_pressure_quantiles(tests)


def stratified_sample_tests(spark: SparkSession, folder: str, fraction: float = 0.01,
                            seed: int = 17) -> DataFrame:
    tests, _ = _feeds(spark, folder)
    return analytics.stratified_sample_tests(tests, fraction, seed)


def approx_heavy_patients(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    tests, _ = _feeds(spark, folder)
    return analytics.approx_heavy_patients(tests, support)


def vital_outliers_by_lab(spark: SparkSession, folder: str, z_limit: float = 4.0) -> DataFrame:
    tests, _ = _feeds(spark, folder)
    return analytics.vital_outliers_by_lab(tests, z_limit)


def clean_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean table of tests for analysts; returns its rows."""
    tests, _ = _feeds(spark, folder)
    return stored(records.clean_tests(tests, _current_patients(spark, folder)), "clean-tests")


def warehouse_as_of(spark: SparkSession, folder: str, as_of: str = "2024-07-01 00:00:00") -> DataFrame:
    """Write the tests and patient attributes that were known at the UTC time ``as_of``; returns them."""
    tests, pats = _feeds(spark, folder)
    files = read_table(spark, folder, "feed_files")
    resends = read_table(spark, folder, "test_resends")
    known = records.as_of(with_arrival(tests, files), resends, with_arrival(pats, files), as_of)
    return stored(known, "snapshot")


def cardio_free_survival(spark: SparkSession, folder: str) -> DataFrame:
    tests, _ = _feeds(spark, folder)
    return analytics.cardio_free_survival(tests)


def lab_bias(spark: SparkSession, folder: str) -> DataFrame:
    tests, _ = _feeds(spark, folder)
    return labs.lab_bias(tests)


# ---- patient matching and models -------------------------------------------------------

def patient_entity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of patient ids linked by a shared normalised name or address."""
    _, pats = _feeds(spark, folder)
    return entities.entity_groups(pats)


def fuzzy_patient_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of patient ids whose names sound alike and whose addresses agree in part."""
    _, pats = _feeds(spark, folder)
    return entities.fuzzy_matches(pats)


def similar_patients(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most similar patients of every patient with all kinds of readings."""
    tests, _ = _feeds(spark, folder)
    return similar.similar_patients(tests, _current_patients(spark, folder), k)


def cardio_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the cardiovascular risk model, save it and score the held-out tests."""
    model_path = scratch_path(spark, "cardio-model")
    return models.cardio_risk_model(_fact_current(spark, folder), model_path)


def patient_vitals_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    tests, _ = _feeds(spark, folder)
    return models.patient_vitals_clusters(tests, _current_patients(spark, folder), k)


def training_features_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training table: labelled tests with what was known when they arrived; returns its rows."""
    tests, pats = _feeds(spark, folder)
    files = read_table(spark, folder, "feed_files")
    return stored(features.training_features(with_arrival(tests, files), with_arrival(pats, files)), "training-features")
