"""Loads into tables that already hold rows, and results that don't depend on the session's parallelism."""

from __future__ import annotations

import uuid

import pytest

from starload import jobs
from starload.operators import entities
from starload.operators.quality import DataQualityError, null_count_report
from starload.plans.refresh import backfill_fact_range, load_fact_bloodtest, stage_feeds
from starload.plans.warehouse import Warehouse
from starload.sources.feeds import read_table

TESTS = ("ap_hi short, ap_lo short, cholesterol short, gluc short, smoke short, alco short, active short, "
         "cardio short, lab_id short, patient_id long, date long")


def _test(patient, date):
    return (120, 80, 1, 1, 0, 0, 1, 0, 7, patient, date)


@pytest.fixture
def warehouse(spark, tmp_path):
    wh = Warehouse(spark, "loads_" + uuid.uuid4().hex[:12], str(tmp_path / "warehouse"))
    wh.reset()
    yield wh
    spark.sql(f"DROP DATABASE `{wh.database}` CASCADE")


@pytest.fixture
def set_conf(spark):
    before = {}

    def put(key, value):
        before.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield put
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_second_fact_load_continues_the_ids(spark, warehouse):
    patients = spark.createDataFrame([(1, 5), (2, 6)], "id long, doc_id short")
    first = spark.createDataFrame([_test(1, 20240101), _test(2, 20240102), _test(9, 20240102)], TESTS)
    assert sorted(r.bloodtest_id for r in load_fact_bloodtest(warehouse, first, patients).collect()) == [0, 1]
    added = load_fact_bloodtest(warehouse, spark.createDataFrame([_test(2, 20240103)], TESTS), patients)
    assert [(r.bloodtest_id, r.patient_id) for r in added.collect()] == [(2, 2)]
    assert warehouse.table("bloodtest").count() == 3


def test_replace_keeps_old_rows_if_the_new_ones_are_bad(spark, warehouse):
    schema = "doc_id short, doc_name string, clinic string"
    warehouse.load("doctor", spark.createDataFrame([(1, "A", "X"), (2, "B", "X")], schema))
    warehouse.load("doctor", spark.createDataFrame([(3, "C", "Y")], schema), "replace")
    with pytest.raises(Exception, match="NULL value in NOT NULL column"):
        warehouse.load("doctor", spark.createDataFrame([(4, "D", "Y"), (None, "E", "Y")], schema), "replace")
    assert [r.doc_id for r in warehouse.table("doctor").collect()] == [3]


def test_a_replace_that_breaks_off_keeps_the_old_rows(spark, warehouse, monkeypatch):
    schema = "doc_id short, doc_name string, clinic string"
    ids = lambda: sorted(r.doc_id for r in warehouse.table("doctor").collect())
    warehouse.load("doctor", spark.createDataFrame([(1, "A", "X")], schema))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(Warehouse, "_point_to", stop)
        with pytest.raises(RuntimeError):
            warehouse.load("doctor", spark.createDataFrame([(2, "B", "X")], schema), "replace")
    assert ids() == [1]
    for n in (3, 4, 5):  # each folder is used again
        warehouse.replace("doctor", warehouse.table("doctor").union(spark.createDataFrame([(n, "C", "Y")], schema)))
    assert ids() == [1, 3, 4, 5]
    warehouse.load("doctor", spark.createDataFrame([(6, "D", "Y")], schema))
    assert ids() == [1, 3, 4, 5, 6]
    warehouse.reset()
    assert ids() == []


def test_loads_report_their_nulls_without_another_scan(spark, data_root, warehouse):
    tests, patients = (read_table(spark, f"{data_root}/odd", t) for t in ("test_feed", "patient_feed"))
    warehouse.reset()
    stage_feeds(warehouse, tests, patients)
    warehouse.replace("doctor", spark.createDataFrame([], "doc_id short, clinic string, doc_name string"))
    tables = {name: warehouse.table(name) for name in ("staging_logs", "staging_patient", "doctor")}
    report = sorted(map(tuple, warehouse.load_report().collect()))
    assert report == sorted(map(tuple, null_count_report(tables).collect()))
    assert sum(n for *_, n in report) > 0


def test_backfill_empties_days_without_rows_and_leaves_others(spark, tmp_path):
    path = str(tmp_path / "fact")
    patients = spark.createDataFrame([(1, 5)], "id long, doc_id short")
    before = spark.createDataFrame([_test(1, 20231231), _test(1, 20240101), _test(1, 20240102)], TESTS)
    assert backfill_fact_range(before, patients, path, "2023-12-01", "2024-12-31").count() == 3
    after = spark.createDataFrame([_test(1, 20240102), _test(1, 20240102)], TESTS)
    assert [str(r.day) for r in backfill_fact_range(after, patients, path).collect()] == ["2024-01-02"] * 2
    assert sorted(str(r.day) for r in spark.read.parquet(path).collect()) == ["2023-12-31", "2024-01-02", "2024-01-02"]


def test_sample_is_the_same_at_any_parallelism(spark, data_root, set_conf):
    set_conf("spark.sql.files.openCostInBytes", "1")
    samples = []
    for n in ("1", "16"):
        set_conf("spark.sql.leafNodeDefaultParallelism", n)
        samples.append(sorted(map(str, jobs.stratified_sample_tests(spark, f"{data_root}/sf0.001", 0.1).collect())))
    assert samples[0] == samples[1] and samples[0]


def test_null_gate_names_the_first_failing_pair(spark, data_root):
    pairs = [("staging_logs", "ap_hi"), ("patient", "weight"), ("patient", "address")]
    with pytest.raises(DataQualityError, match="staging_logs.ap_hi"):
        jobs.check_no_nulls(spark, f"{data_root}/odd", pairs)
    with pytest.raises(DataQualityError, match="patient.address"):
        jobs.check_no_nulls(spark, f"{data_root}/odd", [pairs[2], pairs[1]])


def test_merging_the_same_patients_again_changes_nothing(spark, data_root, tmp_path):
    table = str(tmp_path / "patients")
    first = sorted(map(str, jobs.patient_latest(spark, f"{data_root}/odd", table).collect()))
    assert sorted(map(str, jobs.patient_latest(spark, f"{data_root}/odd", table).collect())) == first


def test_names_match_without_their_accents(spark):
    rows = [(1, "Ubçi", "Çivi", "12 Oak Street"), (2, "Ubci", "Civi", "12 Oak St."), (3, "Ann", "Lee", "12 Oak Street")]
    patients = spark.createDataFrame(rows, "id long, first_name string, last_name string, address string")
    assert {r.id: r.match_group for r in entities.fuzzy_matches(patients).collect()} == {1: 1, 2: 1, 3: 3}
