"""Runs on a warehouse that already holds data: new files, corrected files, late files and broken runs."""

from __future__ import annotations

import uuid
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from conftest import sorted_rows
from starload.operators.profiles import known_profiles
from starload.plans.file_warehouse import FileWarehouse
from starload.plans.refresh import update_history, update_profiles
from starload.plans.warehouse import Warehouse
from starload.schemas import STRING, TEST_COLUMNS, TEST_TYPES, struct_of
from starload.sources.feeds import read_table, with_arrival

TEST_ROWS = struct_of(["src_file", *TEST_COLUMNS], TEST_TYPES | {"src_file": STRING})


def _test(file, patient, cholesterol=1, date=20240101, lab=7):
    return (file, 120, 80, cholesterol, 1, 0, 0, 1, 0, lab, "Town", patient, "Lab", date)


def _tests(spark, *rows):
    return spark.createDataFrame(rows, TEST_ROWS)


def _patients(spark, *rows):
    """Rows of (file, id, first name, doctor)."""
    return spark.createDataFrame(rows, "src_file string, id long, first_name string, doc_id short").selectExpr(
        "id", "cast(40 as short) age", "cast(1 as short) sex", "cast(170 as short) height", "cast(70 as decimal(4,1)) weight",
        "first_name", "'Lee' last_name", "'Oak Street' address", "'Clinic' clinic", "'Doctor' doc_name", "doc_id", "src_file")


def _resends(spark, *rows):
    """Rows of (delivery, day of January, test)."""
    return spark.createDataFrame([(d, datetime(2024, 1, day), *test) for d, day, test in rows],
                                 "delivery_id long, delivered_at timestamp, " + TEST_ROWS.toDDL())


@pytest.fixture
def warehouse(spark, tmp_path):
    return FileWarehouse(spark, str(tmp_path / "warehouse"))


def _ids(wh):
    return {r.bloodtest_id: r.patient_id for r in wh.table("bloodtest").collect()}


def test_pairs_count_when_either_side_is_new(spark, warehouse):
    warehouse.add_files(_tests(spark, _test("a", 1), _test("a", 2), _test("a", None)), _patients(spark, ("p", 1, "Ann", 5)))
    assert _ids(warehouse) == {0: 1}
    warehouse.add_files(_tests(spark, _test("b", 1), _test("b", 2)), _patients(spark, ("q", 2, "Bo", 6), ("q", 2, "Bo", 6)))
    assert Counter(_ids(warehouse).values()) == {1: 2, 2: 4}
    assert sorted(_ids(warehouse)) == list(range(6))


def test_rows_that_a_table_cannot_hold_are_quarantined(spark, warehouse):
    warehouse.add_files(_tests(spark, _test("a", 1, date=None), _test("a", 1, lab=None)),
                        _patients(spark, ("p", 1, "x" * 101, None)))
    found = {(r.table_name, r.reason) for r in warehouse.table("quarantine").collect()}
    assert found == {("bloodtest", "no date"), ("laboratory", "no lab_id"), ("doctor", "no doc_id"),
                     ("patient", "first_name over 100 characters")}
    assert warehouse.table("bloodtest").count() == 1 and warehouse.table("patient").isEmpty()


def test_a_broken_run_leaves_no_trace(spark, warehouse, monkeypatch):
    patients = _patients(spark, ("p", 1, "Ann", 5))
    warehouse.add_files(_tests(spark, _test("a", 1)), patients)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(FileWarehouse, "_enter", stop)
        with pytest.raises(RuntimeError):
            warehouse.add_files(_tests(spark, _test("b", 1), _test("b", 3)), _patients(spark, ("q", 3, "Bo", 6)))
    assert _ids(warehouse) == {0: 1} and warehouse.table("staging_logs").count() == 1
    warehouse.correct_files(_resends(spark, (1, 2, _test("a", 1, 3))))
    assert _ids(warehouse) == {1: 1}
    assert warehouse.table("staging_patient").count() == 1
    warehouse.add_files(_tests(spark, _test("b", 1), _test("b", 3)), patients)
    assert _ids(warehouse) == {1: 1, 2: 1}


def test_corrections_replace_only_their_files(spark, warehouse):
    warehouse.add_files(_tests(spark, _test("a", 1), _test("a", 1), _test("b", 1), _test("c", 2)),
                        _patients(spark, ("p", 1, "Ann", 5), ("p", 2, "Bo", 6)))
    other = {r.bloodtest_id for r in warehouse.table("bloodtest").where("src_file <> 'a'").collect()}
    first, second = (1, 2, _test("a", 1, 2)), (2, 3, _test("a", 2, 3))
    same = (3, 3, _test("b", 1))
    changes = warehouse.correct_files(_resends(spark, first, same))
    assert {(r.cholesterol, r.copies_before, r.copies_after) for r in changes.collect()} == {(1, 2, 0), (2, 0, 1)}
    assert warehouse.correct_files(_resends(spark, first, same)).isEmpty()
    changes = warehouse.correct_files(_resends(spark, first, second, second))
    assert {(r.patient_id, r.copies_before, r.copies_after) for r in changes.collect()} == {(1, 1, 0), (2, 0, 2)}
    assert warehouse.correct_files(_resends(spark, first)).isEmpty()  # older than what was applied
    rows = warehouse.table("bloodtest").collect()
    assert other == {r.bloodtest_id for r in rows if r.src_file != "a"}
    assert [(r.patient_id, r.cholesterol) for r in rows if r.src_file == "a"] == [(2, 3)] * 2
    assert warehouse.table("staging_logs").where("src_file = 'a'").count() == 2


def _arrivals(spark, *rows):
    """Patient rows of (day of January or None, file, id, first name)."""
    days = spark.createDataFrame([(f, datetime(2024, 1, d) if d else None) for d, f, *_ in set(rows)],
                                 "src_file string, arrived_at timestamp").distinct()
    return _patients(spark, *[(f, i, name, 5) for _, f, i, name in rows]).join(days, "src_file")


def test_history_fed_in_batches_equals_the_history_of_all(spark, tmp_path):
    early = [(1, "a", 1, "Ann"), (3, "c", 1, "Ann"), (3, "c", 2, "Bo"), (3, "c", None, "?"), (None, "x", 2, "Bo")]
    late = [(2, "b", 1, "Anna"), (2, "b", 1, "Anna"), (2, "b", 3, "Cy")]
    last = [(4, "d", 1, "Ann"), (4, "d", 2, "Bob"), (4, "d", 2, None), (1, "a", 1, "Ann")]
    wh = Warehouse(spark, "history_" + uuid.uuid4().hex[:12], str(tmp_path / "w"))
    for batch in (early, last, late, late):
        table = update_history(wh, _arrivals(spark, *batch))
    stepwise = sorted(map(str, table.collect()))
    spark.sql(f"DROP DATABASE `{wh.database}` CASCADE")
    wh = Warehouse(spark, "history_" + uuid.uuid4().hex[:12], str(tmp_path / "all"))
    at_once = update_history(wh, _arrivals(spark, *early, *late, *last))
    assert stepwise == sorted(map(str, at_once.collect()))
    of_ann = at_once.where("id = 1").orderBy("valid_from").collect()
    assert [(r.first_name, r.valid_from.day, r.is_current) for r in of_ann] == [("Ann", 1, False), ("Anna", 2, False), ("Ann", 3, True)]
    spark.sql(f"DROP DATABASE `{wh.database}` CASCADE")


def test_profiles_fed_in_batches_equal_the_profiles_of_all(spark, data_root, tmp_path):
    """Files come in three batches, tests of some patients before their record, and one batch comes twice."""
    tests = read_table(spark, f"{data_root}/odd", "test_feed")
    patients = with_arrival(read_table(spark, f"{data_root}/odd", "patient_feed"), read_table(spark, f"{data_root}/odd", "feed_files"))
    wh = Warehouse(spark, "profiles_" + uuid.uuid4().hex[:12], str(tmp_path / "w"))
    for some_tests, some_patients in ((0, 2), (1, 0), (1, 0), (2, 1)):
        part = lambda rows, n: rows.where(F.pmod(F.xxhash64("src_file"), F.lit(3)) == n)
        table = update_profiles(wh, part(tests, some_tests), part(patients, some_patients))
    at_once = update_profiles(Warehouse(spark, "profiles_" + uuid.uuid4().hex[:12], str(tmp_path / "all")), tests, patients)
    assert sorted_rows(table.collect()) == sorted_rows(at_once.collect())
    assert 0 < known_profiles(table).count() < table.count()


def test_a_profile_takes_both_pressures_from_one_test(spark, tmp_path):
    """Made-up readings: the latest day has no valid pair, the day before has two."""
    columns = "patient_id long, date long, ap_hi short, ap_lo short, cholesterol short, gluc short"
    tests = spark.createDataFrame([
        (1, 20240105, 90, 120, None, 9), (1, 20240104, 140, 80, 2, None), (1, 20240104, 140, 95, 3, None),
        (1, 20240104, 130, 99, 1, None), (1, 19001231, 120, 70, 1, 3), (1, None, 200, 100, 1, 1), (None, 20240106, 120, 80, 1, 1),
    ], columns)
    patients = _arrivals(spark, (1, "a", 1, "Ann"))
    wh = Warehouse(spark, "profiles_" + uuid.uuid4().hex[:12], str(tmp_path / "w"))
    (row,) = known_profiles(update_profiles(wh, tests, patients)).collect()
    assert tuple(row)[6:] == (140, 95, date.fromisoformat("2024-01-04"), 3, date.fromisoformat("2024-01-04"), 3, date.fromisoformat("1900-12-31"), date.fromisoformat("2024-01-05"))


def test_the_first_files_are_stored_without_a_shuffle(spark, tmp_path):
    tests = _tests(spark, _test("a", 1), _test("a", 1), _test("b", 2))
    rows = FileWarehouse(spark, str(tmp_path / "wh"))._unknown(tests, "src_file")
    assert rows.count() == 3
    assert "Join" not in rows._jdf.queryExecution().optimizedPlan().toString()
