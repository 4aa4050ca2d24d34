"""Tables that many loads add to keep their rows while small files are merged."""

from __future__ import annotations

import uuid

import pytest

from conftest import sorted_rows
from starload.plans.loaded_table import MEGABYTE, LoadedTable

TARGET = 0.02


@pytest.fixture
def table(spark, tmp_path):
    made = LoadedTable(spark, "loads_" + uuid.uuid4().hex[:12], str(tmp_path / "table"))
    for part in range(6):
        rows = spark.range(0, 300, numPartitions=3).selectExpr(
            "id % 100 as n", "if(id % 7 = 0, null, concat(' Lab ', sha2(string(id % 150), 256))) as lab")
        made.append(rows.where("false") if part == 2 else rows)
    return made


def _sizes(table):
    return [row["length"] for row in table._files(table.folders()).collect()]


def test_merging_keeps_rows_and_brings_files_to_size(spark, table):
    before, reader = sorted_rows(table.read().collect()), table.read()
    report = table.merge_small_files(TARGET).first()
    sizes = _sizes(table)
    assert sorted_rows(table.read().collect()) == before
    assert sorted_rows(reader.collect()) == before  # began before the merge
    assert sum(size < TARGET * MEGABYTE / 2 for size in sizes) <= 1
    assert max(sizes) <= 2 * TARGET * MEGABYTE
    assert (report["files_after"], report["bytes_after"]) == (len(sizes), sum(sizes))
    assert report["files_before"] > report["files_after"] > 1

    folders = table.folders()
    assert table.merge_small_files(TARGET).first()["replaced_folders"] == []
    assert table.folders() == folders

    table.append(spark.createDataFrame([(1, None), (1, None)], "n long, lab string"))
    table.append(spark.createDataFrame([(2, "x")], "n long, lab string"))
    again = table.merge_small_files(TARGET).first()["replaced_folders"]
    assert len(again) == 2 and not set(again) & set(folders)
    assert table.read().count() == len(before) + 3


def test_large_files_are_split(spark, table):
    table.merge_small_files(64)
    assert len(_sizes(table)) == 1
    before = sorted_rows(table.read().collect())
    table.merge_small_files(TARGET)
    assert max(_sizes(table)) <= 2 * TARGET * MEGABYTE
    assert sorted_rows(table.read().collect()) == before


def test_loads_written_by_one_job_have_files_of_equal_names(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(0, 400, numPartitions=2).selectExpr("id", "id % 4 as load").write.partitionBy("load").parquet(path)
    table = LoadedTable(spark, "loads_" + uuid.uuid4().hex[:12], path)
    table.add_folders([f"load={n}" for n in range(4)])
    report = table.merge_small_files().first()
    assert (report["files_before"], report["files_after"]) == (8, 1)
    assert sorted(row["id"] for row in table.read().collect()) == list(range(400))


def test_a_merge_that_breaks_off_changes_nothing(table, monkeypatch):
    before, folders = sorted_rows(table.read().collect()), table.folders()

    def broken(folders):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(table, "_show", broken)
        with pytest.raises(RuntimeError, match="stopped"):
            table.merge_small_files(TARGET)
    assert table.folders() == folders
    assert sorted_rows(table.read().collect()) == before


def test_rows_are_only_shuffled_to_their_new_files(spark, table):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = table._evenly(table.folders(), TARGET * MEGABYTE, None)._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin [_file" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
