"""Stored feeds are read in small parts, as their rows take far more memory than storage."""

from __future__ import annotations

from pyspark.sql import functions as F

from starload.session import apply_recommended_conf


def test_a_large_file_is_read_by_several_tasks(spark, tmp_path):
    spark.range(0, 3_000_000, 1, 1).select(F.xxhash64("id").alias("x")).write.parquet(f"{tmp_path}/x")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        apply_recommended_conf(spark)
        assert spark.read.parquet(f"{tmp_path}/x").rdd.getNumPartitions() >= 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
