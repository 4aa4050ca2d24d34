"""Reading the staged feeds and the delivery manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One feed table stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def first_deliveries(feed_files: DataFrame) -> DataFrame:
    """One row per file name: the feed, sender, size and claim of its earliest delivery.

    Repeated deliveries of one name keep their own rows in the manifest; the earliest
    ``arrived_at`` decides which delivery describes the file. Rows equal in name and
    arrival are copies, so the choice is deterministic.
    """
    first = F.min_by(
        F.struct("feed", "sender", "n_bytes", "n_records", "arrived_at"), "arrived_at"
    )
    return (
        feed_files.groupBy("file_name")
        .agg(first.alias("d"), F.count(F.lit(1)).alias("deliveries"))
        .select("file_name", "d.feed", "d.sender", "d.n_bytes", "d.n_records",
                F.col("d.arrived_at").alias("arrived_at"), "deliveries")
    )


def with_arrival(rows: DataFrame, feed_files: DataFrame, file_column: str = "src_file",
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Attach each row's file arrival (earliest delivery) and optional manifest columns.

    Rows of files missing from the manifest keep a NULL arrival. The manifest side is
    one row per file, so the join never multiplies rows.
    """
    files = first_deliveries(feed_files).select(
        F.col("file_name").alias(file_column), "arrived_at", *extra
    )
    return rows.join(files, file_column, "left")
