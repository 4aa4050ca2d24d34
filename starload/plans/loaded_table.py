"""A table that many loads add to, and the merging of the small files that they leave.

Every load writes a folder of its own, and the table is a catalog view over these folders. Merging
writes the rows of folders with badly sized files to a new folder and then replaces the view, which is one step of
the catalog. A run that breaks off before it changes nothing, and whoever still reads the old folders finds
them as they were: they stay until the owner of the storage removes them. One load or merge runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MEGABYTE = 1 << 20
# How often a merge is written anew if its files turn out smaller or larger than their sources promised.
ATTEMPTS = 3


class LoadedTable:
    """The view ``name`` over load folders under ``location``."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark, self.name, self.location = spark, name, location.rstrip("/")

    def folders(self) -> list[str]:
        """The folders under ``location`` whose rows make up the table."""
        if not self.spark.catalog.tableExists(self.name):
            return []
        return self.spark.sql(f"SHOW TBLPROPERTIES {self.name} ('folders')").first()["value"].split("|")

    def _files(self, folders: list[str]) -> DataFrame:
        """``(folder, file, length)`` of the data files in ``folders``; their content isn't read.

        ``file`` includes the folder, as one job gives files in different folders the same name.
        """
        found = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(
            [f"{self.location}/{f}" for f in folders])
        return found.select(F.element_at(F.split("path", "/"), -2).alias("folder"),
                            F.substring_index("path", "/", -2).alias("file"), "length")

    def _rows(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.location}/{f}" for f in folders])

    def _show(self, folders: list[str]) -> None:
        """Make the table consist of ``folders``."""
        columns = ", ".join(f"`{c}`" for c in self._rows(folders[:1]).columns)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ('folders' = '{'|'.join(folders)}') "
            f"AS SELECT {columns} FROM parquet.`{self.location}/{{{','.join(folders)}}}`")

    def add_folders(self, folders: list[str]) -> None:
        """Add loads that were written as folders of Parquet files under ``location``."""
        self._show(self.folders() + folders)

    def append(self, rows: DataFrame) -> None:
        """Add ``rows`` as one load."""
        folder = f"load-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.location}/{folder}")
        self.add_folders([folder])

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def merge_small_files(self, target_mb: float = 128) -> DataFrame:
        """Bring files to about ``target_mb``; returns files and bytes before and after, and the rewritten folders.

        Afterwards at most one file is smaller than half of the target and none larger than twice the target. Only
        folders with such files are rewritten, so a row is rarely written twice however large the table grows.
        """
        target, live = target_mb * MEGABYTE, self.folders()
        small, large = F.count_if(F.col("length") < target / 2), F.count_if(F.col("length") > 2 * target)
        sizes = [F.count("*").alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"),
                 small.alias("small"), large.alias("large")]
        before = self._files(live).agg(*sizes).first()
        old: list[str] = []
        if before["small"] > 1 or before["large"]:
            bad = self._files(live).groupBy("folder").agg(*sizes).where("small + large > 0")
            old = sorted(row["folder"] for row in bad.collect())  # a row for each load since the last merge
            new = f"merged-{uuid.uuid4().hex}"
            expected = None
            for _ in range(ATTEMPTS):
                self._evenly(old, target, expected).write.mode("overwrite").parquet(f"{self.location}/{new}")
                written = self._files([new]).agg(*sizes).first()
                if not written["large"] and written["small"] <= 1:
                    break
                expected = written["bytes"]
            self._show([f for f in live if f not in old] + [new])
        after = self._files(self.folders()).agg(*sizes).first()
        return self.spark.createDataFrame(
            [(before["files"], before["bytes"], after["files"], after["bytes"], old)],
            "files_before long, bytes_before long, files_after long, bytes_after long, replaced_folders array<string>")

    def _evenly(self, old: list[str], target: float, expected: int | None) -> DataFrame:
        """The rows of the folders ``old`` in parts that hold equal shares of the old bytes, one for each new file.

        ``expected`` is the size that all of them will have, by default as before.
        """
        rows = self._rows(old)
        file = F.substring_index("_metadata.file_path", "/", -2)
        counts = rows.groupBy(file.alias("file")).agg(F.count("*").alias("n_rows"))
        # The files lie one after the other on a line of bytes. Only this list of files is ordered in one task.
        line = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
        files = self._files(old).withColumn("start", F.coalesce(F.sum("length").over(line), F.lit(0)))
        total = files.agg(F.sum("length")).first()[0]
        parts = max(1, round((expected or total) / target))
        place = F.col("start") + F.col("length") * F.col("_index") / F.col("n_rows")
        # A row for each file is little, so the table's rows are only shuffled to their new files.
        sources = files.join(counts, "file").select(F.col("file").alias("_file"), "start", "length", "n_rows")
        placed = rows.select("*", file.alias("_file"), F.col("_metadata.row_index").alias("_index")).join(
            F.broadcast(sources), "_file", "left")
        part = F.coalesce(F.least(F.floor(place * parts / total), F.lit(parts - 1)), F.lit(0)).cast("int")
        return placed.repartitionById(parts, part).select(*rows.columns)
