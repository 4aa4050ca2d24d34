"""The six warehouse tables as Parquet catalog tables, and their load modes.

Loads never rely on Spark enforcing constraints: NOT NULL columns and string widths
are checked by expressions that fail the job computing the rows. Each table has two folders
that it uses in turn. A replace writes the new rows to the idle one and then points the table to
it, so neither bad input nor a crash can leave the table without its old or its new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starload.functions.guards import conform, require_not_null
from starload.schemas import TABLES_BY_NAME, WAREHOUSE_TABLES, TableSpec


class Warehouse:
    """A database of the six star-schema tables at a given location."""

    def __init__(self, spark: SparkSession, database: str, location: str,
                 buckets: int | None = None):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        self.buckets = buckets
        self._loaded: dict[str, dict[str, int]] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.location}'"
        )

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def spec(self, name: str) -> TableSpec:
        return TABLES_BY_NAME[name]

    def create(self, spec: TableSpec, name: str | None = None, folder: str | None = None) -> None:
        """Create the table, empty; under another ``name`` or over the files in ``folder`` if given."""
        layout = ""
        if self.buckets and spec.bucket_column:
            layout = (
                f" CLUSTERED BY (`{spec.bucket_column}`) SORTED BY (`{spec.sort_column}`)"
                f" INTO {self.buckets} BUCKETS"
            )
        if folder:
            layout += f" LOCATION '{folder}'"
        self.spark.sql(f"CREATE TABLE {self.qualified(name or spec.name)} ({spec.ddl()}) USING parquet{layout}")

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def _folders(self, name: str) -> tuple[str, str]:
        """The folder that holds the table's rows, and the idle one for the next replace."""
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}")
        current = details.where("col_name = 'Location'").first()["data_type"].rstrip("/")
        own, other = f"{self.location}/{name}", f"{self.location}/{name}-other"
        return (other, own) if current.endswith("-other") else (own, other)

    def _point_to(self, name: str, folder: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{folder}'")

    def drop(self, name: str) -> None:
        """Drop the table if there is one, with the rows in both of its folders."""
        if self.exists(name) and self._folders(name)[0].endswith("-other"):
            self.spark.sql(f"TRUNCATE TABLE {self.qualified(name)}")
            self._point_to(name, self._folders(name)[1])
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def reset(self) -> None:
        """Drop and recreate all six tables, empty."""
        for spec in WAREHOUSE_TABLES:
            self.drop(spec.name)
            self.create(spec)

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def validated(self, name: str, df: DataFrame) -> DataFrame:
        """Rows conformed to the table: its columns in order, cast, widths and NOT NULL checked."""
        spec = self.spec(name)
        rows = conform(df, spec.schema, spec.widths, name)
        return require_not_null(rows, list(spec.required), name)

    def _write_input(self, name: str, rows: DataFrame) -> DataFrame:
        spec = self.spec(name)
        if self.buckets and spec.bucket_column:
            # Rebalance by the bucket key: buckets map to shuffle partitions, and adaptive
            # execution splits a partition made huge by one hot key over several writers.
            return rows.hint("rebalance", self.buckets, spec.bucket_column)
        return rows

    def _insert(self, name: str, df: DataFrame, table: str, overwrite: bool = False) -> None:
        """Validate the rows of table ``name`` and write them to ``table``; their NULLs are counted on the way.

        Counting comes last before the write: that stage counts each partition once, also if executors are lost.
        """
        seen = Observation()
        rows = self._write_input(name, self.validated(name, df))
        nulls = [F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in rows.columns]
        rows.observe(seen, F.count(F.lit(1)).alias("__n"), *nulls).write.insertInto(self.qualified(table), overwrite=overwrite)
        self._loaded[name] = seen.get

    def load_report(self) -> DataFrame:
        """``(table_name, column_name, n_rows, null_count)`` of each table's last load here, without reading it again."""
        rows = [(name, column, counts["__n"], n) for name, counts in self._loaded.items()
                for column, n in counts.items() if column != "__n"]
        return self.spark.createDataFrame(rows, "table_name string, column_name string, n_rows long, null_count long")

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows; a failed validation aborts the job and leaves the table as it was."""
        self._insert(name, df, name)

    def replace(self, name: str, df: DataFrame) -> None:
        """Leave exactly these rows, which may come from the table itself; a failed load keeps the old rows."""
        _, idle = self._folders(name)
        new = f"{name}_new"
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(new)}")
        self.create(self.spec(name), new, idle)
        self._insert(name, df, new, overwrite=True)
        self.spark.sql(f"DROP TABLE {self.qualified(new)}")
        self._point_to(name, idle)

    def load(self, name: str, df: DataFrame, mode: str = "append") -> None:
        if mode == "append":
            self.append(name, df)
        elif mode == "replace":
            self.replace(name, df)
        else:
            raise ValueError("mode must be append or replace")

    def next_id(self, name: str = "bloodtest", column: str = "bloodtest_id") -> int:
        """The current maximum id plus one, or 0 for an empty table (single writer)."""
        top = self.table(name).agg(F.max(column)).collect()[0][0]
        return 0 if top is None else int(top) + 1
