"""A warehouse that grows run by run: new files are added and corrected files replaced.

Every row carries the file it came from and the number of the run that wrote it. A run enters itself
in the table ``runs`` last, and readers only see the rows of entered runs. A run that breaks off
therefore changes nothing: the next one takes its number and writes over what it left.

A correction rewrites no stored rows. It adds the file's new rows, and from then on the rows that
earlier runs wrote for this file don't count. All other fact rows keep their ids. One run writes at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.operators.dimensions import dim_doctor, dim_laboratory, dim_patient
from starload.operators.fact import fact_join, number_rows
from starload.operators.monitoring import red_list, totals_from_fact
from starload.schemas import (
    BLOODTEST, DOCTOR, FACT_COLUMNS, LABORATORY, PATIENT, PATIENT_COLUMNS, STAGING_LOGS, STAGING_PATIENT,
    TEST_COLUMNS, TableSpec,
)
from starload.session import scratch_path, stored
from starload.sources import landing
from starload.streaming.sinks import BatchTable

_SOURCE = [T.StructField("src_file", T.StringType())]

SCHEMAS = {
    "staging_logs": T.StructType(STAGING_LOGS.schema.fields + _SOURCE),
    "staging_patient": T.StructType(STAGING_PATIENT.schema.fields + _SOURCE),
    "bloodtest": T.StructType(BLOODTEST.schema.fields + _SOURCE),
    "patient": PATIENT.schema,
    "doctor": DOCTOR.schema,
    "laboratory": LABORATORY.schema,
    # Rows that a table can't hold, as JSON, and files with a bad line.
    "quarantine": "table_name string, reason string, row string",
    "rejected_files": "file_name string, first_bad_line int",
    "red_list": "patient_id long, total_cholesterol long",
    # Every loaded file; the delivery that corrected it, and whether its earlier rows stopped counting.
    "files": "src_file string, delivered_at timestamp, delivery_id long, replaces boolean",
    "runs": "next_id long",
}
# Tables that each run writes whole; of the others it only writes what is new.
WHOLE = ("doctor", "laboratory", "red_list")
# So many new patient rows are sent to all tasks; with more, the stored tests are shuffled to them.
FEW_PATIENTS = 1_000_000
# Tables whose rows stop counting when their file is corrected.
CORRECTED = ("staging_logs", "bloodtest")


def misfit(spec: TableSpec) -> Column:
    """Why a table can't hold a row: a missing required value or a text beyond its width; else NULL."""
    missing = [F.when(F.col(c).isNull(), f"no {c}") for c in spec.required]
    wide = [F.when(F.char_length(c) > n, f"{c} over {n} characters") for c, n in spec.widths.items()]
    return F.coalesce(*missing, *wide)


class FileWarehouse:
    """The staging tables, fact and dimensions under ``path``, with what their runs reported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.tables = {
            name: BatchTable(spark, f"{path}/{name}", spark.createDataFrame([], schema).schema)
            for name, schema in SCHEMAS.items()
        }
        self._open: set[str] = set()

    def _last_run(self) -> tuple[int, int]:
        """The number of the last entered run, -1 if there is none, and the next free fact id."""
        last = self.tables["runs"].read().orderBy(F.desc("batch_id")).first()
        return (last["batch_id"], last["next_id"]) if last else (-1, 0)

    def _begin(self) -> tuple[int, int]:
        """The number of a new run and its first fact id."""
        last, next_id = self._last_run()
        self._open = set(SCHEMAS) - {"runs"}
        return last + 1, next_id

    def _write(self, name: str, rows: DataFrame, run: int) -> None:
        self.tables[name].write(rows, run)
        self._open.discard(name)

    def _rows(self, name: str, run: int) -> DataFrame:
        """The rows that count once ``run`` is entered."""
        rows = self.tables[name].read(before=run + 1)
        if name in WHOLE:
            return rows.where(F.col("batch_id") == run)
        if name in CORRECTED:
            replaced = self.tables["files"].read(before=run + 1).where("replaces")
            if not replaced.isEmpty():
                since = replaced.groupBy("src_file").agg(F.max("batch_id").alias("since"))
                # A short row for each corrected file, so that the table itself isn't shuffled.
                rows = rows.join(F.broadcast(since), "src_file", "left").where("since is null or batch_id >= since")
        return rows

    def table(self, name: str) -> DataFrame:
        """The rows of a table as of the last entered run."""
        return self._rows(name, self._last_run()[0]).select(*self.tables[name].schema.fieldNames())

    def _written(self, name: str, run: int) -> DataFrame:
        """The rows that ``run`` itself wrote."""
        return self.tables[name].read().where(F.col("batch_id") == run).drop("batch_id")

    def _put(self, name: str, spec: TableSpec, rows: DataFrame, run: int) -> DataFrame:
        """Write the rows that fit the table; returns the others for the quarantine."""
        reason = misfit(spec)
        self._write(name, rows.where(reason.isNull()), run)
        content = F.to_json(F.struct(*spec.columns), {"ignoreNullFields": "false"})
        return rows.where(reason.isNotNull()).select(
            F.lit(name).alias("table_name"), reason.alias("reason"), content.alias("row"))

    def _add_facts(self, pairs: DataFrame, run: int, next_id: int) -> DataFrame:
        """Write the pairs of a test and a patient row with ids from ``next_id`` on; returns those without a date."""
        fits = misfit(BLOODTEST).isNull()
        dated = number_rows(self.spark, pairs.where(fits), scratch_path(self.spark, "fact"), next_id)
        self._write("bloodtest", dated, run)
        return pairs.where(~fits).select(F.lit("bloodtest").alias("table_name"), misfit(BLOODTEST).alias("reason"),
                                         F.to_json(F.struct(*pairs.columns), {"ignoreNullFields": "false"}).alias("row"))

    def _enter(self, run: int, next_id: int, quarantine: DataFrame) -> None:
        """Write the reports of a run, then make its rows count.

        Tables without new rows get an empty part, in place of what a broken run may have left there.
        """
        self._write("quarantine", quarantine, run)
        self._write("red_list", red_list(totals_from_fact(self._rows("bloodtest", run))), run)
        for name in self._open:
            self.tables[name].write(self.spark.createDataFrame([], self.tables[name].schema), run)
        following = next_id + self._written("bloodtest", run).count()
        self.tables["runs"].write(self.spark.createDataFrame([(following,)], "next_id long"), run)

    def _unknown(self, rows: DataFrame, file: str) -> DataFrame:
        """The rows of files that no run has loaded."""
        if self._last_run()[0] < 0:
            return rows
        known = self.table("files").select(F.col("src_file").alias(file)).distinct()
        return rows.join(known, file, "left_anti")

    def add_files(self, tests: DataFrame, patients: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
        """Load the files not loaded before; returns the fact rows that this adds.

        ``tests`` and ``patients`` are staged rows with their ``src_file``. The fact gains each pair of a test
        and a patient row of which one is new, so an older test gains rows if its patient arrives only now.
        """
        run, next_id = self._begin()
        last = run - 1
        self._write("staging_logs", self._unknown(tests, "src_file"), run)
        self._write("staging_patient", self._unknown(patients, "src_file"), run)
        new_tests, new_patients = self._written("staging_logs", run), self._written("staging_patient", run)
        files = new_tests.select("src_file").union(new_patients.select("src_file")).distinct()
        if rejected is not None:
            self._write("rejected_files", rejected, run)
        if files.isEmpty() and (rejected is None or self._written("rejected_files", run).isEmpty()):
            return self._written("bloodtest", last).limit(0).select(*FACT_COLUMNS)
        self._write("files", files.select(
            "src_file", F.lit(None).cast("timestamp").alias("delivered_at"), F.lit(None).cast("long").alias("delivery_id"),
            F.lit(False).alias("replaces")), run)

        pairs = fact_join(new_tests, self._rows("staging_patient", run), carry=("src_file",))
        if last >= 0:
            # One run's patients are few next to all tests, so the hot keys of those aren't counted again.
            few = new_patients.limit(FEW_PATIENTS + 1).count() <= FEW_PATIENTS
            arrived = F.broadcast(new_patients) if few else new_patients
            pairs = pairs.union(fact_join(self._rows("staging_logs", last), arrived, hot=[], carry=("src_file",)))
        quarantine = self._add_facts(pairs, run, next_id)
        doctors = dim_doctor(new_patients).union(self._rows("doctor", last).select(*DOCTOR.columns)).distinct()
        labs = dim_laboratory(new_tests).union(self._rows("laboratory", last).select(*LABORATORY.columns)).distinct()
        for name, spec, rows in (("patient", PATIENT, dim_patient(new_patients)), ("doctor", DOCTOR, doctors),
                                 ("laboratory", LABORATORY, labs)):
            quarantine = quarantine.union(self._put(name, spec, rows, run))
        self._enter(run, next_id, quarantine)
        return self._written("bloodtest", run).select(*FACT_COLUMNS)

    def load_landing_files(self, lines: DataFrame) -> DataFrame:
        """Load raw files of both feeds, given line by line, unless they have a bad line; returns the added fact rows.

        A rejected file is listed with its first bad line and tried again by the next run that finds it.
        """
        lines = self._unknown(lines, "file_name")
        loaded, rejected = {}, None
        for feed in landing.FEEDS:
            records, bad = landing.accepted_records(landing.lines_of_feed(lines, feed), feed)
            loaded[feed] = records.withColumnRenamed("file_name", "src_file")
            bad = bad.select("file_name", "first_bad_line")
            rejected = bad if rejected is None else rejected.union(bad)
        return self.add_files(loaded["bloodtests"], loaded["patients"], rejected)

    def correct_files(self, resends: DataFrame) -> DataFrame:
        """Replace the tests of files that were sent again; returns the rows whose number of copies changes.

        Of each file the latest delivery counts, unless it or a later one was applied before. ``resends`` holds
        test records with ``src_file``, ``delivered_at`` and ``delivery_id``. The result has ``src_file``, the
        test's columns, ``copies_before`` and ``copies_after``.
        """
        run, next_id = self._begin()
        last = run - 1
        latest = F.max(F.struct("delivered_at", "delivery_id")).alias("d")
        applied = self.table("files").where("delivered_at is not null").groupBy("src_file").agg(latest)
        due = resends.groupBy("src_file").agg(latest).join(applied.withColumnRenamed("d", "done"), "src_file", "left")
        due = stored(due.where("done is null or d > done").select("src_file", "d.*"), "due-deliveries")

        columns = ["src_file", *TEST_COLUMNS]
        new = stored(resends.join(due, ["src_file", "delivered_at", "delivery_id"], "left_semi").select(*columns), "corrected")
        old = self.table("staging_logs").join(due, "src_file", "left_semi").select(*columns)
        one, none = F.lit(1), F.lit(0)
        both = old.withColumns({"before": one, "after": none}).union(new.withColumns({"before": none, "after": one}))
        changes = stored(both.groupBy(*columns).agg(
            F.sum("before").alias("copies_before"), F.sum("after").alias("copies_after"),
        ).where("copies_before <> copies_after"), "changed-tests")
        if due.isEmpty():
            return changes

        changed = changes.select("src_file").distinct().withColumn("replaces", F.lit(True))
        self._write("files", due.join(changed, "src_file", "left").withColumn(
            "replaces", F.coalesce("replaces", F.lit(False))), run)
        self._write("staging_logs", new.join(changed, "src_file", "left_semi"), run)
        pairs = fact_join(self._written("staging_logs", run), self._rows("staging_patient", last), carry=("src_file",))
        quarantine = self._add_facts(pairs, run, next_id)
        self._write("doctor", self._rows("doctor", last), run)
        labs = dim_laboratory(self._rows("staging_logs", run))
        self._enter(run, next_id, quarantine.union(self._put("laboratory", LABORATORY, labs, run)))
        return changes


# DuckDB statement of the changes over the feed tables, used to test the job.
CORRECTED_FILES_SQL = f"""
WITH latest AS (
  SELECT * FROM test_resends
  QUALIFY RANK() OVER (PARTITION BY src_file ORDER BY delivered_at DESC, delivery_id DESC) = 1
),
copies AS (
  SELECT src_file, {", ".join(TEST_COLUMNS)}, 1 AS b, 0 AS a FROM test_feed
  WHERE src_file IN (SELECT src_file FROM test_resends)
  UNION ALL SELECT src_file, {", ".join(TEST_COLUMNS)}, 0, 1 FROM latest
)
SELECT src_file, {", ".join(TEST_COLUMNS)}, CAST(SUM(b) AS BIGINT) AS copies_before, CAST(SUM(a) AS BIGINT) AS copies_after
FROM copies GROUP BY ALL HAVING SUM(b) <> SUM(a)
"""
