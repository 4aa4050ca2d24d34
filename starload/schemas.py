"""Column lists, types and widths of the feeds and of the six warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

SHORT = T.ShortType()
LONG = T.LongType()
STRING = T.StringType()
WEIGHT = T.DecimalType(4, 1)

# Measures of one blood test, in the order the fact table stores them.
TEST_MEASURES = ["ap_hi", "ap_lo", "cholesterol", "gluc", "smoke", "alco", "active", "cardio"]

# The 13 columns of a staged blood test (the blood-test JSON keys), in staging order.
TEST_COLUMNS = TEST_MEASURES + ["lab_id", "city", "patient_id", "lab_name", "date"]

# The 11 columns of a staged patient record (the patient JSON keys), in staging order.
PATIENT_COLUMNS = [
    "id", "age", "sex", "height", "weight", "first_name", "last_name",
    "address", "clinic", "doc_name", "doc_id",
]

TEST_TYPES: dict[str, T.DataType] = {
    **{c: SHORT for c in TEST_MEASURES},
    "lab_id": SHORT, "city": STRING, "patient_id": LONG, "lab_name": STRING, "date": LONG,
}

PATIENT_TYPES: dict[str, T.DataType] = {
    "id": LONG, "age": SHORT, "sex": SHORT, "height": SHORT, "weight": WEIGHT,
    "first_name": STRING, "last_name": STRING, "address": STRING,
    "clinic": STRING, "doc_name": STRING, "doc_id": SHORT,
}

# Character widths of the string columns of the staging tables.
TEST_WIDTHS = {"city": 300, "lab_name": 300}
PATIENT_WIDTHS = {
    "first_name": 200, "last_name": 200, "address": 500, "clinic": 300, "doc_name": 300,
}

# Columns of the blood-test fact, in table order.
FACT_COLUMNS = ["bloodtest_id"] + TEST_MEASURES + ["lab_id", "patient_id", "doc_id", "date"]

# Columns of the patient dimension, in table order.
PATIENT_DIM_COLUMNS = [
    "patient_id", "first_name", "last_name", "age", "sex", "height", "weight", "address",
]
DOCTOR_COLUMNS = ["doc_id", "doc_name", "clinic"]
LABORATORY_COLUMNS = ["lab_id", "lab_name", "city"]


def struct_of(columns: list[str], types: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(c, types[c], True) for c in columns])


@dataclass(frozen=True)
class TableSpec:
    """One warehouse table: its typed columns, string widths and declared layout."""

    name: str
    schema: T.StructType
    widths: dict[str, int] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    key: str | None = None
    bucket_column: str | None = None
    sort_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ddl(self) -> str:
        parts = []
        for f in self.schema.fields:
            if f.name in self.widths:
                sql_type = f"VARCHAR({self.widths[f.name]})"
            else:
                sql_type = f.dataType.simpleString()
            parts.append(f"`{f.name}` {sql_type}")
        return ", ".join(parts)


FACT_TYPES = {**TEST_TYPES, "bloodtest_id": LONG, "doc_id": SHORT}
PATIENT_DIM_TYPES = {**PATIENT_TYPES, "patient_id": LONG}

STAGING_LOGS = TableSpec(
    "staging_logs", struct_of(TEST_COLUMNS, TEST_TYPES), TEST_WIDTHS,
    bucket_column="patient_id", sort_column="lab_name",
)
STAGING_PATIENT = TableSpec(
    "staging_patient", struct_of(PATIENT_COLUMNS, PATIENT_TYPES), PATIENT_WIDTHS,
    bucket_column="id", sort_column="doc_name",
)
BLOODTEST = TableSpec(
    "bloodtest", struct_of(FACT_COLUMNS, FACT_TYPES), required=("date",), key="bloodtest_id",
)
PATIENT = TableSpec(
    "patient", struct_of(PATIENT_DIM_COLUMNS, PATIENT_DIM_TYPES),
    {"first_name": 100, "last_name": 100, "address": 500},
)
DOCTOR = TableSpec(
    "doctor", struct_of(DOCTOR_COLUMNS, PATIENT_TYPES), {"doc_name": 300, "clinic": 300},
    required=("doc_id",), key="doc_id",
)
LABORATORY = TableSpec(
    "laboratory", struct_of(LABORATORY_COLUMNS, TEST_TYPES), {"lab_name": 300, "city": 300},
    required=("lab_id",), key="lab_id",
)

# Versions of patient records; ``seen`` holds the files that a version came in.
PATIENT_HISTORY = TableSpec("patient_history", T.StructType(
    struct_of(PATIENT_COLUMNS, PATIENT_TYPES).fields + [
        T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("seen", T.ArrayType(T.StructType([
            T.StructField("arrived_at", T.TimestampType()), T.StructField("src_file", STRING)]))),
    ]))

# What decides which record of a patient is the latest, in this order; see patient_latest.
PROFILE_RECORD = T.StructType([
    T.StructField("arrived_at", T.TimestampType()), T.StructField("src_file", STRING),
    *struct_of([c for c in PATIENT_COLUMNS if c != "id"], PATIENT_TYPES).fields])

# Current profiles; ``record`` is NULL for a patient of whom only tests have arrived.
PATIENT_PROFILE = TableSpec("patient_profile", T.StructType([
    T.StructField("patient_id", LONG), T.StructField("record", PROFILE_RECORD),
    *[T.StructField(c, kind) for c, kind in (
        ("ap_hi", SHORT), ("ap_lo", SHORT), ("pressure_day", T.DateType()), ("cholesterol", SHORT),
        ("cholesterol_day", T.DateType()), ("gluc", SHORT), ("gluc_day", T.DateType()), ("last_day", T.DateType()))]]))

# The tables that a full refresh resets; history and profiles outlive it.
WAREHOUSE_TABLES = [STAGING_LOGS, STAGING_PATIENT, BLOODTEST, PATIENT, DOCTOR, LABORATORY]
TABLES_BY_NAME = {t.name: t for t in [*WAREHOUSE_TABLES, PATIENT_HISTORY, PATIENT_PROFILE]}

# Raw landing files: one row per line of a JSON Lines file, read with this fixed schema.
LANDING_LINES = T.StructType([
    T.StructField("file_name", STRING),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", STRING),
])
