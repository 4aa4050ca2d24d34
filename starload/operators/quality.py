"""Data-quality checks. Each check returns a small report DataFrame; a gate raises on it.

Counts over many columns share one scan: every check is one ``agg`` with one
expression per column, unpivoted afterwards, so the table is read once however many
columns are checked.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class DataQualityError(ValueError):
    """A data-quality check did not pass."""


def null_counts(df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """``(table_name, column_name, n_rows, null_count)`` for each column, one scan.

    An empty table gives 0, never NULL.
    """
    cols = columns or df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols],
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias("null_count"))
        for c in cols
    ]))
    return wide.select(
        F.lit(table).alias("table_name"), F.col("__n").cast("long").alias("n_rows"), stacked.alias("x")
    ).select("table_name", "x.column_name", "n_rows", "x.null_count")


def null_count_report(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every column of several tables, stacked."""
    out = None
    for name, df in tables.items():
        part = null_counts(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def check_no_nulls(tables: dict[str, DataFrame], pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """``(table_name, column_name, null_count, passed)`` for each requested pair, in order."""
    pairs = list(pairs)
    by_table: dict[str, list[str]] = {}
    for t, c in pairs:
        by_table.setdefault(t, []).append(c)
    parts = []
    for t, cols in by_table.items():
        counts = null_counts(tables[t], t, sorted(set(cols)))
        parts.append(counts.select("table_name", "column_name", "null_count"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    order = {(t, c): i for i, (t, c) in enumerate(pairs)}
    spark = report.sparkSession
    order_df = spark.createDataFrame(
        [(t, c, i) for (t, c), i in order.items()], "table_name string, column_name string, _order int"
    )
    return (
        report.join(F.broadcast(order_df), ["table_name", "column_name"])
        .withColumn("passed", F.col("null_count") == 0)
        .orderBy("_order").drop("_order")
    )


def raise_on_failure(report: DataFrame, pairs: Iterable[tuple[str, str]]) -> None:
    """Raise ``DataQualityError`` naming the first of ``pairs`` that failed; a report has a row for each."""
    failed = {(r.table_name, r.column_name): r.null_count for r in report.where("not passed").collect()}
    for table, column in pairs:
        if (table, column) in failed:
            raise DataQualityError(f"null check failed for {table}.{column}: {failed[table, column]} rows")


def primary_key_violations(df: DataFrame, key: str, table: str) -> DataFrame:
    """``(table_name, key_value, row_count)`` for key values on several rows, or NULL."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where((F.col("row_count") > 1) | F.col(key).isNull()).select(
        F.lit(table).alias("table_name"), F.col(key).cast("long").alias("key_value"), "row_count"
    )


def width_checks(checks: list[tuple[str, str, int, DataFrame, str]]) -> DataFrame:
    """``(target_table, column_name, max_length, n_violations, longest, passed)``.

    Each entry is (target table, target column, limit, source frame, source column);
    checks over the same source frame share one scan.
    """
    out = None
    groups: dict[int, list] = {}
    frames: dict[int, DataFrame] = {}
    for target, column, limit, frame, source_col in checks:
        groups.setdefault(id(frame), []).append((target, column, limit, source_col))
        frames[id(frame)] = frame
    for key, items in groups.items():
        frame = frames[key]
        aggs = []
        for i, (_, _, limit, source_col) in enumerate(items):
            length = F.char_length(F.col(source_col))
            aggs += [F.count_if(length > limit).alias(f"v{i}"), F.max(length).alias(f"l{i}")]
        wide = frame.agg(*aggs)
        rows = F.explode(F.array(*[
            F.struct(
                F.lit(t).alias("target_table"), F.lit(c).alias("column_name"),
                F.lit(limit).cast("int").alias("max_length"),
                F.col(f"v{i}").cast("long").alias("n_violations"),
                F.col(f"l{i}").cast("int").alias("longest"),
            )
            for i, (t, c, limit, _) in enumerate(items)
        ]))
        part = wide.select(rows.alias("x")).select("x.*").withColumn(
            "passed", F.col("n_violations") == 0
        )
        out = part if out is None else out.unionByName(part)
    return out


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: rows, NULLs, distinct non-NULL values, smallest and largest as text.

    Counts, minimums and maximums come from one plain aggregate. Distinct values come
    from a second pass that unpivots the table to ``(column, value as text)`` and drops
    repeats map-side before the shuffle, so only each task's distinct pairs move; many
    exact distinct counts in one aggregate would instead copy every row once per column.
    Text keeps values distinct exactly as the column's type does (integers, one-decimal
    weights, strings as they are).
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(cols):
        col = F.col(f"`{c}`")
        aggs += [
            F.count_if(col.isNull()).alias(f"n{i}"),
            F.min(col).cast("string").alias(f"lo{i}"),
            F.max(col).cast("string").alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("long").alias("n_null"),
            F.col(f"lo{i}").alias("min_value"),
            F.col(f"hi{i}").alias("max_value"),
        )
        for i, c in enumerate(cols)
    ]))
    stats = wide.select(F.col("__n").cast("long").alias("n_rows"), rows.alias("x")).select(
        "x.column_name", "n_rows", "x.n_null", "x.min_value", "x.max_value"
    )
    as_text = df.select(*[F.col(f"`{c}`").cast("string").alias(f"c{i}") for i, c in enumerate(cols)])
    pairs = as_text.unpivot([], [f"c{i}" for i in range(len(cols))], "_c", "_v").where(
        F.col("_v").isNotNull()
    ).distinct()
    names = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(f"c{i}"), F.lit(c))])
    distinct = pairs.groupBy("_c").agg(F.count(F.lit(1)).cast("long").alias("n_distinct")).select(
        names[F.col("_c")].alias("column_name"), "n_distinct"
    )
    return stats.join(distinct, "column_name", "left").select(
        F.lit(table).alias("table_name"), "column_name", "n_rows", "n_null",
        F.coalesce("n_distinct", F.lit(0).cast("long")).alias("n_distinct"), "min_value", "max_value",
    )


def rule_counts(df: DataFrame, rules: list[tuple[str, F.Column, F.Column]],
                extra: dict[str, F.Column] | None = None) -> DataFrame:
    """``(rule_name, n_checked, n_failed, ...)``: each rule is (name, checked, failed)."""
    aggs = []
    for i, (_, checked, failed) in enumerate(rules):
        aggs += [F.count_if(checked).alias(f"c{i}"), F.count_if(checked & failed).alias(f"f{i}")]
        if extra:
            for name, value in extra.items():
                aggs.append(F.count_distinct(F.when(checked & failed, value)).alias(f"{name}{i}"))
    wide = df.agg(*aggs)

    def fields(i: int, name: str) -> list[F.Column]:
        base = [
            F.lit(name).alias("rule_name"),
            F.col(f"c{i}").cast("long").alias("n_checked"),
            F.col(f"f{i}").cast("long").alias("n_failed"),
        ]
        return base + ([F.col(f"{e}{i}").cast("long").alias(e) for e in extra] if extra else [])

    rows = F.explode(F.array(*[F.struct(*fields(i, name)) for i, (name, _, _) in enumerate(rules)]))
    return wide.select(rows.alias("x")).select("x.*")


def implausible_vitals(tests: DataFrame, ap_hi=(40, 300), ap_lo=(20, 200),
                       codes=(1, 2, 3), flags=(0, 1)) -> DataFrame:
    """Readings outside plausible ranges or code lists, per rule, with the failing share."""
    c = F.col
    rules = [
        ("ap_hi_range", c("ap_hi").isNotNull(), ~c("ap_hi").between(*ap_hi)),
        ("ap_lo_range", c("ap_lo").isNotNull(), ~c("ap_lo").between(*ap_lo)),
        ("ap_lo_above_ap_hi", c("ap_lo").isNotNull() & c("ap_hi").isNotNull(), c("ap_lo") > c("ap_hi")),
        ("cholesterol_code", c("cholesterol").isNotNull(), ~c("cholesterol").isin(*codes)),
        ("gluc_code", c("gluc").isNotNull(), ~c("gluc").isin(*codes)),
    ] + [
        (f"{f}_flag", c(f).isNotNull(), ~c(f).isin(*flags)) for f in ("smoke", "alco", "active", "cardio")
    ]
    out = rule_counts(tests, rules)
    return out.withColumn(
        "share", F.when(F.col("n_checked") > 0, F.col("n_failed") / F.col("n_checked"))
    )


def implausible_patient_values(patients: DataFrame, max_age=150, height=(100, 230),
                               weight=(20.0, 300.0), sex_codes=(1, 2)) -> DataFrame:
    """Suspicious patient attributes per rule, with the distinct patients concerned."""
    c = F.col
    rules = [
        ("age_over_150", c("age").isNotNull(), c("age") > max_age),
        ("height_range", c("height").isNotNull(), ~c("height").between(*height)),
        ("weight_range", c("weight").isNotNull(),
         ~c("weight").between(F.lit(weight[0]).cast("decimal(4,1)"), F.lit(weight[1]).cast("decimal(4,1)"))),
        ("sex_code", c("sex").isNotNull(), ~c("sex").isin(*sex_codes)),
    ]
    return rule_counts(patients, rules, extra={"n_patients_failed": c("id")})


def run_expectations(spark: SparkSession, rules: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Evaluate configured rules (not_null, unique, max_length, min_rows) against tables.

    The rule list is small (a configuration table) and is read to the driver to build one
    aggregate per table; the tables themselves are scanned by Spark, once per table for
    the counting rules and once per unique-key rule.
    """
    rule_rows = rules.orderBy("rule_id").collect()
    parts = []
    by_table: dict[str, list] = {}
    for r in rule_rows:
        by_table.setdefault(r["table_name"], []).append(r)
    for table, rs in by_table.items():
        df = tables[table]
        aggs = []
        for r in rs:
            col = F.col(r["column_name"])
            kind = r["rule_kind"]
            alias = f"r{r['rule_id']}"
            if kind == "not_null":
                aggs.append(F.count_if(col.isNull()).alias(alias))
            elif kind == "max_length":
                aggs.append(F.count_if(F.char_length(col) > int(r["limit_value"])).alias(alias))
            elif kind == "min_rows":
                aggs.append(F.count(F.lit(1)).alias(alias))
            elif kind == "unique":
                continue
            else:
                raise ValueError(f"unknown rule kind {kind}")
        if aggs:
            wide = df.agg(*aggs)
            ids = [r for r in rs if r["rule_kind"] != "unique"]
            parts.append(wide.select(F.explode(F.array(*[
                F.struct(F.lit(r["rule_id"]).cast("long").alias("rule_id"),
                         F.col(f"r{r['rule_id']}").cast("long").alias("actual"))
                for r in ids
            ])).alias("x")).select("x.*"))
        for r in rs:
            if r["rule_kind"] != "unique":
                continue
            key = r["column_name"]
            counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
            bad = counts.agg(
                F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("c") > 1), F.col("c"))), F.lit(0))
                .cast("long").alias("actual")
            )
            parts.append(bad.select(F.lit(r["rule_id"]).cast("long").alias("rule_id"), "actual"))
    actuals = parts[0]
    for p in parts[1:]:
        actuals = actuals.unionByName(p)
    meta = rules.select(
        F.col("rule_id").cast("long").alias("rule_id"), "table_name", "column_name", "rule_kind",
        "severity", "limit_value",
    )
    return (
        meta.join(actuals, "rule_id")
        .withColumn(
            "passed",
            F.when(F.col("rule_kind") == "min_rows", F.col("actual") >= F.col("limit_value"))
            .otherwise(F.col("actual") == 0),
        )
        .select("rule_id", "table_name", "column_name", "rule_kind", "severity", "actual", "passed")
    )


def raise_on_failed_rules(report: DataFrame) -> None:
    failed = report.where((F.col("severity") == "fail") & ~F.col("passed")).orderBy("rule_id").limit(1).collect()
    if failed:
        r = failed[0]
        raise DataQualityError(
            f"rule {r['rule_id']} ({r['rule_kind']}) failed on {r['table_name']}.{r['column_name']}: actual {r['actual']}"
        )



# DuckDB statements of the same results over the feed tables, used to test the jobs.
_TEST_FEED_COLUMNS = [
    "ap_hi", "ap_lo", "cholesterol", "gluc", "smoke", "alco", "active", "cardio", "lab_id",
    "city", "patient_id", "lab_name", "date", "src_file",
]
_PATIENT_FEED_COLUMNS = [
    "id", "age", "sex", "height", "weight", "first_name", "last_name", "address", "clinic",
    "doc_name", "doc_id", "src_file",
]

NULL_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, "
    f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM {t}"
    for t, cols in (("test_feed", _TEST_FEED_COLUMNS), ("patient_feed", _PATIENT_FEED_COLUMNS))
    for c in cols
)

CHECK_NO_NULLS_SQL = """
WITH bloodtest AS (SELECT t.cholesterol, t.date FROM test_feed t JOIN patient_feed p ON t.patient_id = p.id)
SELECT 'patient' AS table_name, 'patient_id' AS column_name,
       CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_count FROM patient_feed
UNION ALL SELECT 'patient', 'weight', CAST(COUNT(*) FILTER (WHERE weight IS NULL) AS BIGINT) FROM patient_feed
UNION ALL SELECT 'patient', 'address', CAST(COUNT(*) FILTER (WHERE address IS NULL) AS BIGINT) FROM patient_feed
UNION ALL SELECT 'bloodtest', 'cholesterol', CAST(COUNT(*) FILTER (WHERE cholesterol IS NULL) AS BIGINT) FROM bloodtest
UNION ALL SELECT 'bloodtest', 'date', CAST(COUNT(*) FILTER (WHERE date IS NULL) AS BIGINT) FROM bloodtest
"""
CHECK_NO_NULLS_SQL = f"SELECT *, null_count = 0 AS passed FROM ({CHECK_NO_NULLS_SQL})"

CHECK_PRIMARY_KEY_SQL = """
SELECT 'doctor' AS table_name, CAST(doc_id AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS row_count
FROM (SELECT DISTINCT doc_id, doc_name, clinic FROM patient_feed) GROUP BY doc_id
HAVING COUNT(*) > 1 OR doc_id IS NULL
UNION ALL
SELECT 'laboratory', CAST(lab_id AS BIGINT), CAST(COUNT(*) AS BIGINT)
FROM (SELECT DISTINCT lab_id, lab_name, city FROM test_feed) GROUP BY lab_id
HAVING COUNT(*) > 1 OR lab_id IS NULL
"""

_WIDTH_CHECKS = [
    ("patient", "first_name", 100, "patient_feed"), ("patient", "last_name", 100, "patient_feed"),
    ("patient", "address", 500, "patient_feed"), ("doctor", "doc_name", 300, "patient_feed"),
    ("doctor", "clinic", 300, "patient_feed"), ("laboratory", "lab_name", 300, "test_feed"),
    ("laboratory", "city", 300, "test_feed"),
]
CONFORM_TYPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS target_table, '{c}' AS column_name, {n} AS max_length, "
    f"CAST(COUNT(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) AS n_violations, "
    f"CAST(MAX(length({c})) AS INTEGER) AS longest, "
    f"COUNT(*) FILTER (WHERE length({c}) > {n}) = 0 AS passed FROM {src}"
    for t, c, n, src in _WIDTH_CHECKS
)

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, "
    f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null, "
    f"CAST(COUNT(DISTINCT {c}) AS BIGINT) AS n_distinct, "
    f"CAST(MIN({c}) AS VARCHAR) AS min_value, CAST(MAX({c}) AS VARCHAR) AS max_value FROM {t}"
    for t, cols in (("test_feed", _TEST_FEED_COLUMNS), ("patient_feed", _PATIENT_FEED_COLUMNS))
    for c in cols
)

_VITAL_RULES = [
    ("ap_hi_range", "ap_hi IS NOT NULL", "ap_hi NOT BETWEEN 40 AND 300"),
    ("ap_lo_range", "ap_lo IS NOT NULL", "ap_lo NOT BETWEEN 20 AND 200"),
    ("ap_lo_above_ap_hi", "ap_lo IS NOT NULL AND ap_hi IS NOT NULL", "ap_lo > ap_hi"),
    ("cholesterol_code", "cholesterol IS NOT NULL", "cholesterol NOT IN (1, 2, 3)"),
    ("gluc_code", "gluc IS NOT NULL", "gluc NOT IN (1, 2, 3)"),
] + [(f"{f}_flag", f"{f} IS NOT NULL", f"{f} NOT IN (0, 1)") for f in ("smoke", "alco", "active", "cardio")]
IMPLAUSIBLE_VITALS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule_name, CAST(COUNT(*) FILTER (WHERE {chk}) AS BIGINT) AS n_checked, "
    f"CAST(COUNT(*) FILTER (WHERE {chk} AND {bad}) AS BIGINT) AS n_failed, "
    f"CASE WHEN COUNT(*) FILTER (WHERE {chk}) > 0 THEN "
    f"CAST(COUNT(*) FILTER (WHERE {chk} AND {bad}) AS DOUBLE) / COUNT(*) FILTER (WHERE {chk}) END AS share "
    f"FROM test_feed"
    for name, chk, bad in _VITAL_RULES
)

_PATIENT_RULES = [
    ("age_over_150", "age IS NOT NULL", "age > 150"),
    ("height_range", "height IS NOT NULL", "height NOT BETWEEN 100 AND 230"),
    ("weight_range", "weight IS NOT NULL", "weight NOT BETWEEN 20.0 AND 300.0"),
    ("sex_code", "sex IS NOT NULL", "sex NOT IN (1, 2)"),
]
IMPLAUSIBLE_PATIENT_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule_name, CAST(COUNT(*) FILTER (WHERE {chk}) AS BIGINT) AS n_checked, "
    f"CAST(COUNT(*) FILTER (WHERE {chk} AND {bad}) AS BIGINT) AS n_failed, "
    f"CAST(COUNT(DISTINCT id) FILTER (WHERE {chk} AND {bad}) AS BIGINT) AS n_patients_failed "
    f"FROM patient_feed"
    for name, chk, bad in _PATIENT_RULES
)
