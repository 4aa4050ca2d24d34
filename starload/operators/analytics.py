"""Analytical reports over the test feed and the fact: volumes, rates, trends and cohorts.

Each report aggregates first and windows afterwards: per-day or per-month groups are
small (a patient or laboratory has at most a few hundred days), so the windows run
over aggregated rows and a hot patient or laboratory never sends raw rows to a single
task. Grand totals are scalar subqueries, planned once, instead of joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.dates import TEST_DAY_SQL, month_start, test_day
from starload.operators.joins import frequent_values


def _dated(tests: DataFrame) -> DataFrame:
    return tests.withColumn("day", test_day("date")).where(F.col("day").isNotNull())


def daily_test_volume(tests: DataFrame) -> DataFrame:
    """Per laboratory and test day: tests, distinct patients and high-cholesterol readings."""
    rows = _dated(tests).where(F.col("lab_id").isNotNull())
    return rows.groupBy("lab_id", "day").agg(
        F.count(F.lit(1)).cast("long").alias("n_tests"),
        F.count_distinct("patient_id").cast("long").alias("n_patients"),
        F.count_if(F.col("cholesterol") == 3).cast("long").alias("n_high_cholesterol"),
    )


def lab_monthly_stats(tests: DataFrame) -> DataFrame:
    """Per laboratory and month: tests, mean systolic pressure, shares of cholesterol 3 and cardio 1.

    A share with no non-NULL readings in its month is NULL.
    """
    rows = _dated(tests).where(F.col("lab_id").isNotNull())
    return rows.groupBy("lab_id", month_start("day").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("n_tests"),
        F.avg("ap_hi").alias("mean_ap_hi"),
        F.try_divide(F.count_if(F.col("cholesterol") == 3), F.count("cholesterol")).alias("share_high_cholesterol"),
        F.try_divide(F.count_if(F.col("cardio") == 1), F.count("cardio")).alias("share_cardio"),
    ).select(
        "lab_id", "month", "n_tests", "mean_ap_hi",
        F.col("share_high_cholesterol").cast("double"), F.col("share_cardio").cast("double"),
    )


def doctor_panel_stats(fact_current: DataFrame) -> DataFrame:
    """Per doctor of the current patient (NULL its own group): panel, tests, mean cholesterol."""
    return fact_current.groupBy("doc_id").agg(
        F.count_distinct("patient_id").cast("long").alias("n_patients"),
        F.count(F.lit(1)).cast("long").alias("n_tests"),
        F.avg("cholesterol").alias("mean_cholesterol"),
        F.count_if(F.col("cholesterol") == 3).cast("long").alias("n_high_cholesterol"),
    )


def _top_k(tests: DataFrame, key: str, other: str, other_alias: str, k: int) -> DataFrame:
    """The k keys with most rows (ties by smaller key), with distinct ``other`` and share.

    The ranking is a distributed top-k (TakeOrderedAndProject) over per-key counts;
    only the k winners are numbered, so the final window holds k rows.
    """
    total = tests.select(F.count(F.lit(1))).scalar()
    counts = tests.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias("n_tests"),
        F.count_distinct(other).cast("long").alias(other_alias),
    )
    top = counts.orderBy(F.col("n_tests").desc(), F.col(key).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_tests").desc(), F.col(key).asc()))
    return top.select(
        rank.cast("int").alias("rank"), key, "n_tests", other_alias,
        (F.col("n_tests") / total).cast("double").alias("share"),
    )


def top_labs_by_volume(tests: DataFrame, k: int = 10) -> DataFrame:
    """The k laboratories with the most delivered tests."""
    return _top_k(tests, "lab_id", "patient_id", "n_patients", k)


def busiest_patients(tests: DataFrame, k: int = 20) -> DataFrame:
    """The k patient ids with the most delivered tests."""
    return _top_k(tests, "patient_id", "lab_id", "n_labs", k)


def cholesterol_gluc_crosstab(tests: DataFrame) -> DataFrame:
    """Rows per cholesterol value (NULL its own row), split by glucose code 1, 2, 3 or other."""
    g = F.col("gluc")
    return tests.groupBy("cholesterol").agg(
        F.count_if(g == 1).cast("long").alias("n_gluc_1"),
        F.count_if(g == 2).cast("long").alias("n_gluc_2"),
        F.count_if(g == 3).cast("long").alias("n_gluc_3"),
        F.count_if(g.isNull() | ~g.isin(1, 2, 3)).cast("long").alias("n_gluc_other"),
    )


RISK_FACTORS = ["sex", "smoke", "alco", "active"]


def risk_factor_cube(fact_current: DataFrame) -> DataFrame:
    """Cardiovascular rate for every subset of (sex, smoke, alco, active) and its values.

    ``grouping_mask`` has bit i set when the i-th factor (sex first) is rolled up.
    One CUBE aggregate: Spark expands each row into 16 grouping sets before the
    partial aggregate, so the shuffle carries at most 16 small groups per task.
    """
    mask = sum(F.grouping(c) * (1 << i) for i, c in enumerate(RISK_FACTORS))
    return fact_current.cube(*RISK_FACTORS).agg(
        mask.cast("int").alias("grouping_mask"),
        F.count(F.lit(1)).cast("long").alias("n_tests"),
        F.avg("cardio").alias("cardio_rate"),
    )


def patient_daily_timeline(tests: DataFrame) -> DataFrame:
    """Per patient and test day: tests, highest cholesterol, and the previous test day's."""
    days = _dated(tests).where(F.col("patient_id").isNotNull()).groupBy("patient_id", "day").agg(
        F.count(F.lit(1)).cast("long").alias("n_tests"),
        F.max("cholesterol").alias("max_cholesterol"),
    )
    w = Window.partitionBy("patient_id").orderBy("day")
    prev_day = F.lag("day").over(w)
    return days.select(
        "patient_id", "day", "n_tests", "max_cholesterol",
        prev_day.alias("prev_day"),
        F.lag("max_cholesterol").over(w).alias("prev_max_cholesterol"),
    ).withColumn("days_since_prev", F.datediff("day", "prev_day"))


def cholesterol_rise_alerts(timeline: DataFrame) -> DataFrame:
    """Patient days whose highest cholesterol code went from 1 on the previous test day to 3."""
    return timeline.where(
        (F.col("prev_max_cholesterol") == 1) & (F.col("max_cholesterol") == 3)
    ).select("patient_id", "day", "prev_day", "days_since_prev")


def lab_volume_anomalies(tests: DataFrame, baseline_days: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Laboratory days with far more tests than the laboratory's previous ``baseline_days``.

    Days without tests count as 0: the window is a range over the day number, so the
    sum and sum of squares of the counts present are the sums over the whole calendar
    span. The variance is formed from integers to avoid cancellation.
    """
    daily = _dated(tests).where(F.col("lab_id").isNotNull()).groupBy("lab_id", "day").agg(
        F.count(F.lit(1)).cast("long").alias("n_tests")
    ).withColumn("d", F.unix_date("day"))
    span = Window.partitionBy("lab_id").orderBy("d").rangeBetween(-baseline_days, -1)
    first = Window.partitionBy("lab_id")
    with_base = daily.select(
        "lab_id", "day", "n_tests", "d",
        F.coalesce(F.sum("n_tests").over(span), F.lit(0)).alias("s"),
        F.coalesce(F.sum(F.col("n_tests") * F.col("n_tests")).over(span), F.lit(0)).alias("ss"),
        F.min("d").over(first).alias("first_d"),
    ).where(F.col("d") - baseline_days >= F.col("first_d"))
    n = float(baseline_days)
    mean = F.col("s") / n
    sd = F.sqrt(F.greatest(F.col("ss") * baseline_days - F.col("s") * F.col("s"), F.lit(0))) / n
    scored = with_base.select("lab_id", "day", "n_tests", mean.alias("baseline_mean"), sd.alias("baseline_sd"))
    return scored.where(
        (F.col("n_tests") > F.col("baseline_mean") + sigmas * F.col("baseline_sd"))
        & (F.col("n_tests") > F.col("baseline_mean"))
    )


def monthly_cohort_retention(tests: DataFrame) -> DataFrame:
    """Of the patients first tested in a month, how many are tested again each later month."""
    active = (
        _dated(tests).where(F.col("patient_id").isNotNull())
        .select("patient_id", month_start("day").alias("month")).distinct()
    )
    cohorts = active.groupBy("patient_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    )
    counts = active.join(cohorts, "patient_id").groupBy(
        "cohort_month", months_since.cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).cast("long").alias("n_active"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "months_since", "n_active", "cohort_size")


def approx_distinct_patients_per_lab(tests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per laboratory: an HyperLogLog++ estimate of distinct patients, and the exact row count.

    The sketch is a partial aggregate, so repeated rows cost nothing and each task ships
    one small register array per laboratory. An estimate never exceeds the row count.
    """
    rows = tests.where(F.col("lab_id").isNotNull() & F.col("patient_id").isNotNull())
    agg = rows.groupBy("lab_id").agg(
        F.approx_count_distinct("patient_id", rsd).alias("a"),
        F.count(F.lit(1)).cast("long").alias("n_tests"),
    )
    return agg.select("lab_id", F.least("a", "n_tests").cast("long").alias("approx_patients"), "n_tests")


def approx_pressure_quantiles(tests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per laboratory: approximate p50, p90 and p99 of systolic pressure (values of the data)."""
    rows = tests.where(F.col("lab_id").isNotNull() & F.col("ap_hi").isNotNull())
    q = F.percentile_approx("ap_hi", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("lab_id").agg(q.alias("q"), F.count(F.lit(1)).cast("long").alias("n_values"))
    return agg.select(
        "lab_id",
        *[F.col("q")[i].cast("short").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
        "n_values",
    )


def stratified_sample_tests(tests: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (Bernoulli sampling).

    One fraction for every laboratory makes per-row Bernoulli sampling a stratified
    sample with equal rates; it needs no per-laboratory table and no shuffle. A row is
    kept by a hash of its file, its place there and the seed, so the same seed over the
    same Parquet files keeps the same rows on any number of cores.
    """
    draw = F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed))
    return tests.where(F.pmod(draw, F.lit(1 << 40)) < int(fraction * (1 << 40)))


def approx_heavy_patients(tests: DataFrame, support: float = 0.01) -> DataFrame:
    """Patient ids holding at least ``support`` of all rows, with an estimate of their row count.

    The ids come from one pass with a sketch that Spark merges over all tasks. None is missed, and an estimate is
    at most 1 / 4000 of all rows too high.
    """
    found, _ = frequent_values(tests, "patient_id", support)
    return tests.sparkSession.createDataFrame(found, "patient_id long, approx_tests long")


def cardio_free_survival(tests: DataFrame) -> DataFrame:
    """How long patients stay free of the cardiovascular flag after their first test, by cholesterol at that test.

    Kaplan-Meier estimate per cholesterol code and day of follow-up with an event. Patients with the flag on their
    first day are left out; those without a later flag are followed to their last test. Each patient
    becomes one row in one aggregate, and the running figures are windows over at most one row per day.
    """
    rows = tests.where("patient_id is not null and cardio in (0, 1)").withColumn("day", test_day("date")).where("day is not null")
    # Of the first day the greatest valid code comes first.
    start = F.struct("day", (-F.when(F.col("cholesterol").isin(1, 2, 3), F.col("cholesterol")).otherwise(0)).alias("code"))
    patients = rows.groupBy("patient_id").agg(
        F.min(start).alias("s"), F.min(F.when(F.col("cardio") == 1, F.col("day"))).alias("event"), F.max("day").alias("last"),
    ).where("event is null or event > s.day")
    ends = patients.select(
        F.when(F.col("s.code") < 0, -F.col("s.code")).cast("short").alias("cholesterol"),
        F.datediff(F.coalesce("event", "last"), "s.day").alias("days"), F.col("event").isNotNull().alias("event"),
    ).groupBy("cholesterol", "days").agg(F.count("*").alias("n"), F.count_if("event").alias("events"))
    group = Window.partitionBy("cholesterol")
    longer = group.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    until = group.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk, events = F.col("at_risk"), F.col("events")
    steps = ends.withColumn("at_risk", F.sum("n").over(longer)).where("events > 0")
    curve = steps.withColumn("survival", F.product(1 - events / at_risk).over(until)).withColumn(
        "spread", F.sum(events / F.nullif(at_risk * (at_risk - events), F.lit(0))).over(until))
    return curve.select("cholesterol", "days", "at_risk", "events", "survival",
                        F.when(F.col("survival") > 0, F.col("survival") * F.sqrt("spread")).alias("std_error"))


def vital_outliers_by_lab(tests: DataFrame, z_limit: float = 4.0) -> DataFrame:
    """Systolic values far from their laboratory's mean: one row per (lab_id, ap_hi) with |z| > z_limit.

    Rows are first counted per (laboratory, value), a few hundred rows per laboratory,
    and the mean and population deviation come from those counts; a laboratory with
    deviation 0 has no outliers.
    """
    values = tests.where(F.col("lab_id").isNotNull() & F.col("ap_hi").isNotNull()).groupBy(
        "lab_id", "ap_hi"
    ).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    per_lab = Window.partitionBy("lab_id")
    n = F.sum("n_rows").over(per_lab)
    with_mean = values.withColumn("_mean", F.sum(F.col("ap_hi") * F.col("n_rows")).over(per_lab) / n)
    with_sd = with_mean.withColumn(
        "_sd", F.sqrt(F.sum(F.col("n_rows") * (F.col("ap_hi") - F.col("_mean")) ** 2).over(per_lab) / n)
    )
    scored = with_sd.where(F.col("_sd") > 0).withColumn(
        "z", (F.col("ap_hi") - F.col("_mean")) / F.col("_sd")
    )
    return scored.where(F.abs("z") > z_limit).select("lab_id", "ap_hi", "z", "n_rows")


# DuckDB statement of vital_outliers_by_lab with the default limit, used to test it.
VITAL_OUTLIERS_BY_LAB_SQL = """
WITH s AS (
  SELECT lab_id, avg(ap_hi) AS m, stddev_pop(ap_hi) AS sd FROM test_feed
  WHERE lab_id IS NOT NULL AND ap_hi IS NOT NULL GROUP BY lab_id
)
SELECT t.lab_id, t.ap_hi, (t.ap_hi - s.m) / s.sd AS z, count(*) AS n_rows
FROM test_feed t JOIN s USING (lab_id)
WHERE t.ap_hi IS NOT NULL AND s.sd > 0 AND abs((t.ap_hi - s.m) / s.sd) > 4
GROUP BY t.lab_id, t.ap_hi, s.m, s.sd
"""


# DuckDB statements of the reports above (default parameters), used to test them.
_DATED_SQL = f"SELECT *, {TEST_DAY_SQL} AS day FROM test_feed"

DAILY_TEST_VOLUME_SQL = f"""
SELECT lab_id, day, count(*) AS n_tests, count(DISTINCT patient_id) AS n_patients,
       count(*) FILTER (WHERE cholesterol = 3) AS n_high_cholesterol
FROM ({_DATED_SQL}) t WHERE day IS NOT NULL AND lab_id IS NOT NULL GROUP BY lab_id, day
"""

LAB_MONTHLY_STATS_SQL = f"""
SELECT lab_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n_tests,
       avg(ap_hi) AS mean_ap_hi,
       CAST(count(*) FILTER (WHERE cholesterol = 3) AS DOUBLE) / NULLIF(count(cholesterol), 0)
         AS share_high_cholesterol,
       CAST(count(*) FILTER (WHERE cardio = 1) AS DOUBLE) / NULLIF(count(cardio), 0) AS share_cardio
FROM ({_DATED_SQL}) t WHERE day IS NOT NULL AND lab_id IS NOT NULL GROUP BY ALL
"""


def _top_k_sql(key: str, other: str, other_alias: str, k: int) -> str:
    return f"""
SELECT CAST(rank AS INTEGER) AS rank, {key}, n_tests, {other_alias}, share FROM (
  SELECT row_number() OVER (ORDER BY n_tests DESC, {key}) AS rank, {key}, n_tests, {other_alias},
         n_tests / CAST((SELECT count(*) FROM test_feed) AS DOUBLE) AS share
  FROM (SELECT {key}, count(*) AS n_tests, count(DISTINCT {other}) AS {other_alias}
        FROM test_feed WHERE {key} IS NOT NULL GROUP BY {key})
) WHERE rank <= {k}
"""


TOP_LABS_BY_VOLUME_SQL = _top_k_sql("lab_id", "patient_id", "n_patients", 10)
BUSIEST_PATIENTS_SQL = _top_k_sql("patient_id", "lab_id", "n_labs", 20)

CHOLESTEROL_GLUC_CROSSTAB_SQL = """
SELECT cholesterol,
       count(*) FILTER (WHERE gluc = 1) AS n_gluc_1, count(*) FILTER (WHERE gluc = 2) AS n_gluc_2,
       count(*) FILTER (WHERE gluc = 3) AS n_gluc_3,
       count(*) FILTER (WHERE gluc IS NULL OR gluc NOT IN (1, 2, 3)) AS n_gluc_other
FROM test_feed GROUP BY cholesterol
"""


def doctor_panel_stats_sql(fact_current_sql: str) -> str:
    return f"""
SELECT doc_id, count(DISTINCT patient_id) AS n_patients, count(*) AS n_tests,
       avg(cholesterol) AS mean_cholesterol, count(*) FILTER (WHERE cholesterol = 3) AS n_high_cholesterol
FROM ({fact_current_sql}) f GROUP BY doc_id
"""


def risk_factor_cube_sql(fact_current_sql: str) -> str:
    return f"""
SELECT sex, smoke, alco, active,
       CAST(GROUPING(sex) + 2 * GROUPING(smoke) + 4 * GROUPING(alco) + 8 * GROUPING(active) AS INTEGER)
         AS grouping_mask,
       count(*) AS n_tests, avg(cardio) AS cardio_rate
FROM ({fact_current_sql}) f GROUP BY CUBE (sex, smoke, alco, active)
"""


MONTHLY_COHORT_RETENTION_SQL = f"""
WITH t AS (
  SELECT patient_id, CAST(date_trunc('month', day) AS DATE) AS m FROM ({_DATED_SQL}) x
  WHERE patient_id IS NOT NULL AND day IS NOT NULL
),
c AS (SELECT patient_id, min(m) AS cohort_month FROM t GROUP BY patient_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, t.m) AS INTEGER) AS months_since,
       count(DISTINCT t.patient_id) AS n_active, s.cohort_size
FROM t JOIN c USING (patient_id) JOIN s USING (cohort_month)
GROUP BY c.cohort_month, months_since, s.cohort_size
"""

PATIENT_DAILY_TIMELINE_SQL = f"""
WITH d AS (
  SELECT patient_id, day, count(*) AS n_tests, max(cholesterol) AS max_cholesterol
  FROM ({_DATED_SQL}) x WHERE patient_id IS NOT NULL AND day IS NOT NULL GROUP BY patient_id, day
)
SELECT patient_id, day, n_tests, max_cholesterol,
       lag(day) OVER w AS prev_day, lag(max_cholesterol) OVER w AS prev_max_cholesterol,
       CAST(day - lag(day) OVER w AS INTEGER) AS days_since_prev
FROM d WINDOW w AS (PARTITION BY patient_id ORDER BY day)
"""

CHOLESTEROL_RISE_ALERTS_SQL = f"""
SELECT patient_id, day, prev_day, days_since_prev FROM ({PATIENT_DAILY_TIMELINE_SQL}) x
WHERE prev_max_cholesterol = 1 AND max_cholesterol = 3
"""

LAB_VOLUME_ANOMALIES_SQL = f"""
WITH d AS (
  SELECT lab_id, day, count(*) AS n_tests FROM ({_DATED_SQL}) x
  WHERE day IS NOT NULL AND lab_id IS NOT NULL GROUP BY lab_id, day
),
b AS (
  SELECT lab_id, day, n_tests, dn,
         COALESCE(sum(n_tests) OVER r, 0) AS s, COALESCE(sum(n_tests * n_tests) OVER r, 0) AS ss,
         min(dn) OVER (PARTITION BY lab_id) AS first_dn
  FROM (SELECT *, CAST(day - DATE '1970-01-01' AS BIGINT) AS dn FROM d) w
  WINDOW r AS (PARTITION BY lab_id ORDER BY dn RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)
),
m AS (
  SELECT lab_id, day, n_tests, s / 28.0 AS baseline_mean,
         sqrt(greatest(ss * 28 - s * s, 0)) / 28.0 AS baseline_sd
  FROM b WHERE dn - 28 >= first_dn
)
SELECT * FROM m WHERE n_tests > baseline_mean + 3 * baseline_sd AND n_tests > baseline_mean
"""

CARDIO_FREE_SURVIVAL_SQL = f"""
WITH t AS (SELECT patient_id, cholesterol, cardio, {TEST_DAY_SQL} AS day FROM test_feed
           WHERE patient_id IS NOT NULL AND cardio IN (0, 1)),
first AS (SELECT patient_id, MIN(day) AS day, MAX(day) AS last, MIN(day) FILTER (WHERE cardio = 1) AS event
          FROM t WHERE day IS NOT NULL GROUP BY patient_id),
f AS (SELECT (SELECT MAX(t.cholesterol) FROM t WHERE t.patient_id = first.patient_id AND t.day = first.day
              AND t.cholesterol IN (1, 2, 3)) AS cholesterol,
             CAST(COALESCE(event, last) - day AS INTEGER) AS days, event IS NOT NULL AS event
      FROM first WHERE event IS NULL OR event > day),
steps AS (SELECT cholesterol, days, COUNT(*) AS events,
                 (SELECT COUNT(*) FROM f g WHERE g.cholesterol IS NOT DISTINCT FROM f.cholesterol AND g.days >= f.days) AS at_risk
          FROM f WHERE event GROUP BY ALL),
curve AS (SELECT *, PRODUCT(1 - events / at_risk) OVER w AS survival,
                 SUM(events / NULLIF(at_risk * (at_risk - events), 0)) OVER w AS spread
          FROM steps WINDOW w AS (PARTITION BY cholesterol ORDER BY days))
SELECT cholesterol, days, at_risk, events, survival, CASE WHEN survival > 0 THEN survival * SQRT(spread) END AS std_error FROM curve
"""
