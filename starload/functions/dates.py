"""Reading the test ``date`` column, whose senders mostly write yyyymmdd and sometimes epoch ms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Range of yyyymmdd values read as days, and of epoch milliseconds read as instants.
YYYYMMDD_MIN, YYYYMMDD_MAX = 19000101, 21001231
EPOCH_MS_MIN, EPOCH_MS_MAX = 946684800000, 4102444799999
MS_PER_DAY = 86400000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_yyyymmdd_day(c: Column | str) -> Column:
    """The calendar day of a yyyymmdd number, or NULL when it is not a real Gregorian date."""
    v = _col(c)
    y = F.floor(v / 10000).cast("int")
    m = (F.floor(v / 100) % 100).cast("int")
    d = (v % 100).cast("int")
    in_range = v.between(YYYYMMDD_MIN, YYYYMMDD_MAX) & m.between(1, 12) & (d >= 1)
    first = F.make_date(y, m, F.lit(1))
    return F.when(
        in_range & (d <= F.dayofmonth(F.last_day(first))),
        F.date_add(first, d - 1),
    )


def epoch_millis_day(c: Column | str) -> Column:
    """The UTC day of an epoch-milliseconds number in the accepted range, else NULL."""
    v = _col(c)
    return F.when(
        v.between(EPOCH_MS_MIN, EPOCH_MS_MAX),
        F.date_add(F.lit("1970-01-01").cast("date"), F.floor(v / MS_PER_DAY).cast("int")),
    )


def test_day(c: Column | str = "date") -> Column:
    """The test day: yyyymmdd when valid, else the UTC day of epoch milliseconds, else NULL."""
    return F.coalesce(valid_yyyymmdd_day(c), epoch_millis_day(c))


def date_encoding(c: Column | str = "date") -> Column:
    """How a test date is written: null, yyyymmdd, epoch_millis or other."""
    v = _col(c)
    return (
        F.when(v.isNull(), "null")
        .when(valid_yyyymmdd_day(v).isNotNull(), "yyyymmdd")
        .when(v.between(EPOCH_MS_MIN, EPOCH_MS_MAX), "epoch_millis")
        .otherwise("other")
    )


def month_start(day: Column | str) -> Column:
    return F.trunc(_col(day), "month")


MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(micros / MICROS_PER_DAY).cast("int"))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """(later - earlier) in hours, as a fraction."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / 3_600_000_000.0


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """(later - earlier) in minutes, as a fraction."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / 60_000_000.0


# DuckDB expression of test_day over a column named ``date``, used by the SQL statements
# that the jobs are tested against.
TEST_DAY_SQL = """COALESCE(
    CASE WHEN date BETWEEN 19000101 AND 21001231
         THEN try_strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE END,
    CASE WHEN date BETWEEN 946684800000 AND 4102444799999
         THEN CAST(DATE '1970-01-01' + CAST(floor(date / 86400000) AS INTEGER) AS DATE) END)"""
