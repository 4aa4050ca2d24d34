"""Column expressions shared by the jobs; all are built-in Spark SQL functions."""

from starload.functions.dates import month_start, test_day, valid_yyyymmdd_day
from starload.functions.guards import require_not_null
from starload.functions.text import normalize_text

__all__ = ["month_start", "normalize_text", "require_not_null", "test_day", "valid_yyyymmdd_day"]
