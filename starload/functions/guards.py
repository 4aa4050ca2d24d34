"""Constraint guards evaluated inside the write, so a violation fails the whole load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_not_null(df: DataFrame, columns: list[str] | tuple[str, ...], table: str) -> DataFrame:
    """Fail the job that computes ``df`` if any of ``columns`` is NULL in any row."""
    out = df
    for c in columns:
        msg = f"NULL value in NOT NULL column {table}.{c}"
        out = out.withColumn(c, F.when(F.col(c).isNull(), F.raise_error(F.lit(msg))).otherwise(F.col(c)))
    return out


def require_max_length(df: DataFrame, widths: dict[str, int], table: str) -> DataFrame:
    """Fail the job if a string column is longer than its declared width in characters."""
    out = df
    for c, width in widths.items():
        if c not in df.columns:
            continue
        msg = f"value longer than {width} characters in {table}.{c}"
        too_long = F.char_length(F.col(c)) > width
        out = out.withColumn(c, F.when(too_long, F.raise_error(F.lit(msg))).otherwise(F.col(c)))
    return out


def conform(df: DataFrame, schema, widths: dict[str, int] | None = None, table: str = "") -> DataFrame:
    """Select the target's columns in order, cast each to its type and guard string widths."""
    cols: list[Column] = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    out = df.select(*cols)
    if widths:
        out = require_max_length(out, widths, table)
    return out
