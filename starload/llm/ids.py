"""Rows of documents that share an id or have none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.session import stored


def one_row_per_id(rows: DataFrame) -> DataFrame:
    """``rows`` of ``id``, ``text`` and other columns, where rows that share an id become the one with the greatest text.

    Rows without an id stay as they are. Texts are only shuffled if an id repeats.
    """
    named = rows.where("id is not null")
    if named.groupBy("id").count().where("count > 1").isEmpty():
        return rows
    rest = ["text", *(c for c in rows.columns if c not in ("id", "text"))]
    merged = named.groupBy("id").agg(F.max(F.struct(*rest)).alias("row")).select("id", "row.*")
    return stored(merged.select(rows.columns).union(rows.where("id is null")), "one-row-per-id")
