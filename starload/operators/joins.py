"""Skew-safe equi-joins: hot keys of the large side are spread over several tasks.

One key (a control-sample patient, a busy laboratory) can hold a large share of a
feed. A plain shuffle join sends all its rows to one task. Here the hot keys are
found first by one pass with a sketch of bounded size, their large-side rows get a salt taken
from a hash of the row, and the few matching small-side rows are copied once per
salt. Keys that are not hot keep salt 0, so the small side barely grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


# Values that the sketch of frequent values tracks; its counts are too high by at most a 4000th of all rows.
TRACKED = 10_000


def frequent_values(df: DataFrame, column: str, share: float) -> tuple[list, int]:
    """Values of ``column`` that hold at least ``share`` of its non-NULL rows with their counts, and the number of these rows.

    One pass with a sketch: no value is missed, counts may be up to 1 / 4000 of the rows too high.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be in (0, 1]")
    top = F.expr(f"approx_top_k(`{column}`, {min(TRACKED, int(2 / share) + 1)}, {TRACKED})")
    found, total = df.where(F.col(column).isNotNull()).agg(top, F.count("*")).first()
    return [(row["item"], row["count"]) for row in found or [] if row["count"] >= share * total], total


def hot_keys(df: DataFrame, key: str, share: float = 0.01) -> list:
    """Key values holding at least ``share`` of the non-NULL rows of ``df``, at most about ``1 / share`` of them."""
    return [value for value, _ in frequent_values(df, key, share)[0]]


def salted_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                hot: list, salts: int, how: str = "inner", parts: int | None = None,
                once: bool = False) -> DataFrame:
    """Join ``big`` to ``small`` on ``big_key = small_key``, splitting hot keys ``salts`` ways.

    ``how`` is ``inner`` or ``left`` (rows of ``big`` are kept). The salt of a big-side
    row is a hash of all its values, so it is the same in every retry of a task. Rows with a
    NULL key that a ``left`` join keeps are spread in the same way.

    ``parts`` fixes the number of tasks that join, for results much larger than the joined rows: by default
    it follows the size of these rows.

    With ``once``, repeated rows of ``big`` count once. Equal rows meet in the task that joins them, so this costs no
    shuffle of its own.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be inner or left")
    if salts <= 1 or not hot and how == "inner":
        if parts:
            big, small = big.repartition(parts, big_key), small.hint("merge")
        if once:
            big = (big if parts else big.repartition(big_key)).distinct()
        return big.join(small, big[big_key] == small[small_key], how).drop(small[small_key])
    is_hot_big = F.col(big_key).isNull() | F.col(big_key).isin(hot)
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    big_salted = big.withColumn(SALT, F.when(is_hot_big, F.pmod(row_hash, F.lit(salts))).otherwise(0))
    all_salts: Column = F.sequence(F.lit(0), F.lit(salts - 1))
    small_salted = small.withColumn(
        SALT,
        F.explode(F.when(F.col(small_key).isin(hot), all_salts).otherwise(F.array(F.lit(0)))),
    ).withColumnRenamed(small_key, "_small_key")
    if parts:
        big_salted, small_salted = big_salted.repartition(parts, big_key, SALT), small_salted.hint("merge")
    if once:
        big_salted = (big_salted if parts else big_salted.repartition(big_key, SALT)).distinct()
    cond = (F.col(big_key) == F.col("_small_key")) & (big_salted[SALT] == small_salted[SALT])
    return big_salted.join(small_salted, cond, how).drop("_small_key").drop(SALT)


def default_salts(df: DataFrame) -> int:
    """Salt count: spread a hot key over all shuffle partitions of the session."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
