"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected to be taken equally often: target over size of its source.
The documents of a source stand in a line, sorted by size, and their expected copies are summed up
along it from one random offset. A document is taken once for each whole number that the sum crosses in
it. So each stretch of the line gives its share, and the words taken come near the target.

The running sum needs no ordered pass over a source. Documents are dealt into cells by size class
and hash; positions count within cells, and the cells' totals give each cell its start. The number of cells
grows with the root of the number of documents, so neither the cells nor the list of them become too long for a task.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.session import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
# Ids that may be sent to every task; beyond it, documents meet their copies by a shuffle.
BROADCAST_ROWS = 2_000_000


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple = WEIGHTS) -> DataFrame:
    """``(source, source_size, target)``: ``share`` of all sizes, split by weight, at most ``most`` times a source.

    Sources in code-point order, NULL last, take the weights in turn. What a source can't take goes to the
    others by weight. Only sums by source are ordered here, one row for each source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    turn = F.col("place") % len(weights)
    weight = F.get(F.array(*map(F.lit, weights)), turn).cast("double")
    limited = ranked.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most)
    # Those that reach their limit first come first; the level is what a unit of weight gets after them.
    line = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before, everything = line.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    full = F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * share - full) / open_weight
    leveled = limited.withColumn("level", level)
    common = F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "place", "level"))).over(everything)
    return leveled.select("source", "source_size", F.least("limit", F.coalesce(common["level"] * F.col("weight"), "limit")).alias("target"))


def mix(docs: DataFrame, source: str = "source", key: str = "doc_id", text: str = "text", share: float = 1.5,
        most: float = 2.0, weights: tuple = WEIGHTS, seed: int = 0) -> DataFrame:
    """One row per document: ``(key, size, source_size, target, copies, taken)``.

    Sizes count words; a NULL text has none. ``copies`` is how often the mix takes the document, and
    ``taken`` the words in them. The same rows and seed give the same mix. Other columns are ignored.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select(F.col(key).alias("id"), F.col(source).alias("source"), size.alias("size")), "sizes")
    targets = source_targets(sizes, share, most, weights).withColumn("source_no", F.xxhash64(F.col("source").isNull(), "source"))
    rows = sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    cells_of_class = isqrt(sizes.count()) // 8 + 1
    rows = rows.withColumns({
        "class": F.floor(F.log2(F.col("size") + 1) * 4), "cell": F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(cells_of_class))})
    cell = ["source_no", "class", "cell"]
    line = Window.partitionBy("source_no").orderBy("class", "cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy(cell).count().withColumn("start", F.coalesce(F.sum("count").over(line), F.lit(0))).drop("count")
    place = F.col("start") + F.row_number().over(Window.partitionBy(cell).orderBy("size", "id"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source_no", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    crossed = lambda at: F.floor(offset + rate * at)
    placed = rows.join(cells, cell).withColumn("place", place)
    return placed.withColumn("copies", crossed(F.col("place")) - crossed(F.col("place") - 1)).select(
        F.col("id").alias(key), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, source: str = "source", key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their own columns.

    Rows that share an id, or have none, are all taken as often as the one of them that is taken most.
    """
    taken = mix(docs, source, key, text, **settings).where("copies > 0").select(F.col(key).alias("_taken_id"), F.col("copies").alias("_copies"))
    taken = stored(taken.groupBy("_taken_id").agg(F.max("_copies").alias("_copies")), "mix")
    few = taken.count() <= BROADCAST_ROWS
    rows = docs.join(F.broadcast(taken) if few else taken, F.col(key).eqNullSafe(F.col("_taken_id")))
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*(docs[c] for c in docs.columns))
