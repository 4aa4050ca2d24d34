"""Near copies among documents: SuperMinHash signatures, banding, exact checks and components.

A document's set holds its distinct shingles: ``width`` consecutive words, A-Z in lower case. A
shorter text gives its whole word sequence as one shingle, a text without words an empty set that
is like nothing. Two documents are linked if their sets have a Jaccard similarity of at least
``percent`` / 100.

SuperMinHash ranks the signature's slots anew for every shingle: in step j each shingle offers
j plus a random fraction to the j-th slot of its own permutation, and a slot keeps the least
offer. Later steps can only offer more, so a document stops once all its slots are filled, after
one or two steps for most texts. Signatures are cut into bands; documents that share a band are
candidates, and each candidate pair is checked on its full sets.

No bucket is expanded into all its pairs. Equal sets are first reduced to one document. Then each
member of a bucket is compared with the bucket's first document, and the links found join
most of them. Only members that are still in different components meet again, and only where
they share rare shingles, as similar sets must.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.arrays import (
    Block, distinct, lists, map_texts, mix, prefix_hash, row_of, span_hash, window_starts,
)
from starload.operators.components import connected_components
from starload.session import stored

# 40 bands of 6 slots find a pair at a similarity of 0.8 but for 5 in a million.
BANDS, ROWS = 40, 6
SLOTS = 256
# Differing bits in two signatures of 4 bits a slot; a linked pair has 102 or fewer on average, with
# a deviation of 15, and so more than these in 3 of a million cases.
MOST_DIFFERING = 168
# Bits of a shingle's hash; the other ten hold its row in the block, so one sort does for all sets.
HASH_BITS = np.uint64(54)
# Ids that are sent to every task; beyond it, texts are matched to ids by a shuffle.
BROADCAST_IDS = 2_000_000


def shingle_sets(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, flat, with the texts' offsets."""
    starts, ends, first = block.words()
    words = span_hash(block.byte_hash(lower=True), starts, ends)
    running = prefix_hash(words)
    full = window_starts(first, width)
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < width))
    rows = np.concatenate([row_of(first)[full], short])
    hashes = np.concatenate([span_hash(running, full, full + width),
                             span_hash(running, first[short], first[short + 1])])
    keys = distinct((rows.astype(np.uint64) << HASH_BITS) | (hashes >> (np.uint64(64) - HASH_BITS)))
    first_key = np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << HASH_BITS)
    return keys & ((np.uint64(1) << HASH_BITS) - np.uint64(1)), first_key


def signatures(shingles: np.ndarray, first: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures, one row a set; ``slots`` is a power of two. Empty sets keep the largest values."""
    sets = len(first) - 1
    free = np.uint64(2**64 - 1)
    out = np.full(sets * slots, free)
    row = row_of(first)
    order = mix(shingles + np.uint64(0x632BE59BD9B4E019))
    offset, stride = order & np.uint64(slots - 1), (order >> np.uint64(20)) | np.uint64(1)
    active = np.ones(len(shingles), bool)
    for step in range(slots):
        if not len(row):
            break
        slot = (offset + np.uint64(step) * stride) & np.uint64(slots - 1)
        offer = (np.uint64(step) << np.uint64(40)) | (mix(shingles + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(24))
        np.minimum.at(out, row * slots + slot.astype(np.int64), offer)
        unfilled = (out.reshape(sets, slots) == free).any(1)
        active = unfilled[row]
        if not active.all():
            row, shingles, offset, stride = row[active], shingles[active], offset[active], stride[active]
    return out.reshape(sets, slots)


def features(docs: DataFrame, width: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: set size, a hash of the set, its bands, and its signature in 4 bits a slot."""
    def make(rows: pa.RecordBatch, block: Block) -> dict:
        shingles, first = shingle_sets(block, width)
        signs, n = signatures(shingles, first), len(first) - 1
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles))])
        bands = np.zeros((n, BANDS), np.uint64)
        for k in range(ROWS):
            bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + signs[:, k * BANDS : (k + 1) * BANDS])
        bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
        nibbles = (mix(signs) & np.uint64(15)).reshape(n, SLOTS // 16, 16) << (np.arange(16, dtype=np.uint64) * np.uint64(4))
        return {
            "id": rows.column(key).cast(pa.int64()), "n_shingles": np.diff(first),
            "set_hash": (sums[first[1:]] - sums[first[:-1]]).view(np.int64),
            "bands": lists(bands.view(np.int64).ravel(), np.arange(n + 1) * BANDS, pa.int64()),
            "sketch": lists(np.bitwise_or.reduce(nibbles, 2).view(np.int64).ravel(), np.arange(n + 1) * (SLOTS // 16), pa.int64()),
        }

    return map_texts(docs.select(key, text), make,
                     "id long, n_shingles long, set_hash long, bands array<long>, sketch array<long>", text)


def may_link(a: str, b: str) -> F.Column:
    """Whether two sketches differ in few enough bits for the pair to be linked."""
    return sum(F.bit_count(F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k)))) for k in range(SLOTS // 16)) <= MOST_DIFFERING


def _sets(docs: DataFrame, ids: DataFrame, width: int, key: str, text: str) -> DataFrame:
    """``(id, shingles)`` of the documents named by ``ids``."""
    def make(rows: pa.RecordBatch, block: Block) -> dict:
        shingles, first = shingle_sets(block, width)
        return {"id": rows.column(key).cast(pa.int64()), "shingles": lists(shingles.view(np.int64), first, pa.int64())}

    few = ids.count() <= BROADCAST_IDS
    wanted = docs.select(key, text).join(F.broadcast(ids) if few else ids, docs[key] == ids["id"], "left_semi")
    return map_texts(wanted, make, "id long, shingles array<long>", text)


def confirmed(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def pairs_apart(sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of sets with different labels that may be similar enough, by their rarest shingles.

    Similar sets share a shingle early on if all are ordered from rare to frequent. A pair is left out if too few
    shingles follow it. So a text with many changes of its own doesn't meet a large group one by one.
    """
    each = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    own = Window.partitionBy("id")
    # Shingles that no other set has come first; they are only counted.
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("texts", "shingle")) - 1
    early = each.join(counts, "shingle").withColumn("place", place).where(100 * F.col("place") <= (100 - percent) * F.col("n"))
    early = stored(early.join(labels, "id", "left").select("shingle", "id", "n", "place", F.coalesce("label", "id").alias("label")), "early-shingles")
    x, y = (early.select("shingle", *(F.col(c).alias(f"{c}_{k}") for c in ("id", "n", "place", "label"))) for k in "xy")
    follow = F.least(F.col("n_x") - F.col("place_x"), F.col("n_y") - F.col("place_y"))
    joined = x.join(y, (x.shingle == y.shingle) & (F.col("id_x") < F.col("id_y")) & (F.col("label_x") != F.col("label_y"))
                    & ((100 + percent) * follow >= percent * (F.col("n_x") + F.col("n_y"))))
    return joined.select(F.col("id_x").alias("a"), F.col("id_y").alias("b")).distinct()


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``(key, n_shingles, component_id, kept)``.

    ``component_id`` is the smallest id reachable over links, the document's own included;
    ``kept`` marks the one document of each component that has this id. Texts that are NULL, empty
    or without words stay alone, and so do documents without an id, whose ``component_id`` is NULL. Columns other than the key and the text are ignored.
    """
    found = stored(features(docs, width, key, text), "signatures")

    # Equal sets are one class; its first document stands for it from here on.
    filled = found.where("n_shingles > 0")
    classes = filled.groupBy("set_hash", "n_shingles").agg(F.min("id").alias("first_id"))
    alike = filled.select("id", "set_hash", "n_shingles").join(classes, ["set_hash", "n_shingles"]).select("id", "first_id")
    one = filled.groupBy("set_hash", "n_shingles").agg(F.min_by(F.struct("id", "bands", "sketch"), "id").alias("d")).select("d.*")

    # Members of a bucket against its first document. Sketches join the pairs only: buckets hold ids.
    members = one.select("id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    buckets = stored(members.join(shared, "band"), "buckets")
    sketches = one.select("id", "sketch")
    pairs = buckets.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    pairs = pairs.join(sketches.toDF("a", "x"), "a").join(sketches.toDF("b", "y"), "b")
    pairs = stored(pairs.where(may_link("x", "y")).select("a", "b"), "pairs")
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidates")
    links = stored(confirmed(stored(_sets(docs, ids, width, key, text), "sets"), pairs, percent), "links")
    labels = connected_components(links)

    # Members of one bucket that are still in different components.
    placed = buckets.select("band", "id").join(labels, "id", "left").select("band", "id", F.coalesce("label", "id").alias("label"))
    split = placed.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    apart = placed.join(split.select("band"), "band", "left_semi")
    sets = stored(_sets(docs, stored(apart.select("id").distinct(), "candidates"), width, key, text), "sets")
    rest = stored(pairs_apart(sets, labels, percent).join(pairs, ["a", "b"], "left_anti"), "pairs")
    links = links.union(confirmed(sets, rest, percent))
    labels = connected_components(links.union(alike.toDF("a", "b")))

    label = F.coalesce("label", found["id"])
    return found.join(labels, "id", "left").select(
        found["id"].cast(docs.schema[key].dataType).alias(key), "n_shingles",
        label.alias("component_id"), F.coalesce(label == found["id"], F.lit(True)).alias("kept"))


def without_near_copies(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with all their columns, one of each group of near copies."""
    dropped = stored(near_copies(docs, width, percent, key, text).where("not kept").select(F.col(key).alias("_dropped")), "dropped")
    few = dropped.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(dropped) if few else dropped, F.col(key) == F.col("_dropped"), "left_anti")
