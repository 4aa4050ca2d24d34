"""Near copies among documents by SimHash: 64-bit fingerprints that differ in at most two bits are linked.

Each shingle of three words, A-Z in lower case and joined by single spaces, votes with its XXH64 on every bit; a
bit is set if over half of the shingles set it. A shorter text is one shingle, a text without words has
fingerprint zero.

Two fingerprints that differ in at most two bits are found by equality alone. Cut into two halves, one half differs
in at most one bit, so both have this half in common once the right bit is left out. Each fingerprint is therefore
entered under every half with every one of its bits left out, and those that share an entry are compared.

Entries with many fingerprints aren't expanded into all their pairs. Their members are entered anew with every two of
the 64 bits left out: at most four fingerprints can share such an entry, and any two of them are linked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starload.llm.arrays import Block, map_texts, spread
from starload.operators.components import connected_components
from starload.session import stored

WIDTH = 3
SEED = 42
BITS = 64
# Entries of more fingerprints than this are split by a second left-out bit; below it, comparing pairs is cheaper.
CROWDED = 1000


def _spaced_words(block: Block) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The block's words in lower case with one space after each: bytes, word starts, ends, each text's first word."""
    starts, ends, first = block.words()
    size = ends - starts + 1
    data = np.append(block.data, np.uint8(0x20))[spread(starts, size)]
    after = np.cumsum(size)
    data[after - 1] = 0x20
    return data.tobytes().lower(), after - size, after - 1, first


def fingerprints(block: Block) -> np.ndarray:
    """The 64-bit fingerprint of each text."""
    data, starts, ends, first = _spaced_words(block)
    words = np.diff(first)
    shingles = np.where(words >= WIDTH, words - WIDTH + 1, np.minimum(words, 1))
    at = spread(first[:-1], shingles)
    last = at + np.repeat(np.minimum(words, WIDTH), shingles) - 1
    hashes = np.fromiter((xxh64_intdigest(data[a:b], SEED) for a, b in zip(starts[at].tolist(), ends[last].tolist())),
                         np.uint64, len(at))
    out = np.zeros(len(words), np.uint64)
    some = np.flatnonzero(shingles)
    if len(some):
        before = (np.cumsum(shingles) - shingles)[some]
        for bit in range(BITS):
            votes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), before)
            out[some] |= (2 * votes > shingles[some].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return out


def _without(print_: str, bit: Column) -> Column:
    """A fingerprint with one bit cleared."""
    return F.expr(print_).bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(1).cast("long"), bit)))


def _near(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= 2


def close_pairs(prints: DataFrame) -> DataFrame:
    """All pairs ``(a, b)`` of the distinct ``print`` values that differ in one or two bits."""
    # An entry is the number of the left-out bit, which names its half too, and the rest of the half.
    half = lambda bit: F.shiftrightunsigned("print", 32) if bit >= 32 else F.col("print").bitwiseAND(0xFFFFFFFF)
    entry = lambda bit: half(bit).bitwiseAND(0xFFFFFFFF ^ 1 << bit % 32).bitwiseOR(F.lit(bit << 32).cast("long"))
    entries = prints.select("print", F.explode(F.array(*[entry(bit) for bit in range(BITS)])).alias("entry"))
    shared = stored(entries.groupBy("entry").agg(
        F.count("*").alias("n"), F.min("print").alias("a"), F.max("print").alias("b")).where("n > 1"), "shared-entries")
    pairs = shared.where((F.col("n") == 2) & _near("a", "b")).select("a", "b")

    members = stored(entries.join(shared.where("n > 2").select("entry", "n"), "entry"), "entry-members")
    few = members.where(F.col("n") <= CROWDED)
    x, y = few.select("entry", F.col("print").alias("a")), few.select("entry", F.col("print").alias("b"))
    compared = x.join(y, "entry").where((F.col("a") < F.col("b")) & _near("a", "b")).select("a", "b")

    crowd = members.where(F.col("n") > CROWDED).select("print").distinct()
    one = crowd.select("print", F.explode(F.sequence(F.lit(0), F.lit(BITS - 2))).alias("i"))
    two = one.select("print", "i", F.explode(F.sequence(F.col("i") + 1, F.lit(BITS - 1))).alias("j"))
    rest = two.select("print", "i", "j", _without("print", F.col("i")).alias("rest")).withColumn("rest", _without("rest", F.col("j")))
    alike = rest.groupBy("i", "j", "rest").agg(F.collect_set("print").alias("four")).where(F.size("four") > 1)
    split = alike.select("four", F.explode("four").alias("a")).select("a", F.explode("four").alias("b")).where("a < b")
    return pairs.union(compared).union(split).distinct()


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``(key, fingerprint, component_id)``.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest id reachable over links, the document's
    own included. NULL texts count as empty, and all texts without words are linked. Rows that repeat an id keep a row
    each. A row without an id is linked as any other but never gives its component the id. Other columns are ignored.
    """
    def make(rows: pa.RecordBatch, block: Block) -> dict:
        return {"id": rows.column(key).cast(pa.int64()), "print": fingerprints(block).view(np.int64)}

    found = stored(map_texts(docs.select(key, text), make, "id long, print long", text), "fingerprints")
    classes = stored(found.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    labels = connected_components(close_pairs(classes.select("print"))).withColumnRenamed("id", "print")
    placed = stored(classes.join(labels, "print", "left").withColumn("label", F.coalesce("label", "print")), "labels")
    # Only fingerprints in a component of several take another one's id.
    joined = placed.join(labels.select("label").distinct(), "label", "left_semi")
    least = joined.groupBy("label").agg(F.min("first").alias("least"))
    component = placed.join(least, "label", "left").select("print", F.coalesce("least", "first").alias("component_id"))
    return found.join(component, "print").select(
        F.col("id").cast(docs.schema[key].dataType).alias(key),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
