"""Order-sensitive fingerprints of documents: Order MinHash over pairs of words.

A text's k-mers are its pairs of neighbouring words, numbered by occurrence, so a repeated pair
counts as often as it occurs. Hashes put them on a circle. Each of ``SKETCHES`` points on the circle
selects the two k-mers that follow it, and hashes both in the order in which they stand in the
text. Texts that share words but not their order therefore differ, and the share of equal hashes
follows the edit distance rather than the common vocabulary.

All of it is DataFrame functions on arrays, one text in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.ids import one_row_per_id
from starload.session import stored

WORD = r"[^\x20\x09-\x0D]+"
SKETCHES = 32
# Low bits of a packed number hold a k-mer's place in the text, the others its hash.
PLACE_BITS = 24
PLACES = (1 << PLACE_BITS) - 1
# Consecutive ids whose order is found together.
RANGE = 4096
NO_ID = 2**63 - 1


def _first_from(line: Column, least: Column, size: Column) -> Column:
    """Index of the first item that is at least ``least`` in a sorted array, by bisection."""
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(PLACE_BITS))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= size) & (F.get(line, at + step - 1) < least), at + step).otherwise(at))


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, an array of ``SKETCHES`` numbers; it is empty for a text without words."""
    pack = lambda number, place: number.bitwiseAND(F.lit(~PLACES)).bitwiseOR(place.cast("long"))
    rows = rows.withColumn("_words", F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)))
    # Equal k-mers come together and are numbered from the first of them.
    pairs = F.transform("_words", lambda w, i: pack(F.xxhash64(w, F.get("_words", i + 1)), i))
    single = F.size("_words") < 2
    rows = rows.withColumn("_line", F.sort_array(F.when(single, pairs).otherwise(F.slice(pairs, F.lit(1), F.greatest(F.size("_words") - 1, F.lit(0))))))
    def numbered(item: Column, i: Column) -> Column:
        kmer = item.bitwiseAND(F.lit(~PLACES))
        again = F.get("_line", i - 1).bitwiseAND(F.lit(~PLACES)) == kmer
        turn = F.when((i > 0) & again, i - _first_from(F.col("_line"), kmer, i)).otherwise(0)
        return pack(F.xxhash64(kmer, turn), item.bitwiseAND(F.lit(PLACES)))
    rows = rows.withColumn("_circle", F.sort_array(F.transform("_line", numbered)))
    size = F.size("_circle")
    def tuple_at(point: Column) -> Column:
        at = _first_from(F.col("_circle"), point, size)
        return F.struct(F.get("_circle", F.pmod(at, size)).alias("a"), F.get("_circle", F.pmod(at + 1, size)).alias("b"))
    points = F.array(*(F.lit(-(2**63) + k * (2**64 // SKETCHES)) for k in range(SKETCHES)))
    rows = rows.withColumn("_chosen", F.when(size > 0, F.transform(points, tuple_at)).otherwise(F.array()))
    def hashed(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        in_order = a.bitwiseAND(F.lit(PLACES)) <= b.bitwiseAND(F.lit(PLACES))
        x, y = a.bitwiseAND(F.lit(~PLACES)), b.bitwiseAND(F.lit(~PLACES))
        return F.when(in_order, F.hash(x, y)).otherwise(F.hash(y, x))
    return rows.withColumn(name, F.transform("_chosen", hashed)).drop("_words", "_line", "_circle", "_chosen")


def likeness(a: str, b: str) -> Column:
    """Share of equal numbers in two fingerprints; two empty ones are alike, an empty one is like no other."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(SKETCHES)
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(equal)


def written(fingerprint: str) -> Column:
    """A fingerprint as hexadecimal text."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def followers(ids: DataFrame) -> DataFrame:
    """``(id, before, chars_before)``: the document before each one by id; before the first stands the last.

    Ids are ordered within ranges of ``RANGE`` numbers, which hold as many documents at most. Only the last
    document of each range is ordered over the whole table.
    """
    rows = ids.withColumn("part", F.floor(F.col("id") / RANGE))
    last = rows.groupBy("part").agg(F.max(F.struct("id", "n_chars")).alias("last"))
    every = Window.orderBy("part")
    ends = last.select("part", F.coalesce(F.lag("last").over(every), F.max("last").over(Window.partitionBy())).alias("earlier"))
    near = F.lag(F.struct("id", "n_chars")).over(Window.partitionBy("part").orderBy("id"))
    found = rows.withColumn("near", near).join(ends, "part").withColumn("d", F.coalesce("near", "earlier"))
    return found.select("id", F.col("d.id").alias("before"), F.col("d.n_chars").alias("chars_before"))


def edit_likeness(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited one, and how alike they and the next text's are.

    In the edited text the last half is replaced by the first half as many characters of the next document by id.
    NULL texts count as empty. Rows that share an id, or have none, are one document with the greatest of their
    texts; the one without an id comes last. Other columns are ignored.
    """
    rows = one_row_per_id(docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")))
    rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    prints = stored(with_fingerprint(rows, "text", "print").select("id", "n_chars", "print"), "fingerprints")
    order = stored(followers(prints.select("id", "n_chars")), "order")
    half = lambda chars: F.floor(chars / 2).cast("int")
    sent = rows.join(order, "id").join(prints.select("id", "print"), "id").select(
        F.col("before").alias("id"), F.substr("text", F.lit(1), half(F.col("chars_before"))).alias("head"), F.col("print").alias("next_print"))
    kept = rows.select("id", "n_chars", F.substr("text", F.lit(1), (F.col("n_chars") - half(F.col("n_chars"))).cast("int")).alias("start"))
    edited = kept.join(sent, "id").join(prints.select("id", "print"), "id").withColumn("edited", F.concat("start", "head"))
    done = with_fingerprint(edited, "edited", "edited_print")
    return done.select(
        F.nullif(F.col("id"), F.lit(NO_ID)).cast(docs.schema[key].dataType).alias(key), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        written("print").alias("fingerprint"), written("edited_print").alias("edited_fingerprint"),
        likeness("print", "edited_print").alias("near_edited"), likeness("print", "next_print").alias("near_next"))
