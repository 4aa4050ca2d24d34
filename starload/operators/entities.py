"""Patient ids that probably belong to one person, found as connected components.

Ids are linked through shared match keys (a normalised name pair or a normalised
address). Rather than emitting every pair of ids that share a key, each key links its
ids to the smallest one; ``components.py`` then follows the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.text import fold_accents, normalize_text
from starload.operators.components import connected_components
from starload.session import stored


def match_keys(patients: DataFrame) -> DataFrame:
    """Distinct ``(id, key)`` edges: ``n:<first> <last>`` and ``a:<address>`` keys.

    A name key needs both parts non-empty after normalising; NULL or empty never links.
    """
    rows = patients.where(F.col("id").isNotNull())
    first, last, address = (normalize_text(c) for c in ("first_name", "last_name", "address"))
    name_key = F.when(first.isNotNull() & last.isNotNull(),
                      F.concat(F.lit("n:"), first, F.lit("\u0001"), last))
    address_key = F.when(address.isNotNull(), F.concat(F.lit("a:"), address))
    keys = rows.select("id", F.explode(F.array(name_key, address_key)).alias("key"))
    return keys.where(F.col("key").isNotNull()).distinct()


def linked_ids(edges: DataFrame) -> DataFrame:
    """``(id, label)`` of ids that share keys, transitively; ``edges`` holds ``(id, key)``.

    Each key links its ids to the smallest of them, so a key shared by n ids gives n links.
    """
    edges = stored(edges, "match-keys")  # read twice
    smallest = edges.groupBy("key").agg(F.min("id").alias("first_id"))
    return connected_components(edges.join(smallest, "key"), "id", "first_id")


def entity_groups(patients: DataFrame) -> DataFrame:
    """One row per non-NULL id: group_id (smallest id of its group) and group_size."""
    ids = patients.where(F.col("id").isNotNull()).select("id").distinct()
    labels = linked_ids(match_keys(patients))
    grouped = ids.join(labels, "id", "left").select(
        "id", F.coalesce("label", "id").cast("long").alias("group_id")
    )
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).cast("long").alias("group_size"))
    return grouped.join(sizes, "group_id").select(F.col("id").cast("long"), "group_id", "group_size")



def _house_number(address: F.Column) -> F.Column:
    number = F.regexp_extract(address, r"(\d+)", 1)
    return F.when(number != "", number)


def _street_sound(address: F.Column) -> F.Column:
    letters = F.trim(F.regexp_replace(address, r"[^a-z ]", " "))
    first_word = F.regexp_extract(letters, r"([a-z]{2,})", 1)
    return F.when(first_word != "", F.soundex(first_word))


def fuzzy_match_keys(patients: DataFrame) -> DataFrame:
    """Distinct ``(id, key)`` edges that tolerate spelling differences.

    Names are compared by Soundex code, with first and last name in either order. A
    key needs the name codes plus one address part: the house number or the Soundex
    code of the street's first word. So "Jon Smyth, 12 Oak St." and "John Smith, 12
    Oak Street" share keys, while two people with similar names at different
    addresses do not. Accents are folded first, as Soundex knows plain letters only.
    """
    texts = ("first_name", "last_name", "address")
    # Each step is a selection of its own, so that a text is folded once and not wherever it is used.
    rows = patients.where(F.col("id").isNotNull()).select("id", *[normalize_text(c).alias(c) for c in texts])
    rows = rows.select("id", *[fold_accents(c).alias(c) for c in texts])
    a, b = F.soundex("first_name"), F.soundex("last_name")
    rows = rows.select("id", a.alias("a"), b.alias("b"), _house_number(F.col("address")).alias("number"),
                       _street_sound(F.col("address")).alias("street"))
    names = F.when(F.col("a").isNotNull() & F.col("b").isNotNull(),
                   F.concat(F.least("a", "b"), F.lit("/"), F.greatest("a", "b")))
    number, street = F.col("number"), F.col("street")
    keys = rows.select("id", F.explode(F.array(
        F.when(names.isNotNull() & number.isNotNull(), F.concat(F.lit("n#"), names, F.lit("#"), number)),
        F.when(names.isNotNull() & street.isNotNull(), F.concat(F.lit("s#"), names, F.lit("#"), street)),
    )).alias("key"))
    return keys.where(F.col("key").isNotNull()).distinct()


def fuzzy_matches(patients: DataFrame) -> DataFrame:
    """One row per non-NULL id: ``match_group`` (smallest id it matches, transitively) and ``group_size``."""
    ids = patients.where(F.col("id").isNotNull()).select("id").distinct()
    labels = linked_ids(fuzzy_match_keys(patients))
    grouped = ids.join(labels, "id", "left").select(
        "id", F.coalesce("label", "id").cast("long").alias("match_group")
    )
    sizes = grouped.groupBy("match_group").agg(F.count(F.lit(1)).cast("long").alias("group_size"))
    return grouped.join(sizes, "match_group").select(F.col("id").cast("long"), "match_group", "group_size")
