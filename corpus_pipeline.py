"""From raw documents to tokens for training: filter by language, deduplicate, mix and encode.

``run(spark, folder)`` applies ``STAGES`` to the table ``documents`` in ``folder``. Each stage takes all that
the one before it kept; its result is written to the checkpoint folder and read again. All but the last
return the columns of ``documents``: doc_id, text, lang, source and n_chars. Other columns are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import byte_pairs, languages, lines, mixing, near_copies
from starload.llm.jobs import rank_file
from starload.session import stored
from starload.sources.feeds import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are NULL, have no letters, or are in no language that the labels name."""
    docs = docs.select(COLUMNS)
    return languages.recognised(docs, *languages.train_with_limits(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that match an earlier line, and documents with no line left."""
    done = lines.without_later_matches(docs, carry=["lang", "source"])
    left = done.where("n_lines = 0 or n_removed < n_lines")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies by sets of five words."""
    return near_copies.without_near_copies(docs.select(COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents by the weights of their sources; some are left out and some taken twice."""
    return mixing.mixed_documents(docs.select(COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, with digests that show that decoding gives the text back."""
    return byte_pairs.round_trip(docs, rank_file(), keep_tokens=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("source_mix", mix_sources),
    ("byte_pairs", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
