"""Runnable jobs over text tables: each takes a Spark session and the folder holding the tables.

``documents`` has doc_id, text, lang, source and n_chars; ``pages`` has page_id, url and html;
``conversations`` has conv_id, turn, role and text.
Jobs on tokens read the rank file ``byte_bpe_50k.tiktoken`` in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import (
    archives, byte_pairs, conversation_trie, fingerprints, languages, lines, mixing, near_copies, passages, quality,
    simhash, spelling, surrogates,
)
from starload.sources.feeds import read_table


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that match an earlier line of the corpus."""
    return lines.without_later_matches(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and verdict, with its source judged as its host."""
    return quality.judge(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language by a network that learned from three quarters of them."""
    return languages.identify_held_out(read_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as tokens and back, with digests of both."""
    return byte_pairs.round_trip(read_table(spark, folder, "documents"), rank_file())


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 35 words or more that occur elsewhere."""
    return passages.without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record in WARC archives that store equal payloads once."""
    return archives.archive_pages(read_table(spark, folder, "pages"))


def private_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for personal data.

    SURROGATE_KEY holds the secret key. Without it a random one is drawn, so that two runs give different surrogates.
    """
    secret = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
    return surrogates.replace_personal_data(read_table(spark, folder, "documents"), secret)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies by sets of four words."""
    return near_copies.near_copies(read_table(spark, folder, "documents"), width=4)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix by source weights takes each document."""
    return mixing.mix(read_table(spark, folder, "documents"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint next to those of an edited text and of the next document."""
    return fingerprints.edit_likeness(read_table(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of documents with nearly the same one."""
    return simhash.near_copies(read_table(spark, folder, "documents"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct beginning of the conversations, each rebuilt on the first turns of its group of 20."""
    return conversation_trie.prefix_trie(read_table(spark, folder, "conversations"))


def spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every frequent word of the documents with its neighbours and the form that it is a variant of."""
    return spelling.spelling_variants(read_table(spark, folder, "documents"))
