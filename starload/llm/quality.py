"""Quality of documents: rules on each text, and a verdict on each host from its documents.

The rules count words, signs, repeated lines and repeated word triples of a whole text. A text
fails if it has too few words or if too many of them stand in repeated triples. Hosts are judged by
how often their documents fail. A rate over a few documents says little, so it is shrunk towards the
rate of all hosts by a beta prior, which is fitted to the hosts themselves by its mean and spread.
Documents of a host whose shrunk rate is above the limit are dropped too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import Block, map_texts, prefix_hash, row_of, span_hash, window_starts
from starload.session import stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A host is dropped if more than this share of its documents is expected to fail.
MAX_FAILURE_RATE = 0.8

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def _repeated(values: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: whether its text has it twice or more, and whether it had it before."""
    order = np.lexsort((values, row))  # stable, so the first of equal values comes first
    same = (values[order][1:] == values[order][:-1]) & (row[order][1:] == row[order][:-1])
    again = np.zeros(len(values), bool)
    twice = np.zeros(len(values), bool)
    again[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, again


def _measure(rows: pa.RecordBatch, block: Block, key: str) -> dict:
    data, offsets = block.data, block.offsets
    starts, ends, first = block.words()
    count = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])
    running = block.byte_hash()
    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[starts] = 1
    in_word[ends] -= 1
    in_word = np.cumsum(in_word[:-1]).astype(bool)

    line_starts, line_ends, first_line = block.runs(data != 0x0A)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_row = row_of(first_line)
    lines = span_hash(running, line_starts[has_word], line_ends[has_word])
    _, again = _repeated(lines, line_row[has_word])

    words = prefix_hash(span_hash(running, starts, ends))
    at = window_starts(first, 3)
    twice, _ = _repeated(span_hash(words, at, at + 3), row_of(first)[at])
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[at[twice] + k] = True
    texts = len(offsets) - 1
    return {
        key: rows.column(key), "n_words": np.diff(first), "word_chars": count(in_word & ((data & 0xC0) != 0x80)),
        "n_symbols": count(SYMBOLS[data]), "n_dup_lines": np.bincount(line_row[has_word][again], minlength=texts),
        "n_repeat_words": np.bincount(row_of(first)[covered], minlength=texts),
    }


def measures(docs: DataFrame, host: str = "source", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of each whole text, with its host; a NULL text counts as empty.

    ``word_chars`` are the code points in words, ``n_symbols`` the characters of ``#*$%&|<>``,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and ``n_repeat_words`` the words
    in any three consecutive words that the text has twice or more.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(key, F.col(host).cast("string").alias("host"), F.col(text).alias("text"))
    return map_texts(rows, lambda r, block: _measure(r, block, key) | {"host": r.column("host")},
                     f"{key} {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, host string")


def host_verdicts(judged: DataFrame, max_rate: float = MAX_FAILURE_RATE) -> DataFrame:
    """``(host, n_docs, n_failed, failure_rate, host_kept)`` from rows of ``(host, base_failed)``.

    The prior's mean is the failure rate of all documents. Its weight, in documents, comes from how much
    more the hosts' rates vary than chance explains; hosts that vary no more share one rate.
    """
    hosts = judged.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n_docs"), F.count_if("base_failed").alias("n_failed"))
    n, rate = F.col("n_docs"), F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(
        F.count("*").alias("k"), F.sum(n).alias("n"), F.sum("n_failed").alias("x"),
        F.sum(n * rate * rate).alias("s")).first()
    docs = total["n"] or 0
    mean = total["x"] / docs if docs else 0.0
    chance = mean * (1 - mean)
    # What is left of the rates' variance, weighted by documents, once chance is taken off.
    between = (total["s"] - docs * mean * mean - (total["k"] - 1) * chance) / docs if docs else 0.0
    weight = min(max(chance / between - 1, 0.0), 1e9) if between > 0 else 1e9
    shrunk = (F.col("n_failed") + mean * weight) / (n + weight)
    return hosts.select("host", "n_docs", "n_failed", shrunk.alias("failure_rate"), (shrunk <= max_rate).alias("host_kept"))


def judge(docs: DataFrame, host: str = "source", key: str = "doc_id", text: str = "text",
          max_rate: float = MAX_FAILURE_RATE) -> DataFrame:
    """One row per document: its counts, ``base_failed``, its host's ``failure_rate`` and ``kept``.

    Documents without a host are judged on their own. Other columns are ignored.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counts = measures(docs, host, key, text).withColumn("base_failed", failed)
    judged = stored(counts, "quality")
    verdicts = host_verdicts(judged, max_rate).select("host", "failure_rate", "host_kept")
    return judged.join(verdicts, "host", "left").select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "failure_rate",
        (~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))).alias("kept"))
