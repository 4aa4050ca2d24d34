"""Spelling variants in a corpus: words that differ by one letter, each led to the most frequent of them.

All words are put in two tries, one of their beginnings and one of their ends read backwards, and the nodes of both
are numbered. A word cut in two is then a pair of node numbers. If one letter is left out at the cut, another word
that gives the same pair differs in this letter alone; if the other word gives the pair without leaving out a letter,
it lacks this letter. Joining equal pairs so finds all neighbours exactly, without comparing words. At
most one word for each letter, and one that lacks it, share a pair.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import Block, map_texts, small_batches, span_hash, spread
from starload.session import stored

# Runs of A-Z, a-z and the letters from À to ÿ, in UTF-8 after A-Z became a-z.
RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
LEAST_LETTERS = 6
LEAST_COUNT = 5
# A word is a variant of a neighbour that occurs at least this many times as often.
DOMINANT = 5
# Distinct words that a task counts before it passes them on.
HELD_WORDS = 200_000


def _shortened(run: bytes, at: int) -> bytes:
    """The run without the letter at place ``at``."""
    letters = run.decode()
    return (letters[:at] + letters[at + 1 :]).encode()


def count_words(docs: DataFrame, key: str = "doc_id", text: str = "text", drop_every: int = 199) -> DataFrame:
    """``(word, n)``: the words of all texts that have enough letters, with how often they occur.

    One in ``drop_every`` pairs of a document and a word loses a letter, chosen by their checksum. This puts rare
    misspellings into any corpus; 0 turns it off. Texts without an id stay as they are.
    """
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: defaultdict[bytes, int] = defaultdict(int)

        def passed_on() -> pa.RecordBatch:
            words = pa.array(list(total), pa.binary()).cast(pa.string())
            out = pa.RecordBatch.from_arrays([words, pa.array(list(total.values()), pa.int64())], ["word", "n"])
            total.clear()
            return out

        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                start = crc32(f"{doc}:".encode())
                content = value.as_buffer()
                for word, n in Counter(RUN.findall(bytes(content).lower() if content else b"")).items():
                    if drop_every and doc is not None:
                        mark = crc32(word, start)
                        if mark % drop_every == 0:
                            word = _shortened(word, mark % len(word.decode()))
                    if len(word) >= LEAST_LETTERS:
                        total[word] += n
                if len(total) > HELD_WORDS:
                    yield passed_on()
        yield passed_on()

    counts = docs.select(key, text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= LEAST_COUNT) & (F.char_length("word") >= LEAST_LETTERS))


def trie_nodes(words: DataFrame) -> DataFrame:
    """``(no, cut, head, tail)`` for each place where a word can be cut: the numbers of its nodes in both tries."""
    def make(rows: pa.RecordBatch, block: Block) -> dict:
        # Letters begin at all bytes but the continuation bytes of UTF-8; a word can be cut before each and at its end.
        letters = np.flatnonzero((block.data & 0xC0) != 0x80)
        first = np.searchsorted(letters, block.offsets)
        cuts = np.diff(first) + 1
        owner = np.repeat(np.arange(len(cuts)), cuts)
        cut = spread(np.zeros(len(cuts), np.int64), cuts)
        at = np.append(letters, len(block.data))[first[owner] + cut]
        at = np.where(cut == cuts[owner] - 1, block.offsets[owner + 1], at)
        hashes = block.byte_hash()
        return {"no": rows.column("no").take(pa.array(owner)), "cut": cut.astype(np.int32),
                "head": span_hash(hashes, block.offsets[owner], at).view(np.int64),
                "tail": span_hash(hashes, at, block.offsets[owner + 1]).view(np.int64)}

    # A node is known by the hash of the letters that lead to it until it has its number.
    places = stored(map_texts(words, make, "no long, cut int, head long, tail long", "word"), "word-cuts")
    for side in ("head", "tail"):
        nodes = places.select(side).distinct().withColumn("node", F.monotonically_increasing_id())
        places = places.join(stored(nodes, f"{side}-nodes"), side).drop(side).withColumnRenamed("node", side)
    return places


def neighbours(words: DataFrame) -> DataFrame:
    """All pairs ``(a, b)`` of the numbers of words that differ by one inserted, deleted or replaced letter, both ways round."""
    places = stored(trie_nodes(words), "trie-nodes")
    whole = places.select("head", "tail", "no", F.lit(False).alias("skips"))
    after = places.select("no", (F.col("cut") - 1).alias("cut"), "tail")
    skipped = places.select("no", "cut", "head").join(after, ["no", "cut"]).select("head", "tail", "no", F.lit(True).alias("skips"))
    # Few words share a pair of nodes: one for each letter of the alphabet, and one that has no letter there.
    group = whole.union(skipped).groupBy("head", "tail").agg(
        F.collect_set(F.when(F.col("skips"), F.col("no"))).alias("longer"), F.collect_set(F.when(~F.col("skips"), F.col("no"))).alias("shorter"),
    ).where("size(longer) > 0 and size(longer) + size(shorter) > 1")
    both = group.select("longer", F.concat("longer", "shorter").alias("all")).select("all", F.explode("longer").alias("a"))
    pairs = both.select("a", F.explode("all").alias("b")).where("a <> b")
    return pairs.union(pairs.select("b", "a")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``(no, root)``: where following ``form`` from word to word ends. Each round doubles the steps taken."""
    ahead = stored(forms.select("no", F.col("form").alias("root")), "roots")
    while not ahead.join(ahead.select(F.col("no").alias("root")), "root", "left_semi").isEmpty():
        further = ahead.select(F.col("no").alias("root"), F.col("root").alias("further"))
        ahead = stored(ahead.join(further, "root", "left").select("no", F.coalesce("further", "root").alias("root")), "roots")
    return ahead


def spelling_variants(docs: DataFrame, key: str = "doc_id", text: str = "text", drop_every: int = 199) -> DataFrame:
    """One row per frequent word: ``(word, form, root, n, n_near, form_n)``.

    ``n_near`` words differ from it by one letter. The most frequent of them (ties: the first in code-point order) is its
    ``form`` if it is ``DOMINANT`` times as frequent, else NULL; ``root`` is where following forms ends. NULL texts have
    no words; rows that repeat an id count each; other columns are ignored.
    """
    words = stored(count_words(docs, key, text, drop_every).withColumn("no", F.monotonically_increasing_id()), "words")
    other = words.select(F.col("no").alias("b"), F.col("word").alias("near_word"), F.col("n").alias("near_n"))
    near = neighbours(words).join(other, "b").groupBy(F.col("a").alias("no")).agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near_word", "b")).alias("top"))
    found = words.join(near, "no", "left").withColumn("form_n", -F.col("top.col1"))
    is_form = F.col("form_n") >= DOMINANT * F.col("n")
    found = stored(found.select(
        "no", "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n"),
        F.when(is_form, F.col("top.near_word")).alias("form_word"), F.when(is_form, F.col("top.b")).alias("form")), "word-forms")
    roots = _roots(found.where("form is not null")).join(other.select(F.col("b").alias("root"), F.col("near_word").alias("root_word")), "root")
    return found.join(roots.select("no", "root_word"), "no", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
