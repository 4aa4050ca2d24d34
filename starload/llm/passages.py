"""Passages that occur more than once: seed on winnowed anchors, extend, remove maximal repeats.

A window is ``length`` consecutive words. Words in a window whose word sequence starts
anywhere else too, in another document or the same one, are removed. All windows are judged on
the texts as given. Overlapping repeated windows make up a maximal repeat.

Comparing every window with all others would shuffle a row for each word. Instead each window
names an anchor: the least hash among its runs of ``SEED`` words. Equal windows name equal
anchors, and neighbours mostly share theirs, so anchors are about a tenth of the words. Only
anchors found at two places or more are seeds. From each seed the text is extended both ways,
as far as windows name this anchor, and only these windows are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import (
    Block, lists, map_texts, prefix_hash, row_of, small_batches, span_hash, spread, window_starts,
)
from starload.llm.ids import one_row_per_id
from starload.session import stored

# Words of a seed.
SEED = 16
# Values that may be sent to every task; beyond it, texts meet their seeds and repeats by a shuffle.
BROADCAST_VALUES = 4_000_000


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``width`` consecutive values, by doubling."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


class Windows:
    """The windows of a block: first word, text and anchor of each, and the running hash of words."""

    def __init__(self, block: Block, length: int):
        self.starts, self.ends, self.first = block.words()
        words = span_hash(block.byte_hash(), self.starts, self.ends)
        self.running = prefix_hash(words)
        self.at = window_starts(self.first, length)
        self.row = row_of(self.first)[self.at]
        if len(self.at):
            every = np.arange(len(words) - SEED + 1)
            self.seeds = span_hash(self.running, every, every + SEED)
            self.anchor = _sliding(self.seeds, length - SEED + 1, np.minimum)[self.at]
        else:
            self.anchor = self.seeds = np.zeros(0, np.uint64)


def anchors(docs: DataFrame, length: int) -> DataFrame:
    """``(anchor, id, places)``: the anchors of each text and at how many places each stands."""
    reach = length - SEED + 1

    def make(rows: pa.RecordBatch, block: Block) -> dict:
        w = Windows(block, length)
        # A place stands for an anchor if some window around it names its hash.
        named = np.zeros(len(w.seeds) + reach, np.uint64)
        named[w.at + reach - 1] = w.anchor
        placed = np.flatnonzero(_sliding(named, reach, np.maximum)[: len(w.seeds)] == w.seeds) if len(w.at) else w.at
        value, row = w.seeds[placed], row_of(w.first)[placed]
        order = np.lexsort((value, row))
        value, row = value[order], row[order]
        new = np.flatnonzero(np.concatenate([[True], (value[1:] != value[:-1]) | (row[1:] != row[:-1])])[: len(value)])
        return {"anchor": value[new].view(np.int64), "id": rows.column("id").take(pa.array(row[new])), "places": np.diff(np.append(new, len(value)))}

    return map_texts(docs, make, "anchor long, id long, places long")


def repeated(rows: DataFrame, value: str, places: F.Column) -> DataFrame:
    """The rows whose value stands at two places or more.

    Counts are summed within tasks first, and the join back can split a value with very many rows.
    """
    often = rows.groupBy(value).agg(F.sum(places).alias("n")).where("n > 1").select(value)
    return rows.join(often, value, "left_semi")


def _with_lists(docs: DataFrame, found: DataFrame, size: F.Column, how: str) -> DataFrame:
    """Join each text with its own lists; they are sent to all tasks only if they are small."""
    total = found.agg(F.sum(size)).first()[0] or 0
    return docs.join(F.broadcast(found) if total <= BROADCAST_VALUES else found, "id", how)


def windows_at_seeds(docs: DataFrame, length: int) -> DataFrame:
    """``(window, id, start)`` for the windows that name one of the text's ``seeds``."""
    def make(rows: pa.RecordBatch, block: Block) -> dict:
        w = Windows(block, length)
        seeds = rows.column("seeds")
        bounds = seeds.offsets.to_numpy()
        known = seeds.values.to_numpy()[bounds[0] : bounds[-1]].view(np.uint64)
        ids = rows.column("id").to_numpy()
        take = []
        cut = np.searchsorted(w.row, np.arange(len(ids) + 1))
        for i in range(len(ids)):  # a text's seeds are sorted
            own = known[bounds[i] - bounds[0] : bounds[i + 1] - bounds[0]]
            mine = w.anchor[cut[i] : cut[i + 1]]
            take.append(own[np.minimum(np.searchsorted(own, mine), len(own) - 1)] == mine if len(own) else np.zeros(len(mine), bool))
        take = np.concatenate(take) if take else np.zeros(0, bool)
        at, row = w.at[take], w.row[take]
        return {"window": span_hash(w.running, at, at + length).view(np.int64), "id": ids[row],
                "start": (at - w.first[row]).astype(np.int32)}

    return map_texts(docs, make, "window long, id long, start int")


def maximal_repeats(starts: DataFrame, length: int) -> DataFrame:
    """``(id, begins, ends)``: the repeated windows of each text joined to spans of words."""
    small_batches(starts.sparkSession)

    def run(batches):
        for batch in batches:
            begins, ends, offsets = [], [], [0]
            for own in batch.column("starts"):
                at = np.sort(own.values.to_numpy())
                new = np.flatnonzero(np.concatenate([[True], at[1:] > at[:-1] + length]))
                begins.append(at[new])
                ends.append(at[np.append(new[1:], len(at)) - 1] + length)
                offsets.append(offsets[-1] + len(new))
            join = lambda parts: lists(np.concatenate(parts) if parts else np.zeros(0, np.int32), np.array(offsets), pa.int32())
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "begins": join(begins), "ends": join(ends)})

    return starts.groupBy("id").agg(F.collect_list("start").alias("starts")).mapInArrow(
        run, "id long, begins array<int>, ends array<int>")


def _remove(docs: DataFrame) -> DataFrame:
    """Drop the words of each text's spans; the others are joined by one space."""
    def make(rows: pa.RecordBatch, block: Block) -> dict:
        starts, ends, first = block.words()
        begins, stops = rows.column("begins"), rows.column("ends")
        row = np.repeat(np.arange(len(rows)), begins.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        mark = np.zeros(len(starts) + 1, np.int64)
        np.add.at(mark, first[row] + begins.flatten().to_numpy(), 1)
        np.add.at(mark, first[row] + stops.flatten().to_numpy(), -1)
        keep = np.cumsum(mark[:-1]) == 0
        kept = np.concatenate([[0], np.cumsum(keep)])[first]
        starts, sizes = starts[keep], ends[keep] - starts[keep] + 1
        padded = np.append(block.data, np.uint8(0x20))
        data = padded[spread(starts, sizes)]
        after = np.cumsum(sizes)
        data[after - 1] = 0x20
        edge = np.concatenate([[0], after])[kept]
        texts = [data[a : max(a, b - 1)].tobytes() for a, b in zip(edge[:-1], edge[1:])]
        return {"id": rows.column("id"), "n_words": np.diff(first), "n_removed": np.diff(first) - np.diff(kept),
                "kept_text": pa.array(texts, pa.binary()).cast(pa.string()), "begins": begins, "ends": stops}

    return map_texts(docs, make, "id long, n_words long, n_removed long, kept_text string, begins array<int>, ends array<int>")


def without_repeats(docs: DataFrame, length: int = 35, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``(key, n_words, n_removed, kept_text, begins, ends)``.

    ``begins`` and ``ends`` count words and bound the maximal repeats removed; NULL if there are none.
    Rows that share an id are one document with the greatest of their texts; documents without an id are kept
    whole. A NULL text has no words; texts shorter than ``length`` words are kept whole. Columns other than the
    key and the text are ignored.
    """
    texts = one_row_per_id(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")))
    places = stored(anchors(texts, length), "anchors")
    seeds = repeated(places, "anchor", F.col("places")).groupBy("id").agg(F.collect_list("anchor").alias("seeds"))
    seeds = stored(_sorted_seeds(seeds), "seeds")
    found = stored(windows_at_seeds(_with_lists(texts, seeds, F.size("seeds"), "inner"), length), "windows")
    spans = stored(maximal_repeats(repeated(found, "window", F.lit(1)), length), "repeats")
    done = _remove(_with_lists(texts, spans, 2 * F.size("begins"), "left"))
    return done.select(F.col("id").cast(docs.schema[key].dataType).alias(key), "n_words", "n_removed", "kept_text", "begins", "ends")


def _sorted_seeds(seeds: DataFrame) -> DataFrame:
    """Seeds in the order of their bits read as unsigned numbers, as numpy compares them."""
    low = F.lit(-(2**63))
    flip = lambda x: x.bitwiseXOR(low)
    return seeds.select("id", F.transform(F.array_sort(F.transform("seeds", flip)), flip).alias("seeds"))
