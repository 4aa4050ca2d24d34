"""Texts as byte arrays: words, spans and their hashes for whole blocks of documents at once.

Arrow hands a task its texts as one buffer of UTF-8 bytes with offsets. The helpers here
work on such buffers, so no text or word becomes a Python object. A word is a run of bytes
other than the six ASCII white-space characters: ``[^\\x20\\x09-\\x0D]+``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

# Bytes of text handled at once; the arrays of a block take about 40 bytes for each.
BLOCK_BYTES = 1 << 20
# Rows that Spark hands to Python at once: long texts must not pile up in one batch.
BATCH_ROWS = 500

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 3
_BYTES = np.random.default_rng(20240101).integers(0, 2**64, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def small_batches(spark: SparkSession) -> None:
    """Lower Spark's Arrow batches to ``BATCH_ROWS`` rows, so that long texts fit in memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, BATCH_ROWS)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers, _inverses = tables
    return _powers, _inverses


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Running hash of a sequence of 64-bit values, from which ``span_hash`` takes any span."""
    powers, _ = _power_tables(len(values) + 1)
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span ``[start, end)``; equal content gives equal hashes anywhere."""
    _, inverses = _power_tables(len(prefix))
    raw = (prefix[ends] - prefix[starts]) * inverses[starts]
    return mix(raw + (ends - starts).astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


def piece_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans of a byte array."""
    return span_hash(prefix_hash(_BYTES[data]), starts, ends)


class Block:
    """Some whole texts: ``data`` holds their bytes, text i is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        if len(texts) == 0:
            self.offsets, self.data = np.zeros(1, np.int64), np.zeros(0, np.uint8)
            return
        _, offsets, data = texts.buffers()
        self.offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        low, high = self.offsets[0], self.offsets[-1]
        self.data = np.frombuffer(data, np.uint8)[low:high] if data else np.zeros(0, np.uint8)
        self.offsets = self.offsets - low

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of marked bytes within one text: starts, ends, and each text's first run."""
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = self.offsets[1:-1]
        begins[cuts[cuts < len(inside)]] = inside[cuts[cuts < len(inside)]]
        ends[cuts[cuts > 0] - 1] = inside[cuts[cuts > 0] - 1]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.offsets)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words in bytes, and the index of each text's first word."""
        return self.runs(~WHITE[self.data])

    def byte_hash(self, lower: bool = False) -> np.ndarray:
        """``prefix_hash`` of the bytes; ``lower`` reads A-Z as a-z."""
        table = _BYTES
        if lower:
            table = _BYTES.copy()
            table[65:91] = _BYTES[97:123]
        return prefix_hash(table[self.data])


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Block]]:
    """Rows ``[first, last)``, at most ``BATCH_ROWS`` with ``max_bytes`` of text; a longer text stays whole."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes)
    first = 0
    while first < len(texts):
        before = total[first - 1] if first else 0
        last = min(max(first + 1, int(np.searchsorted(total, before + max_bytes, "right"))), first + BATCH_ROWS)
        yield first, last, Block(texts.slice(first, last - first))
        first = last


def map_texts(df: DataFrame, make: Callable[[pa.RecordBatch, Block], dict], schema: str,
              text: str = "text", max_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Apply ``make(rows, block)`` to blocks of whole texts; its columns follow ``schema``."""
    small_batches(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, block in blocks(batch.column(text), max_bytes):
                yield pa.RecordBatch.from_pydict(make(batch.slice(first, last - first), block))

    return df.mapInArrow(run, schema)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for hashes several times faster than ``numpy.unique``."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def distinct_index(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values, where one of each stands, and which of them each value is."""
    if not len(values):
        return values, np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(values)
    line = values[order]
    new = np.concatenate([[True], line[1:] != line[:-1]])
    which = np.empty(len(values), np.int64)
    which[order] = np.cumsum(new) - 1
    return line[new], order[new], which


def row_of(first: np.ndarray) -> np.ndarray:
    """The text that each word, line or shingle belongs to, from the texts' first indexes."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def window_starts(first: np.ndarray, width: int) -> np.ndarray:
    """Indexes where ``width`` consecutive items begin that all belong to one text."""
    total = first[-1]
    if total < width:
        return np.zeros(0, np.int64)
    fits = np.ones(total, bool)
    for k in range(1, width):
        cut = first[1:] - k
        fits[cut[cut >= np.maximum(first[:-1], 0)]] = False
    return np.flatnonzero(fits)


def lists(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from flat values and the offsets of its rows."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values, kind))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of all items of the spans ``start .. start + length``, one span after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)
