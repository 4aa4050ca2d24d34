"""Near-equal lines across documents, found by an exact set-similarity join, and later ones removed.

A line is the set of its words. A line matches another if the Jaccard similarity of the two sets is at
least ``SIMILAR`` fifths. A line is removed if any earlier line matches it: one of a document
with a smaller id, or an earlier one of its own document.

All pairs are found without comparing all lines. Words are ordered from rare to frequent. Two similar
lines must then share a word among the first fifth of each, so only these prefixes are joined. A pair
is dropped at once if its sizes differ too much, if the places of the shared word leave too few words
after it, or if the parities of the words' hash bits differ in more places than the sets may. Long lines have four
times as many parities, as 64 of them differ too little between sets of a hundred words. What is left is checked on the
full sets.

Two steps beforehand keep large groups of copies from being compared all with all: repeats of a whole line are
removed, and lines that share several minimal word hashes with many others are compared with the earliest of them.
A line that has a match after these steps is only looked at as the earlier line of a pair.

Prefix words travel packed: all those that a block of texts has for one part of the words are one row. A task
then finds the pairs of a whole part with sorted arrays. Words so frequent that one task can't do that are
unpacked and joined by Spark, which splits them over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import Block, lists, map_texts, mix, prefix_hash, row_of, span_hash, spread
from starload.llm.ids import one_row_per_id
from starload.session import discard, stored

# Lines match if they share at least SIMILAR / 5 of their words.
SIMILAR = 4
# Frequencies are counted by word hash in this many bins. Any order of words gives the same pairs, so bins
# shared by several words only cost a little speed, and the table sent to the tasks never grows.
BINS = 1 << 18
# Lines that may be sent to every task; beyond it, texts meet their lines by a shuffle.
BROADCAST_LINES = 4_000_000
# Prefix words are dealt out in parts, one for so many words of text but ``LEAST_PARTS`` at least. A block of texts gives
# one row for each part, so more parts than needed would make rows grow with the square of the texts.
PART_WORDS = 2_000_000
LEAST_PARTS = 256
# A part with more prefix words is left to a join, and so are the most frequent words of one with more pairs of lines to look at.
PART_POSTS = 1_000_000
PART_PAIRS = 50_000_000
# Pairs of lines looked at together.
PAIRS_AT_ONCE = 1_000_000
# Lines that share one of ``KEYS`` hashes, each of ``KEY_WORDS`` minimal words, with more than ``FEW`` others are
# first compared with the earliest of them. This only saves time: what it misses is found by the prefixes.
KEYS, KEY_WORDS, FEW = 3, 4, 20

# Lines of so many distinct words have parities for four shares of their words: three of their own, and the one for all words.
LONG = 50
SHARES = ["parity_1", "parity_2", "parity_3"]

# A prefix word of a line of ``n`` distinct words; only an ``open`` line can still be removed.
POST = np.dtype([("id", "<i8"), ("parity", "<i8"), ("word", "<u4"), ("line", "<i4"), ("n", "<i4"), ("place", "<i4"), ("open", "<i8"),
                 *((share, "<i8") for share in SHARES)])


def _word_lines(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Line starts and ends, each text's first line, and each word's hash and line."""
    line_starts, line_ends, first_line = _lines(block)
    starts, ends, _ = block.words()
    return line_starts, line_ends, first_line, span_hash(block.byte_hash(), starts, ends), np.searchsorted(line_starts, starts, "right") - 1


def _lines(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All lines between newlines, empty ones too; every text has one at least."""
    breaks = np.flatnonzero(block.data == 0x0A)
    begins = np.concatenate([block.offsets[:-1], breaks + 1])
    owner = np.concatenate([np.arange(len(block.offsets) - 1), np.searchsorted(block.offsets, breaks, "right") - 1])
    order = np.lexsort((begins, owner))
    begins, owner = begins[order], owner[order]
    last = np.append(owner[1:] != owner[:-1], True)[: len(owner)]
    ends = np.where(last, block.offsets[owner + 1], np.append(begins[1:], 0)[: len(begins)] - 1)
    return begins, ends, np.searchsorted(owner, np.arange(len(block.offsets)))


def _word_bins(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(BINS)).astype(np.int64)


def _minimal_words(words: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """``KEYS`` hashes of each line, each of its minimal words in ``KEY_WORDS`` random orders; similar lines tend to share some."""
    orders = np.random.default_rng(7).integers(0, 2**63, (KEYS, KEY_WORDS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    keys = []
    for factors in orders:
        key = np.zeros(len(starts), np.uint64)
        for factor in factors:
            key = mix(key + np.minimum.reduceat(words * factor, starts)) if len(starts) else key
        keys.append(key.view(np.int64))
    return keys


def whole_lines(texts: DataFrame) -> DataFrame:
    """``(id, line, n_words, line_hash, key_0, ...)`` for each line with words.

    A block's first row also has the block's word counts, ``bins`` and ``counts``.
    """
    def make(rows: pa.RecordBatch, block: Block) -> dict:
        line_starts, _, first_line, words, line = _word_lines(block)
        first = np.searchsorted(line, np.arange(len(line_starts) + 1))
        some = np.flatnonzero(np.diff(first))
        owner = row_of(first_line)[some]
        n = np.bincount(_word_bins(words), minlength=BINS)
        bins = np.flatnonzero(n)
        once = np.full(len(some) + 1, len(bins))
        once[0] = 0
        return {"id": rows.column("id").take(pa.array(owner)), "line": (some - first_line[owner]).astype(np.int32),
                "n_words": np.diff(first)[some], "line_hash": span_hash(prefix_hash(words), first[some], first[some + 1]).view(np.int64),
                **{f"key_{i}": key for i, key in enumerate(_minimal_words(words, first[some]))},
                "bins": lists(bins[: once[-1]], once, pa.int32()), "counts": lists(n[bins][: once[-1]], once, pa.int64())}

    keys = "".join(f"key_{i} long, " for i in range(KEYS))
    return map_texts(texts, make, f"id long, line int, n_words long, line_hash long, {keys}bins array<int>, counts array<long>")


def word_rarity(lines: DataFrame) -> np.ndarray:
    """For each bin of words a step from 0, rare, to 255, from the counts over all texts."""
    pairs = lines.where(F.size("bins") > 0).select(F.explode(F.arrays_zip("bins", "counts")).alias("d"))
    counts = np.zeros(BINS, np.int64)
    for row in pairs.groupBy("d.bins").agg(F.sum("d.counts").alias("n")).toLocalIterator():
        counts[row["bins"]] = row["n"]
    return np.minimum(np.log2(counts + 1) * 6, 255).astype(np.uint64)


def _line_numbers(first_line: np.ndarray, lines: pa.ListArray) -> np.ndarray:
    """Where in the block the ``lines`` of each text are."""
    return first_line[np.repeat(np.arange(len(lines)), lines.value_lengths().fill_null(0).to_numpy())] + lines.flatten().to_numpy()


def _sets(block: Block, rarity: np.ndarray, lines: pa.ListArray, listed: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each line's distinct words from rare to frequent, flat, with the lines' offsets; each text's first line.

    Only lines among the ``lines`` of their text have words, or only the others if ``listed`` is false.
    """
    line_starts, _, first_line, words, line = _word_lines(block)
    named = np.zeros(len(line_starts), bool)
    named[_line_numbers(first_line, lines)] = True
    wanted = (named == listed)[line]
    words, line = words[wanted], line[wanted]
    bits = np.uint64(64 - max(1, int(len(line_starts)).bit_length()))
    rank = (rarity[_word_bins(words)] << np.uint64(56)) | (words >> np.uint64(8))
    order = np.argsort((line.astype(np.uint64) << bits) | (rank >> (np.uint64(64) - bits)))
    words, line = words[order], line[order]
    new = np.concatenate([[True], (words[1:] != words[:-1]) | (line[1:] != line[:-1])])[: len(words)]
    words, line = words[new], line[new]
    return words, np.searchsorted(line, np.arange(len(line_starts) + 1)), first_line


def prefix_words(texts: DataFrame, rarity: np.ndarray, parts: int) -> DataFrame:
    """``(part, posts)``: the prefix words of each line that isn't in the text's ``repeats``, as packed ``POST`` records.

    A word stands for itself by a short hash; words that share one only give more pairs to check. Lines in
    the text's ``lines`` have a match already.
    """
    def make(rows: pa.RecordBatch, block: Block) -> dict:
        words, first, first_line = _sets(block, rarity, rows.column("repeats"), False)
        closed = np.zeros(len(first) - 1, bool)
        closed[_line_numbers(first_line, rows.column("lines"))] = True
        n = np.diff(first)
        some = np.flatnonzero(n)
        size = n[some] - -(-n[some] * SIMILAR // 5) + 1
        owner = row_of(first_line)[some]
        bit = np.uint64(1) << (words >> np.uint64(58))
        share = (words >> np.uint64(56)) & np.uint64(3)
        parity = np.bitwise_xor.reduceat(bit, first[some]) if len(some) else bit
        at = spread(first[some], size)
        word = (words[at] >> np.uint64(16)).astype(np.uint32)
        part = (word % np.uint32(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        each = np.repeat(np.arange(len(some)), size)[order]
        posts = np.empty(len(order), POST)
        posts["id"] = rows.column("id").to_numpy()[owner][each]
        posts["parity"] = parity.view(np.int64)[each]
        posts["word"] = word[order]
        posts["line"] = (some - first_line[owner])[each]
        posts["n"] = n[some][each]
        posts["place"] = at[order] - first[some][each]
        posts["open"] = ~closed[some][each]
        for k, name in enumerate(SHARES, 1):
            own = np.bitwise_xor.reduceat(np.where(share == k, bit, np.uint64(0)), first[some]) if len(some) else bit
            posts[name] = np.where(n[some] >= LONG, own, np.uint64(0)).view(np.int64)[each]
        part, starts = np.unique(part[order], return_index=True)
        ends = np.append(starts, len(order)).astype(np.int64) * POST.itemsize
        packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(posts)])
        return {"part": part, "posts": packed.cast(pa.binary())}

    return map_texts(texts, make, "part int, posts binary")


def _by_size(posts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``posts`` by word and size of line, which of them may belong to the shorter line of a pair, and each one's range of those."""
    posts = posts[np.argsort((posts["word"].astype(np.uint64) << np.uint64(32)) | posts["n"].astype(np.uint64))]
    word, n = posts["word"].astype(np.uint64) << np.uint64(32), posts["n"].astype(np.int64)
    early = (5 + SIMILAR) * (n - posts["place"]) >= 2 * SIMILAR * n
    shorter = np.flatnonzero(early)
    low = np.searchsorted((word | n.astype(np.uint64))[shorter], word | (-(-n * SIMILAR // 5)).astype(np.uint64))
    return posts, shorter, low, np.cumsum(early) - early


def _differing(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """In how many places the parities of four shares of the words differ, for pairs of long lines."""
    shares = [x[name] ^ y[name] for name in SHARES]
    rest = np.bitwise_xor.reduce([x["parity"] ^ y["parity"], *shares])
    return sum(np.bitwise_count(share.view(np.uint64)).astype(np.int64) for share in [rest, *shares])


def _pairs_of_part(posts: np.ndarray, shorter: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pairs of lines ``(id, line, id_0, line_0)``, the later one first, that pass all filters."""
    width = high - low
    total = np.cumsum(width)
    n, parity = posts["n"].astype(np.int64), posts["parity"].view(np.uint64)
    rest = n - posts["place"]
    begin = 0
    while begin < len(posts):
        before = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, before + PAIRS_AT_ONCE, "right")))
        x, y = np.repeat(np.arange(begin, min(end, len(posts))), width[begin:end]), shorter[spread(low[begin:end], width[begin:end])]
        near = (5 + SIMILAR) * np.minimum(rest[x], rest[y]) >= SIMILAR * (n[x] + n[y])
        x, y = x[near], y[near]
        near = (5 + SIMILAR) * np.bitwise_count(parity[x] ^ parity[y]).astype(np.int64) <= (5 - SIMILAR) * (n[x] + n[y])
        x, y = posts[x[near]], posts[y[near]]
        near = (5 + SIMILAR) * _differing(x, y) <= (5 - SIMILAR) * (x["n"].astype(np.int64) + y["n"])
        near |= np.minimum(x["n"], y["n"]) < LONG
        x, y = x[near], y[near]
        swap = (x["id"] < y["id"]) | ((x["id"] == y["id"]) & (x["line"] < y["line"]))
        x, y = np.where(swap, y, x), np.where(swap, x, y)
        wanted = x["open"] != 0
        x, y = x[wanted], y[wanted]
        yield _rows({"id": x["id"], "line": x["line"], "id_0": y["id"], "line_0": y["line"]})
        begin = end


# Either a pair of lines or, in parts left to a join, a prefix word.
FOUND = pa.schema([("id", pa.int64()), ("line", pa.int32()), ("id_0", pa.int64()), ("line_0", pa.int32()), ("word", pa.int64()),
                   ("n", pa.int32()), ("place", pa.int32()), ("parity", pa.int64()), ("open", pa.int64()), *((share, pa.int64()) for share in SHARES)])


def _rows(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    n = len(columns["id"])
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(columns[f.name]), f.type) if f.name in columns else pa.nulls(n, f.type)
                                       for f in FOUND], schema=FOUND)


def _unpacked(posts: np.ndarray) -> pa.RecordBatch:
    return _rows({name: posts[name].astype(np.int64) if name == "word" else posts[name] for name in POST.names})


def _compared(batches: Iterator[pa.RecordBatch], max_posts: int, max_pairs: int) -> Iterator[pa.RecordBatch]:
    """The pairs of each part; the rows of a part follow each other."""
    def done(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        posts, shorter, low, high = _by_size(np.concatenate(held))
        if (high - low).sum() > max_pairs:
            _, starts, number = np.unique(posts["word"], return_index=True, return_inverse=True)
            pairs = np.add.reduceat(high - low, starts)
            order = np.argsort(pairs)
            rare = np.zeros(len(starts), bool)
            rare[order[np.cumsum(pairs[order]) <= max_pairs]] = True
            yield _unpacked(posts[~rare[number]])
            posts, shorter, low, high = _by_size(posts[rare[number]])
        yield from _pairs_of_part(posts, shorter, low, high)

    part, held, size = None, [], 0
    for batch in batches:
        for number, packed in zip(batch.column("part").to_pylist(), batch.column("posts")):
            if number != part:
                if held:
                    yield from done(held)
                part, held, size = number, [], 0
            posts = np.frombuffer(packed.as_buffer(), POST).copy()
            size += len(posts)
            held.append(posts)
            if size > max_posts:
                yield from map(_unpacked, held)
                held = []
    if held:
        yield from done(held)


def similar_prefixes(posts: DataFrame, max_posts: int = PART_POSTS, max_pairs: int = PART_PAIRS) -> DataFrame:
    """Distinct pairs ``(id, line, id_0, line_0)`` of an open line and an earlier one that may match."""
    schema = "id long, line int, id_0 long, line_0 int, word long, n int, place int, parity long, open long, " + ", ".join(f"{share} long" for share in SHARES)
    found = stored(posts.repartition("part").sortWithinPartitions("part").mapInArrow(
        partial(_compared, max_posts=max_posts, max_pairs=max_pairs), schema), "prefix-pairs")
    columns = ["id", "line", "id_0", "line_0"]
    frequent = found.where("word is not null").drop("id_0", "line_0")
    x, y = frequent.alias("x"), frequent.alias("y")
    joined = x.join(y, (F.col("x.word") == F.col("y.word")) & (F.col("x.open") == 1)
                    & (F.struct("y.id", "y.line") < F.struct("x.id", "x.line")) & _may_match("x.", "y."))
    joined = joined.select("x.id", "x.line", F.col("y.id").alias("id_0"), F.col("y.line").alias("line_0"))
    pairs = stored(found.where("word is null").select(columns).union(joined).distinct(), "line-pairs")
    discard(found)
    return pairs


def _with_lines(texts: DataFrame, wanted: DataFrame, how: str) -> DataFrame:
    """Join each text with the numbers of its own ``wanted`` lines."""
    by_text = stored(wanted.groupBy("id").agg(F.sort_array(F.collect_set("line")).alias("lines")), "lines-by-text")
    total = by_text.agg(F.sum(F.size("lines"))).first()[0] or 0
    return texts.join(F.broadcast(by_text) if total <= BROADCAST_LINES else by_text, "id", how)


def _confirmed(texts: DataFrame, pairs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """The later lines ``(id, line)`` of the pairs whose full sets match."""
    def make(rows: pa.RecordBatch, block: Block) -> dict:
        wanted = rows.column("lines")
        words, first, first_line = _sets(block, rarity, wanted, True)
        line = wanted.flatten().to_numpy()
        owner = np.repeat(np.arange(len(rows)), wanted.value_lengths().to_numpy())
        at = _line_numbers(first_line, wanted)
        size = np.diff(first)[at]
        return {"id": rows.column("id").take(pa.array(owner)), "line": line,
                "words": lists(words[spread(first[at], size)].view(np.int64), np.concatenate([[0], np.cumsum(size)]), pa.int64())}

    ends = pairs.select(F.explode(F.array(F.struct("id", "line"), F.struct(F.col("id_0").alias("id"), F.col("line_0").alias("line")))).alias("d"))
    sets = stored(map_texts(_with_lines(texts, ends.select("d.*"), "inner"), make, "id long, line int, words array<long>"), "line-sets")
    both = pairs.join(sets.toDF("id", "line", "x"), ["id", "line"]).join(sets.toDF("id_0", "line_0", "y"), ["id_0", "line_0"])
    common = F.size(F.array_intersect("x", "y"))
    found = stored(both.where(5 * common >= SIMILAR * (F.size("x") + F.size("y") - common)).select("id", "line").distinct(), "near-lines")
    discard(sets)
    return found


def _may_match(a: str, b: str) -> Column:
    """Length filter, positional filter for the first word that two lines share, and parity filters."""
    n, m = F.col(f"{a}n"), F.col(f"{b}n")
    rest = F.least(n - F.col(f"{a}place"), m - F.col(f"{b}place"))
    parity, *shares = (F.col(f"{a}{name}").bitwiseXOR(F.col(f"{b}{name}")) for name in ["parity", *SHARES])
    last = reduce(Column.bitwiseXOR, shares, parity)
    apart = sum((F.bit_count(share) for share in shares), F.bit_count(last))
    return ((5 * n >= SIMILAR * m) & (5 * m >= SIMILAR * n) & ((5 + SIMILAR) * rest >= SIMILAR * (n + m))
            & ((5 + SIMILAR) * F.bit_count(parity) <= (5 - SIMILAR) * (n + m))
            & ((F.least(n, m) < LONG) | ((5 + SIMILAR) * apart <= (5 - SIMILAR) * (n + m))))


def later_matches(texts: DataFrame) -> DataFrame:
    """``(id, line)`` of every line that an earlier line matches; ``texts`` has ``id`` and ``text``."""
    lines = stored(whole_lines(texts), "lines")
    rarity = word_rarity(lines)
    parts = max(LEAST_PARTS, (lines.agg(F.sum("n_words")).first()[0] or 0) // PART_WORDS)
    keys = [f"key_{i}" for i in range(KEYS)]
    classes = stored(lines.groupBy("line_hash").agg(F.min(F.struct("id", "line", *keys)).alias("first"), F.count("*").alias("n")), "line-classes")
    equal = stored(lines.select("id", "line", "line_hash").join(classes.where("n > 1"), "line_hash")
                   .where((F.col("id") != F.col("first.id")) | (F.col("line") != F.col("first.line"))).select("id", "line"), "equal-lines")
    discard(lines)

    # In large groups of similar lines, each against the earliest one.
    keyed = classes.select("first.id", "first.line", F.explode(F.array(*(f"first.{k}" for k in keys))).alias("key"))
    members = stored(keyed.join(keyed.groupBy("key").count().where(F.col("count") > FEW), "key"), "similar-lines")
    hubs = members.groupBy("key").agg(F.min(F.struct("id", "line")).alias("hub"))
    pairs = members.join(hubs, "key").select("id", "line", F.col("hub.id").alias("id_0"), F.col("hub.line").alias("line_0"))
    pairs = stored(pairs.where("id != id_0 or line != line_0").distinct(), "line-pairs")
    near = _confirmed(texts, pairs, rarity)
    discard(classes, members, pairs)

    open_texts = _with_lines(_with_lines(texts, equal, "left").withColumnRenamed("lines", "repeats"), near, "left")
    pairs = similar_prefixes(prefix_words(open_texts.where("id is not null"), rarity, parts))
    rest = _confirmed(texts, pairs, rarity)
    discard(pairs)
    return equal.union(near).union(rest).distinct()


def without_later_matches(docs: DataFrame, key: str = "doc_id", text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """One row per document: ``(key, text, n_lines, n_removed)``, the text without lines that an earlier line matches.

    Lines without words stay. A NULL text stays NULL and has no lines. Rows that share an id are one document
    with the greatest of their texts; a document without an id comes before all others and is kept.
    Of other columns those named in ``carry`` come along, the rest is ignored.
    """
    carry = carry or []
    kept = [F.col(c).alias(f"carried_{i}") for i, c in enumerate(carry)]
    texts = one_row_per_id(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), *kept))
    removed = stored(later_matches(texts.select("id", "text")), "removed-lines")

    def make(rows: pa.RecordBatch, block: Block) -> dict:
        starts, ends, first = _lines(block)
        gone = rows.column("lines")
        keep = np.ones(len(starts), bool)
        keep[_line_numbers(first, gone)] = False
        kept = np.concatenate([[0], np.cumsum(keep)])[first]
        begin, size = starts[keep], ends[keep] - starts[keep] + 1
        data = np.append(block.data, np.uint8(0x0A))[spread(begin, size)]
        after = np.cumsum(size)
        data[after - 1] = 0x0A
        edge = np.concatenate([[0], after])[kept]
        texts = [data[a : max(a, b - 1)].tobytes() for a, b in zip(edge[:-1], edge[1:])]
        null = rows.column("text").is_null().to_numpy(zero_copy_only=False)
        return {"id": rows.column("id"), "text": pa.array(texts, pa.binary(), mask=null).cast(pa.string()),
                "n_lines": np.where(null, 0, np.diff(first)), "n_removed": np.diff(first) - np.diff(kept),
                **{f"carried_{i}": rows.column(f"carried_{i}") for i in range(len(carry))}}

    others = "".join(f", carried_{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(carry))
    done = map_texts(_with_lines(texts, removed, "left"), make, f"id long, text string, n_lines long, n_removed long{others}")
    return done.select(F.col("id").cast(docs.schema[key].dataType).alias(key), "text", "n_lines", "n_removed",
                       *(F.col(f"carried_{i}").alias(c) for i, c in enumerate(carry)))
