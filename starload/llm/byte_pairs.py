"""Byte-level BPE: texts to token ids by a rank file, and back.

A text is first cut into pieces: contractions, letters, numbers, other signs, each with at most
one space before it, and white space. Every code point becomes a class, and a small automaton
reads the classes. Its transition functions are composed by an associative scan, so a block of
texts is cut in a few array passes instead of one match after another. Each distinct piece
is then merged once, many pieces side by side, and kept for later blocks.

The rank file has one token a line: its bytes in base64, a space and its rank. The rank
is also the token's id.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import Block, distinct_index, lists, map_texts, piece_hash, small_batches, spread

# Pieces longer than this are merged one at a time with a heap.
LONG_PIECE = 32
# Distinct pieces whose tokens a worker keeps; beyond it the store starts anew.
KEPT_PIECES = 1_000_000

LETTER, NUMBER, SPACE, WHITE, OTHER = range(5)
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# States of the automaton before a code point: an apostrophe may open a contraction; it may not,
# as it belongs to a piece already begun; one or two letters of a contraction are still to
# come; a contraction has just ended.
OPEN, SHUT, ONE, TWO, ENDED = range(5)
# What each symbol does to the states, in their order.
TRANSITIONS = {
    "letter or number": (OPEN, OPEN, ENDED, ONE, OPEN),
    "white space": (OPEN,) * 5,
    "space or other sign": (SHUT,) * 5,
    "apostrophe before s, t, m or d": (ONE, SHUT, SHUT, SHUT, ONE),
    "apostrophe before re, ve or ll": (TWO, SHUT, SHUT, SHUT, TWO),
}


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every code point, by the Unicode tables of the ``regex`` package, which are newer than Python's."""
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, range(0x110000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            table[run.start() : run.end()] = kind
    table[WHITE_SPACE] = WHITE
    table[0x20] = SPACE
    return table


@lru_cache(1)
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that compositions of transitions can give: values, products, and text starts.

    The last array gives each symbol's function at the start of a text, where the state is open.
    """
    found = list(TRANSITIONS.values())
    opening = []
    for f in TRANSITIONS.values():
        if (constant := (f[OPEN],) * 5) not in found:
            found.append(constant)
        opening.append(found.index(constant))
    products: dict[tuple[int, int], int] = {}
    k = 0
    while k < len(found):
        for i in range(k + 1):
            for a, b in ((i, k), (k, i)):
                both = tuple(found[b][x] for x in found[a])
                if both not in found:
                    found.append(both)
                products[a, b] = found.index(both)
        k += 1
    table = np.zeros((len(found), len(found)), np.uint8)
    for (a, b), c in products.items():
        table[a, b] = c
    return np.array(found, np.uint8), table, np.array(opening, np.uint8)


def states_before(functions: np.ndarray, width: int = 128) -> np.ndarray:
    """The automaton's state before each symbol, by a scan over rows of ``width`` symbols."""
    values, products, _ = _functions()
    n, size = len(functions), len(values)
    flat = products.ravel()
    rows = -(-n // width)
    padded = np.zeros(rows * width, np.uint8)
    padded[:n] = functions
    scan = np.ascontiguousarray(padded.reshape(rows, width).T)  # scan[k]: symbol k of every row
    for k in range(1, width):
        scan[k] = flat[scan[k - 1].astype(np.intp) * size + scan[k]]
    if rows > width:
        enter = states_before(scan[-1], width)
    else:
        enter, state = np.zeros(rows, np.uint8), OPEN
        for r in range(rows):
            enter[r] = state
            state = values[scan[-1, r], state]
    after = values.ravel()[scan.astype(np.intp) * values.shape[1] + enter]
    return np.vstack([enter[None], after[:-1]]).T.ravel()[:n]


def piece_starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where pieces begin in ``codes``, the code points of texts that begin where ``first`` is true."""
    if not len(codes):
        return np.zeros(0, np.int64)
    kind = _classes()[codes]
    near = np.concatenate([codes, np.zeros(2, codes.dtype)])
    ends = np.concatenate([first[1:], np.ones(3, bool)])  # whether another text begins after this code point
    one, two = near[1:-1], near[2:]
    within = ~ends[: len(codes)]
    after = (one == ord("s")) | (one == ord("t")) | (one == ord("m")) | (one == ord("d"))
    double = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    mark = codes == ord("'")
    symbol = np.array([0, 0, 2, 1, 2], np.uint8)[kind]
    symbol[mark & within & after] = 3
    symbol[mark & within & ~ends[1 : len(codes) + 1] & double] = 4
    symbol[first] = _functions()[2][symbol[first]]
    state = states_before(symbol)

    before = np.concatenate([[np.uint8(OTHER)], kind[:-1]])
    starts = (kind != before) & (before != SPACE)
    white = (kind == SPACE) | (kind == WHITE)
    white_before = np.concatenate([[False], white[:-1]])
    leaves = within & ~np.concatenate([white[1:], [True]])  # a sign of the same text follows
    starts = np.where(white, ~white_before | leaves, starts)
    starts[(state == ONE) | (state == TWO)] = False
    starts[state == ENDED] = True
    starts[first] = True
    return np.flatnonzero(starts)


class Ranks:
    """Tokens and merges of one rank file, and the pieces merged so far."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            pairs = [line.split() for line in file if line.strip()]
        self.ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        size = max(self.ids.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ids.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.single = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        self.size = size
        merges = {}
        for token, rank in self.ids.items():
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    merges[left * size + right] = rank
        self.merges = merges
        self.pairs = np.array(sorted(merges), np.int64)
        self.ranks = np.array([merges[p] for p in self.pairs.tolist()], np.int64)
        whole = [(len(t), t, i) for t, i in self.ids.items() if len(t) > 1]
        data = np.frombuffer(b"".join(t for _, t, _ in whole), np.uint8)
        ends = np.cumsum([n for n, _, _ in whole])
        keys = piece_hash(data, ends - [n for n, _, _ in whole], ends)
        order = np.argsort(keys)
        self.whole = keys[order], np.array([i for _, _, i in whole])[order]
        self.forget()

    def forget(self) -> None:
        self.keys, self.at, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.tokens = np.zeros(0, np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges to; ``size`` if it doesn't."""
        pair = left * self.size + right
        k = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[k] == pair, self.ranks[k], self.size)

    def merge_many(self, tokens: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge pieces of equal length, a row each: ``(rows, tokens)`` by the length they end with.

        Each step merges the lowest pair of every row that has one, so rows stay equally long.
        """
        rows, done = np.arange(len(tokens)), []
        ranks = self.rank(tokens[:, :-1], tokens[:, 1:])
        while len(rows) and tokens.shape[1] > 1:
            at = ranks.argmin(1)
            lowest = ranks[np.arange(len(rows)), at]
            more = lowest < self.size
            if not more.all():
                done.append((rows[~more], tokens[~more]))
                rows, tokens, ranks, at, lowest = rows[more], tokens[more], ranks[more], at[more], lowest[more]
            if not len(rows):
                break
            width, line = tokens.shape[1] - 1, np.arange(len(rows))
            tokens = np.where(np.arange(width) <= at[:, None], tokens[:, :-1], tokens[:, 1:])
            tokens[line, at] = lowest
            if width > 1:
                ranks = np.where(np.arange(width - 1) < at[:, None], ranks[:, :-1], ranks[:, 1:])
                left, right = at > 0, at < width - 1
                ranks[line[left], at[left] - 1] = self.rank(tokens[line[left], at[left] - 1], lowest[left])
                ranks[line[right], at[right]] = self.rank(lowest[right], tokens[line[right], at[right] + 1])
        if len(rows):
            done.append((rows, tokens))
        return done

    def merge_long(self, tokens: list[int]) -> list[int]:
        """Merge one long piece: a heap of pairs over a linked list of tokens."""
        n, merges, size = len(tokens), self.merges, self.size
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, tokens[i], tokens[i + 1]) for i in range(n - 1)
                if (r := merges.get(tokens[i] * size + tokens[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if tokens[i] != left or j >= n or tokens[j] != right:
                continue
            tokens[i], tokens[j], after[i] = rank, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := merges.get(tokens[a] * size + tokens[b])) is not None:
                    heapq.heappush(heap, (r, a, tokens[a], tokens[b]))
        return [t for t in tokens if t >= 0]

    def learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Merge new distinct pieces and keep their tokens."""
        lengths = ends - starts
        found, parts = np.zeros(len(keys), np.int64), []
        k = np.minimum(np.searchsorted(self.whole[0], keys), len(self.whole[0]) - 1)
        known = (self.whole[0][k] == keys) & (lengths > 1)  # the piece itself is a token
        parts.append((np.flatnonzero(known), self.whole[1][k[known]][:, None]))
        rest = np.flatnonzero(~known)
        for length in np.unique(lengths[rest]).tolist():
            rows = rest[lengths[rest] == length]
            if length > LONG_PIECE:
                for r in rows.tolist():
                    one = self.merge_long(self.single[data[starts[r] : ends[r]]].tolist())
                    parts.append((np.array([r]), np.array([one])))
            else:
                tokens = self.single[data[starts[rows][:, None] + np.arange(length)]]
                parts += [(rows[r], t) for r, t in self.merge_many(tokens)]
        count = np.zeros(len(keys), np.int64)
        at = len(self.tokens)
        flat = [self.tokens]
        for rows, tokens in parts:
            count[rows] = tokens.shape[1]
            found[rows] = at + np.arange(len(rows)) * tokens.shape[1]
            at += tokens.size
            flat.append(tokens.astype(np.int32).ravel())
        self.tokens = np.concatenate(flat)
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys, self.at, self.count = keys[order], np.concatenate([self.at, found])[order], np.concatenate([self.count, count])[order]

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of a block, the byte where each begins in its text, and each text's first token."""
        data, offsets = block.data, block.offsets
        codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        leads = np.arange(len(data)) if len(codes) == len(data) else np.flatnonzero((data & 0xC0) != 0x80)
        first = np.zeros(len(codes), bool)
        begins = offsets[:-1][np.diff(offsets) > 0]
        first[np.searchsorted(leads, begins)] = True
        starts = leads[piece_starts(codes, first)]
        ends = np.append(starts[1:], len(data))[: len(starts)]
        keys, some, which = distinct_index(piece_hash(data, starts, ends))
        if len(self.keys) > KEPT_PIECES:
            self.forget()
        new = keys if not len(self.keys) else keys[self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] != keys]
        if len(new):
            at = some[np.searchsorted(keys, new)]
            self.learn(new, data, starts[at], ends[at])
        k = np.searchsorted(self.keys, keys)
        count = self.count[k][which]
        tokens = self.tokens[spread(self.at[k][which], count)]
        bounds = np.concatenate([[0], np.cumsum(count)])[np.searchsorted(starts, offsets)]
        place = np.cumsum(self.lengths[tokens]) - self.lengths[tokens]
        return tokens, place - np.repeat(offsets[:-1], np.diff(bounds)), bounds

    def decode(self, tokens: np.ndarray, place: np.ndarray) -> bytes:
        """The bytes of tokens, each put where ``place`` says."""
        lengths = self.lengths[tokens]
        out = np.zeros(int(lengths.sum()), np.uint8)
        out[spread(place, lengths)] = self.bytes[spread(self.starts[tokens], lengths)]
        return out.tobytes()


@lru_cache(4)
def _ranks(name: str) -> Ranks:
    return Ranks(SparkFiles.get(name))


def _share(df: DataFrame, rank_file: str) -> str:
    """Send the rank file to all executors; a few hundred KB, whatever the texts."""
    df.sparkSession.sparkContext.addFile(rank_file)
    return rank_file.rstrip("/").rsplit("/", 1)[-1]


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, token_ids, token_starts)``: each text's tokens and the byte where each one begins.

    NULL and empty texts have no tokens. Other columns are ignored, whatever their names.
    """
    name = _share(docs, rank_file)

    def make(rows: pa.RecordBatch, block: Block) -> dict:
        tokens, place, bounds = _ranks(name).encode(block)
        return {key: rows.column(key), "token_ids": lists(tokens, bounds, pa.int32()),
                "token_starts": lists(place.astype(np.int32), bounds, pa.int32())}

    kind = docs.schema[key].dataType.simpleString()
    return map_texts(docs.select(key, text), make, f"{key} {kind}, token_ids array<int>, token_starts array<int>", text)


def decode_tokens(encoded: DataFrame, rank_file: str, keep_tokens: bool = False) -> DataFrame:
    """Add ``decoded``: the bytes of ``token_ids``, each placed at its ``token_starts``.

    The other columns stay, and so do the ids with ``keep_tokens``.
    """
    spent = ("token_starts",) if keep_tokens else ("token_ids", "token_starts")
    name = _share(encoded, rank_file)
    small_batches(encoded.sparkSession)

    def run(batches):
        for batch in batches:
            ranks, out = _ranks(name), []
            ids, places = batch.column("token_ids"), batch.column("token_starts")
            bounds = ids.offsets.to_numpy()
            tokens, place = ids.values.to_numpy(), places.values.to_numpy()
            shift = places.offsets.to_numpy()
            for i in range(len(batch)):
                out.append(ranks.decode(tokens[bounds[i] : bounds[i + 1]], place[shift[i] : shift[i + 1]]))
            yield pa.RecordBatch.from_pydict({
                **{c: batch.column(c) for c in batch.schema.names if c not in spent},
                "decoded": pa.array(out, pa.binary())})

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name not in spent)
    return encoded.mapInArrow(run, f"{kept}, decoded binary")


def round_trip(docs: DataFrame, rank_file: str, keep_tokens: bool = False) -> DataFrame:
    """Encode and decode every text: token count, and digests of the ids and of the decoded bytes.

    ``keep_tokens`` adds the token ids themselves. Both ways are gone in one step, so that a task needs the rank
    tables once.
    """
    name = _share(docs, rank_file)

    def make(rows: pa.RecordBatch, block: Block) -> dict:
        ranks = _ranks(name)
        tokens, place, bounds = ranks.encode(block)
        decoded = [ranks.decode(tokens[a:b], place[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        return {"doc_id": rows.column("doc_id"), "token_ids": lists(tokens, bounds, pa.int32()), "decoded": pa.array(decoded, pa.binary())}

    kind = docs.schema["doc_id"].dataType.simpleString()
    coded = map_texts(docs.select("doc_id", "text"), make, f"doc_id {kind}, token_ids array<int>, decoded binary")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), *(["token_ids"] if keep_tokens else []))
