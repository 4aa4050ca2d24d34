"""SimHash groups, the conversation trie and spelling variants against plain versions, on small and odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash

from starload.llm import conversation_trie, simhash, spelling
from test_text_operators import SCHEMA, WORD, made_up_texts


def components(ids, linked):
    """The smallest id that each of ``ids`` reaches over links, by comparing all pairs."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(ids)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in ids}


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    made = made_up_texts()
    long = made[-1].split(" ")[:3000]
    # Copies of a long text with one changed word differ in few bits.
    return made + [" ".join(long[:i] + ["Changed"] + long[i + 1 :]) for i in draw.sample(range(len(long)), 80)]


@pytest.mark.parametrize("crowded", [2, 1000])
def test_simhash_groups_equal_comparing_all_pairs(spark, texts, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    docs = spark.createDataFrame([(i, t, "xx", "a", 1, -i, "?", "?") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    expected = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert len(set(prints.values())) - len(set(expected.values())) > 10
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_copies(docs).collect()}
    assert got == {i: (prints[i], expected[i]) for i in prints}


def test_pairs_of_fingerprints_at_every_distance(spark, monkeypatch):
    draw = random.Random(1)
    prints = {0, 2**64 - 1}
    for _ in range(20):
        base = draw.getrandbits(64)
        prints |= {base} | {base ^ sum(1 << b for b in draw.sample(range(64), k)) for k in (1, 1, 2, 2, 3)}
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 2}
    rows = spark.createDataFrame([(p,) for p in signed], "print long")
    for crowded in (2, 1000):
        monkeypatch.setattr(simhash, "CROWDED", crowded)
        assert {tuple(r) for r in simhash.close_pairs(rows).collect()} == expected


def test_simhash_of_odd_rows(spark):
    rows = [(7, None), (7, "a b"), (None, "A  B"), (None, None), (5, "")]
    found = simhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    zero, other = "0" * 16, f"{plain_fingerprint('a b'):016x}"
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == Counter(
        [(7, zero, 5), (7, other, 7), (None, other, 7), (None, zero, 5), (5, zero, 5)])
    assert simhash.near_copies(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


# ---- conversations: all turns are made up for the test

def plain_trie(rows: list[tuple]) -> set[tuple]:
    own: dict[int, list] = {}
    for c, turn, role, text in rows:
        if c is not None:
            own.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    rebuilt = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt[c] = tuple(own.get(c - c % 20, [])[:h] + turns[h:])
    nodes = {p[:d] for p in rebuilt.values() for d in range(len(p) + 1)}
    members = {x: [c for c, p in rebuilt.items() if p[: len(x)] == x] for x in nodes}
    out = set()
    for x in nodes:
        below = [y for y in nodes if y[: len(x)] == x]
        is_leaf = lambda y: not any(len(z) == len(y) + 1 and z[: len(y)] == y for z in nodes)
        ends = ",".join(map(str, sorted(c for c, p in rebuilt.items() if p == x)))
        out.add((min(members[x]), len(x), min(members[x[:-1]]) if x else None, len(members[x]),
                 sum(len(y) == len(x) + 1 for y in below), sum(map(is_leaf, below)),
                 sum((len(members[y]) - 1) * len(WORD.findall(y[-1][1])) for y in below if y), hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shards,ids_per_row", [("1", 4096), ("3", 2), ("40", 1)])
def test_trie_equals_grouping_all_beginnings(spark, monkeypatch, shards, ids_per_row):
    draw = random.Random(9)
    says = ["yes", "no  no", "", None, "tell me\nmore", "a b c d"]
    rows = [(c, t, draw.choice(["user", "helper", None]), draw.choice(says)) for c in range(0, 130) if c % 40 for t in range(draw.choice([1, 1, 2, 3, 6]))]
    rows += [(c, t, "user", "the same") for c in range(200, 290) for t in (None, 2, 1)]
    rows += [(300, t, "user", f"long {t}") for t in range(60)] + [(None, 1, "user", "lost"), (301, 1, "user", "twice"), (301, 1, "user", "twice")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(conversation_trie, "IDS_PER_ROW", ids_per_row)
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
        found = conversation_trie.prefix_trie(talks.selectExpr("*", "1 as path", "2 as words")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert Counter(map(tuple, found)) == Counter(plain_trie(rows))


def test_trie_without_conversations(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()


# ---- spelling

def plain_variants(rows: list[tuple]) -> set[tuple]:
    counts: Counter = Counter()
    for doc, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if doc is not None and h % 199 == 0 else run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    around = {w: [v for v in words if near(v, w)] for w in words}
    form = {}
    for w in words:
        best = min(around[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(around[w]), words.get(form[w])) for w, n in words.items()}


def test_variants_equal_comparing_all_words(spark):
    draw = random.Random(4)
    letters = "abeé÷ÿ"
    words = ["".join(draw.choices(letters, k=draw.randint(5, 8))) for _ in range(150)]
    words += ["Banana", "bananb", "banan", "bananabc", "bananab", "x" * 3000]
    weights = [1] * 150 + [900, 150, 60, 5, 25, 5]
    rows = [(i, draw.choice([" ", ", ", "1"]).join(draw.choices(words, weights, k=60))) for i in range(300)]
    rows += [(None, "banane " * 30), (1, None), (2, ""), (5, " ".join(["bananbb"] * 6)), (5, " ".join(["bananbb"] * 6))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'?' word", "1 no").repartition(4)
    expected = plain_variants(rows)
    assert any(form and form != root for _, form, root, *_ in expected)
    found = spelling.spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_variants_without_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")).isEmpty()
