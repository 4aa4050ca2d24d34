"""Operators on text tables against plain versions, on small rows with NULLs, empty and long texts, repeats and ties."""

from __future__ import annotations

import base64
import collections
import hashlib
import random
import re
from datetime import UTC, datetime
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from starload.llm import archives, byte_pairs, fingerprints, languages, lines, mixing, near_copies, passages, quality, surrogates
from starload.llm.arrays import Block

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, lines string, score string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def made_up_texts() -> list[str | None]:
    """Invented words with near copies, shared passages, repeated lines and odd texts."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abdeiklmnorstuéß", k=draw.randint(1, 8))) for _ in range(400)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    texts: list[str | None] = [None, "", " \n\t ", "one", "one", "One two", "\n\n", "a b c d", "a b c d e", "7 % 12"]
    for _ in range(12):
        base = [text(draw.randint(3, 30)) for _ in range(draw.randint(1, 6))]
        texts.append("\n".join(base))
        for _ in range(draw.randint(0, 4)):
            changed = " ".join(w if draw.random() > 0.03 else draw.choice(words) for w in "\n".join(base).split(" "))
            texts.append(changed + draw.choice(["", "\n", "  ", "\n" + base[0]]))
    shared = text(60)
    texts += [text(10) + " " + shared + "\n" + text(5), shared, "x " + shared + " " + shared, "and on " * 200, text(9000)]
    return texts


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents whose extra columns have names that the operators use themselves."""
    return spark.createDataFrame(
        [(i, t, None if i % 7 == 0 else "xx", ("a", "b", None)[i % 3], len(t or ""), -i, "?", "?") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def similar(a: frozenset, b: frozenset, percent: int = 80) -> bool:
    return 100 * len(a & b) >= percent * len(a | b)


@pytest.mark.parametrize("limits", [{}, {"max_posts": 40}, {"max_pairs": 3}])
def test_later_lines_that_match_go(docs, texts, empty, limits, monkeypatch):
    """Also if words are so frequent that their lines are left to a join, and if small groups count as large."""
    if limits:
        monkeypatch.setattr(lines, "similar_prefixes", partial(lines.similar_prefixes, **limits))
        monkeypatch.setattr(lines, "FEW", 1)
    got = {r.doc_id: r for r in lines.without_later_matches(docs).collect()}
    seen: list[frozenset] = []
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            words = frozenset(WORD.findall(line))
            if not words or not any(similar(words, other) for other in seen):
                kept.append(line)
            if words:
                seen.append(words)
        assert got[i].text == (None if text is None else "\n".join(kept))
    assert lines.without_later_matches(empty).count() == 0


@pytest.mark.parametrize("limits", [{}, {"max_pairs": 0}])
def test_long_lines_that_share_few_words_are_no_pairs(spark, limits):
    draw = random.Random(5)
    made = [draw.sample(range(1500), 200) for _ in range(150)]
    made += [words[:-4] + [2000, 2001, 2002, 2003] for words in made[:5]]
    rows = [(i, " ".join(f"w{w}" for w in words), None, None) for i, words in enumerate(made)]
    texts = spark.createDataFrame(rows, "id long, text string, repeats array<int>, lines array<int>")
    posts = lines.prefix_words(texts, np.zeros(lines.BINS, np.uint64), 3)
    found = {(r.id, r.id_0) for r in lines.similar_prefixes(posts, **limits).collect()}
    assert found == {(150 + i, i) for i in range(5)}


def test_only_the_frequent_words_of_a_part_are_left_to_a_join(spark):
    rows = [(i, f"w{i % 20}" if i < 60 else "often", None, None) for i in range(120)]
    texts = spark.createDataFrame(rows, "id long, text string, repeats array<int>, lines array<int>").coalesce(1)
    packed = lines.prefix_words(texts, np.zeros(lines.BINS, np.uint64), 1).toArrow().to_batches()
    found = pa.Table.from_batches(lines._compared(packed, 1000, 100)).to_pandas()
    assert found["word"].dropna().nunique() == 1 and found["word"].count() == 60
    assert {(i, j) for i, j in found[["id", "id_0"]].dropna().to_numpy()} == {(i, j) for i in range(60) for j in range(i % 20, i, 20)}


def test_quality_counts(docs, texts, empty):
    for r in quality.judge(docs).collect():
        text = texts[r.doc_id] or ""
        words, seen, repeated = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            repeated += bool(WORD.search(line)) and line in seen
            seen.add(line)
        triples = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) for j in range(3) if triples[tuple(words[k : k + 3])] > 1}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert quality.judge(empty).count() == 0


def test_hosts_with_few_documents_are_shrunk(spark):
    rows = [("good", k % 10 == 0) for k in range(100)] + [("bad", k % 20 != 0) for k in range(100)] + [("tiny", True), (None, True)]
    found = {r.host: r for r in quality.host_verdicts(spark.createDataFrame(rows, "host string, base_failed boolean")).collect()}
    assert set(found) == {"good", "bad", "tiny"}
    assert found["good"].host_kept and not found["bad"].host_kept and found["tiny"].failure_rate < 0.95


def test_gradients_follow_differences():
    network = languages.ByteNetwork(["a", "b", "c"], units=4)
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    draw = np.random.default_rng(0)
    runs, labels = draw.integers(97, 102, (5, 6)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    slopes, _ = network.gradients(runs, labels)
    for name, weight in network.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weight.shape)
        weight[at] += 1e-3
        above = network.gradients(runs, labels)[1]
        weight[at] -= 2e-3
        below = network.gradients(runs, labels)[1]
        weight[at] += 1e-3
        assert slopes[name][at] == pytest.approx((above - below) / 2e-3, rel=1e-2)


def test_languages_of_held_out_documents(spark, empty):
    draw = random.Random(3)
    stems = {"p": ["ka", "lo", "mi", "tu"], "q": ["sch", "ein", "ung", "ber"], "r": ["ção", "nho", "que", "és"]}  # made-up languages
    rows = [(i, " ".join("".join(draw.choices(stems[name], k=3)) for _ in range(20)), name) for i, name in enumerate("pqr" * 60)]
    rows += [(1000, None, "p"), (1001, "", "q"), (1002, "12 %", None), (1003, "kalomi", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in languages.identify_held_out(docs).collect()}
    assert all(found[i].lang_pred == name for i, _, name in rows[:180] if found[i].held_out)
    assert sum(r.held_out for r in found.values()) > 20
    assert [found[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "p"]
    assert languages.identify_held_out(empty).count() == 0


def test_network_slopes_match_small_steps():
    """Backpropagation through time against the change of the loss when one weight moves."""
    network = languages.ByteNetwork(["p", "q"], units=4)
    network.weights = {name: w.astype(np.float64) for name, w in network.weights.items()}
    texts, labels = np.frombuffer(b"ka lo, mi" b"\0ein 7ung" b"berschein", np.uint8).reshape(3, -1), np.array([0, 1, 1])
    slopes, _ = network.gradients(texts, labels)
    for name, w in network.weights.items():
        at, step, losses = np.unravel_index(np.abs(slopes[name]).argmax(), w.shape), 1e-3, []
        for move in (step, -2 * step):
            w[at] += move
            losses.append(network.gradients(texts, labels)[1])
        w[at] += step
        assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / (2 * step), rel=1e-2), name


def test_windows_label_every_byte_once():
    block = Block(pa.array(["", "Ab" * 200, None, "é", "x" * languages.CORE]))
    starts, ends, row = languages.cores(block)
    assert np.concatenate([np.arange(a, b) for a, b in zip(starts, ends)]).tolist() == list(range(len(block.data)))
    assert sorted(set(row.tolist())) == [1, 3, 4]
    (first, *_, last) = languages.windows(block, starts[row == 1], row[row == 1])
    assert first[: languages.MARGIN].sum() == 0 and bytes(first[languages.MARGIN :][:4]) == b"abab"
    assert last[-languages.MARGIN :].sum() == 0


def test_texts_in_unlearned_languages_go(spark):
    import corpus_pipeline

    draw = random.Random(6)
    stems = {"p": ["ka", "lo", "mi", "tu"], "q": ["sch", "ein", "ung", "ber"], "r": ["ção", "nho", "que", "és"], "s": ["γδ", "wyx", "ži", "př"]}  # made-up languages
    text = lambda name: " ".join("".join(draw.choices(stems[name], k=3)) for _ in range(30))
    rows = [(i, text(name), name, "a", 1) for i, name in enumerate("pqr" * 100)] + [(1000 + i, text("s"), None, "a", 1) for i in range(20)]
    rows += [(2000, text("p"), "rare", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert len([i for i in kept if i < 1000]) >= 298 and 2000 in kept
    assert not [i for i in kept if 1000 <= i < 2000]


@pytest.fixture(scope="module")
def ranks(tmp_path_factory) -> str:
    """A small rank file, made for the test: all bytes and a few hundred merges."""
    tokens = [bytes([b]) for b in range(256)]
    for text in ("the and there 'll 've", "aaaaaaaaaaaaaaaa", "  \n\n    ", "éßüè", "123456", "modern", "onder"):
        data = text.encode()
        tokens += [data[a : a + n] for n in (2, 3, 4, 8) for a in range(0, len(data) - n + 1)]
    path = tmp_path_factory.mktemp("ranks") / "byte_bpe_50k.tiktoken"
    path.write_text("".join(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(dict.fromkeys(tokens))))
    return str(path)


def test_tokens_equal_those_of_the_usual_library(spark, docs, texts, empty, ranks):
    pairs = [line.split() for line in open(ranks)]
    usual = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})
    draw = random.Random(1)
    odd = ["".join(draw.choices("'''strevlmdS01  \n\t !é漢½😀", k=draw.randint(1, 25))) for _ in range(3000)]
    odd += ["a" * 3000, " " * 500 + "b", "we'll've's", "'S 's\n's", "don't"]
    odd += ["a\u1c89b \u1c8a1", "a\U000105c0 x\U00010d4a"]  # letters that Unicode has had since version 16
    many = docs.select("doc_id", "text").union(spark.createDataFrame(enumerate(odd, 1000), "doc_id long, text string"))
    all_texts = dict(enumerate(texts)) | dict(enumerate(odd, 1000))
    for r in byte_pairs.round_trip(many, ranks, keep_tokens=True).collect():
        text = all_texts[r.doc_id] or ""
        assert r.token_ids == usual.encode_ordinary(text), repr(text)
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, r.token_ids)).encode()).hexdigest()
    assert byte_pairs.round_trip(empty, ranks).count() == 0
    decoded = byte_pairs.decode_tokens(byte_pairs.encode_texts(many, ranks), ranks).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in decoded} == {i: t or "" for i, t in all_texts.items()}


def test_sound_texts_of_a_bad_host_go(spark):
    sound = " ".join(f"word{i}" for i in range(80))
    rows = [(i, "too short", "bad") for i in range(200)] + [(1000 + i, sound, "good") for i in range(200)]
    rows += [(500, sound, "bad"), (1500, "too short", "good")]
    docs = spark.createDataFrame([(i, t, None, host, 1) for i, t, host in rows], "doc_id long, text string, lang string, source string, n_chars long")
    verdict = {r.doc_id: (r.base_failed, r.kept) for r in quality.judge(docs).collect()}
    assert verdict[500] == (False, False) and verdict[1000] == (False, True)
    assert verdict[0] == verdict[1500] == (True, False)


def test_surrogates_in_very_long_runs(spark):
    # Made-up texts: a long name, a long address and an unbroken run of letters.
    name, labels, run = "Mr " + "Abcde " * 20_000, "x@" + "ab." * 20_000 + "com", "Ab1" * 350_000
    rows = [(1, name), (2, labels), (3, run), (4, run + " joe@site.com"), (5, "A. " * 20_000 + "Mrs " + "B. " * 20_000 + "Miller")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "made-up key").collect()}
    assert "Abcde" not in found[1].text and found[1].text.startswith("Mr ") and found[1].text.count(" ") == name.count(" ")
    assert found[2].kinds == ["email"] and found[3].text == run
    assert found[4].text.startswith(run + " ") and "joe@site.com" not in found[4].text
    assert found[5].kinds == ["name"] and "Miller" not in found[5].text


def test_passages_found_elsewhere_go(docs, texts, empty):
    words = [WORD.findall(t or "") for t in texts]
    windows = collections.Counter(tuple(w[k : k + 35]) for w in words for k in range(len(w) - 34))
    removed = 0
    for r in passages.without_repeats(docs).collect():
        own = words[r.doc_id]
        gone = {k + j for k in range(len(own) - 34) if windows[tuple(own[k : k + 35])] > 1 for j in range(35)}
        assert (r.n_words, r.n_removed, r.kept_text) == (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
        removed += len(gone)
    assert removed > 300
    assert passages.without_repeats(empty).count() == 0


def test_archives_keep_equal_payloads_once(spark):
    inside = "a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nb"
    pages = [None, "", inside, inside * 40, inside * 40, "x" * 1000, "x" * 1000, "y" * 999, "y" * 999, "\r\n\r\n", "é" * 500, "é" * 500]
    rows = [(i, None if i % 4 == 0 else f"http://example.com/{i}\r\nX: 1", html, "?") for i, html in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    got = {r.page_id: r for r in archives.archive_pages(table).collect()}
    assert len(got) == len(pages)
    for i, html in enumerate(pages):
        data = (html or "").encode()
        last = max(k for k, other in enumerate(pages) if (other or "") == (html or ""))
        revisit = len(data) >= 1000 and last != i
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", last) if revisit else ("response", None))
    assert archives.archive_pages(table.limit(0)).count() == 0


def test_archives_carry_the_time_of_writing(spark, tmp_path):
    table = spark.createDataFrame([(1, "u", "one")], "page_id long, url string, html string")
    before = datetime.now(UTC).replace(microsecond=0)
    archives.write_archives(table, str(tmp_path / "pages"))
    [line] = [r.value for r in spark.read.text(str(tmp_path / "pages")).collect() if r.value.startswith("WARC-Date: ")]
    assert before <= datetime.fromisoformat(line.removeprefix("WARC-Date: ").strip()) <= datetime.now(UTC)


def test_archives_keep_records_at_the_ends_of_read_buffers(spark):
    """A small read buffer ends within the line breaks between many of these records."""
    start = "WARC/1.1\r\nWARC-Type: "
    odd = F.when(F.col("id") % 3 == 0, "\r\n" * 3).when(F.col("id") % 3 == 1, start * 2).otherwise("x" * 1000)
    pages = spark.range(9000).coalesce(1).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), odd.alias("html"))
    spark.conf.set("io.file.buffer.size", "1024")
    try:
        got = archives.archive_pages(pages).groupBy("record_type", "payload_bytes").count().collect()
    finally:
        spark.conf.unset("io.file.buffer.size")
    assert {tuple(r) for r in got} == {("response", 6, 3000), ("response", 2 * len(start), 3000), ("response", 1000, 1), ("revisit", 1000, 2999)}


def test_surrogates_keep_kind_format_and_identity(spark, empty):
    # All of these people, numbers and secrets are made up for the test.
    rows = [
        (1, "Write to Ann.Lee7@mail.example.com or call +1 (656) 555-6510 today."),
        (2, "ann.lee7@MAIL.example.com and bob@mail.example.com, card 4565 4101 2566 7261"),
        (3, 'token = "0641917ea4e9feb9cda83477b57ac2654884f485" from 82.56.154.240, 4565410125667261'),
        (4, "Mrs. Anna Weber met Mr. Иван Петров. mrs is no title here"), (5, "Nothing here: 12.5 %, 2023-01-02"), (6, None), (7, ""),
    ]
    docs = spark.createDataFrame([(*r, "?") for r in rows], "doc_id long, text string, kinds string")
    found = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "made-up key").collect()}
    again = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "another key").collect()}
    address = re.compile(r"[\w.]+@[\w.-]+")
    first, second = address.findall(found[1].text)[0], address.findall(found[2].text)
    assert first == second[0] != second[1] and "example.com" not in found[1].text + found[2].text
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4} today\.$", found[1].text) and "656" not in found[1].text
    card = re.search(r"card (\d{4} \d{4} \d{4} \d{4})$", found[2].text)[1].replace(" ", "")
    assert found[3].text.endswith(card) and card != "4565410125667261"
    assert sum(int(d) if k % 2 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(card)) % 10 == 0
    assert re.match(r'token = "[0-9a-f]{40}" from \d+\.\d+\.\d+\.\d+, ', found[3].text) and "0641917e" not in found[3].text
    assert re.fullmatch(r"Mrs\. [A-Z][a-z]+[ai] [A-Z][a-z]+[ai] met Mr\. [А-Я][а-я]+ [А-Я][а-я]+\. mrs is no title here", found[4].text)
    assert [found[i].text for i in (5, 6, 7)] == [rows[4][1], None, ""] and again[1] != found[1].text
    assert surrogates.replace_personal_data(empty, "k").count() == 0


def test_usual_telephone_numbers_and_whole_names_go(spark):
    """All numbers and people are made up."""
    phones = ["212-555-0147", "+1 212 555 0147", "+12125550147", "1-212-555-0147", "(212) 555-0147", "06 12 34 56 78", "+33 6 12 34 56 78", "+33 (0)6 12 34 56 78",
              "0612345678", "+33612345678", "0171 1234567", "+49 171 1234567", "020 7946 0958", "8 (495) 123-45-67", "+7 495 123-45-67", "612 345 678", "044 123 45 67"]
    others = ["01.02.2023 10", "2023-01-02 10:30:15", "12 000 000", "650 000 000", "1704067200", "3.14159265358", "1990 1991 1992"]
    names = ["Mr John Ronald Tolkien wrote. Tolkien's son met Mr Tolkien and Mr. J. R. Smith-Jones. Smith left; Smithson stayed.", "Frau Dr. Anna von der Heide, Mr John O'Neil"]
    rows = list(enumerate([f"call {p} now" for p in phones] + [f"on {o} people" for o in others] + names))
    got = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "made-up key").collect()}
    digits = [re.sub(r"\D", "", got[i].text) for i in range(len(phones))]
    for i, phone in enumerate(phones):
        assert phone not in got[i].text and re.sub(r"\d", "0", got[i].text) == re.sub(r"\d", "0", rows[i][1]), phone
    for same in (range(5), range(5, 10), (10, 11), (13, 14)):
        assert len({digits[i][-9:] for i in same}) == 1, [digits[i] for i in same]
    assert [got[i].text for i in range(len(phones), len(phones) + len(others))] == [f"on {o} people" for o in others]
    first, second = got[len(rows) - 2], got[len(rows) - 1]
    w = r"[A-Z][a-z]+o"
    found = re.fullmatch(rf"Mr ({w}) {w} ({w}) wrote\. \2's son met Mr \2 and Mr\. [A-Z]\. [A-Z]\. ({w})-{w}\. \3 left; Smithson stayed\.", first.text)
    assert found and first.n_replaced == 5, first
    assert re.fullmatch(rf"Frau Dr\. [A-Z][a-z]+a von der [A-Z][a-z]+a, Mr {found[1]} {w}", second.text), second
    assert not re.search("John|Ronald|Tolkien|Jones|Anna|Heide|Neil", first.text + second.text)


def test_every_value_gets_a_surrogate(spark):
    """Form blanks are no secrets, and values may outnumber the surrogates of their length. All values are made up."""
    rows = [(1, "Password: ________"), (2, "token=--------7")] + [(10 + d, f"token={d}--------") for d in range(10)]
    found = {r.doc_id: r.text for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "made-up key").collect()}
    assert found[1] == rows[0][1]
    changed = {found[i] for i, _ in rows[1:]}
    assert len(changed) == 11 and not changed & {text for _, text in rows}
    phones = spark.range(100).select(F.lit("phone").alias("kind"), F.format_string("%02d", "id").alias("core"))
    given = surrogates.assign(phones, "made-up key").collect()
    assert len({r.new for r in given}) == 100 and min(len(r.new) for r in given) > 2


@pytest.mark.parametrize("width", [4, 5])
def test_near_copies_are_the_components_of_similar_sets(docs, texts, empty, width):
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append(frozenset(tuple(words[k : k + width]) for k in range(len(words) - width + 1)) or (frozenset([tuple(words)]) if words else frozenset()))
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and label[j] < label[i] and similar(a, b):
                    label[i] = label[j]
    got = {r.doc_id: r for r in near_copies.near_copies(docs, width).collect()}
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(texts))] == [
        (len(s), label[i], label[i] == i) for i, s in enumerate(sets)]
    assert {r.doc_id for r in near_copies.without_near_copies(docs, width).collect()} == {i for i, k in enumerate(label) if i == k}
    assert near_copies.near_copies(empty).count() == 0


def test_mix_comes_near_its_targets(spark, empty):
    draw = random.Random(2)
    rows = [(i, " ".join(["w"] * draw.randint(0, 40)) if i % 50 else None, draw.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, source string, size int")
    got = mixing.mix(docs).toPandas()
    sizes = collections.Counter()
    for _, text, source in rows:
        sizes[source] += len(WORD.findall(text or ""))
    weight = dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    target, left = {}, 1.5 * sum(sizes.values())
    while True:  # fill up sources that reach their limit, then share the rest by weight
        level = left / sum(weight[s] for s in sizes if s not in target)
        full = [s for s in sizes if s not in target and level * weight[s] > 2 * sizes[s]]
        if not full:
            break
        for s in full:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
    target |= {s: level * weight[s] for s in sizes if s not in target}
    got["source"] = [rows[i][2] for i in got.doc_id]
    for source, part in got.groupby("source", dropna=False):
        source = source if isinstance(source, str) else None
        assert part.source_size.unique() == [sizes[source]] and part.target.iloc[0] == pytest.approx(target[source])
        assert part.taken.sum() == pytest.approx(target[source], rel=0.02)
    assert (got.taken <= 2 * got["size"]).all()
    assert got.drop(columns="source").sort_values("doc_id").equals(mixing.mix(docs.repartition(7)).toPandas().sort_values("doc_id").set_axis(got.sort_values("doc_id").index))
    assert mixing.mixed_documents(docs).count() == got.copies.sum()
    assert mixing.mix(empty.withColumnRenamed("id", "size")).count() == 0


def test_fingerprints_follow_edits_and_order(spark, docs, texts, empty):
    got = {r.doc_id: r for r in fingerprints.edit_likeness(docs).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got[3].fingerprint == got[4].fingerprint and got[3].near_next == 1.0
    words = [f"w{k}" for k in range(300)]
    shuffled = random.Random(4).sample(words, 300)
    rows = [(1, " ".join(words)), (2, " ".join(words[:150] + ["new"] + words[150:])), (3, " ".join(shuffled))]
    near = {r.doc_id: r.near_next for r in fingerprints.edit_likeness(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert near[1] > 0.9 and near[2] < 0.1
    assert fingerprints.edit_likeness(empty).count() == 0


def test_pipeline_stages_take_odd_tables(spark, docs, empty, ranks, monkeypatch):
    import corpus_pipeline

    monkeypatch.setenv("TOKENIZER_DIR", ranks.rsplit("/", 1)[0])
    for table in (docs, empty):
        rows = table
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, rows, "")
            assert kept.columns == corpus_pipeline.COLUMNS, name
            assert (table is empty) == (kept.count() == 0), name
            rows = kept
        assert corpus_pipeline.STAGES[-1][1](spark, rows, "").count() == rows.count()


def test_least_scores_come_from_all_documents_held_out(spark):
    draw = random.Random(2)
    rows = [(i, " ".join("".join(draw.choices(("abcdefgh", "efghijkl")[i % 2], k=5)) for _ in range(2)), "xy"[i % 2]) for i in range(30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network, least = languages.train_with_limits(docs)
    labels = {i: lang for i, _, lang in rows}
    right = collections.defaultdict(list)
    for r in languages.identify(docs.where(languages.held_out()), network).collect():
        if r.lang_pred == labels[r.doc_id]:
            right[r.lang_pred].append(r.score)
    assert least == {lang: 0.9 * sorted(scores)[-(-len(scores) // 1000) - 1] for lang, scores in right.items()}


def test_rows_without_an_id_and_with_repeated_ids(spark):
    """All people and addresses here are made up."""
    long = " ".join(f"w{i}" for i in range(80))
    rows = [(1, long, "a"), (1, long, "a"), (None, long, "a"), (None, None, None), (2, long + " more\nmore", "b"), (3, "short", None),
            (3, "other text\nwith\nlines", None), (4, "ask ann@mail.com", "a"), (None, "ask bob@mail.com", "a"), (4, "no address", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("lang", F.lit("x"))
    ids = lambda df: sorted((r.doc_id or 0 for r in df.collect()))
    every, merged = [0, 0, 0, 1, 1, 2, 3, 3, 4, 4], [0, 0, 0, 1, 2, 3, 4]
    assert ids(quality.judge(docs)) == ids(mixing.mix(docs)) == ids(languages.identify_held_out(docs)) == every
    assert ids(lines.without_later_matches(docs)) == ids(passages.without_repeats(docs)) == merged
    assert ids(fingerprints.edit_likeness(docs)) == [0, 1, 2, 3, 4]
    near = near_copies.near_copies(docs).collect()
    assert len(near) == 10 and all(r.kept and r.component_id is None for r in near if r.doc_id is None)
    private = surrogates.replace_personal_data(docs, "made-up key").collect()
    assert len(private) == 10 and not [r for r in private if r.text and "mail.com" in r.text]
    assert set(ids(mixing.mixed_documents(docs))) == {0, 1, 2, 3, 4}

    html = "x" * 1500
    pages = [(1, "u", html), (1, "u", html), (2, "u", html), (2, None, "y"), (None, None, html), (None, None, None)]
    got = archives.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to or 0) for r in got) == [
        (0, 0, "response", 0), (0, 1500, "response", 0), (1, 1500, "revisit", 2), (1, 1500, "revisit", 2), (2, 1, "response", 0), (2, 1500, "response", 0)]
