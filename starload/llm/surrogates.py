"""Personal data and secrets in texts, replaced by keyed surrogates of the same kind and format.

Found are e-mail and IP addresses, telephone and card numbers, access keys, labelled passwords and
tokens, and names after a title. A name is all capitalised words in a row, with initials and particles; its words
are also replaced where they stand alone in the same text. People whom a text never names with a title are not
found, nor are telephone numbers of ten digits without any mark, which look like other numbers. One value gets one surrogate in all texts, however it is written
(upper or lower case, other separators), so mentions of one person still agree: each word of a name has its own surrogate, in full and short forms. Two values never share a
surrogate, and no surrogate is a value that the texts hold: both are checked over the whole table, and
clashes are drawn again, longer in the end, so that every value gets one. Surrogates follow from a secret key and can't be told from values without it.

Everything runs in DataFrame functions. Texts are matched twice and never leave their rows;
only the values found are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.session import stored

# Values that may be sent to every task; beyond it, texts meet their surrogates by a shuffle.
BROADCAST_VALUES = 2_000_000
# Draws that keep a value's length. Each later draw is one place longer, so free surrogates never run out.
SAME_LENGTH_DRAWS = 3

MALE_TITLES = "Mr|Mister|Herr|Señor|Monsieur|господин|Господин|κύριος|Κύριος"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Señora|Madame|Mme|госпожа|Госпожа|κυρία|Κυρία"
TITLE = rf"(?:{MALE_TITLES}|{FEMALE_TITLES})\.?(?: (?:Dr|Prof)\.?){{0,9}} "
WORD = r"(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]+"
BEFORE_WORD = r"(?:(?:van|von|vom|zu|zur|de|der|den|del|della|di|da|dos|la|le|du|ter|ten|bin|al) |\p{Lu}\. ?)*+"
# A word or initial of a name with what stands between it and the one before.
NAME_PART = rf"\P{{Lu}}*(?:{WORD}|\p{{Lu}})"
ALONE = rf"(?<![\p{{L}}\p{{M}}]){WORD}"
COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
PHONES = [
    # With a country code: +33 1 23 45 67 89, +49 30 12345678, +44 (0)20 7946 0958, 0033 1 23 45 67 89
    rf"(?:\+|00(?=\d+[ .-])){COUNTRY}[ .-]?(?:\(0\)[ .-]?)?(?:\d{{1,5}}[ ./-]\d{{5,9}}|\d{{1,5}}(?:[ .-]\d{{2,4}}){{2,4}})",
    rf"\+{COUNTRY}[ .-]?\d{{6,12}}",
    r"\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}",
    # With an area code in brackets: (212) 555-0147, +7 (495) 123-45-67
    r"\+?(?:\d{1,3}[ .-]?)?\(\d{2,5}\)[ .-]?(?:\d{3,4}[ .-]?\d{3,4}|\d{2,3}(?:[ .-]\d{2}){2})",
    # From 0: 06 12 34 56 78, 0171 1234567, 020 7946 0958, 044 123 45 67, 0612345678
    r"0\d(?:(?: \d{2}){4}|(?:\.\d{2}){4}|(?:-\d{2}){4})",
    r"0\d{1,4}[ /-](?:\d{6,8}|\d{3,4}[ -]\d{3,4}|\d{3}(?:[ -]\d{2}){2})",
    r"0\d{9,10}",
    # Others: 212-555-0147, 8 495 123-45-67, 91 123 45 67, 612 34 56 78, 612 345 678
    r"(?:1[ .-])?[2-9]\d{2}[ .-]\d{3}[ .-]\d{4}",
    r"(?:8[ -])?[2-9]\d{1,2}[ -]\d{3}(?:[ -]\d{2}){2}",
    r"[6-9]\d{2}(?:(?: \d{2}){3}|[ -]\d{3}[ -](?!000)\d{3})",
]
# Java's matcher calls itself for each repeat of a group, unless the repeats are possessive (*+), which need no way back.
# Addresses have up to 64 characters before the @ and 127 labels after it, so that long runs of letters take linear time.
PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,126}\.[A-Za-z]{2,63}",
    "key": r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b",
    "secret": r"(?i:\b(?:password|passwd|pwd|secret|token|api_?key)\b\"?\s{0,3}[=:]\s{0,3}[\"']?)(?=[/+_-]*[0-9A-Za-z])[0-9A-Za-z/+_-]{8,}",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "card": r"(?<!\d)(?:\d{4}[ -]){3}\d{4}(?!\d)|(?<!\d)\d{13,19}(?!\d)",
    "phone": rf"(?=[+(\d])(?<!\w)(?<!\d[.,/-])(?:{'|'.join(PHONES)})(?!\d)",
    "name": rf"\b{TITLE}{BEFORE_WORD}{WORD}(?:[ -]{BEFORE_WORD}{WORD})*+",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# What stands before the value itself and stays: a secret's label, a name's title, a country code or the digit dialled before an area code.
LABELS = {
    "secret": r"^.*?[=:]\s*[\"']?", "name": f"^{TITLE}",
    "phone": rf"^(?:(?:\+|00){COUNTRY}[ .-]?(?:\(0\)[ .-]?)?|\(?0|[18][ .-](?=\(?\d{{3}}\)?[ .-]?\d{{3}}[ .-]))",
}

# Syllables of names by script: consonants, vowels, and the last vowel of male and female names.
SCRIPTS = {
    "latin": ("bdfgklmnprstvz", "aeiou", "o", "a"),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу", "о", "а"),
    "greek": ("βγδζκλμνπρστφ", "αειου", "ο", "α"),
}
LAST_VOWELS = "".join(male + female for _, _, male, female in SCRIPTS.values())


def _kind(value: Column) -> Column:
    """The first kind whose pattern fits the whole value."""
    return F.coalesce(*(F.when(value.rlike(f"^(?:{p})$"), kind) for kind, p in PATTERNS.items()))


def _label(kind: Column, value: Column) -> Column:
    return reduce(lambda rest, k: F.when(kind == k, F.regexp_extract(value, LABELS[k], 0)).otherwise(rest), LABELS, F.lit(""))


def _pick(letters: str, number: Column) -> Column:
    return F.substring(F.lit(letters), F.pmod(number, F.lit(len(letters))).cast("int") + 1, 1)


def _draw(secret: str, core: Column, attempt: int):
    """A keyed number for the i-th place of a value."""
    seed = F.sha2(F.concat_ws("\u0001", F.lit(secret), F.lit(str(attempt)), core), 256)
    return lambda i: F.xxhash64(seed, i)


def _scrambled(text: Column, number) -> Column:
    """Digits become digits and letters letters; a value of hexadecimal digits stays one."""
    hexadecimal = text.rlike("^[0-9a-f]+$")
    one = lambda c, i: (
        F.when(c.rlike("[0-9]"), _pick("0123456789", number(i)))
        .when(c.rlike(r"\p{L}"), F.when(hexadecimal, _pick("abcdef", number(i))).otherwise(_pick("abcdefghijklmnopqrstuvwxyz", number(i))))
        .otherwise(c))
    return F.array_join(F.transform(F.split(text, ""), one), "")


def _card(core: Column, number, longer: int) -> Column:
    """As many digits and ``longer`` more, the last of which makes the check sum right."""
    n = F.length(core) + longer
    digits = F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.pmod(number(i), F.lit(10)).cast("int"))
    doubled = F.transform(digits, lambda d, i: F.when((n - i) % 2 == 0, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    total = F.aggregate(doubled, F.lit(0), lambda a, d: a + d)
    return F.concat(F.array_join(digits.cast("array<string>"), ""), F.pmod(-total, F.lit(10)).cast("string"))


def _by_script(word: Column, make) -> Column:
    return (F.when(word.rlike(r"\p{IsCyrillic}"), make(*SCRIPTS["cyrillic"])).when(word.rlike(r"\p{IsGreek}"), make(*SCRIPTS["greek"]))
            .otherwise(make(*SCRIPTS["latin"])))


def _name(core: Column, number, attempt: int) -> Column:
    """A word in the script of the name but for its last vowel, of three syllables and one more for each attempt."""
    n = 5 + 2 * attempt
    return _by_script(core, lambda consonants, vowels, *_: F.concat(*(_pick(vowels if k % 2 else consonants, number(F.lit(k))) for k in range(n))))


def surrogate(kind: Column, core: Column, secret: str, attempt: int) -> Column:
    """The surrogate of a value's core: its lower-case letters and digits, or the whole address."""
    number = _draw(secret, core, attempt)
    longer = max(0, attempt + 1 - SAME_LENGTH_DRAWS)
    more = F.concat(F.lit(""), *(_pick("0123456789", number(F.lit(-k))) for k in range(1, longer + 1)))
    octets = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (F.pmod(number(i), F.lit(254 * 10**longer)) + 1).cast("string")), ".")
    # Domains end in .example, which nobody can register.
    address = F.concat(more, _scrambled(F.regexp_replace(core, r"\.[a-z]+$", ""), number), F.lit(".example"))
    key = F.concat(F.substring(core, 1, 4), _scrambled(F.substring(core, 5, 100), number), more)
    return (F.when(kind == "ip", octets).when(kind == "email", address).when(kind == "card", _card(core, number, longer))
            .when(kind == "name", _name(core, number, attempt)).when(kind == "key", key).otherwise(F.concat(_scrambled(core, number), more)))


def _cores(found: DataFrame) -> DataFrame:
    """One row for each value, or each word of a name, with its kind, label and core; equal cores are one person's or thing's value."""
    rows = found.withColumn("kind", _kind(F.col("value"))).withColumn("label", _label(F.col("kind"), F.col("value")))
    own = F.substring(F.col("value"), F.length("label") + 1, F.length("value"))
    is_name = F.col("kind") == "name"
    rows = rows.withColumn("female", is_name & F.col("label").rlike(rf"^(?:{FEMALE_TITLES})\b")).select(
        "*", F.posexplode(F.when(is_name, F.regexp_extract_all(own, F.lit(NAME_PART), F.lit(0))).otherwise(F.array(own))).alias("part", "piece"))
    between = F.when(is_name, F.regexp_extract("piece", r"^\P{Lu}*", 0)).otherwise("")
    rows = rows.withColumn("own", F.substring(F.col("piece"), F.length(between) + 1, F.length("piece"))).withColumn(
        "label", F.concat(F.when(F.col("part") == 0, F.col("label")).otherwise(""), between))
    core = (F.when(F.col("kind").isin("email", "ip", "name"), F.lower("own")).when(F.col("kind") == "secret", F.col("own"))
            .otherwise(F.lower(F.regexp_replace("own", r"[^\p{L}\p{N}]", ""))))
    return rows.withColumn("core", core).drop("value", "piece")


def assign(cores: DataFrame, secret: str) -> DataFrame:
    """``(kind, core, new)`` with a surrogate of its own for every distinct core."""
    cores = stored(cores.select("kind", "core").distinct(), "cores")
    given, left, attempt = None, cores, 0
    real = cores.select("kind", F.when(F.col("kind") == "name", F.regexp_replace("core", f"[{LAST_VOWELS}]$", "")).otherwise(F.col("core")).alias("new")).distinct()
    while True:
        drawn = left.withColumn("new", surrogate(F.col("kind"), F.col("core"), secret, attempt))
        first = drawn.groupBy("kind", "new").agg(F.min("core").alias("core"))
        free = first.join(real, ["kind", "new"], "left_anti")
        if given is not None:
            free = free.join(given, ["kind", "new"], "left_anti")
        fresh = stored(free.select("kind", "core", "new"), "surrogates")
        given = fresh if given is None else given.union(fresh)
        left = stored(left.join(fresh, ["kind", "core"], "left_anti"), "clashes")
        if left.isEmpty():
            return given
        attempt += 1


def _cased(own: Column, new: Column) -> Column:
    return F.when(F.upper(own) == own, F.upper(new)).otherwise(F.initcap(new))


def _written(kind: Column, own: Column, new: Column, female: Column) -> Column:
    """The surrogate with the separators and the case of the value it replaces; the last vowel of a name tells the gender."""
    character = lambda c, i: F.when(c.rlike(r"[\p{L}\p{N}]"), F.substr(new, F.length(
        F.regexp_replace(F.substr(own, F.lit(1), i + 1), r"[^\p{L}\p{N}]", "")), F.lit(1))).otherwise(c)
    places = F.length(F.regexp_replace(own, r"[^\p{L}\p{N}]", ""))
    filled = F.concat(F.array_join(F.transform(F.split(own, ""), character), ""), F.substr(new, places + 1))
    whole = _by_script(new, lambda _, __, man, woman: F.concat(new, F.when(female, woman).otherwise(man)))
    name = F.when(F.length(own) == 1, F.upper(F.substring(new, 1, 1))).otherwise(_cased(own, whole))
    return F.when(kind.isin("card", "phone"), filled).when(kind == "name", name).when(kind == "key", F.upper(new)).otherwise(new)


def _short_forms(gap: Column, names: Column) -> Column:
    """Text between values with surrogates for the words of names that the text holds elsewhere."""
    new = lambda word: _cased(word, F.get(F.filter(names, lambda n: F.lower(n.own) == F.lower(word)), F.lit(0)).new)
    return F.array_join(F.zip_with(F.split(gap, ALONE, -1), F.regexp_extract_all(gap, F.lit(ALONE), F.lit(0)),
                                   lambda rest, word: F.concat(rest, F.coalesce(new(word), word, F.lit("")))), "")


def replace_personal_data(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``(key, text, n_replaced, kinds)``, the text with surrogates in place.

    Texts without such values, empty and NULL texts stay as they are. Rows without an id or with a
    repeated one are treated like all others. Other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("text_hash"))
    found = rows.select("id", "text_hash", F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("values"))
    found = stored(_cores(found.where(F.size("values") > 0).select("id", "text_hash", F.posexplode("values").alias("place", "value"))), "personal-data")
    names = assign(found, secret)
    new = _written(F.col("kind"), F.col("own"), F.col("new"), F.col("female"))
    written = found.join(names, ["kind", "core"]).select(
        F.col("id").alias("found_id"), F.col("text_hash").alias("found_hash"), "place", "kind", F.struct("part", "label", "own", new.alias("new")).alias("piece"))
    text_of = ["found_id", "found_hash"]
    values = written.repartition(*text_of).groupBy(*text_of, "place", "kind").agg(F.array_sort(F.collect_set("piece")).alias("pieces")).select(
        *text_of, F.struct("place", "kind", F.array_join(F.transform("pieces", lambda p: F.concat(p.label, p.new)), "").alias("new"),
                           F.when(F.col("kind") == "name", F.filter("pieces", lambda p: F.length(p.own) > 1)).alias("words")).alias("value"))
    by_text = values.groupBy(*text_of).agg(F.array_sort(F.collect_list("value")).alias("found"))
    by_text = stored(by_text.withColumn("names", F.flatten(F.filter("found.words", lambda w: w.isNotNull()))), "replacements")
    few = (by_text.agg(F.sum(F.size("found"))).first()[0] or 0) <= BROADCAST_VALUES
    same = (F.col("text_hash") == F.col("found_hash")) & F.col("id").eqNullSafe(F.col("found_id"))
    joined = rows.join(F.broadcast(by_text) if few else by_text, same, "left")
    named = F.size("names") > 0
    short = lambda gap: F.when(named, _short_forms(gap, F.col("names"))).otherwise(gap)
    parts = F.zip_with(F.split("text", ANY, -1), "found.new", lambda gap, new: F.concat(short(gap), F.coalesce(new, F.lit(""))))
    alone = F.filter(F.flatten(F.transform(F.split("text", ANY, -1), lambda gap: F.regexp_extract_all(gap, F.lit(ALONE), F.lit(0)))),
                     lambda word: F.exists("names", lambda n: F.lower(n.own) == F.lower(word)))
    return joined.select(
        F.col("id").alias(key), F.when(F.col("found").isNull(), F.col("text")).otherwise(F.array_join(parts, "")).alias("text"),
        (F.coalesce(F.size("found"), F.lit(0)) + F.when(named, F.size(alone)).otherwise(0)).cast("long").alias("n_replaced"),
        F.coalesce(F.array_sort(F.array_distinct("found.kind")), F.array().cast("array<string>")).alias("kinds"))
