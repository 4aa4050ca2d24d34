"""String normalisation used to compare spellings of names and addresses."""

from __future__ import annotations

from unicodedata import normalize

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(c: Column | str) -> Column:
    """Trim, collapse inner white space to one space and lower-case; empty becomes NULL."""
    v = F.col(c) if isinstance(c, str) else c
    out = F.lower(F.trim(F.regexp_replace(v, r"\s+", " ")))
    return F.when(out != "", out)


# Lower-case Latin letters with marks, each with its plain letter, and those that don't decompose.
_PLAIN = {chr(c): normalize("NFD", chr(c))[0] for c in range(0xDF, 0x250) if chr(c).islower()}
_PLAIN |= {"ı": "i", "ø": "o", "ł": "l", "đ": "d", "ß": "s", "æ": "a", "œ": "o", "ð": "d", "þ": "t"}


def fold_accents(c: Column | str) -> Column:
    """Lower-case Latin letters without their accents, so that ``çivi`` equals ``civi``."""
    v = F.col(c) if isinstance(c, str) else c
    marked = "".join(k for k, plain in _PLAIN.items() if plain.isascii())
    return F.translate(F.regexp_replace(v, r"\p{M}", ""), marked, "".join(_PLAIN[k] for k in marked))


def trim_lower(c: Column | str) -> Column:
    """Trim surrounding white space and lower-case."""
    v = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(v, r"^\s+|\s+$", ""))


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (not only the space character)."""
    v = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(v, r"^\s+|\s+$", "")
