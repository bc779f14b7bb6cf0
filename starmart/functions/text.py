"""Names as people type them: case, accents and blanks aside."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accented_letters() -> tuple[str, str]:
    """Every character that Unicode composes of one letter and marks, and those letters in the same order."""
    accented, plain = [], []
    for code in range(0xC0, 0x2000):
        letter, *marks = unicodedata.normalize("NFD", chr(code))
        if marks and all(unicodedata.category(m) == "Mn" for m in marks):
            accented.append(chr(code))
            plain.append(letter)
    return "".join(accented), "".join(plain)


ACCENTED, PLAIN = _accented_letters()


def tidy_name(name: Column) -> Column:
    """Lower case, without white space at the ends, and with single blanks inside."""
    return F.trim(F.regexp_replace(F.lower(name), r"[\s\u0085\p{Z}]+", " "))


def without_accents(text: Column) -> Column:
    """``text`` with accents and cedillas dropped, whether they are part of a character or follow it."""
    return F.regexp_replace(F.translate(text, ACCENTED, PLAIN), r"\p{Mn}", "")
