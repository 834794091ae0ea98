"""Comparing text whatever its case, accents and outer spaces."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@cache
def _accented() -> tuple[str, str]:
    """Every character that is one character plus combining marks, and those characters without their marks."""
    bare = {}
    for code in range(128, sys.maxunicode + 1):
        parts = unicodedata.normalize("NFD", chr(code))
        letters = [p for p in parts if not unicodedata.combining(p)]
        if len(parts) > len(letters) == 1:
            bare[chr(code)] = letters[0]
    return "".join(bare), "".join(bare.values())


def comparable(text: Column) -> Column:
    """``text`` in upper case, without accents and outer spaces; null if nothing is left."""
    plain = F.trim(F.upper(F.regexp_replace(F.translate(text, *_accented()), r"\p{M}", "")))
    return F.when(plain != "", plain)
