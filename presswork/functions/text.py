"""Text expressions: missing-value markers, substring tests, name folding."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The cell values that pandas' CSV reader treats as missing by default.
MISSING_MARKERS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_marker(c: Column | str) -> Column:
    """NULL when the whole cell is a missing-value marker (case-sensitive); otherwise unchanged."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_MARKERS), c)


def contains_any(c: Column | str, terms: list[str], case_sensitive: bool = True) -> Column:
    """True when the text contains any of ``terms`` as a plain substring; NULL text gives NULL."""
    c = _col(c)
    if not case_sensitive:
        # The capital dotted I is one letter in lower case too; Spark would make it two.
        c = F.lower(F.replace(c, F.lit("\u0130"), F.lit("i")))
        terms = [t.lower() for t in terms]
    out = None
    for t in terms:
        test = c.contains(t)
        out = test if out is None else (out | test)
    return out


def drop_last_char(c: Column | str) -> Column:
    """The text without its final character, whatever that character is."""
    c = _col(c)
    return F.when(F.length(c) > 0, F.left(c, F.length(c) - 1)).otherwise(c)


def _accent_table() -> tuple[str, str]:
    """``translate`` arguments that strip accents from Basic Multilingual Plane text.

    Built by rule from the Unicode database: a character whose canonical
    decomposition (NFD) is one base letter plus combining marks maps to that
    letter, and combining marks themselves are deleted (``translate`` drops
    characters that have no replacement). Characters that decompose into
    several base characters are left as they are.
    """
    src, dst, drop = [], [], []
    for cp in range(0x80, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if unicodedata.combining(ch):
            drop.append(ch)
            continue
        base = "".join(x for x in unicodedata.normalize("NFD", ch) if not unicodedata.combining(x))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src) + "".join(drop), "".join(dst)


_ACCENTS_FROM, _ACCENTS_TO = _accent_table()


def fold_name(c: Column | str) -> Column:
    """Lower-cased, accents removed, trailing spaces cut: the key for insensitive name matching.

    Equivalent to lower-casing, decomposing (NFD), dropping combining marks
    and trimming trailing spaces, computed inside the JVM with ``translate``.
    """
    return F.rtrim(F.translate(F.lower(_col(c)), _ACCENTS_FROM, _ACCENTS_TO))
