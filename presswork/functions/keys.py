"""Deterministic keys built from natural keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def author_key(first: Column | str, middle: Column | str, last: Column | str) -> Column:
    """An opaque, deterministic author id for a name triple.

    The triple is serialised as a JSON array before hashing, so NULL and ''
    differ and text cannot shift between parts ('Ana María' + NULL is not
    'Ana' + 'María'); ``concat_ws`` would merge such triples.
    """
    return F.sha2(F.to_json(F.array(F.col(first) if isinstance(first, str) else first,
                                    F.col(middle) if isinstance(middle, str) else middle,
                                    F.col(last) if isinstance(last, str) else last)), 256)
