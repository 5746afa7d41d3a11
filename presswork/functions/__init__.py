"""Column expressions shared by the jobs. All run inside the JVM except ``fold_name``."""

from presswork.functions.dates import iso_z_text, month_label, parse_iso_utc, previous_month_range, pub_day
from presswork.functions.keys import author_key
from presswork.functions.text import (
    MISSING_MARKERS,
    contains_any,
    drop_last_char,
    fold_name,
    null_if_marker,
)

__all__ = [
    "MISSING_MARKERS", "author_key", "contains_any", "drop_last_char",
    "fold_name", "iso_z_text", "month_label", "null_if_marker", "parse_iso_utc",
    "previous_month_range", "pub_day",
]
