"""Metric and display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_metric_name(c) -> Column:
    """Lower-case; each run of white space, dots, hyphens and underscores becomes one
    underscore; leading and trailing underscores are removed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(F.lower(col), r"[\s.\-_]+", "_"), r"^_+|_+$", "")


def display_name(c) -> Column:
    """Underscores become spaces; a letter that starts the text or follows a non-letter
    is upper-cased, every other letter lower-cased (like Python's ``str.title``)."""
    col = F.col(c) if isinstance(c, str) else c
    spaced = F.lower(F.regexp_replace(col, "_", " "))
    # Split into runs of letters and non-letters, capitalise each letter run.
    parts = F.regexp_extract_all(spaced, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.array_join(
        F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        "",
    )
