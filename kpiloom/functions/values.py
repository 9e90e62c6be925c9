"""Parsing of loosely typed text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_number(c) -> Column:
    """The trimmed text as a double when it is a plain decimal number (optional sign,
    fraction and exponent), else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def number_or_zero(c) -> Column:
    return F.coalesce(plain_number(c), F.lit(0.0))


def iso_date_prefix(c) -> Column:
    """The date in the first ten characters when they form yyyy-MM-dd, else NULL."""
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(ISO_DAY), F.try_to_date(head, "yyyy-MM-dd"))


def money(c) -> Column:
    """A cell with ``$`` and thousands commas removed, as a double; NULL when empty
    or unparsable."""
    t = F.regexp_replace(F.trim(_col(c)), r"[$,]", "")
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def whole_number(c) -> Column:
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))
