"""Percentage-change conventions between a current and a previous value.

Four conventions are in use across the product:

* ``abs_base``: (c - p) / |p| x 100, 2 decimals; p = 0 gives 100 when c > 0, else 0.
* ``zero_base``: (c - p) / p x 100, unrounded; p = 0 gives 0.
* ``hundred``: (c - p) / p x 100, 2 decimals; p = 0 gives 100 when c > 0, else 0.
* ``strict``: (c - p) / p x 100, unrounded; NULL when either side is 0 or NULL.

All are null-safe, never divide by zero and round half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def abs_base(cur, prev) -> Column:
    c, p = _col(cur), _col(prev)
    return F.when(p == 0, F.when(c > 0, F.lit(100.0)).otherwise(F.lit(0.0))).otherwise(
        F.round(F.try_divide(c - p, F.abs(p)) * 100.0, 2)
    )


def zero_base(cur, prev) -> Column:
    c, p = _col(cur), _col(prev)
    return F.when(p == 0, F.lit(0.0)).otherwise(F.try_divide(c - p, p) * 100.0)


def hundred(cur, prev) -> Column:
    c, p = _col(cur), _col(prev)
    return F.when(p == 0, F.when(c > 0, F.lit(100.0)).otherwise(F.lit(0.0))).otherwise(
        F.round(F.try_divide(c - p, p) * 100.0, 2)
    )


def strict(cur, prev) -> Column:
    c, p = _col(cur), _col(prev)
    return F.when((c == 0) | (p == 0), F.lit(None).cast("double")).otherwise(F.try_divide(c - p, p) * 100.0)


def strict_change(cur, prev) -> Column:
    """c - p, NULL when either side is 0 or NULL."""
    c, p = _col(cur), _col(prev)
    return F.when((c == 0) | (p == 0), F.lit(None).cast("double")).otherwise(c - p)


def direction(delta, up: str = "up", down: str = "down", flat: str = "stable") -> Column:
    """Sign of a change as a word; NULL or zero is ``flat``."""
    d = _col(delta)
    return F.when(d > 0, F.lit(up)).when(d < 0, F.lit(down)).otherwise(F.lit(flat))


CONVENTIONS = {"abs_base": abs_base, "zero_base": zero_base, "hundred": hundred, "strict": strict}
