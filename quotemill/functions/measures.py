"""Predicates and conversions for the three measure columns and symbols.

Spark orders NaN above every number, so ``x > 0`` is true for NaN; every
"positive number" test therefore excludes NaN explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c) -> Column:
    """Neither NULL nor NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def is_positive(c) -> Column:
    x = _col(c)
    return is_number(x) & (x > 0)


def nan_to_null(c) -> Column:
    x = _col(c)
    return F.when(~F.isnan(x), x)


def strip_space(c) -> Column:
    """Remove surrounding Unicode white space (not only ASCII blanks)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def clean_symbol(c) -> Column:
    """Symbol with surrounding white space removed and lower-cased."""
    return F.lower(strip_space(c))


def is_unclean_symbol(c) -> Column:
    """True when a symbol differs from its trimmed lower-case form."""
    x = _col(c)
    return x.isNotNull() & (x != clean_symbol(x))
