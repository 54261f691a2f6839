"""Null-safe arithmetic for feature columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator in double; null when the denominator is 0 or null."""
    num = (F.col(numerator) if isinstance(numerator, str) else numerator).cast("double")
    den = (F.col(denominator) if isinstance(denominator, str) else denominator).cast("double")
    return num / F.when(den != 0, den)


def is_null_or_nan(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | F.isnan(c)
