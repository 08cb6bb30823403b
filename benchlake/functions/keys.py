"""Business-key helpers: null-safe comparison and 64-bit ids."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_id(*cols: str | Column) -> Column:
    """A 64-bit id that depends only on the given key values.

    Each value is hashed together with a marker of whether it is NULL, so a NULL
    never hashes like a text and (a, NULL) differs from (NULL, a).
    """
    parts: list[Column] = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.extend([col.isNull(), col])
    return F.xxhash64(*parts)


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Join condition equating the named columns, with NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def all_of(conditions: Sequence[Column]) -> Column:
    """SQL AND of the conditions, with three-valued logic."""
    return reduce(lambda a, b: a & b, conditions)
