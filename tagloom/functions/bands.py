"""Rule chains: map a value to a code or label with an ordered list of conditions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Sequence[tuple[Column, object]]) -> Column:
    """``CASE WHEN c1 THEN v1 WHEN c2 THEN v2 ... END``; no match gives NULL."""
    expr = None
    for cond, value in rules:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def lower_bound_bands(value: Column, bands: Sequence[tuple[float | None, object]]) -> Column:
    """Bands given as (lower bound, label) in ascending order, each ``[lo, next lo)``.

    The first band may have ``None`` as its lower bound (everything below the
    next bound). NULL values get NULL.
    """
    rules = []
    for lo, label in reversed(list(bands)):
        cond = F.lit(True) if lo is None else value >= F.lit(lo)
        rules.append((value.isNotNull() & cond, label))
    return first_match(rules)
