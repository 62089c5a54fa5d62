"""Column expressions shared by the operators: rounding, rates, bins, cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Round the scaled double to ``digits`` decimals, halves to even (NumPy's rule)."""
    scale = float(10**digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def percent(num: str | Column, den: str | Column, digits: int = 2) -> Column:
    """100 * num / den rounded half-even; NULL when den is 0 or NULL."""
    ratio = F.try_divide(F.lit(100.0) * col_of(num).cast("double"), col_of(den).cast("double"))
    return F.when(col_of(den) != 0, round_half_even(ratio, digits))


def finite_or_zero(c: str | Column) -> Column:
    """Cast to double and turn NULL, NaN and +-infinity into 0."""
    d = col_of(c).cast("double")
    return F.when(d.isNull() | F.isnan(d) | (F.abs(d) == F.lit(INF)), F.lit(0.0)).otherwise(d)


def hashed_share(*columns: str | Column) -> Column:
    """A number from 0 to 1 that depends on the columns' values alone, for sampling at any rate."""
    return F.xxhash64(*columns).cast("double") / F.lit(2.0**64) + F.lit(0.5)


def left_closed_bin(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> tuple[Column, Column]:
    """Ordinal (1-based) and label of the left-closed, right-open bin holding ``c``.

    ``edges`` has one more entry than ``labels``; an infinite last edge leaves the
    top bin open.  Values outside, NULL or NaN get NULL for both.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("edges must have exactly one more entry than labels")
    v = col_of(c)
    ordinal = label = None
    for i in range(len(labels) - 1, -1, -1):
        lo, hi = float(edges[i]), float(edges[i + 1])
        cond = v >= F.lit(lo)
        if hi != INF:
            cond = cond & (v < F.lit(hi))
        cond = cond & ~F.isnan(v.cast("double"))
        if ordinal is None:
            ordinal, label = F.when(cond, F.lit(i + 1)), F.when(cond, F.lit(labels[i]))
        else:
            ordinal, label = ordinal.when(cond, F.lit(i + 1)), label.when(cond, F.lit(labels[i]))
    return ordinal.cast("int"), label


def exact_money_sum(c: str | Column, scale: int = 2) -> Column:
    """Sum of a money column in decimal, so the result does not depend on row order."""
    return F.sum(col_of(c).cast(f"decimal(20,{scale})"))


# Largest dictionary (distinct labels or items) joined by broadcast.
MAX_BROADCAST_ROWS = 100_000


def join_dictionary(facts, dictionary, key: str, how: str = "inner", max_rows: int = MAX_BROADCAST_ROWS):
    """Join a fact table to a small dictionary on ``key``.

    The dictionary is counted first; within ``max_rows`` it is broadcast, so
    the facts are not shuffled and a hot key cannot load one task.  Beyond
    that it is joined normally, and adaptive execution splits skewed keys.
    """
    if dictionary.count() <= max_rows:
        dictionary = F.broadcast(dictionary)
    return facts.join(dictionary, key, how)
