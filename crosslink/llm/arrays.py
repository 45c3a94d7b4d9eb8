"""Array expressions that stay fast for hundreds of thousands of elements."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def before(values: Column, combine: Callable[[Column, Column], Column], start: Column) -> Column:
    """For each element what ``combine`` makes of ``start`` and all earlier elements.

    Elements are combined within blocks, and blocks with each other, so no result is copied for each element.
    """

    def within(v: Column) -> Column:
        last = F.greatest(F.lit(0), F.floor((F.size(v) - 1) / BLOCK)).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda b: F.aggregate(F.slice(v, b * BLOCK + 1, F.lit(BLOCK)), start, combine))
        heads = let(blocks, lambda made: F.transform(made, lambda _, b: F.aggregate(F.slice(made, F.lit(1), b), start, combine)))
        place = lambda i: F.slice(v, i - i % BLOCK + 1, i % BLOCK)
        return let(heads, lambda h: F.transform(v, lambda _, i: F.aggregate(place(i), F.get(h, F.floor(i / BLOCK).cast("int")), combine)))

    return let(values, within)
