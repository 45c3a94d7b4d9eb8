"""Feed order of listing event ids: numeric ids largest first, then other ids by binary order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"^-?[0-9]+\z"


def numeric_id(id_col: Column | str) -> Column:
    """The id as bigint when it is a decimal integer that fits 64 bits, else null."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.when(c.rlike(_DECIMAL), c.try_cast("bigint"))


def feed_order_columns(id_col: Column | str) -> list[Column]:
    """Three ascending, non-null sort columns that put ids in feed order.

    ``bitwise_not`` reverses numeric order without the overflow of negation.
    """
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    num = numeric_id(c)
    return [
        F.when(num.isNull(), F.lit(1)).otherwise(F.lit(0)).alias("_t0"),
        F.coalesce(F.bitwise_not(num), F.lit(0).cast("bigint")).alias("_t1"),
        c.alias("_t2"),
    ]


def feed_order_key(id_col: Column | str) -> Column:
    """A struct whose ascending order is feed order (usable in min_by / orderBy)."""
    return F.struct(*feed_order_columns(id_col))
