"""Waterfall allocation of an amount across ordered, capped causes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, least, lit

from nearstock.functions.columns import ColumnOrName

UNLIMITED = float("inf")


def allocate_with_caps(
    df: DataFrame, amount_col: str, caps: Mapping[str, ColumnOrName], rest: str
) -> DataFrame:
    """Allocate ``amount_col`` to one column per entry of ``caps``, in order, with the remainder in column ``rest``.

    Each cause is allocated the smaller of its cap and the remaining amount. A null cap or amount counts as 0,
    :data:`UNLIMITED` allocates the entire remainder, and a negative cap increases the amount available to
    later causes. Rows are independent, and the new columns always sum to ``amount_col``.

    The remainder is projected to a column after every stage; inlining it would double the expression each time.
    """
    remaining = coalesce(amount_col, lit(0))
    for cause, cap in caps.items():
        allocated = least(remaining, coalesce(cap, lit(0)))
        df = df.withColumns({cause: allocated, rest: remaining - allocated})
        remaining = col(rest)
    return df
