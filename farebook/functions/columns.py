"""Column expressions shared by the operators.

All are built from `pyspark.sql.functions`, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebook.schema import (
    AGE_BANDS,
    FILL_VALUE,
    PURCHASE_CLASS_RULES,
    STATUS_APPROVED,
    STATUS_CANCELED,
    UNCLASSIFIED_BAND,
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filled(c: str | Column, fill: str = FILL_VALUE) -> Column:
    """The column as text, with NULL replaced by the fill value."""
    return F.coalesce(col_of(c).cast("string"), F.lit(fill))


def is_approved(status: str | Column = "sale_status", value: str = STATUS_APPROVED) -> Column:
    """True for an approved ticket row; exact, case-sensitive match. NULL status gives NULL."""
    return col_of(status) == F.lit(value)


def is_canceled(status: str | Column = "sale_status", value: str = STATUS_CANCELED) -> Column:
    """True for a cancellation row; exact, case-sensitive match. NULL status gives NULL."""
    return col_of(status) == F.lit(value)


def age_band(
    age: str | Column = "age",
    bands=AGE_BANDS,
    unclassified: str = UNCLASSIFIED_BAND,
) -> Column:
    """Age band of an integer age; bands are inclusive (label, low, high) with open ends as None."""
    a = col_of(age)
    expr = None
    for label, low, high in bands:
        conds = []
        if low is not None:
            conds.append(a >= F.lit(low))
        if high is not None:
            conds.append(a <= F.lit(high))
        cond = reduce(lambda x, y: x & y, conds)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(unclassified))


def net_status(approved: str | Column, canceled: str | Column) -> Column:
    """1 when approved plus (negative) cancelled tickets is above zero, else 0; NULL sums give 0."""
    return F.when((col_of(approved) + col_of(canceled)) > 0, F.lit(1)).otherwise(F.lit(0))


def purchase_class(
    total: str | Column = "total_purchases",
    status: str | Column = "net_status",
    first: str | Column = "is_first_purchase",
    rules=PURCHASE_CLASS_RULES,
) -> Column:
    """Label from the rule table; first matching rule wins and no rule matched gives NULL.

    Three-valued logic is intended: a NULL total, status or flag makes the rules that test it
    unknown, so such rows fall through to NULL unless a rule ignores that input.
    """
    t, s, f = col_of(total), col_of(status), col_of(first)
    expr = None
    for low, high, status_value, first_value, label in rules:
        cond = (t >= F.lit(low)) if high != low else (t == F.lit(low))
        if high is not None and high != low:
            cond = cond & (t <= F.lit(high))
        cond = cond & (s == F.lit(status_value))
        if first_value is True:
            cond = cond & f
        elif first_value is False:
            cond = cond & ~f
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


_SALE_ID_SHIFT = 9223372036854775808
_DATE_FACTOR = 10**20


def sale_order(sale_id: str | Column = "sale_id") -> Column:
    """The place of a sale id among others: a missing one comes before all."""
    return F.coalesce(col_of(sale_id), F.lit(-_SALE_ID_SHIFT))


def ticket_order_key(date: str | Column = "purchase_date", sale_id: str | Column = "sale_id") -> Column:
    """One fixed-width number ordering tickets like (NULL date first, date, sale id).

    NULL without a sale id; give it a `sale_order` where ids may be missing."""
    d = col_of(date)
    day = F.when(d.isNull(), F.lit(0)).otherwise(F.datediff(d, F.lit("0001-01-01").cast("date")) + 1)
    dec = "decimal(38,0)"
    return (
        day.cast(dec) * F.lit(str(_DATE_FACTOR)).cast(dec) + (col_of(sale_id).cast(dec) + F.lit(str(_SALE_ID_SHIFT)).cast(dec))
    ).cast(dec)


def without_sale_id(order_key: str | Column) -> Column:
    """Whether a `ticket_order_key` is that of a ticket without a sale id."""
    return col_of(order_key) % F.lit(str(_DATE_FACTOR)).cast("decimal(38,0)") == 0
