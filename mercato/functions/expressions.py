"""Column expressions shared by the analyses.

All arithmetic stays in decimals so that rounding is exact and half away from zero:
Spark's `round` on a decimal rounds HALF_UP, and a decimal quotient keeps enough places
(14 or more) that rounding it to 2 places never rounds twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

DELIVERED = "delivered"
SECONDS_PER_DAY = 86400
UNCATEGORISED = "Uncategorised"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_delivered(status: str | Column = "order_status") -> Column:
    """Status is exactly 'delivered': case and blanks count."""
    return col(status) == F.lit(DELIVERED)


def is_arrived() -> Column:
    """Delivered, with a customer delivery date."""
    return is_delivered() & F.col("order_delivered_customer_date").isNotNull()


def is_late(delivered: str = "order_delivered_customer_date",
            estimate: str = "order_estimated_delivery_date") -> Column:
    """Delivered strictly after the estimate; NULL when either side is NULL."""
    return F.col(delivered) > F.col(estimate)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Exact seconds from `start` to `end` (microsecond precision), as decimal(18,6).

    Subtracting two timestamps without time zone gives a day-time interval that does not
    depend on the session time zone, so daylight-saving changes never add or drop an hour.
    """
    return (col(end) - col(start)).cast(DecimalType(18, 6))


def month_of(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(col(ts).cast("date"), "month")


def month_index(d: str | Column) -> Column:
    """Calendar month counter (year * 12 + month), for whole-month differences."""
    return F.year(col(d)) * 12 + F.month(col(d))


def as_decimal(c: str | Column, precision: int, scale: int) -> Column:
    return col(c).cast(DecimalType(precision, scale))


def ratio(n: str | Column, d: str | Column, places: int = 2) -> Column:
    """`round(n / d, places)` half away from zero, as decimal(38, places); NULL if d is 0 or NULL."""
    q = F.try_divide(as_decimal(n, 24, 2), as_decimal(d, 20, 2))
    return F.round(q, places).cast(DecimalType(38, places))


def percent(n: str | Column, d: str | Column, places: int = 2) -> Column:
    """`100 * n / d` rounded half away from zero; NULL when d is 0 or NULL."""
    q = F.try_divide(as_decimal(n, 22, 2) * F.lit(100), as_decimal(d, 20, 2))
    return F.round(q, places).cast(DecimalType(38, places))


def mean_days(total_seconds: str | Column, count: str | Column) -> Column:
    """Mean of fractional days, given a sum of seconds and a count, rounded to 2 places."""
    q = F.try_divide(as_decimal(total_seconds, 28, 6), as_decimal(col(count) * F.lit(SECONDS_PER_DAY), 20, 0))
    return F.round(q, 2).cast(DecimalType(38, 2))


def money(c: str | Column, places: int = 2) -> Column:
    """A money value rounded half away from zero, as decimal(38, places)."""
    return F.round(col(c), places).cast(DecimalType(38, places))


def count_when(cond: Column) -> Column:
    """Conditional count written as a sum of 1 or 0: NULL over no rows, never NULL otherwise."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def category(english: str = "product_category_name_english",
             source: str = "product_category_name") -> Column:
    """English category name, else the source-language name, else 'Uncategorised'."""
    return F.coalesce(F.col(english), F.col(source), F.lit(UNCATEGORISED))


def first_match(cases: list[tuple[Column, str]], otherwise: str) -> Column:
    """Searched CASE: the label of the first condition that holds, else `otherwise`."""
    expr = None
    for cond, label in cases:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)


def to_month(value: str) -> Column:
    """A month literal from 'YYYY-MM-DD' (any day of the month)."""
    return F.trunc(F.to_date(F.lit(value)), "month")
