"""Column expressions used across the jobs.

Everything here is a plain ``pyspark.sql.functions`` expression, so it runs
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.schemas import MONEY, TOTAL


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_value(quantity: str | Column = "quantity",
               unit_price: str | Column = "unit_price") -> Column:
    """Quantity times the price charged on the line, exact in decimal."""
    return col(quantity) * col(unit_price)


def total(c: Column) -> Column:
    """A money sum or product as ``decimal(38,2)``."""
    return c.cast(TOTAL)


def money(c: Column) -> Column:
    return c.cast(MONEY)


def clean_text(c: str | Column) -> Column:
    """Trimmed and lower-cased spelling of a reference value."""
    return F.lower(F.trim(col(c)))


def method_key(c: str | Column = "payment_method") -> Column:
    """Payment method spelling merged: trimmed, lower-cased, inner spaces as
    underscores (``' Credit Card'`` becomes ``credit_card``)."""
    return F.replace(clean_text(c), F.lit(" "), F.lit("_"))


def money_text(c: str | Column) -> Column:
    """Dollar text with two decimals and no thousands separator
    (``$1234.50``, ``$-12.50``); null stays null."""
    return F.concat(F.lit("$"), col(c).cast(MONEY).cast("string"))


def total_text(c: str | Column) -> Column:
    """Dollar text of a ``decimal(38,2)`` total."""
    return F.concat(F.lit("$"), col(c).cast(TOTAL).cast("string"))


def timestamp_text(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a timestamp without time zone, the same in
    every session time zone."""
    return F.substring(col(c).cast("string"), 1, 19)


def month_of(c: str | Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(col(c)), "MM")


def day_of(c: str | Column) -> Column:
    return F.to_date(col(c))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Exact difference of two timestamps in days, as a double."""
    micros = F.timestamp_diff("MICROSECOND", col(earlier), col(later))
    return micros / F.lit(86_400_000_000.0)


def replace_first_underscore(c: str | Column) -> Column:
    """Only the first ``_`` becomes a space, as the dashboard displays it."""
    return F.regexp_replace(col(c), r"^([^_]*)_", "$1 ")


def contains_ci(c: str | Column, term: str) -> Column:
    """Case-insensitive literal substring test; null never matches."""
    return F.lower(col(c)).contains(F.lower(F.lit(term)))


def zero_money() -> Column:
    """0.00 as ``decimal(38,2)``, for sums over nothing."""
    return F.lit(0).cast(TOTAL)


def zero_count() -> Column:
    return F.lit(0).cast("bigint")
