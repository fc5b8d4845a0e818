"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none is a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

FANNIE = 0
FREDDIE = 1


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_text_to_date(c: Column | str) -> Column:
    """``'MM/YYYY'`` (one-digit month allowed) as the first day of that month.

    NULL stays NULL. Malformed text is an input error under ANSI mode.
    """
    return F.to_date(col(c), "M/yyyy")


def yyyymm_to_date(c: Column | str) -> Column:
    """A ``YYYYMM`` integer (or digit text) as the first day of that month."""
    v = col(c).cast("int")
    return F.make_date(F.floor(v / 100).cast("int"), F.pmod(v, F.lit(100)), F.lit(1))


def blank_to_null(c: Column | str) -> Column:
    """Text with surrounding spaces removed; empty text becomes NULL."""
    t = F.trim(col(c))
    return F.when(t != "", t)


def digits_to_int(c: Column | str, what: str) -> Column:
    """Trimmed digit text as an integer; blank is NULL, anything else fails.

    Non-digit text raises an error that stops the job instead of silently
    turning into NULL.
    """
    t = blank_to_null(c)
    return (F.when(t.isNull(), F.lit(None).cast("int"))
            .when(t.rlike("^[0-9]+$"), t.cast("int"))
            .otherwise(F.raise_error(F.concat(F.lit(f"non-digit {what}: "), t)).cast("int")))


def code_to_int(c: Column | str) -> Column:
    """A zero-balance style code: trimmed text as an integer, blank is NULL."""
    return blank_to_null(c).cast("int")


def round_half_away(c: Column | str) -> Column:
    """Round a decimal half away from zero to an integer (32.5 -> 33)."""
    return F.round(col(c), 0).cast("int")


def bucketize(c: Column | str, width) -> Column:
    """floor(x / width) * width, in exact decimal arithmetic for decimal input.

    ``width`` may be an int or a decimal string such as ``"0.5"``; decimal
    widths keep the division exact, so 6.1 with width 0.1 stays in band 6.1.
    """
    x = col(c)
    if isinstance(width, int):
        return (F.floor(x / F.lit(width)) * F.lit(width)).cast("int")
    w = Decimal(str(width))
    scale = max(-w.as_tuple().exponent, 0)
    lit_w = F.lit(w).cast(f"decimal({scale + 6},{scale})")
    return F.floor(x / lit_w) * lit_w


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Sum of value x weight over the weight of rows whose value is not NULL.

    An aggregate expression; NULL when no row has a value.
    """
    v, w = col(value), col(weight)
    num = F.sum(v.cast("double") * w.cast("double"))
    den = F.sum(F.when(v.isNotNull(), w).cast("double"))
    return F.try_divide(num, den)


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL instead of an error when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def annualize(monthly_rate: Column | str) -> Column:
    """1 - (1 - x)^12: a monthly rate as an annual fraction. NULL in, NULL out."""
    return F.lit(1.0) - F.pow(F.lit(1.0) - col(monthly_rate), F.lit(12.0))


def cpr(monthly_rate: Column | str) -> Column:
    """100 x (1 - (1 - x)^12): a monthly rate as an annual percentage."""
    return F.lit(100.0) * annualize(monthly_rate)


CPR_SQL = ("CREATE OR REPLACE TEMPORARY FUNCTION cpr(monthly_rate DOUBLE) "
           "RETURNS DOUBLE RETURN 100 * (1 - pow(1 - monthly_rate, 12))")


def register_sql_functions(spark) -> None:
    """Register ``cpr`` as a SQL function of the session (no Python involved)."""
    spark.sql(CPR_SQL)


_INT_OFFSET = 1 << 31


def pack_date_int(date: Column | str, value: Column | str) -> Column:
    """(date, int) packed into one order-preserving long.

    Comparing packed values compares dates first, then values, so ``max``
    of the packed column gives the latest date's largest value. A fixed-width
    long keeps the aggregation hash-based instead of sort-based.
    """
    return (F.unix_date(col(date)).cast("long") * F.lit(1 << 32)
            + (col(value).cast("long") + F.lit(_INT_OFFSET)))


def unpack_int(packed: Column | str) -> Column:
    """The int value of a ``pack_date_int`` result."""
    return (F.pmod(col(packed), F.lit(1 << 32)) - F.lit(_INT_OFFSET)).cast("int")


def shift_months(c: Column | str, months: int) -> Column:
    return F.add_months(col(c), months)
