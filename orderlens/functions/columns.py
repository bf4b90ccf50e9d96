"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.schema import DEFAULT_POSTAL_CODE, DELAY_THRESHOLD_DAYS

# Day-first date text, with or without zero padding: 3/1/2017 or 03/01/2017.
DAY_FIRST_PATTERN = "d/M/yyyy"

# Revenue bands of a single line, highest first: (lower bound, label).
REVENUE_BANDS = (
    (1000, "High (>$1K)"),
    (200, "Medium ($200-$1K)"),
)
LOW_BAND = "Low (<$200)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters stripped from both ends of text values.
BLANKS = " \t"


def trim_blank(c: str | Column) -> Column:
    """Strip spaces and tabs from both ends (``trim`` alone leaves tabs)."""
    return F.btrim(col_of(c), F.lit(BLANKS))


def title_case(c: str | Column) -> Column:
    """Lower-case the text, then capitalise the first letter of each word."""
    return F.initcap(col_of(c))


def day_first_date(c: str | Column) -> Column:
    """Parse day-first text to a date; NULL when it is not a real calendar day."""
    plain = F.when(col_of(c).rlike(r"^[0-9]{1,2}/[0-9]{1,2}/"), col_of(c))  # the parser takes more leading zeros
    return F.try_to_date(plain, DAY_FIRST_PATTERN)


def postal_or_default(c: str | Column, default: str = DEFAULT_POSTAL_CODE) -> Column:
    """NULL or empty postal code becomes the default code."""
    return F.coalesce(F.nullif(col_of(c), F.lit("")), F.lit(default))


def delivery_days(order_date: str | Column = "order_date", ship_date: str | Column = "ship_date") -> Column:
    return F.datediff(col_of(ship_date), col_of(order_date)).cast("int")


def is_delayed(days: str | Column = "delivery_days", threshold: int = DELAY_THRESHOLD_DAYS) -> Column:
    """1 when delivery took strictly longer than the threshold, else 0 (unknown counts as 0)."""
    return F.when(col_of(days) > threshold, 1).otherwise(0).cast("int")


def quarter_label(d: str | Column) -> Column:
    return F.concat(F.lit("Q"), F.quarter(col_of(d)).cast("string"))


def revenue_band(sales: str | Column = "sales") -> Column:
    s = col_of(sales)
    expr = None
    for bound, label in REVENUE_BANDS:
        expr = F.when(s >= bound, label) if expr is None else expr.when(s >= bound, label)
    return expr.otherwise(LOW_BAND)


def round_to(c: str | Column, scale: int, dtype: str | None = None) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP) and optionally cast."""
    r = F.round(col_of(c), scale)
    return r.cast(dtype) if dtype else r


def exact_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a wide decimal, so a later ``round`` sees the exact tie digits.

    Integer operands become decimal(20,0); the quotient then keeps 18 decimals,
    far below the spacing 1/den of possible values, so rounding the result
    half-up matches rounding the true ratio.  NULL when den is 0.
    """
    n = col_of(num)
    d = col_of(den).cast("decimal(20,0)")
    return F.try_divide(n, F.nullif(d, F.lit(0).cast("decimal(20,0)")))


def pct_of_counts(part: str | Column, whole: str | Column, scale: int = 1) -> Column:
    """100 x part / whole for counts, rounded half-up, as double; NULL when whole is 0."""
    num = (col_of(part).cast("decimal(20,0)") * F.lit(100)).cast("decimal(23,0)")
    return F.round(exact_ratio(num, whole), scale).cast("double")


def pct_of_amounts(part: str | Column, whole: str | Column, scale: int = 1) -> Column:
    """100 x part / whole for money, rounded half-up, as double; NULL when whole is 0."""
    num = (col_of(part) * F.lit(100)).cast("decimal(24,4)")
    den = col_of(whole).cast("decimal(22,4)")
    ratio = F.try_divide(num, F.nullif(den, F.lit(0).cast("decimal(22,4)")))
    return F.round(ratio, scale).cast("double")


def mean_rounded(total: str | Column, count: str | Column, scale: int, dtype: str) -> Column:
    """total / count rounded half-up once (no intermediate float or short decimal)."""
    t = col_of(total)
    return F.round(exact_ratio(t, count), scale).cast(dtype)


def int_mean_rounded(total: str | Column, count: str | Column, scale: int = 1) -> Column:
    """Mean of an integer column from its sum and count, rounded half-up, as double."""
    return F.round(exact_ratio(col_of(total).cast("decimal(20,0)"), count), scale).cast("double")


def growth_pct(current: str | Column, previous: str | Column, scale: int = 1) -> Column:
    """100 x (current - previous) / previous, rounded half-up; NULL when previous is NULL or 0."""
    prev = col_of(previous).cast("decimal(24,4)")
    num = ((col_of(current).cast("decimal(24,4)") - prev) * F.lit(100)).cast("decimal(28,4)")
    ratio = F.try_divide(num, F.nullif(prev, F.lit(0).cast("decimal(24,4)")))
    return F.round(ratio, scale).cast("double")


