"""Column-level helpers: cleansing, calendar, bands and exact rounding."""

from orderlens.functions.columns import (
    day_first_date,
    delivery_days,
    growth_pct,
    is_delayed,
    exact_ratio,
    int_mean_rounded,
    mean_rounded,
    pct_of_amounts,
    pct_of_counts,
    postal_or_default,
    quarter_label,
    revenue_band,
    round_to,
    title_case,
    trim_blank,
)

__all__ = [
    "day_first_date",
    "delivery_days",
    "growth_pct",
    "is_delayed",
    "exact_ratio",
    "int_mean_rounded",
    "mean_rounded",
    "pct_of_amounts",
    "pct_of_counts",
    "postal_or_default",
    "quarter_label",
    "revenue_band",
    "round_to",
    "title_case",
    "trim_blank",
]
