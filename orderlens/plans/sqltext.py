"""Reference SQL building blocks (DuckDB dialect) for checking the Spark jobs.

The views are named after the tables (``order_extract``, ``fact_orders``,
``dim_customers``, ``dim_products``, ``lineitem``, ``orders``, ``customer``).
Each job module keeps its own reference query beside its code; this module
holds the shared pieces: the clean-lines CTE and exact rounding expressions.
"""

from __future__ import annotations

_WS = "' ' || chr(9)"
_DATE_RE = "'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'"


def trim_sql(c: str) -> str:
    """Spaces and tabs stripped from both ends."""
    return f"trim({c}, {_WS})"


def _date(c: str) -> str:
    t = trim_sql(c)
    return f"CASE WHEN regexp_full_match({t}, {_DATE_RE}) THEN try_strptime({t}, '%d/%m/%Y')::DATE END"


def title_sql(c: str) -> str:
    """Lower-cased, then the first letter of each space-separated word upper-cased."""
    return f"array_to_string(list_transform(string_split(lower({trim_sql(c)}), ' '), lambda w: upper(w[1]) || w[2:]), ' ')"


_TEXT = [
    "order_id", "ship_mode", "customer_id", "customer_name", "country", "city", "state",
    "postal_code", "region", "product_id", "category", "sub_category", "product_name",
]
_ORDER = [
    "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment",
    "country", "city", "state", "postal_code", "region", "product_id", "category", "sub_category",
    "product_name", "sales",
]


def _norm_select() -> str:
    cols = {
        "row_id": "row_id",
        "order_date": _date("order_date"),
        "ship_date": _date("ship_date"),
        "segment": title_sql("segment"),
        "sales": "sales",
    }
    for c in _TEXT:
        cols[c] = trim_sql(c)
    order = ["row_id"] + _ORDER
    return ",\n    ".join(f"{cols[c]} AS {c}" for c in order)


# Clean lines of the extract: trimmed text, title-cased segment, day-first
# dates, required fields present, one line per row_id (smallest by all
# columns in file order, NULLs first).
CLEAN_LINES_CTE = f"""
norm_lines AS (
  SELECT
    {_norm_select()}
  FROM order_extract
),
clean_lines AS (
  SELECT * FROM norm_lines
  WHERE row_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND sales IS NOT NULL AND order_date IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY row_id ORDER BY {", ".join(c + " NULLS FIRST" for c in _ORDER)}) = 1
),
lines AS (
  SELECT *, (ship_date - order_date)::INT AS delivery_days,
         CASE WHEN (ship_date - order_date) > 5 THEN 1 ELSE 0 END AS is_delayed
  FROM clean_lines
)"""


def with_clean(body: str, *more_ctes: str) -> str:
    """A full query: the clean-lines CTE, optional extra CTEs, then the body."""
    ctes = ",\n".join([CLEAN_LINES_CTE.strip()] + [c.strip() for c in more_ctes])
    return f"WITH {ctes}\n{body.strip()}"


def pct_int(part: str, whole: str) -> str:
    """100 x part / whole rounded half-up to 1 decimal, for non-negative integers, exactly."""
    return f"(CASE WHEN ({whole}) <> 0 THEN floor((2000 * ({part})::HUGEINT + ({whole})) / (2 * ({whole})::HUGEINT)) / 10.0 END)::DOUBLE"


def growth_int(cur: str, prev: str, scale_digits: int = 0) -> str:
    """100 x (cur - prev) / prev rounded half away from zero to 1 decimal, exactly.

    ``cur`` and ``prev`` are decimals with ``scale_digits`` decimals; both are
    turned into integers first so the division is done in integer arithmetic.
    """
    m = 10 ** scale_digits
    c = f"(({cur}) * {m})::HUGEINT"
    p = f"(({prev}) * {m})::HUGEINT"
    num = f"abs({c} - {p})"
    den = f"abs({p})"
    mag = f"floor((2000 * {num} + {den}) / (2 * {den}))"
    sign = f"sign({c} - {p}) * sign({p})"
    return f"(CASE WHEN ({prev}) IS NULL OR ({prev}) = 0 THEN NULL ELSE {sign} * {mag} / 10.0 END)::DOUBLE"


def ratio_sql(num: str, den: str, scale: int, num_decimals: int = 0) -> str:
    """num / den rounded half away from zero to ``scale`` decimals, in exact integer arithmetic.

    ``num`` has ``num_decimals`` decimals (4 for money sums, 0 for counts);
    ``den`` is an integer.  Returns DOUBLE; NULL when den is 0.
    """
    a = 10 ** num_decimals
    n = f"(({num}) * {a})::HUGEINT"
    d = f"(({den}))::HUGEINT"
    mag = f"((2 * abs({n}) * {10 ** scale} + abs({d}) * {a}) // (2 * abs({d}) * {a}))"
    return f"(CASE WHEN ({den}) <> 0 THEN sign({n}) * sign({d}) * {mag} / {float(10 ** scale)} END)::DOUBLE"


def pct_money_sql(part: str, whole: str, scale: int = 1) -> str:
    """100 x part / whole for money sums (4 decimals), rounded half away from zero, exactly."""
    n = f"(({part}) * 10000)::HUGEINT"
    d = f"(({whole}) * 10000)::HUGEINT"
    mag = f"((2 * abs({n}) * {100 * 10 ** scale} + abs({d})) // (2 * abs({d})))"
    return f"(CASE WHEN ({whole}) <> 0 THEN sign({n}) * sign({d}) * {mag} / {float(10 ** scale)} END)::DOUBLE"
