"""Fixed schemas and column rules of the order-line data model.

The raw extract is read with an explicit schema (never inferred), so a
postal code such as ``05401`` stays text and a malformed file fails loudly
instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 4)

# The 18 columns of the staged extract, in file order.  Everything is text
# except the line id and the sales amount; dates arrive as day-first text.
EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("ship_date", T.StringType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("sales", MONEY),
    ]
)

EXTRACT_COLUMNS = [f.name for f in EXTRACT_SCHEMA.fields]
TEXT_COLUMNS = [f.name for f in EXTRACT_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
DATE_COLUMNS = ["order_date", "ship_date"]

# Header names of the CSV export of the extract (source system spelling).
CSV_HEADERS = [
    "Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID",
    "Customer Name", "Segment", "Country", "City", "State", "Postal Code", "Region",
    "Product ID", "Category", "Sub-Category", "Product Name", "Sales",
]

# Typed clean lines: the extract with real dates.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.DateType() if f.name in DATE_COLUMNS else f.dataType)
        for f in EXTRACT_SCHEMA.fields
    ]
)

# Narrow fact table of the star schema.
FACT_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode",
    "customer_id", "product_id", "sales", "delivery_days", "is_delayed",
]

CUSTOMER_COLUMNS = [
    "customer_id", "customer_name", "segment", "country", "city", "state",
    "postal_code", "region",
]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "sub_category"]

# Six derived fields the daily refresh adds to each clean line.
DERIVED_COLUMNS = [
    "delivery_days", "is_delayed", "order_year", "order_month", "order_quarter", "revenue_band",
]

# Length limits (characters) of the staged extract's text columns.
EXTRACT_LENGTH_LIMITS = {
    "order_id": 20, "order_date": 20, "ship_date": 20, "ship_mode": 30,
    "customer_id": 20, "customer_name": 50, "segment": 30, "country": 50,
    "city": 30, "state": 50, "postal_code": 10, "region": 20, "product_id": 30,
    "category": 30, "sub_category": 30, "product_name": 200,
}

# Length limits (characters) of the warehouse star tables.
STAR_LENGTH_LIMITS = {
    "customer_id": 20, "customer_name": 50, "segment": 20, "country": 50,
    "city": 30, "state": 50, "postal_code": 10, "region": 20, "product_id": 30,
    "product_name": 200, "category": 30, "sub_category": 30, "order_id": 20,
    "ship_mode": 20,
}

# Default postal code for lines that carry none.
DEFAULT_POSTAL_CODE = "00000"

# A line ships late when it takes strictly more than this many days.
DELAY_THRESHOLD_DAYS = 5
