"""orderlens: order-line sales analytics on Spark DataFrames.

Cleanses raw order extracts, builds and validates a star schema, computes
revenue, customer, product and delivery KPIs, segments customers by RFM,
forecasts monthly sales for many series in parallel, and trains delivery
delay models with MLlib.
"""

__version__ = "0.1.0"
