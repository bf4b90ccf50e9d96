"""The list of delayed lines is kept from a few columns of the changes."""

from orderlens.streaming.line_store import CHANGES, delayed_from_changes


def test_delayed_lines_group_only_the_columns_that_they_report(spark):
    plan = delayed_from_changes(spark.createDataFrame([], CHANGES))._jdf.queryExecution().analyzed().toString()
    grouped = next(line for line in plan.splitlines() if "Aggregate" in line)
    assert "row_id" in grouped and "product_name" not in grouped
