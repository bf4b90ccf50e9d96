"""Only rows whose row_id comes more than once are compared with each other; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from orderlens.operators import cleanse
from orderlens.operators.quality import duplicate_line_report
from orderlens.schema import EXTRACT_COLUMNS, EXTRACT_SCHEMA


def _rows(spark):
    def line(row_id, city="Ulm", date="3/1/2017"):
        return (row_id, "US-1", date, "9/1/2017", "First Class", "AB-1", "Ann", "consumer", "X", city, "Y", "01234", "West", "P-1",
                "Technology", "Phones", "Phone", 5)

    rows = [line(1), line(2, "Bonn"), line(2, "Aachen"), line(2, "Aachen"), line(3, date="31/02/2017"), line(None), line(None), line(4), line(4, date="")]
    return spark.createDataFrame(rows, "row_id long, " + ", ".join(f"{c} string" for c in EXTRACT_COLUMNS[1:-1]) + ", sales int").select(
        [F.col(f.name).cast(f.dataType) for f in EXTRACT_SCHEMA])


@pytest.mark.parametrize("sent", [0, 100])
def test_copies_are_found_whether_few_or_many_row_ids_repeat(spark, monkeypatch, sent):
    monkeypatch.setattr(cleanse, "SENT_IDS", sent)
    raw = _rows(spark)
    alone, _ = cleanse.split_copies(raw)
    assert sorted(str(r.row_id) for r in alone.collect()) == (["1", "3", "None", "None"] if sent else [])
    assert sorted((r.row_id, r.city) for r in cleanse.clean_lines(raw).collect()) == [(1, "Ulm"), (2, "Aachen"), (4, "Ulm")]
    dropped = sorted((str(r.row_id), r.city, r.reason, r.copies) for r in cleanse.quarantine(raw).collect())
    unreadable = "order_date is null or unreadable"
    assert dropped == [("2", "Aachen", "duplicate row_id", 1), ("2", "Bonn", "duplicate row_id", 1), ("3", "Ulm", unreadable, 1),
                       ("4", "Ulm", unreadable, 1), ("None", "Ulm", "row_id is null", 2)]
    assert sorted(map(tuple, duplicate_line_report(raw).collect())) == [(2, 3, 2, 2), (4, 2, 2, 2)]
