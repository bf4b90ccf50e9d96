"""Replaced tables survive a run that stops at any moment."""

import pytest
from conftest import data_dir

from orderlens.plans.warehouse import dim_customers_insert_ignore, fact_orders_upsert
from orderlens.sources import sinks
from orderlens.sources.tables import read_table, table_path


class StoppedError(BaseException):
    """Stands for a killed process: no handler of ordinary errors sees it."""


class StoppingFiles:
    """A file system on which the process ends just before its n-th rename."""

    def __init__(self, fs, renames):
        self._fs, self._left = fs, renames

    def __getattr__(self, name):
        return getattr(self._fs, name)

    def rename(self, a, b):
        if not self._left:
            raise StoppedError
        self._left.pop()
        return self._fs.rename(a, b)


@pytest.mark.parametrize("done", [0, 1])
def test_a_stop_between_renames_loses_nothing(spark, tmp_path, monkeypatch, done):
    base = str(tmp_path)
    sinks.publish_table(spark.range(5), table_path(base, "numbers"))
    left, plain = [None] * done, sinks._fs
    with monkeypatch.context() as m:
        m.setattr(sinks, "_fs", lambda s, p: (StoppingFiles(plain(s, p)[0], left), plain(s, p)[1]))
        with pytest.raises(StoppedError):
            sinks.publish_table(read_table(spark, base, "numbers").union(spark.range(5, 7)), table_path(base, "numbers"))
    assert read_table(spark, base, "numbers").count() == 5
    sinks.publish_table(read_table(spark, base, "numbers").union(spark.range(5, 7)), table_path(base, "numbers"))
    assert sorted(r.id for r in read_table(spark, base, "numbers").collect()) == list(range(7))


@pytest.mark.parametrize(("job", "table"), [(fact_orders_upsert, "fact_orders"), (dim_customers_insert_ignore, "dim_customers")])
def test_merges_in_place_rerun_after_a_stop(spark, tmp_path, job, table):
    base = str(tmp_path)
    for name in ("order_extract", "fact_orders", "dim_customers", "dim_products"):
        sinks.publish_table(read_table(spark, data_dir("sf0.001"), name), table_path(base, name))
    expected = sorted(map(str, job(spark, base, str(tmp_path / "elsewhere")).collect()))
    (tmp_path / f"{table}.parquet").rename(tmp_path / f"{table}.parquet{sinks.RETIRED}stopped")
    assert sorted(map(str, job(spark, base, base).collect())) == expected
