"""Every job that has reference SQL must return the same rows as DuckDB over the same tables.

Run on the smallest scale factor and on the deliberately dirty copy (nulls,
repeated rows, repeated keys with differing values).
"""

from __future__ import annotations

import importlib
import os

import pytest

from conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

MODULES = {
    "explore": "orderlens.plans.explore",
    "kpi": "orderlens.plans.kpi",
    "warehouse": "orderlens.plans.warehouse",
    "rfm": "orderlens.plans.rfm",
    "delay": "orderlens.plans.delay",
    "forecast": "orderlens.plans.forecast",
    "customers": "orderlens.plans.customers",
    "publishing": "orderlens.plans.publishing",
    "streaming": "orderlens.streaming.jobs",
}


def _cases():
    out = []
    for short, path in MODULES.items():
        mod = importlib.import_module(path)
        for name in dir(mod):
            if name.endswith("_SQL") and hasattr(mod, name[:-4].lower()):
                out.append((short, name[:-4].lower()))
    return sorted(out)


CASES = _cases()


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job", CASES, ids=[f"{m}.{j}" for m, j in CASES])
def test_job_matches_reference_sql(spark, tmp_path, sf, module, job):
    mod = importlib.import_module(MODULES[module])
    fn = getattr(mod, job)
    kwargs = {}
    if "out" in fn.__code__.co_varnames[: fn.__code__.co_argcount]:
        kwargs["out"] = str(tmp_path / "out")
    df = fn(spark, data_dir(sf), **kwargs)
    sql = getattr(mod, job.upper() + "_SQL")
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(sf), sql))


def test_reference_sql_present_for_most_jobs():
    assert len(CASES) >= 55
    assert os.environ.get("TEST_DATA_DIR")
