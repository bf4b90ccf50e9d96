"""The command-line runner lists every job and runs one over a table folder."""

from __future__ import annotations

from conftest import data_dir
from orderlens.__main__ import available_jobs, main


def test_every_job_module_is_listed():
    jobs = available_jobs()
    for name in ("etl_daily_refresh", "regional_performance", "rfm_segmentation", "keyed_sales_forecast",
                 "delay_model_evaluation", "streaming_regional_kpis", "customer_order_gaps"):
        assert name in jobs
    assert len(jobs) >= 80


def test_list_command(capsys):
    assert main(["list"]) == 0
    assert "annual_kpis" in capsys.readouterr().out


def test_run_command_saves_result(spark, tmp_path):
    target = str(tmp_path / "annual.parquet")
    assert main(["run", "annual_kpis", "--tables", data_dir("sf0.001"), "--save", target]) == 0
    assert spark.read.parquet(target).count() > 0
