"""CSV exports come in files of bounded size."""

from orderlens.sources.sinks import export_csv


def test_exported_files_have_a_bounded_number_of_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("orderlens.sources.sinks.CSV_FILE_ROWS", 10)
    path = export_csv(spark.range(0, 25, 1, 1), str(tmp_path / "numbers"))
    sizes = [len(f.read_text().splitlines()) - 1 for f in (tmp_path / "numbers").glob("part-*")]
    assert path and sorted(sizes) == [5, 10, 10]
