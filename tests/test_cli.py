"""The command-line launcher lists every query and writes a result."""

from __future__ import annotations

from shoplens.__main__ import available, main


def test_every_folder_query_is_available():
    names = available()
    for name in ("clean_weblogs", "customer_360", "batch_run", "live_ingest", "report_live_sentiment",
                 "stream_landing", "daily_category_sales"):
        assert name in names
    assert "run_live_ingest" not in names


def test_writes_a_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "sales")
    assert main(["sales_by_category", sf0001, "--out", out, "--format", "csv"]) == 0
    assert spark.read.option("header", "true").csv(out).count() > 0


def test_list_describes_every_query(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(available())
    assert all(len(line.split(None, 1)) == 2 for line in lines)
