"""The command line runs one job and writes its result."""

import pytest

from pricepanel.__main__ import job_names, main


def test_cli_writes_job_result(spark, sf_dir, tmp_path, capsys):
    assert main(["--list"]) == 0
    assert "price_report_by_tags" in capsys.readouterr().out.split()
    out = str(tmp_path / "lists")
    assert main(["item_tag_lists", "--tables", sf_dir, "--out", out, "--format", "csv"]) == 0
    back = spark.read.option("header", "true").csv(out)
    assert back.columns == ["item_id", "tags"] and back.count() > 0
    assert "store_groups" in job_names()


def test_cli_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["no_such_job", "--tables", "x", "--out", "y"])
