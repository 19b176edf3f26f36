"""Tests for the command-line interface."""

import pytest

from tests.support import rows, make_transfer
from wireloom import cli
from wireloom.catalog import JOBS


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_prints_or_saves_result(spark, data, out, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda *args: spark)
    command = [
        "top_counterparties",
        "--data",
        data.add(transfers=[make_transfer("A", "payee")]),
    ]
    cli.main(command)
    assert "payee" in capsys.readouterr().out
    cli.main([*command, "--save", out])
    assert rows(spark.read.parquet(out), "to_account", "share") == [("payee", 1.0)]
