import pytest

from tests.helpers import rows
from touchline.cli import main
from touchline.sources.tables import DELETE_REQUESTS_SCHEMA


def run(*args) -> int:
    return main(list(map(str, args)))


def test_cli_commands_on_sample_tables(spark, sample_tables, tmp_path, capsys):
    assert run("clone", tmp_path / "store", sample_tables) == 0
    assert run("audit", tmp_path / "store") == 1
    assert run("list") == 0
    assert "top_teams: " in capsys.readouterr().out
    assert run("query", "fact_counts", sample_tables, "--output", tmp_path / "out") == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2
