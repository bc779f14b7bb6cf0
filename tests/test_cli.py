"""The command line lists and runs queries."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

from oracle import data_dir
from starmart import cli


def test_every_listed_query_returns_a_dataframe_function():
    queries = cli.available_queries()
    assert "top_categories" in queries and "seeded_segments" not in queries
    assert len(queries) >= 48


def test_run_and_store(spark, tmp_dir, capsys):
    out = f"{tmp_dir}/kpis"
    assert cli.main(["sales_kpis", data_dir("sf0.001"), "--out", out, "--format", "csv"]) == 0
    assert "stored" in capsys.readouterr().out
    assert spark.read.option("header", True).csv(out).count() == 1


@pytest.mark.parametrize("given, expected", [([], None), (["--master", "yarn"], "yarn")])
def test_master_is_passed_on_unchanged(spark, monkeypatch, given, expected):
    asked = []
    monkeypatch.setattr("starmart.session.cluster_session", lambda master: asked.append(master) or spark)
    assert cli.main(["sales_kpis", data_dir("sf0.001"), *given]) == 0
    assert asked == [expected]


def test_submitted_master_is_kept():
    """A new process whose environment names the master, as spark-submit does."""
    code = "from starmart.session import cluster_session as s; print('MASTER', s().sparkContext.master)"
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": "--master local[3] --conf spark.ui.enabled=false pyspark-shell"}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=200, cwd=Path(cli.__file__).parents[1])
    assert "MASTER local[3]" in done.stdout
