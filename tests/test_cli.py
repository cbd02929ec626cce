"""Tests for the command-line interface."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tillwatch import cli
from tillwatch.plans import get_jobs


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(get_jobs())


def test_every_job_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert re.findall(r"^\| `(\w+)`", text, re.MULTILINE) == list(get_jobs())


def test_run_loads_rules_from_file(spark, small_dir, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text('{"medium_from": 1, "high_from": 1}')
    cli.main(
        ["run", "order_actions", small_dir, str(tmp_path), "--rules", str(rules_path)]
    )
    assert set(
        pq.read_table(tmp_path / "results" / "order_actions")["risk_band"].to_pylist()
    ) == {"High"}


def test_run_rejects_unsupported_job_option(small_dir, tmp_path):
    with pytest.raises(SystemExit, match="clean_orders doesn't take --cut-off"):
        cli.main(
            ["run", "clean_orders", small_dir, str(tmp_path), "--cut-off", "2025-01-01"]
        )
