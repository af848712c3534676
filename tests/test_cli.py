"""The command line runs a job end to end into given folders."""

from __future__ import annotations

from clientele import cli
from clientele.sources.ledger import read_ledger, read_outbox

from .conftest import sf_dir


def test_scoring_twice_with_one_run_id(spark, tmp_path):
    folder = sf_dir("sf0.001")
    args = ["scoring", "--tables", folder, "--ledger", str(tmp_path / "ledger"),
            "--outbox", str(tmp_path / "outbox"), "--run-id", "cli-1"]
    assert cli.main(args) == 0
    assert cli.main(args) == 0
    led = read_ledger(spark, str(tmp_path / "ledger"))
    assert led.where("parent_id is null").count() == 1
    assert led.count() == 1 + led.where("parent_id is not null").count()
    assert read_outbox(spark, str(tmp_path / "outbox")).count() == 1


def test_daily_audit_writes_a_new_snapshot(spark, tmp_path):
    folder = sf_dir("sf0.001")
    args = ["daily-audit", "--tables", folder, "--ledger", f"{folder}/job_results.parquet",
            "--next-ledger", str(tmp_path / "next")]
    assert cli.main(args) == 0
    given = read_ledger(spark, f"{folder}/job_results.parquet").count()
    assert read_ledger(spark, str(tmp_path / "next")).count() >= given
