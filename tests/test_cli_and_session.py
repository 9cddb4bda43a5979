"""Command-line runner and shared work folders."""

from __future__ import annotations

import pytest

from lakeforge import __main__ as cli
from lakeforge.session import fresh_dir, shared_root


def test_cli_runs_a_job(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "out")
    cli.main(["transactions.txn_count", "--data", tiny_dir, "--out", out])
    assert spark.read.parquet(out).first()["rows"] == spark.read.parquet(f"{tiny_dir}/txns.parquet").count()


def test_cli_rejects_unknown_job():
    with pytest.raises(SystemExit):
        cli.resolve("transactions.no_such_job")


def test_fresh_dirs_live_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(root)
