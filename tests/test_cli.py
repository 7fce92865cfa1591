"""The command line and the shared-folder setting."""

from __future__ import annotations

import os
import tempfile

from marketprep.__main__ import main
from marketprep.session import run_dir, scale_conf, shared_dir, shuffle_partitions


def test_job_command_writes_a_new_table(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-cli-"), "counts")
    assert main(["job", "violation_counts", sf0001, out]) == 0
    back = spark.read.parquet(out)
    assert back.columns == ["rule", "symbol", "valid", "invalid", "passed"]
    assert back.count() > 0


def test_nightly_command_writes_every_step(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-cli-"), "nightly")
    assert main(["nightly", sf0001, out]) == 0
    for step in ["feed_current_rows", "feed_quarantine", "price_master", "split_log", "rate_curve", "risk_free",
                 "dividend_ledger", "quality_findings", "quality_scorecard"]:
        assert os.path.isdir(os.path.join(out, step)), step


def test_outputs_go_under_the_configured_shared_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first.startswith(configured.rstrip("/")) and first != second


def test_shuffle_partitions_grow_with_the_input():
    assert shuffle_partitions(10 * 1024**2) == 200
    hundred_tb = 100 * 1024**4
    assert shuffle_partitions(hundred_tb) == 204_800
    assert scale_conf(hundred_tb)["spark.sql.shuffle.partitions"] == "204800"
