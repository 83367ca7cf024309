"""The command line runs a job and writes its rows."""

import os
import subprocess
import sys

from ledgerloom.__main__ import available_jobs


def test_every_job_is_offered():
    offered = available_jobs()
    assert {"kpi_summary", "warehouse_full_build", "daily_stream_accounts", "fn_title_case"} <= set(offered)
    assert "bronze_ingest" in offered and "_model" not in offered


def test_cli_writes_a_job_result(spark, data_dir, scratch):
    out = os.path.join(scratch, "branches")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo}
    subprocess.run([sys.executable, "-m", "ledgerloom", "stg_branch", os.path.join(data_dir, "sf0.001"),
                    "--master", "local[2]", "--output", out], check=True, env=env, capture_output=True, timeout=600)
    assert spark.read.parquet(out).count() == 45
