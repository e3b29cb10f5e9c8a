"""The command line finds every job and runs one."""

import tempfile

from rowmirror import cli


def test_run_writes_result(spark, small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/mix"
    assert cli.main(["run", "change_mix", small, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
