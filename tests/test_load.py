"""Mirrors loaded from a source table, and the registered tables that show them."""

import shutil
import tempfile

import pytest
from rowmirror.plans import keyed_jobs
from rowmirror.sources.tables import SCHEMAS, TRIP_COMMITS


@pytest.fixture(scope="module")
def empty(spark, small):
    """The catalog with no rows in any other table."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in SCHEMAS.items():
        if name.startswith("src_"):
            shutil.copy(f"{small}/{name}.parquet", folder)
        else:
            spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_partition_values_stay_text(spark, empty):
    row = (1, "insert", "k", "0301", 1, "r", "d", 0.0, 0.0, 0.0, 0.0, 1.0)  # made-up trip
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([row], TRIP_COMMITS).write.parquet(f"{folder}/trip_commits.parquet")
    for job in (keyed_jobs.insert_rows, keyed_jobs.upsert_rows, keyed_jobs.keyed_table_commits):
        assert job(spark, folder).first()["partition_path"] == "0301"
