"""Tests for session reuse, the shared checkpoint folder and concurrent jobs."""

import time
from pathlib import Path
from unittest.mock import Mock

import pytest

from tarn.filesystem import Location
from tarn.session import map_concurrently, start_session
from tarn.workspace import checkpoint, get_shared_folder
from tests.support.spark import get_query_plan


def test_existing_session_is_reused_without_config_changes(spark):
    original_conf = spark.conf.getAll
    assert map_concurrently(spark, start_session, ["one", "another"]) == [spark, spark]
    assert spark.conf.getAll == original_conf


def test_shared_folder_must_be_configured_except_in_local_mode():
    mock_spark = Mock(**{"sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = "hdfs://cluster/shared/"
    assert get_shared_folder(mock_spark) == "hdfs://cluster/shared"
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
    mock_spark.sparkContext.master = "local[2]"
    assert Path(get_shared_folder(mock_spark)).is_dir()


def test_checkpoints_are_written_to_shared_folder(spark):
    checkpointed = checkpoint(spark.range(3))
    assert checkpointed.count() == 3
    shared_folder = Location(spark, get_shared_folder(spark))
    assert Location(spark, checkpointed.inputFiles()[0]).uri.startswith(
        shared_folder.uri
    )


def test_checkpoint_resets_inflated_join_size_estimate(spark):
    df = spark.range(100_000)
    joined = df.join(df, "id").join(df, "id")
    assert "PiB" in get_query_plan(joined, "cost")
    assert "PiB" not in get_query_plan(checkpoint(joined), "cost")


def test_queued_jobs_are_not_started_after_failure(spark):
    finished = []

    def run_job(job_id):
        if job_id == 1:
            raise OSError("job 1 failed")
        time.sleep(2 if job_id == 0 else 0.5)
        finished.append(job_id)

    with pytest.raises(OSError, match="job 1"):
        map_concurrently(spark, run_job, range(6), at_once=2)
    assert 0 in finished and 5 not in finished
