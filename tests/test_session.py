"""Tests for scratch directories and concurrent job execution."""

import time
from types import SimpleNamespace

import pytest

from dialtone.session import (
    CHECKPOINT_SETTING,
    run_concurrently,
    scratch_folder,
    shared_folder,
)


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "job")
    second = scratch_folder(spark, "job")
    assert first != second and first.startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed
