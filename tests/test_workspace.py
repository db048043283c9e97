"""Tests for resolving checkpoint and default output directories."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest

from shiftlens import workspace


def mock_session_without_checkpoint_dir(master: str) -> mock.Mock:
    spark = mock.Mock()
    spark.conf.get.return_value = None
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.master = master
    return spark


def test_checkpoints_and_default_output_use_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    first_dir, second_dir = (
        workspace.resolve_output_folder(spark, None, "job") for _ in range(2)
    )
    assert first_dir != second_dir and Path(first_dir).parent == checkpoint_dir
    assert workspace.resolve_output_folder(spark, "chosen", "job") == "chosen"

    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized = workspace.materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized.count() == 3


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_session_without_checkpoint_dir("yarn"))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = mock_session_without_checkpoint_dir("local[2]")
    checkpoint_dir = workspace.get_shared_folder(spark)
    assert Path(checkpoint_dir).parent == tmp_path
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
