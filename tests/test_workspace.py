"""Scratch directories must be on shared storage unless Spark runs in local mode."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from rollbook.errors import RollbookError
from rollbook.workspace import materialize, get_checkpoint_root, short_lived_scratch


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_short_lived_scratch_deletes_only_its_own_files_on_exit(spark):
    def write_scratch_file():
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    existing_file = write_scratch_file()
    with short_lived_scratch(spark):
        scoped_file = write_scratch_file()
        assert scoped_file.exists()
    assert (
        existing_file.exists()
        and not scoped_file.exists()
        and write_scratch_file().exists()
    )


def mock_session_without_checkpoint_dir(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_local_session_creates_temp_checkpoint_dir_once(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = mock_session_without_checkpoint_dir("local[2]")
    assert [get_checkpoint_root(session), get_checkpoint_root(session)] == [
        str(*tmp_path.iterdir())
    ] * 2


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RollbookError, match="spark.checkpoint.dir"):
        get_checkpoint_root(mock_session_without_checkpoint_dir("yarn"))
