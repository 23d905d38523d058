"""Tests for job state files and scratch storage of intermediate results."""

from unittest import mock

import pytest

from playlake import files
from playlake.functions.names import to_sql_literal
from playlake.lakehouse import Lakehouse
from playlake.scratch import (
    SHARED_FOLDER_SETTING,
    MaterializedFrame,
    materialize,
    get_shared_folder,
)


def test_job_state_returns_last_committed_value(spark, tmp_path):
    state = files.JobState(spark, f"{tmp_path}/state")
    assert state.read() == {}
    for number in range(11):
        state.write({"number": number, "text": "ß🎧"})
    (tmp_path / "state" / "_draft-of-a-stopped-run").write_text('{"numb')
    assert state.read() == {"number": 10, "text": "ß🎧"}


def test_sql_literal_escapes_quotes_and_backslashes(spark):
    path = "/it's a \\ folder"
    assert spark.sql(f"SELECT {to_sql_literal(path)}").first()[0] == path


def test_rejects_relative_root_path():
    with pytest.raises(ValueError, match="absolute"):
        Lakehouse("lake")


def test_materialize_writes_to_shared_folder(spark):
    file_paths = materialize(spark.range(3)).inputFiles()
    assert file_paths and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path for path in file_paths
    )


def test_cluster_does_not_fall_back_to_local_folder():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(cluster_session)


def test_cleanup_removes_only_owned_folders(spark, tmp_path):
    materialized = MaterializedFrame(spark.range(3))
    file_path = materialized.rows.inputFiles()[0]
    materialized.release()
    assert not files.exists(spark, file_path)
    assert not files.remove_owned_folder(spark, str(tmp_path)) and tmp_path.exists()
