"""Test the storage location and cleanup of materialized intermediate results."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from feedgauge import workspace


def mock_session_without_checkpoint_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_materialize_writes_to_configured_dir(spark):
    df = workspace.materialize(spark.range(3))
    assert sorted(row.id for row in df.collect()) == [0, 1, 2]
    assert all(
        workspace.get_shared_dir(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_configured_checkpoint_dir_is_not_overridden():
    session = mock_session_without_checkpoint_dir("yarn")
    session.conf.get.return_value = "hdfs:///shared/"
    assert workspace.new_temp_path(session, "cube").startswith("hdfs:///shared/cube-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://example.invalid:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(mock_session_without_checkpoint_dir(master))


def test_local_session_creates_default_shared_dir():
    assert Path(
        workspace.get_shared_dir(mock_session_without_checkpoint_dir("local[2]"))
    ).is_dir()


def test_replace_materialized_deletes_old_files(spark):
    old_df = workspace.materialize(spark.range(3))
    old_files = old_df.inputFiles()
    new_df = workspace.replace_materialized(old_df.where("id > 0"), old_df)
    assert new_df.count() == 2
    assert not any(workspace.exists(spark, path) for path in old_files)


def test_drop_materialized_rejects_external_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    external_df = spark.read.parquet(str(tmp_path / "theirs"))
    with pytest.raises(ValueError, match="stored"):
        workspace.drop_materialized(external_df)
    assert external_df.count() == 3
