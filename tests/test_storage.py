from unittest.mock import Mock

import pytest

from demandcast.sources import storage


def make_session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_dir_uses_configured_checkpoint_dir():
    df = Mock(sparkSession=make_session("yarn", "hdfs:///shared"))
    storage.checkpoint(df)
    df.sparkSession.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
    assert storage.resolve_output_dir(df.sparkSession, None).startswith(
        "hdfs:///shared/"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(make_session(master))


def test_local_session_does_not_require_configured_checkpoint_dir():
    spark = make_session("local[2]")
    storage.get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()


def test_default_output_dir_is_unique_per_run(spark):
    assert storage.resolve_output_dir(spark, None) != storage.resolve_output_dir(
        spark, None
    )


def test_text_files_round_trip(spark, tmp_path):
    path = str(tmp_path / "new" / "note.txt")
    assert storage.read_text(spark, path) is None
    storage.write_text(spark, path, "açaí\n")
    assert storage.read_text(spark, path) == "açaí\n"
