"""Where jobs put their folders, checked without a cluster."""

import pytest

from ledgerflow.workspace import shared_root, shuffle_partitions


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None, parallelism=8):
        self.master = master
        self._checkpoint = checkpoint
        self.defaultParallelism = parallelism

    def getCheckpointDir(self):
        return self._checkpoint

    def setCheckpointDir(self, path):
        self._checkpoint = path + "/uuid"


class _Session:
    def __init__(self, master, conf=None, checkpoint=None):
        self.sparkContext = _Context(master, checkpoint)
        self.conf = _Conf(conf or {})


def test_cluster_without_shared_folder_is_an_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(_Session("yarn"))


def test_setting_is_read_from_the_session():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/ck"})
    assert shared_root(session) == "hdfs://nn/shared/ck/uuid"


def test_existing_checkpoint_folder_wins():
    assert shared_root(_Session("k8s://x", checkpoint="s3a://bucket/ck/")) == "s3a://bucket/ck"


def test_shuffle_partitions_fall_back_when_not_a_number():
    assert shuffle_partitions(_Session("local", {"spark.sql.shuffle.partitions": "auto"})) == 8
    assert shuffle_partitions(_Session("local", {"spark.sql.shuffle.partitions": "64"})) == 64
