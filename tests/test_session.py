"""Shared-folder rules for checkpoints and work folders."""

import pytest

from tachyard import session


class _Conf(dict):
    def get(self, key, default=None):
        return super().get(key, default)


class _Context:
    def __init__(self, master, directory=None):
        self.master, self.directory = master, directory

    def getCheckpointDir(self):
        return self.directory

    def setCheckpointDir(self, path):
        self.directory = path


class _Session:
    """A stand-in with just the settings the helpers read."""

    def __init__(self, master, conf=None, directory=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, directory)


def test_setting_wins():
    s = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs:///shared/ck"})
    assert session.checkpoint_root(s) == "hdfs:///shared/ck"


def test_cluster_without_shared_folder_is_an_error():
    with pytest.raises(RuntimeError):
        session.checkpoint_root(_Session("yarn"))


def test_local_session_gets_a_private_folder():
    s = _Session("local[2]")
    root = session.checkpoint_root(s)
    assert s.sparkContext.getCheckpointDir() == root
    a, b = session.new_work_dir(s, "job"), session.new_work_dir(s, "job")
    assert a != b and a.startswith(root)
