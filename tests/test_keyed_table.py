"""Keyed tables keep their rows whatever step a job stops at."""

import os
import tempfile
from types import SimpleNamespace

import pytest
from farebook.sources.tables import state_root


def _files(path):
    found = [os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names]
    return {f: os.stat(f).st_mtime_ns for f in found}


def test_a_cluster_needs_a_shared_state_folder():
    def session(master, **settings):
        return SimpleNamespace(conf=settings | {"spark.sql.warehouse.dir": "file:/warehouse"}, sparkContext=SimpleNamespace(master=master))

    assert state_root(session("local[4]")) == "file:/warehouse/_state"
    assert state_root(session("yarn", **{"spark.checkpoint.dir": "hdfs://shared/state"})) == "hdfs://shared/state"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        state_root(session("yarn"))
