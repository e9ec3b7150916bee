"""The shared work folder."""

from types import SimpleNamespace

import pytest

from threatcast.session import checkpoint_root


def test_cluster_without_shared_folder_is_an_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
