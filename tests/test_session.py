"""Where intermediate tables go."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from ledgerlens.session import checkpoint_root


def test_a_cluster_without_a_shared_folder_is_an_error():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
