"""Streams of events that come late, in any order and more than once."""

from __future__ import annotations

import pytest


def test_cluster_without_a_shared_folder_is_refused():
    from types import SimpleNamespace

    from exposure_analytics.session import work_root
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_root(session)
