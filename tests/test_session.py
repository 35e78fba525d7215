from types import SimpleNamespace

import pytest

from strata.session import scratch_root


def test_scratch_folder_must_be_shared_on_a_cluster():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None, getConf=lambda: {})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=context))
