"""Tests that scratch tables use the shared checkpoint directory and that cleanup deletes nothing else."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from shelfscan.concurrency import run_concurrently
from shelfscan.sources.scratch import materialize, scratch_scope, get_checkpoint_folder


def test_scratch_scope_deletes_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    initial_paths = set(checkpoint_dir.iterdir())
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        run_concurrently(
            lambda: materialize(spark.range(1)), lambda: materialize(spark.range(2))
        )
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 2
        run_concurrently(lambda: 1 / 0)
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert outer_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://cluster.example", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)
