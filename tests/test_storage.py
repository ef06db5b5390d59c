"""Tests for versioned output publishing and checkpoint directory resolution."""

from types import SimpleNamespace

import pytest

from paysieve.runtime import CHECKPOINT_SETTING, get_shared_folder
from paysieve.sources.storage import MissingOutputError, get_current_version, publish


def test_readers_see_only_latest_committed_version(spark, tmp_path):
    with pytest.raises(MissingOutputError):
        get_current_version(spark, str(tmp_path))
    with publish(spark, str(tmp_path)) as first_version:
        pass
    with pytest.raises(InterruptedError), publish(
        spark, str(tmp_path)
    ) as aborted_version:
        raise InterruptedError
    assert get_current_version(spark, str(tmp_path)).endswith(first_version)
    with publish(spark, str(tmp_path)) as third_version:
        assert get_current_version(spark, str(tmp_path)).endswith(first_version)
    assert third_version != aborted_version
    assert get_current_version(spark, str(tmp_path)).endswith(third_version)


def make_fake_session(master: str, conf: dict) -> tuple[SimpleNamespace, list]:
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_fake_session(
        "yarn", {CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert [get_shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    session, _ = make_fake_session(master, {})
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(session)
