from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ordermill.sources.scratch import (
    CHECKPOINT_DIR_CONF_KEY,
    materialize,
    materialize_all,
    create_scratch_dir,
    scratch_scope,
)


def _files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = _files(materialize(spark.range(3)))
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(
        path.is_relative_to(urlparse(checkpoint_dir).path) for path in files
    )


def test_create_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_CONF_KEY):
        create_scratch_dir(
            SimpleNamespace(conf={}, sparkContext=spark_context), "table"
        )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    before_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_files = [
            path
            for df in materialize_all(spark.range(2), spark.range(3))
            for path in _files(df)
        ]
        assert all(path.exists() for path in scoped_files)
    after_df = materialize(spark.range(4))
    assert scoped_files and not any(path.exists() for path in scoped_files)
    assert (before_df.count(), after_df.count()) == (1, 4)
