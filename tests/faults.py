"""Fault injection for testing job recovery."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from ordermill.sources.folders import HadoopPath, OwnedDirectory


@contextmanager
def stopping_at(path_substring: str, after: bool = False) -> Iterator[None]:
    """Inject a failure just before (or after) a matching directory is published, and assert that the block raises."""
    original_publish = OwnedDirectory.publish_as

    def publish_or_fail(
        staging_dir: OwnedDirectory, target: HadoopPath
    ) -> OwnedDirectory:
        if path_substring not in target.path:
            return original_publish(staging_dir, target)
        if after:
            original_publish(staging_dir, target)
        raise OSError("simulated stop")

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(OwnedDirectory, "publish_as", publish_or_fail)
        with pytest.raises((OSError, StreamingQueryException), match="simulated stop"):
            yield
