from collections.abc import Callable

import pytest


@pytest.fixture
def small_tasks(configure: Callable[[str, str], None]) -> None:
    """Disable broadcast joins and limit tasks to 1,000 words, so a small corpus spans many blocks and shards."""
    configure("spark.sql.files.maxPartitionBytes", "16000")
    configure("spark.sql.files.openCostInBytes", "1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
