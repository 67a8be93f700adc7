"""Temporary Spark session configuration overrides for tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Make every size check fail, so small tables are split, salted and shuffled like large ones.
LARGE_DATA_CONF = {
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def changed_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
