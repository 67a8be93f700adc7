"""Saves and loads Katz models, so that a model can be trained once and reused to score other corpora.

The vocabulary, the n-grams and the backoff weights of split contexts are Parquet tables with one row per
shard. `model.json` holds the metadata every task needs: word count classes, frequency spectra and hot n-grams.
"""

import json

import numpy as np
from pyspark.sql import SparkSession

from ordermill.llm.katz import KatzModel
from ordermill.llm.katz_sharding import Sharding
from ordermill.llm.katz_tables import Smoothing
from ordermill.llm.key_tables import KeySpace, KeyTable
from ordermill.llm.storage import PACKED_WRITE_OPTIONS, new_folder
from ordermill.llm.vocabulary import Ranking, Vocabulary
from ordermill.sources.folders import HadoopPath

_METADATA_FILE = "model.json"
_TABLES = ("vocabulary", "shards", "homes")


def save_model(model: KatzModel, path: str) -> None:
    """Write the model to a new folder atomically."""
    metadata = {
        "order": model.order,
        "key_space": model.vocabulary.ids.space._asdict(),
        "ranking": {
            name: values.tolist()
            for name, values in model.vocabulary.ranking._asdict().items()
        },
        "shard_tokens": model.sharding.shard_tokens,
        "hot_grams": model.sharding.hot_grams,
        "spectra": model.smoothing.spectra.tolist(),
    }
    with new_folder(model.shards.sparkSession, path) as folder:
        for name, df in zip(
            _TABLES, (model.vocabulary.ids.rows, model.shards, model.homes), strict=True
        ):
            df.write.options(**PACKED_WRITE_OPTIONS).parquet((folder / name).path)
        folder.write_text(_METADATA_FILE, json.dumps(metadata))


def load_model(spark: SparkSession, path: str) -> KatzModel:
    """Load a saved model. It keeps the shard size it was trained with, regardless of the session's settings."""
    folder = HadoopPath(spark, path)
    metadata = json.loads(folder.read_text(_METADATA_FILE))
    ids_df, shards_df, home_shards_df = (
        spark.read.parquet((folder / name).path) for name in _TABLES
    )
    ranking = Ranking(
        **{
            name: np.array(values, np.int64)
            for name, values in metadata["ranking"].items()
        }
    )
    return KatzModel(
        metadata["order"],
        Vocabulary(KeyTable(ids_df, KeySpace(**metadata["key_space"])), ranking),
        Sharding(ranking, metadata["shard_tokens"], metadata["hot_grams"]),
        Smoothing(ranking, np.array(metadata["spectra"], np.int64)),
        shards_df,
        home_shards_df,
    )
