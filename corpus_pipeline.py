"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last return rows from their input with every column unchanged, regardless of
column names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm.exact_copies import drop_exact_duplicates
from ordermill.llm.mixing import mix_sources
from ordermill.llm.near_copies import drop_near_duplicates
from ordermill.llm.quality import filter_by_quality
from ordermill.llm.queries import SOURCE_WEIGHTS, read_documents, sequence_layout
from ordermill.llm.storage import store


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or come from a blocked source."""
    return filter_by_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Null text is treated as empty, and null ids sort last."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words are not clustered."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) each source to its target weight. Null counts as its own source."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Upsampled documents are packed once per copy."""
    return sequence_layout(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing intermediate results as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
