"""Small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.schemas import INTEGER, TEXT, struct_of
from ordermill.session import create_literal_df

Document = tuple[int | None, str | None, str | None]

# Names that collide with the operators' own columns, plus one that needs quoting to select.
CONFLICTING_COLUMNS = (
    "Kept",
    "row",
    "row_hash",
    "key",
    "carried",
    "times",
    "size",
    "words",
    "host",
    "slice",
    "length",
    "a.b",
)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return split(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def generate_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate random text with a highly skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply `num_edits` random word substitutions, insertions or deletions to the text."""
    rng, words = random.Random(seed), split(text)
    for edit in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[f"x{seed}y{edit}"], [words[pos], f"x{seed}y{edit}"], []]
        )
    return " ".join(words)


def build_edge_case_documents(long_doc_length: int = 3000) -> list[Document]:
    """Build documents covering nulls, blanks, duplicate rows and IDs, non-ASCII whitespace and long texts."""
    return [
        (900, None, "a"),
        (901, "", None),
        (902, " \t\r\n\x0b\x0c", "b"),
        (None, generate_text(901, 60), "a"),
        (None, generate_text(902, 60), None),
        (None, None, None),
        (903, generate_text(901, 60), "b"),
        (904, generate_text(904, 70), "a"),
        (904, generate_text(904, 70), "a"),
        (904, generate_text(905, 70), "b"),
        (-5, "One Two", "ü"),
        (905, "one\n\ttwo", "ü"),
        (906, "Émile\xa0É\u2003é 😀 \x00 \x1c\x85 end", "b"),
        (2**62, generate_text(906, long_doc_length), "c"),
        (907, generate_text(906, long_doc_length) + " more", "c"),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a multi-partition DataFrame of documents, with extra columns to test name collisions."""
    return add_conflicting_columns(
        create_literal_df(
            spark, rows, struct_of(doc_id=INTEGER, text=TEXT, source=TEXT)
        )
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    ).coalesce(3)


def count_rows_by(df: DataFrame, *columns: Column | str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def id_order(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0
