"""Column expressions for text processing. A word is a run of characters other than ASCII whitespace."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def collapse_whitespace(text: Column) -> Column:
    """Replaces each run of whitespace with one space. The regex skips single spaces, which saves most of the work."""
    return F.regexp_replace(text, rf"{SPACE}(?:{SPACE}+|(?<!\x20))", " ")


def ascii_lower(text: Column) -> Column:
    """Lowercases ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Returns `func(value)`, evaluating `value` once even if `func` references it for each element of an array."""
    return F.transform(F.array(value), lambda x: func(x))[0]
