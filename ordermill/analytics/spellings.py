"""Fuzzy matching of variant and misspelt product names against the catalog.

Uses symmetric deletion: two names are within one edit of each other only if deleting at most one
character from each makes them equal. Joining on hashes of those deletion variants finds every such
pair without a cross join, and only near-identical names share a join key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.nulls import present
from ordermill.operators.skew import salted_join
from ordermill.sources.scratch import materialize

# In shorter names, a single edit is as likely to be a different word as a typo.
MIN_TYPO_LENGTH = 5


def normalize_name(name: Column | str) -> Column:
    """Normalize case and whitespace. Uppercasing, unlike lowercasing, makes the German sharp s match `ss`."""
    return F.trim(F.regexp_replace(F.upper(name), r"(?U)\s+", " "))


def product_spellings(
    orders: DataFrame, catalog: DataFrame, min_typo_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Return each ordered `product` name with its `catalog_product`, `match` type and `order_count`.

    A match is `exact`, a `variant` in case or whitespace, or a `typo`: one deletion, insertion,
    substitution or adjacent transposition. Names whose digits differ are treated as different models.
    `catalog_product` is null for `ambiguous` and `unmatched` names. Typo matching skips names
    shorter than `min_typo_length` characters; pass 0 to include all names.
    """
    order_counts = (
        orders.where(present("product"))
        .groupBy("product")
        .agg(F.count("*").alias("order_count"))
    )
    catalog_names = catalog.select("product").distinct()
    normalized_catalog = catalog_names.groupBy(
        normalize_name("product").alias("form")
    ).agg(*_candidate_name_range("product", "product"))
    normalized_catalog = materialize(normalized_catalog)
    names = materialize(
        order_counts.join(
            catalog_names.withColumn("is_listed", F.lit(True)), "product", "left"
        )
        .withColumn("form", normalize_name("product"))
        .join(normalized_catalog, "form", "left")
    )
    unmatched = names.where(~present("first") & (F.length("form") >= min_typo_length))
    typos = _match_within_one_edit(
        unmatched.select("form").distinct(), normalized_catalog
    )

    min_candidate = F.coalesce("first", "typo.first")
    max_candidate = F.coalesce("last", "typo.last")
    match_type = (
        F.when(F.col("is_listed"), "exact")
        .when(min_candidate.isNull(), "unmatched")
        .when(min_candidate != max_candidate, "ambiguous")
        .when(present("first"), "variant")
        .otherwise("typo")
    )
    catalog_product = F.when(F.col("is_listed"), F.col("product")).when(
        min_candidate == max_candidate, min_candidate
    )
    return names.join(typos, "form", "left").select(
        "product",
        catalog_product.alias("catalog_product"),
        match_type.alias("match"),
        "order_count",
    )


def with_catalog_spelling(orders: DataFrame, spellings: DataFrame) -> DataFrame:
    """Replace each matched product name in `orders` with its catalog spelling, for use in reports."""
    corrections = spellings.where(F.col("catalog_product") != F.col("product")).select(
        "product", "catalog_product"
    )
    corrected = salted_join(
        orders, materialize(corrections), ["product"], salt=["seq"], how="left"
    )
    return corrected.withColumn(
        "product", F.coalesce("catalog_product", "product")
    ).select(*orders.columns)


def _candidate_name_range(min_col: str, max_col: str) -> list[Column]:
    """Aggregate the min and max candidate names as `first` and `last`. They are equal if the match is unambiguous."""
    return [F.min(min_col).alias("first"), F.max(max_col).alias("last")]


def _deletion_hashes(df: DataFrame, col_name: str) -> DataFrame:
    """Pair each value's hash with the hashes of its single-character deletions and of the unchanged value."""
    text, position = F.col(col_name), F.col("place")
    deletion_variant = F.concat(F.left(text, position), F.substr(text, position + 2))
    exploded = df.withColumn("place", F.explode(F.sequence(F.lit(0), F.length(text))))
    return exploded.select(
        f"{col_name}_hash", F.xxhash64(deletion_variant).alias("shortened")
    )


def _match_within_one_edit(
    unmatched: DataFrame, normalized_catalog: DataFrame
) -> DataFrame:
    """Return each unmatched `form` that is one edit from a catalog name, with the candidate name range as `typo`."""
    catalog = normalized_catalog.withColumnRenamed("form", "known").withColumn(
        "known_hash", F.xxhash64("known")
    )
    unmatched = unmatched.withColumn("form_hash", F.xxhash64("form"))
    # Force a sort-merge join: Spark's size estimate ignores the per-character explode, so it would broadcast this side.
    hash_matches = _deletion_hashes(unmatched, "form").join(
        _deletion_hashes(catalog, "known").hint("merge"), "shortened"
    )
    candidates = (
        hash_matches.select("form_hash", "known_hash")
        .distinct()
        .join(unmatched, "form_hash")
    )

    def extract_digits(col_name: str) -> Column:
        return F.regexp_replace(col_name, r"\D", "")

    def is_transposed_at(position: Column) -> Column:
        transposed_pair = F.reverse(F.substr("form", position, F.lit(2)))
        return F.overlay("form", transposed_pair, position) == F.col("known")

    is_transposition = F.exists(
        F.sequence(F.lit(1), F.length("form")), is_transposed_at
    )
    is_single_edit = (F.levenshtein("form", "known", 1) == 1) | is_transposition
    return (
        candidates.join(catalog, "known_hash")
        .where((extract_digits("form") == extract_digits("known")) & is_single_edit)
        .groupBy("form")
        .agg(F.struct(*_candidate_name_range("first", "last")).alias("typo"))
    )
