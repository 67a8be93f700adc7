"""Classify products by the words in their names. The label, `shelf`, is a (category, sub-category) pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.nulls import null_to_zero
from ordermill.operators.ranking import top_per_group
from ordermill.operators.skew import salted_join
from ordermill.schemas import PRODUCT_KEY
from ordermill.sources.scratch import materialize

# Sentinel token added to every name, so names with only unseen words fall back to the most frequent label.
_ALL_NAMES_KEY = ""
_WEIGHT_SCALE = 10**12


def sub_category_suggestions(catalog: DataFrame) -> DataFrame:
    """Predict each product's label from its name, and flag in `agrees` whether it matches the current label.

    Each word votes for its most frequent label, weighted by how specific the word is to that label.
    Rows with the name being scored are excluded from all counts (leave-one-out), so a misclassified
    product's label can't leak into its own prediction.
    """
    labeled = catalog.select(
        "product", F.struct("category", "sub_category").alias("shelf")
    )
    scores = (
        _compute_word_votes(labeled)
        .groupBy("product", "shelf")
        .agg(F.sum("weight").alias("weight"))
    )
    predictions = scores.groupBy("product").agg(
        F.max(F.struct("weight", "shelf"))["shelf"].alias("suggestion")
    )
    suggestion = F.col("suggestion")
    return catalog.join(predictions, "product", "left").select(
        *PRODUCT_KEY,
        suggestion["category"].alias("suggested_category"),
        suggestion["sub_category"].alias("suggested_sub_category"),
        suggestion.eqNullSafe(F.struct("category", "sub_category")).alias("agrees"),
    )


def _distinct_product_words() -> Column:
    """Explode `product` into distinct words, dropping uninformative tokens with digits (model codes, sizes)."""
    words = F.regexp_extract_all(
        F.regexp_replace(F.lower("product"), r"(?<!\S)\S*\d\S*", ""),
        F.lit(r"\p{L}+"),
        0,
    )
    return F.explode(F.array_append(F.array_distinct(words), _ALL_NAMES_KEY)).alias(
        "word"
    )


def _compute_word_votes(labeled: DataFrame) -> DataFrame:
    """Return the best `shelf` and its vote `weight` for each (name, word) pair, based on all other names."""
    name_counts = labeled.groupBy("product").agg(F.count("*").alias("own_rows"))
    words = materialize(
        name_counts.select("product", "own_rows", _distinct_product_words())
    )
    word_counts = materialize(
        labeled.select("shelf", _distinct_product_words())
        .groupBy("word", "shelf")
        .agg(F.count("*").alias("uses"))
    )

    # Excluding a name with n labels lowers only those n counts, so the best label is among the top n + 1.
    max_labels = words.agg(null_to_zero(F.max("own_rows"))).first()[0]
    candidates = top_per_group(
        word_counts, ["word"], [F.desc("uses"), F.desc("shelf")], max_labels + 1
    ).join(word_counts.groupBy("word").agg(F.sum("uses").alias("all_uses")), "word")
    candidate_ranks = words.withColumn(
        "position", F.explode(F.sequence(F.lit(1), F.col("own_rows").cast("int") + 1))
    )
    leave_one_out_count = F.col("uses") - null_to_zero("own_use")
    confidence = leave_one_out_count / (F.col("all_uses") - F.col("own_rows") + 1)
    best_labels = (
        salted_join(candidate_ranks, candidates, ["word", "position"], salt=["product"])
        .join(labeled.withColumn("own_use", F.lit(1)), ["product", "shelf"], "left")
        .where(leave_one_out_count > 0)
        .groupBy("product", "word")
        .agg(F.max(F.struct(confidence.alias("confinement"), "shelf")).alias("best"))
    )
    # Integer weights make the total independent of summation order.
    weight = F.ceil(F.pow("best.confinement", 2) * _WEIGHT_SCALE)
    return best_labels.select("product", "best.shelf", weight.alias("weight"))
