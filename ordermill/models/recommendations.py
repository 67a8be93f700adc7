"""Item-to-item product recommendations based on consecutive purchases.

Each of a client's products contributes to a candidate's score in proportion to the candidate's popularity,
plus a boost if the two are co-purchased. Two products count as co-purchased when a client's first orders
of them are consecutive, in either order, significantly more often than expected by chance.

This generates one pair per purchase instead of all pairs of a client's products, so the cost per
order stays constant even for a reseller who buys the entire catalog.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.aggregates import total
from ordermill.functions.nulls import present
from ordermill.models.holdout import with_order_age
from ordermill.operators.ranking import top_per_group, with_global_row_number
from ordermill.operators.skew import salted_join, slice_by_sorting
from ordermill.schemas import CLIENT_KEY
from ordermill.session import estimate_num_partitions
from ordermill.sources.scratch import materialize

HOLDOUT_DAYS = 28
RECOMMENDATIONS = 10

# Co-purchase thresholds: client count, standard deviations above the expected count, and excess
# count as a share of the product's clients.
MIN_COPURCHASE_CLIENTS = 2
MIN_COPURCHASE_DEVIATIONS = 3
MIN_COPURCHASE_SHARE = 0.01
# Pseudo-count of clients that shrinks the shares of rarely ordered products.
SHRINKAGE_CLIENTS = 20
# Pseudo-count of products without co-purchases, added per client to shrink scores towards popularity.
SHRINKAGE_PRODUCTS = 3

_RANKS_PER_ROW = 1024
_SCORE_DIGITS = 12


def product_recommendations(
    orders: DataFrame, k: int = RECOMMENDATIONS, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Recommend the top `k` products each client has not ordered, excluding the latest `holdout_days` from training."""
    valid_orders = with_order_age(
        orders.where(present(*CLIENT_KEY, "product", "order_datetime"))
    )
    purchases = materialize(
        valid_orders.where(F.col("age") >= holdout_days)
        .groupBy(*CLIENT_KEY, "product")
        .agg(F.min("order_datetime").alias("first_ordered"))
    )
    products = materialize(_rank_by_popularity(purchases))
    indexed_purchases = materialize(_index_purchases(purchases, products))
    candidates = materialize(
        _generate_candidates(
            indexed_purchases,
            materialize(_find_copurchases(indexed_purchases, products)),
            k,
        )
    )

    score = F.col("affinity") + (F.col("breadth") + SHRINKAGE_PRODUCTS) * F.col(
        "popularity"
    )
    scored = salted_join(candidates, products, ["rank"], CLIENT_KEY).withColumn(
        "score", F.round(score, _SCORE_DIGITS)
    )
    return top_per_group(scored, CLIENT_KEY, [F.desc("score"), "rank"], k).select(
        *CLIENT_KEY, "position", "product"
    )


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's `clients` count, `popularity` (share of all purchases) and 1-based `rank`."""
    clients = F.col("clients")
    counts = materialize(
        purchases.groupBy("product").agg(F.count("*").alias("clients"))
    )
    ranked = with_global_row_number(
        counts.withColumn("descending", -clients), ["descending", "product"]
    )
    popularity = clients / counts.select(F.sum(clients)).scalar()
    return ranked.select(
        "product",
        clients,
        popularity.alias("popularity"),
        F.col("position").alias("rank"),
    )


def _index_purchases(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Replace each product name with its `rank` and add the client's product count as `breadth`."""
    product_counts = purchases.groupBy(*CLIENT_KEY).agg(F.count("*").alias("breadth"))
    ranked = salted_join(
        purchases, products.select("product", "rank"), ["product"], salt=CLIENT_KEY
    ).drop("product")
    return salted_join(
        ranked, product_counts, CLIENT_KEY, salt=["rank"], keyed_like=purchases
    )


def _find_copurchases(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return co-purchased (`rank`, `companion`) pairs, with the count above chance as a `share` of `clients`."""
    rank = F.col("rank")
    previous_rank = F.col("previous.rank")
    pair_count = F.col("together")
    transitions = slice_by_sorting(
        purchases.drop("breadth"), CLIENT_KEY, ["first_ordered", "rank"]
    ).with_previous("rank")
    pairs = materialize(
        transitions.where(previous_rank.isNotNull())
        .groupBy(
            F.least(rank, previous_rank).alias("one"),
            F.greatest(rank, previous_rank).alias("other"),
        )
        .agg(F.count("*").alias("together"))
        .where(pair_count >= MIN_COPURCHASE_CLIENTS)
        .select(
            F.stack(F.lit(2), "one", "other", "other", "one").alias(
                "rank", "companion"
            ),
            pair_count,
        )
    )
    popularity = products.select(rank.alias("companion"), "popularity")
    enriched = salted_join(
        pairs, products.select("rank", "clients"), ["rank"], salt=["companion"]
    )
    enriched = salted_join(
        enriched, popularity, ["companion"], salt=["rank"], keyed_like=pairs
    )

    expected_count = 2 * F.col("clients") * F.col("popularity")
    excess = pair_count - expected_count
    share = excess / (F.col("clients") + SHRINKAGE_CLIENTS)
    is_significant = (excess > MIN_COPURCHASE_DEVIATIONS * F.sqrt(expected_count)) & (
        share >= MIN_COPURCHASE_SHARE
    )
    return enriched.where(is_significant).select(
        "rank", "clients", "companion", share.alias("share")
    )


def _generate_candidates(
    purchases: DataFrame, copurchases: DataFrame, k: int
) -> DataFrame:
    """Return every product that could be in a client's top `k`, with its co-purchase `affinity`.

    Each purchase fans out to many candidates with few duplicates, so map-side aggregation gains little.
    The rows are repartitioned before aggregating, with a partition count based on their estimated number.
    """
    num_copurchase_rows = copurchases.agg(total("clients")).first()[0]
    num_owned_or_popular_rows = purchases.agg(total(1 + k / F.col("breadth"))).first()[
        0
    ]
    client_cols = [*CLIENT_KEY, "breadth"]
    copurchase_candidates = salted_join(
        purchases, copurchases, ["rank"], salt=CLIENT_KEY
    )
    return (
        copurchase_candidates.select(
            *client_cols, F.col("companion").alias("rank"), "share"
        )
        .unionByName(_popular_ranks(purchases, k), allowMissingColumns=True)
        .unionByName(
            purchases.select(*client_cols, "rank", F.lit(True).alias("is_owned")),
            allowMissingColumns=True,
        )
        .repartition(
            estimate_num_partitions(
                purchases.sparkSession, num_copurchase_rows + num_owned_or_popular_rows
            ),
            *client_cols,
            "rank"
        )
        .groupBy(*client_cols, "rank")
        .agg(total("share").alias("affinity"), F.max("is_owned").alias("is_owned"))
        .where(~present("is_owned"))
        .drop("is_owned")
    )


def _popular_ranks(purchases: DataFrame, k: int) -> DataFrame:
    """Return enough top popularity ranks per client that `k` remain after excluding their purchases.

    A client with n products needs at most the top n + k. Only purchases within that range can
    displace a candidate, which tightens the bound to little more than `k` for most clients.
    """
    overlap_count = F.count_if(F.col("rank") <= F.col("breadth") + k)
    rank_limits = purchases.groupBy(*CLIENT_KEY, "breadth").agg(
        (overlap_count + k).alias("needed")
    )
    chunks = rank_limits.withColumn(
        "start", F.explode(F.sequence(F.lit(1), "needed", F.lit(_RANKS_PER_ROW)))
    )
    ranks = F.sequence("start", F.least("needed", F.col("start") + _RANKS_PER_ROW - 1))
    return chunks.repartition(*CLIENT_KEY, "start").select(
        *CLIENT_KEY, "breadth", F.explode(ranks).alias("rank")
    )
