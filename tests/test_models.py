"""Evaluate models on holdout orders and check that those orders do not leak into training."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordermill.models import demand, filing, propensity, recommendations, segments
from ordermill.models.holdout import with_order_age
from ordermill.queries import predictions
from ordermill.queries.inputs import read_orders
from ordermill.queries.sql import duckdb_sql
from tests import builders
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    collect_sorted_rows,
)


def _order_days_ago(days: int, **fields) -> dict:
    return {"order_datetime": builders.NOON - timedelta(days=days), **fields}


def _compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_forecast_outperforms_recent_mean_baseline(spark, large_data_dir):
    forecast = predictions.demand_forecast(spark, large_data_dir).toArrow().to_pandas()
    error = (
        forecast[["forecast_units", "baseline_units"]]
        .sub(forecast["actual_units"], axis=0)
        .abs()
        .sum()
    )
    assert set(forecast.groupby("category").size()) == {14}
    assert error["forecast_units"] <= 0.9 * error["baseline_units"]


def test_forecast_ignores_holdout_quantities(spark):
    train_rows = [
        _order_days_ago(14, quantity=20),
        _order_days_ago(41, quantity=8),
        _order_days_ago(42, quantity=900),
    ]
    unseen_category_row = _order_days_ago(13, category="New")
    low_demand, high_demand = (
        demand.demand_forecast(
            builders.orders(
                spark,
                *train_rows,
                unseen_category_row,
                _order_days_ago(0, quantity=units),
            )
        )
        for units in (1, 500)
    )
    assert_rows(
        high_demand.drop("actual_units"),
        collect_sorted_rows(low_demand.drop("actual_units")),
    )
    totals = high_demand.groupBy("category", "baseline_units").agg(
        F.count("*"), F.sum("actual_units")
    )
    assert_rows(totals, [("Office", 1.0, 14, 500)])


def test_segments_are_compact(spark, data_dir):
    result = predictions.client_segments(spark, data_dir)
    assert_matches_sql(result.drop("segment"), duckdb_sql("client_activity"), data_dir)
    clients = result.toArrow().to_pandas()
    features = np.log1p(
        clients[["recency_days", "order_count", "total_revenue"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(clients["segment"]).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == clients["segment"]).mean() >= 0.95
    assert (
        distances[clients.index, clients["segment"]].sum()
        <= 0.35 * (features.to_numpy() ** 2).sum()
    )


def test_identical_clients_share_a_segment(spark):
    orders = builders.orders(
        spark, {"quantity": -1}, {"first_name": "Bo", "quantity": -1}
    )
    assert_rows(segments.client_segments(orders).select("segment"), [(0,), (0,)])


def test_repeat_scores_meet_auc_threshold_and_are_calibrated(spark, large_data_dir):
    result = predictions.repeat_purchase_scores(spark, large_data_dir)
    labels_sql = f"""
        SELECT first_name, last_name, count(*) FILTER (age >= 56) AS earlier_orders, min(age) < 56 AS came_back
        FROM ({duckdb_sql("client_orders")}) GROUP BY ALL HAVING earlier_orders > 0
    """
    assert_matches_sql(result.drop("probability"), labels_sql, large_data_dir)
    scores = result.toArrow().to_pandas()
    assert _compute_roc_auc(scores["came_back"], scores["probability"]) >= 0.8
    assert scores["probability"].mean() == pytest.approx(
        scores["came_back"].mean(), abs=0.08
    )


def test_repeat_scores_ignore_holdout_orders(spark, data_dir):
    orders = with_order_age(read_orders(spark, data_dir))
    filtered = orders.where(~F.col("age").between(1, propensity.REPEAT_DAYS - 1))
    full_scores, filtered_scores = (
        propensity.repeat_purchase_scores(df).drop("came_back")
        for df in (orders, filtered)
    )
    assert_rows(filtered_scores, collect_sorted_rows(full_scores))


def test_express_scores_meet_auc_threshold_and_are_calibrated(spark, large_data_dir):
    result = predictions.express_propensity(spark, large_data_dir)
    labels_sql = """
        SELECT seq, lower(ship_mode) = 'same day' AS is_express FROM order_history WHERE ship_mode IS NOT NULL
        QUALIFY max(order_datetime::DATE) OVER () - order_datetime::DATE < 28
    """
    assert_matches_sql(result.drop("probability"), labels_sql, large_data_dir)
    scores = result.toArrow().to_pandas()
    assert _compute_roc_auc(scores["is_express"], scores["probability"]) >= 0.66
    assert scores["probability"].mean() == pytest.approx(
        scores["is_express"].mean(), abs=0.05
    )


def test_express_scores_handle_unseen_values_and_ignore_holdout_ship_mode(spark):
    unseen = {
        "category": None,
        "method_of_payment": "Barter",
        "first_name": None,
        "unit_price": None,
    }
    train_rows = [
        _order_days_ago(30),
        _order_days_ago(31, ship_mode="Economy", category="Garden"),
    ]
    orders = builders.orders(
        spark,
        *train_rows,
        _order_days_ago(0, **unseen),
        _order_days_ago(0, ship_mode="Economy", **unseen),
    )
    (_, _, express_score), (_, _, economy_score) = collect_sorted_rows(
        propensity.express_propensity(orders)
    )
    assert 0 < express_score == economy_score < 1


def test_express_probability_defaults_to_half_without_training_data(spark):
    assert_rows(
        propensity.express_propensity(builders.orders(spark, {})), [(1, True, 0.5)]
    )


def test_recommendations_exclude_past_purchases_and_outperform_popularity_baseline(
    spark, large_data_dir
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(dict)
    with connect_duckdb(large_data_dir) as conn:
        orders = conn.sql(duckdb_sql("client_orders")).filter("product IS NOT NULL")
        for first, last, product, age in orders.select(
            "first_name, last_name, product, age"
        ).fetchall():
            (holdout if age < 28 else train)[first, last].add(product)
    for first, last, position, product in collect_sorted_rows(
        predictions.product_recommendations(spark, large_data_dir)
    ):
        recommended[first, last][position] = product

    assert recommended.keys() == train.keys()
    client_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        client_counts, key=lambda product: (-client_counts[product], product)
    )
    hits = baseline_hits = 0
    for client, purchased in train.items():
        products = set(recommended[client].values())
        assert sorted(recommended[client]) == list(range(1, 11))
        assert len(products) == 10 and not products & purchased
        hits += bool(products & holdout[client])
        baseline_hits += bool(
            holdout[client].intersection(
                islice((p for p in best_sellers if p not in purchased), 10)
            )
        )
    assert hits > baseline_hits


def test_recommends_remaining_products_when_best_sellers_are_already_purchased(spark):
    purchases = {"Ada": "abcde", "Bo": "abcd", "Cy": "ab"}
    rows = [
        _order_days_ago(30, first_name=client, product=name)
        for client, names in purchases.items()
        for name in names
    ]
    result = recommendations.product_recommendations(
        builders.orders(spark, *rows, _order_days_ago(0, product="new")), k=3
    )
    assert_rows(
        result.select("first_name", "product"),
        [("Bo", "e"), ("Cy", "c"), ("Cy", "d"), ("Cy", "e")],
    )


def test_candidate_aggregation_partitions_scale_with_candidate_count(
    spark, monkeypatch
):
    monkeypatch.setattr("ordermill.session.ROWS_PER_TASK", 10)
    purchase_rows = [("Ada", str(n), 1, 1) for n in range(100)]
    purchases = spark.createDataFrame(
        purchase_rows, "first_name string, last_name string, breadth long, rank long"
    )
    co_purchase_rows = [(1, 100, rank, 0.5) for rank in (2, 3)]
    co_purchases = spark.createDataFrame(
        co_purchase_rows, "rank long, clients long, companion long, share double"
    )
    candidates = recommendations._generate_candidates(purchases, co_purchases, k=1)
    assert candidates.rdd.getNumPartitions() >= 40
    assert_rows(
        candidates.groupBy("rank", "affinity").count(), [(2, 0.5, 100), (3, 0.5, 100)]
    )


def test_most_sub_category_suggestions_match_catalog(spark, large_data_dir):
    suggestions = (
        predictions.sub_category_suggestions(spark, large_data_dir)
        .toArrow()
        .to_pandas()
    )
    known_labels = set(zip(suggestions["category"], suggestions["sub_category"]))
    assert (
        set(
            zip(
                suggestions["suggested_category"], suggestions["suggested_sub_category"]
            )
        )
        <= known_labels
    )
    assert suggestions["agrees"].mean() >= 0.75


def test_sub_category_suggestions_use_leave_one_out_scoring(spark):
    names_by_label = {
        "Lamps": ["Red Lamp", "Tall Lamp", "Lamp L-1", "Desk lamp"],
        "Chairs": ["Oak Chair", "Low Chair", "Misfiled Lamp"],
        "Odd": ["Zzz"],
        "Odder": ["Zzz"],
    }
    rows = [
        {"sub_category": label, "product": name}
        for label, names in names_by_label.items()
        for name in names
    ]
    suggestions = filing.sub_category_suggestions(builders.catalog(spark, *rows))
    mismatches = suggestions.where(~F.col("agrees")).select(
        "product", "suggested_sub_category"
    )
    assert_rows(
        mismatches, [("Misfiled Lamp", "Lamps"), ("Zzz", "Lamps"), ("Zzz", "Lamps")]
    )


def test_single_product_catalog_yields_no_suggestion(spark):
    suggestions = filing.sub_category_suggestions(builders.catalog(spark, {}))
    assert_rows(suggestions, [("Office", "Tools", "Stapler", None, None, False)])
