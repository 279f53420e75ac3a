"""Tests that the models outperform simple baselines on held-out data and handle very small inputs."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.models import queries
from tallyhouse.models.categories import suggest_categories
from tallyhouse.models.demand import forecast_demand
from tallyhouse.models.payment_risk import score_payments
from tallyhouse.models.recommendations import recommend_products
from tallyhouse.models.segments import RFM_COLUMNS, segment_customers
from tallyhouse.sources.deliveries import read_delivery
from tallyhouse.sources.tables import literal_table, read_table, read_tables
from tests.deliveries import write_csv_delivery
from tests.support import assert_rows, collect_rows, sample_data_dir, sql_rows, table


@pytest.fixture(params=["sf0.01", "sf0.1"])
def shop_data(request):
    return sample_data_dir(request.param)


def test_category_model_beats_majority_class_baseline(spark, shop_data):
    predictions = (
        queries.product_category_imputation(spark, shop_data).toArrow().to_pandas()
    )
    train = predictions[predictions.row_use == "train"]
    test = predictions[predictions.row_use == "test"]
    baseline_accuracy = (test.category == train.category.mode()[0]).mean()
    assert (test.category == test.predicted_category).mean() > baseline_accuracy + 0.3
    assert predictions.predicted_category.isin(train.category).all()
    assert predictions.confidence.between(0, 1).all()


def test_category_model_handles_thousands_of_classes(spark):
    rows = [
        (
            n,
            str(n),
            f"brand{n // 5 % 90} kind{n // 5} model{n}",
            f"shelf {n // 5}",
            str(2 ** (n // 5 % 25)),
        )
        for n in range(20_000)
    ]
    test_df = suggest_categories(table(spark, "products_raw", rows)).where(
        "row_use = 'test'"
    )
    assert test_df.where("category = predicted_category").count() > 0.99 * 4000


@pytest.mark.parametrize(
    ("label", "suggestion"), [("Home", ("Home", 1.0)), (" ", (None, None))]
)
def test_category_model_handles_single_class_or_no_labels(spark, label, suggestion):
    raw_df = table(
        spark,
        "products_raw",
        [(1, "1", "Mug", label, "5"), (2, "2", None, "NA", "free")],
    )
    assert_rows(
        suggest_categories(raw_df).select("predicted_category", "confidence"),
        [suggestion] * 2,
    )


def test_risk_model_discriminates_failures_and_is_calibrated(spark, shop_data):
    predictions = queries.payment_failure_risk(spark, shop_data).toArrow().to_pandas()
    test = predictions[predictions.row_use == "test"]
    failed = test.failed.astype(bool)
    roc_auc = (test.risk.rank()[failed].mean() - (failed.sum() + 1) / 2) / (
        ~failed
    ).sum()
    assert roc_auc > 0.68
    assert abs(test.risk.mean() - failed.mean()) < 0.04
    assert predictions.risk.between(0, 1).all()
    assert (
        predictions.groupby(["customer_id", "amount", "method"], dropna=False)
        .risk.nunique()
        .max()
        == 1
    )


@pytest.mark.parametrize(
    ("status", "risk"), [("Completed", 0.0), (" FAILED", 1.0), ("Pending", None)]
)
def test_risk_model_handles_single_class_or_no_labels(spark, status, risk):
    payments = table(
        spark, "new_payments", [(None, 1, 1, Decimal(-5), "Cash", status), (None,) * 6]
    )
    assert_rows(score_payments(payments).select("risk"), [(risk,)] * 2)


def test_scoring_works_after_reading_delivery_in_same_session(spark, tmp_path):
    read_delivery(spark, write_csv_delivery(tmp_path / "in"))
    assert (
        queries.payment_failure_risk(spark, sample_data_dir("sf0.001"))
        .where("risk > 0")
        .count()
    )


def test_segments_are_compact_and_numbered_by_spend(spark, shop_data):
    predictions = queries.customer_segments(spark, shop_data).toArrow().to_pandas()
    features = np.log1p(predictions[RFM_COLUMNS].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(predictions.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.revenue.is_monotonic_decreasing
    assert (squared_distances.argmin(axis=1) + 1 == predictions.segment).mean() > 0.9
    assert (
        squared_distances[predictions.index, predictions.segment - 1].sum()
        < 0.45 * (features**2).to_numpy().sum()
    )


def test_rfm_metrics_and_segments_on_small_input(spark):
    orders = [
        (1, 1, 1, 1, date(2026, 1, 1), "completed", None),
        (2, 2, 1, 1, date(2026, 1, 1), "completed", Decimal(-3)),
        (3, 3, 1, 1, date(2026, 1, 8), "completed", Decimal(9)),
        (4, 3, 1, 1, date(2026, 2, 1), "pending", Decimal(9)),
    ]
    segments_df = segment_customers(table(spark, "shop_orders", orders))
    assert_rows(segments_df, [(1, 7, 1, 0, 2), (2, 7, 1, -3, 2), (3, 0, 1, 9, 1)])


def test_forecast_beats_recent_mean_baseline(spark):
    data_dir = sample_data_dir("sf0.1")
    daily_counts_sql = """SELECT category, order_date, count(*)
        FROM shop_orders JOIN shop_products USING (product_id) WHERE order_date NOTNULL GROUP BY ALL"""
    counts = Counter(
        {
            (category, day): n
            for category, day, n in sql_rows(daily_counts_sql, data_dir)
        }
    )
    last_day = max(day for _, day in counts)
    rows = collect_rows(queries.category_demand_forecast(spark, data_dir))
    assert len(rows) == 56 * len({category for category, _ in counts})

    model_error = baseline_error = 0
    for category, day, actual, forecast in rows:
        assert forecast >= 0 and actual == (
            counts[category, day] if day <= last_day else None
        )
        if actual is not None:
            recent_mean = (
                sum(
                    counts[category, last_day - timedelta(lag)] for lag in range(28, 56)
                )
                / 28
            )
            model_error += (forecast - actual) ** 2
            baseline_error += (recent_mean - actual) ** 2
    assert model_error < 0.8**2 * baseline_error


def test_backtest_does_not_leak_holdout_data(spark):
    orders, products = read_tables(
        spark, sample_data_dir("sf0.001"), "shop_orders", "shop_products"
    )
    backtest_df = (
        forecast_demand(orders, products)
        .where("actual_orders IS NOT NULL")
        .drop("actual_orders")
    )
    holdout_start = backtest_df.agg(F.min("forecast_date")).first()[0]
    perturbed_orders = orders.union(orders.where(col("order_date") >= holdout_start))
    rerun_df = (
        forecast_demand(perturbed_orders, products)
        .where("actual_orders IS NOT NULL")
        .drop("actual_orders")
    )
    assert_rows(rerun_df, collect_rows(backtest_df))


def test_recommendations_beat_popularity_baseline(spark, shop_data):
    orders = read_table(spark, shop_data, "shop_orders").sort("order_id")
    purchases = defaultdict(dict)
    for customer, product in collect_rows(
        orders.select("customer_id", "product_id").dropna()
    ):
        purchases[customer].setdefault(product)
    held_out = {
        customer: history.popitem()[0]
        for customer, history in purchases.items()
        if len(history) >= 3
    }
    buyer_counts = Counter(
        product for history in purchases.values() for product in history
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(dict)
    for customer, rank, product in collect_rows(
        queries.product_recommendations(spark, shop_data)
    ):
        assert product in buyer_counts and product not in purchases[customer]
        recommendations[customer][product] = rank
    assert all(
        sorted(recommendations[customer].values()) == [1, 2, 3, 4, 5]
        for customer in purchases
    )

    model_hits = sum(
        product in recommendations[customer] for customer, product in held_out.items()
    )
    baseline_hits = sum(
        product
        in islice(
            (
                candidate
                for candidate in best_sellers
                if candidate not in purchases[customer]
            ),
            5,
        )
        for customer, product in held_out.items()
    )
    assert model_hits > 1.2 * baseline_hits


def test_recommends_remaining_products_when_most_are_already_purchased(
    spark, as_if_large
):
    purchases = [*((1, product) for product in range(200)), (2, 500), (3, None)]
    rows = [(order_id, *purchase) for order_id, purchase in enumerate(purchases)]
    orders = literal_table(
        spark, rows, "order_id long, customer_id long, product_id long"
    )
    expected = [(1, 1, 500), *((2, rank, rank - 1) for rank in range(1, 6))]
    assert_rows(recommend_products(orders), expected)
