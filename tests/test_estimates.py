"""Tests for the sketches, forecast and tier model, validated against exact counts and held-out orders."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from tests.builders import at, make_df, write_dataset
from tests.compare import assert_same_rows, collect_rows, run_sql
from timebraid.definitions import load_sql_definition
from timebraid.plans.audits import approx_delay_quantiles
from timebraid.plans.forecast import project_shares
from timebraid.plans.revenue import approx_buyers_by_tier
from timebraid.plans.tier_model import TierModel, accuracy, learn_missing_tiers
from timebraid.plans.tuning import approx_hot_customers
from timebraid.sources.dataset import Dataset


@pytest.fixture(scope="module")
def crowd_dir(spark, tmp_path_factory) -> str:
    """Write a dataset with far more customers than a sketch can hold, a few of them near the reporting thresholds."""
    customer_ids = (
        [f"C{i}" for i in range(58_000)]
        + ["heavy"] * 1_550
        + [""] * 301
        + ["light"] * 149
    )
    orders = [
        (n, customer_ids[n * 7_919 % len(customer_ids)], "P", 1.0, at(n * 4))
        for n in range(len(customer_ids))
    ]
    return write_dataset(tmp_path_factory.mktemp("crowd"), {"order_outbox": orders})


@pytest.fixture(params=["rough_dir", "crowd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def enriched_orders(data_dir: str) -> list[tuple]:
    return collect_rows(run_sql(load_sql_definition("table_join_left"), data_dir))


def test_approx_hot_customers_finds_heavy_hitters_within_error_bound(spark, data_dir):
    counts = Counter(
        row[1]
        for row in collect_rows(Dataset(spark, data_dir).table("order_outbox"))
        if row[1] is not None
    )
    total = counts.total()
    reported = collect_rows(approx_hot_customers(spark, data_dir))
    assert {
        customer for customer, count in counts.items() if count >= 0.005 * total
    } <= {row[0] for row in reported}
    for customer, estimate, total_rows in reported:
        assert total_rows == total
        assert abs(estimate - counts[customer]) <= 0.0025 * total <= counts[customer]


@pytest.mark.parametrize("dataset", ["sample_dir", "rough_dir"])
def test_delay_quantiles_are_observed_values_within_rank_error(request, spark, dataset):
    data_dir = request.getfixturevalue(dataset)
    delays = defaultdict(list)
    for topic, *_, record_ts, arrival_ts in collect_rows(
        Dataset(spark, data_dir).logs().envelopes()
    ):
        delays[topic, arrival_ts.date()].append(
            (arrival_ts - record_ts) // timedelta(microseconds=1)
        )
    quantiles = collect_rows(approx_delay_quantiles(spark, data_dir))
    assert len({row[:3] for row in quantiles}) == len(quantiles) == 5 * len(delays)
    for topic, day, permille, record_count, estimate in quantiles:
        observed = delays[topic, day]
        assert record_count == len(observed) and estimate in observed
        assert (
            sum(delay < estimate for delay in observed)
            <= (permille + 1) / 1000 * record_count + 1
        )
        assert (
            sum(delay <= estimate for delay in observed)
            >= (permille - 1) / 1000 * record_count - 1
        )


def test_forecast_applies_observed_tier_transitions(spark):
    transitions = [
        ("a", "a", 1),
        ("a", "end", 3),
        ("gone", "a", 2),
        ("a", None, 4),
        ("end", None, 1),
    ]
    shares_df = project_shares(
        make_df(spark, transitions, "from_tier string, to_tier string, count bigint"), 2
    )
    expected = [
        (step, tier, share)
        for step, retained_share in enumerate([0.8, 0.2, 0.05])
        for tier, share in (
            ("a", retained_share),
            ("end", 1 - retained_share),
            ("gone", 0.0),
        )
    ]
    assert_same_rows(shares_df, expected)


def test_later_orders_are_excluded_from_training(spark, tmp_path):
    orders = [(0, "early", "P", 10.0, at(0))] + [
        (n, "late", "P", 10.0, at(5 * 86_400)) for n in range(1, 30)
    ]
    changes = [(1, "early", "SILVER", at(0)), (2, "late", "GOLD", at(0))]
    predictions_df = learn_missing_tiers(
        spark, write_dataset(tmp_path, {"order_outbox": orders, "tier_outbox": changes})
    )
    assert collect_rows(
        predictions_df.select("actual_tier", "predicted_tier").distinct()
    ) == [("GOLD", "SILVER")]


def test_predict_handles_null_unseen_and_extreme_features(spark):
    schema = "product_id string, amount double, tier string"
    model = TierModel.train(
        make_df(spark, [("P", 10.0, "GOLD")] * 3 + [("Q", 60.0, "SILVER")], schema)
    )
    edge_cases = [
        (None, None, "GOLD"),
        ("new", float("nan"), "GOLD"),
        ("P", 1e300, "GOLD"),
        ("Q", 99.0, "SILVER"),
    ]
    predictions_df = model.predict(make_df(spark, edge_cases, schema))
    assert predictions_df.where(col("confidence").between(1 / 3, 1)).count() == 4
    assert collect_rows(accuracy(predictions_df)) == [(4, 1.0, 0.25)]
