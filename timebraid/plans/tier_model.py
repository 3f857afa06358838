"""Predict the customer tier from order features, for orders left unmatched by the table join.

The model is naive Bayes over two features: the amount band and the product. It consists only of
counts, so training is a simple aggregation and predictions are deterministic.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    isnull,
    lit,
    when,
)

from timebraid.functions.shop import finite_or_null
from timebraid.operators.sizing import broadcast_if_small
from timebraid.plans.enrichment import enrich_orders_with_tier
from timebraid.sources.dataset import Dataset
from timebraid.sources.folder import Folder
from timebraid.sources.scratch import create_scratch_folder, stage

log = logging.getLogger(__name__)

# In alphabetical order, which is how ties are broken.
TIERS = ("BRONZE", "GOLD", "SILVER")
BAND_WIDTH = 50

# Pseudo-counts added to each band and product, split across tiers by their priors. Most products
# are rare, so they need stronger smoothing to keep a few orders from dominating a prediction.
BAND_SMOOTHING = 1.0
PRODUCT_SMOOTHING = 10.0


@dataclass(frozen=True)
class TierModel:
    """Naive Bayes model holding the tier priors and the tier counts per amount band and per product."""

    priors: dict[str, float]
    bands: DataFrame
    products: DataFrame

    @classmethod
    def train(cls, labelled_orders: DataFrame) -> TierModel:
        """Fit the model on orders with ``product_id``, ``amount`` and a ``tier`` in ``TIERS``."""

        def count_by_tier(prefix: str) -> list[Column]:
            return [
                count_if(col("tier") == tier).alias(f"{prefix}{tier}") for tier in TIERS
            ]

        totals = labelled_orders.agg(*count_by_tier("")).first().asDict()
        by_band = labelled_orders.groupBy(_amount_band().alias("band")).agg(
            *count_by_tier("band_")
        )
        by_product = labelled_orders.groupBy("product_id").agg(
            *count_by_tier("product_")
        )
        return cls(
            priors={
                tier: (count + 1) / (sum(totals.values()) + len(TIERS))
                for tier, count in totals.items()
            },
            bands=broadcast_if_small(by_band),
            products=broadcast_if_small(by_product),
        )

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_tier``, its ``confidence``, and the band's most frequent tier as a baseline.

        A null or unseen feature contributes no evidence. The baseline is null for a null or unseen band.
        """
        orders_with_counts = (
            orders.withColumn("band", _amount_band())
            .join(self.bands, "band", "left")
            .join(self.products, "product_id", "left")
        )
        scores = [
            (coalesce(f"band_{tier}", lit(0)) + BAND_SMOOTHING * prior)
            * (coalesce(f"product_{tier}", lit(0)) + PRODUCT_SMOOTHING * prior)
            / prior
            for tier, prior in self.priors.items()
        ]
        return orders_with_counts.select(
            *orders.columns,
            _highest_scoring_tier(scores).alias("predicted_tier"),
            (greatest(*scores) / sum(scores)).alias("confidence"),
            _highest_scoring_tier([col(f"band_{tier}") for tier in TIERS]).alias(
                "baseline_tier"
            ),
        )


def learn_missing_tiers(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2024, 1, 6, tzinfo=timezone.utc),
    accuracy_table: Folder | None = None,
) -> DataFrame:
    """Train on orders before ``train_before``, evaluate on the rest, and predict missing tiers.

    Model and baseline test accuracy are written to ``accuracy_table``, which defaults to a scratch folder.
    """
    orders = stage(
        enrich_orders_with_tier(Dataset(spark, data_dir), "product_id", "amount").drop(
            "customer_id"
        )
    )
    is_labelled = col("tier").isin(*TIERS)
    before_cutoff = col("created_ts") < train_before
    model = TierModel.train(orders.where(is_labelled & before_cutoff))

    table = accuracy_table or create_scratch_folder(spark, "tier-model") / "accuracy"
    metrics = table.write(
        accuracy(model.predict(orders.where(is_labelled & ~before_cutoff)))
    ).first()
    log.info(
        "Tier model on %d test orders: accuracy %s, baseline %s; see %s",
        *metrics,
        table.path,
    )

    return model.predict(
        orders.where((is_labelled & ~before_cutoff) | isnull("tier"))
    ).select(
        "order_seq",
        when(is_labelled, "test").otherwise("missing").alias("role"),
        col("tier").alias("actual_tier"),
        "predicted_tier",
        "confidence",
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled ``orders`` and the ``model`` and ``baseline`` accuracy."""

    def compute_accuracy(prediction_column: str) -> Column:
        return avg(col(prediction_column).eqNullSafe(col("tier")).cast("int"))

    return predictions.agg(
        F.count("*").alias("orders"),
        compute_accuracy("predicted_tier").alias("model"),
        compute_accuracy("baseline_tier").alias("baseline"),
    )


def _amount_band() -> Column:
    return floor(finite_or_null("amount") / BAND_WIDTH)


def _highest_scoring_tier(scores: list[Column]) -> Column:
    return coalesce(
        *(when(score == greatest(*scores), tier) for tier, score in zip(TIERS, scores))
    )
