"""Forecast the tier distribution with a Markov chain built from observed tier transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit

from timebraid.plans.customers import get_customer_changes, with_next_tier_change
from timebraid.sources.dataset import Dataset
from timebraid.sources.logs import union
from timebraid.sources.scratch import stage


def tier_mix_forecast(spark: SparkSession, data_dir: str, steps: int = 20) -> DataFrame:
    """Forecast each tier's share of customers over the next ``steps`` updates per customer."""
    transitions = with_next_tier_change(get_customer_changes(Dataset(spark, data_dir)))
    return project_shares(transitions.groupBy("from_tier", "to_tier").count(), steps)


def project_shares(transition_counts: DataFrame, steps: int) -> DataFrame:
    """Return the projected ``share`` of each ``tier`` at each ``step``, starting from 0.

    ``transition_counts`` has ``from_tier``, ``to_tier`` and ``count``, where a null ``to_tier`` counts the
    customers currently in ``from_tier``. A tier with no outgoing transitions is an absorbing state.
    Tiers are free text with unbounded cardinality, so each step is computed as a join.
    """
    counts = stage(transition_counts)
    current = counts.where(isnull("to_tier"))
    transitions = counts.where(isnotnull("to_tier"))
    outgoing_totals = transitions.groupBy("from_tier").agg(
        F.sum("count").alias("leaving")
    )
    transition_probs = stage(
        transitions.join(outgoing_totals, "from_tier").select(
            col("from_tier").alias("tier"),
            "to_tier",
            (col("count") / col("leaving")).alias("chance"),
        )
    )
    zero_shares = counts.select(col("from_tier").alias("tier"), lit(0.0).alias("share"))

    def sum_by_tier(df: DataFrame) -> DataFrame:
        return stage(
            df.unionByName(zero_shares)
            .groupBy("tier")
            .agg(F.sum("share").alias("share"))
        )

    customer_count = current.agg(F.sum("count")).scalar()
    shares = [
        sum_by_tier(
            current.select(
                col("from_tier").alias("tier"),
                (col("count") / customer_count).alias("share"),
            )
        )
    ]
    for _ in range(steps):
        joined = shares[-1].join(transition_probs, "tier", "left")
        weighted_share = col("share") * coalesce("chance", lit(1.0))
        shares.append(
            sum_by_tier(
                joined.select(
                    coalesce("to_tier", "tier").alias("tier"),
                    weighted_share.alias("share"),
                )
            )
        )
    return union(
        df.select(lit(step).alias("step"), "tier", "share")
        for step, df in enumerate(shares)
    )
