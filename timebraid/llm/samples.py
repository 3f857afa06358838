"""Bounded, deterministic samples of labelled documents for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from timebraid.llm.columns import to_valid_text


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int,
    label_column: str,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Sample at most ``sample_size`` rows of ``draw``, integer ``label`` and ``text``, independently of partitioning.

    ``draw`` is a hash used as a pseudorandom sort key. Null ids and null labels are ignored, and rows are
    deduplicated. An id with two labels yields two examples; an id with several texts uses the one that sorts first.
    """
    texts = docs.select(
        col(id_column).alias("id"), to_valid_text(text_column).alias("text")
    )
    valid_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    ).dropna()
    candidates = (
        valid_labels.distinct()
        .join(texts, "id", "left_semi")
        .withColumn("draw", xxhash64("id", "label"))
    )
    sampled_labels = candidates.orderBy("draw").limit(sample_size)
    return (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
    )
