"""Preprocess a corpus: language filtering, near-deduplication, decontamination, secret redaction and BPE encoding.

Each stage takes the Spark session, the documents returned by the previous stage, and the corpus directory.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from timebraid.llm import (
    bpe_round_trip,
    drop_near_duplicates,
    find_contamination,
    fit_language_filter,
    identify_languages,
    redact_secrets,
)
from timebraid.llm.corpus import BYTE_RANKS_FILE, read_corpus_table
from timebraid.session import build_session
from timebraid.sources.scratch import stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the ``lang`` column.

    If no document has a language label, there is no training data and all documents are kept.
    """
    model = fit_language_filter(docs)
    if not model.languages:
        return docs
    return (
        identify_languages(_wrap_documents(docs), model)
        .where("accepted")
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (five-word shingles, similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    contamination_df = find_contamination(
        _wrap_documents(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.where(~col("contaminated")).select("document.*")


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and update ``n_chars``. No documents are dropped."""
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(size("secrets") > 0, length("text")).otherwise(
            col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return (
        redact_secrets(_wrap_documents(docs))
        .select(document.alias("document"))
        .select("document.*")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents with byte-level BPE and flag whether each one round-trips. Null text yields no tokens."""
    round_trips = col("decoded") == coalesce("text", lit("")).cast("binary")
    return bpe_round_trip(docs, BYTE_RANKS_FILE).select(
        "doc_id", "n_tokens", "token_ids", round_trips.alias("round_trips")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("secret_scan", remove_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the id, the text and the full row as a struct, so operators cannot overwrite the original columns."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data",
        required=True,
        metavar="DIR",
        help="folder of the tables documents and benchmark",
    )
    parser.add_argument(
        "--out",
        required=True,
        metavar="DIR",
        help="new Parquet table for the token ids",
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
