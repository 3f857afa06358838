"""Reports that run each corpus operator on a corpus directory and return one compact row per input row.

Long outputs such as token ids are reduced to digests, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from timebraid.llm.bpe import bpe_round_trip
from timebraid.llm.classifier import fit_classifier, score_documents
from timebraid.llm.corpus import (
    BYTE_RANKS_FILE,
    WORD_TOKENIZER_FILE,
    read_corpus_table,
    is_held_out,
)
from timebraid.llm.decontamination import find_contamination
from timebraid.llm.extraction import extract_main_text, infer_wrappers
from timebraid.llm.language import fit_language_filter, identify_languages
from timebraid.llm.near_duplicates import ChosenPaths, near_duplicate_groups
from timebraid.llm.quality_rules import apply_quality_rules, fit_quality_rules
from timebraid.llm.secret_scan import find_secrets
from timebraid.llm.token_store import write_token_store
from timebraid.sources.scratch import create_scratch_folder

EOS_TOKEN_ID = 2
GENERIC_SECRET_KINDS = ("assign", "access", "hex")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score, from a model fitted without the held-out documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_filter(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "accepted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it is kept, and the rule that rejected it, if any."""
    docs = read_corpus_table(spark, data_dir, "documents")
    rules = fit_quality_rules(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    )
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_quality_rules(docs, rules).select(
        "doc_id", *stat_columns, "base_failed", "kept", "rejected_by"
    )


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a token store and read back each one's start offset, token count and CRC-32."""
    docs = read_corpus_table(spark, data_dir, "documents")
    store = write_token_store(
        docs,
        create_scratch_folder(spark, "tokens").path,
        WORD_TOKENIZER_FILE,
        EOS_TOKEN_ID,
    )
    return store.documents(packed=True).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, infer_wrappers(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    encoded = bpe_round_trip(
        read_corpus_table(spark, data_dir, "documents"), BYTE_RANKS_FILE, packed=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many of each document's words fall in benchmark 10-grams, with a count and digest of the matched items."""
    overlaps = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using two-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), ChosenPaths(shingle_words=2)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality, from a model fitted without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    )
    return score_documents(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, with counts and a digest for the generic kinds."""
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(_filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in GENERIC_SECRET_KINDS
        ),
        sha2(_format_spans(_filter_secrets(*GENERIC_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets")).alias("spans"),
    )


def _filter_secrets(*kinds: str) -> Column:
    return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))


def _format_spans(secrets: Column) -> Column:
    spans = transform(
        secrets,
        lambda secret: concat_ws(":", secret["kind"], secret["start"], secret["end"]),
    )
    return array_join(spans, ",")
