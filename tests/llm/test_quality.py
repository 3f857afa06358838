"""Tests for text statistics, learned quality rules and the subword classifier."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm import plain
from timebraid.llm.classifier import (
    SubwordClassifier,
    Training,
    fit_classifier,
    score_documents,
)
from timebraid.llm.corpus import read_corpus_table, is_held_out
from timebraid.llm.quality_rules import (
    FEATURES,
    DecisionList,
    Threshold,
    apply_quality_rules,
)
from timebraid.llm.reports import quality_scores, quality_verdicts
from timebraid.llm.samples import sample_labelled_documents
from timebraid.llm.text_statistics import STATISTICS, with_text_statistics

LABELS_SCHEMA = "doc_id bigint, quality int"
FAST_TRAINING = Training(buckets=1 << 12, passes=2, steps=300)


def test_text_statistics_match_reference(spark, odd_rows, sample_rows):
    rows = odd_rows + sample_rows
    stats_df = with_text_statistics(
        make_df(spark, rows, plain.DOCUMENTS_SCHEMA)
    ).select("doc_id", *list(STATISTICS)[:5])
    assert_same_rows(
        stats_df,
        [(doc_id, *plain.compute_text_statistics(text)) for doc_id, text in rows],
    )


def test_applies_base_check_then_first_matching_rule(spark):
    def make_words(count: int, prefix: str = "w") -> str:
        return " ".join(f"{prefix}{i}" for i in range(count)) + " "

    symbol_threshold = Threshold("symbols_per_word", True, 0.5)
    capital_threshold = Threshold("capital_share", True, 0.2)
    rules = DecisionList(
        ((symbol_threshold, Threshold("words", False, 50)), (capital_threshold,))
    )
    cases = [
        (None, "base"),
        (make_words(49), "base"),
        (make_words(50), None),
        (make_words(30) + "x " * 30, None),
        (make_words(30) + "x " * 31, "base"),
        (make_words(50, "#W"), "symbols_per_word > 0.5 and words <= 50"),
        (make_words(51, "#W"), "capital_share > 0.2"),
    ]
    result_df = apply_quality_rules(
        make_df(spark, cases, "text string, expected string"), rules
    )
    assert collect_rows(result_df.select("rejected_by", "kept")) == [
        (reason, reason is None) for _, reason in cases
    ]


def test_sequential_covering_recovers_true_rules_from_noisy_labels():
    rng = np.random.default_rng(3)
    features = rng.random((3_000, len(FEATURES)))
    is_low_quality = (features[:, 2] > 0.8) | (
        (features[:, 0] <= 0.3) & (features[:, 6] > 0.6)
    )
    model = DecisionList.learn(features, is_low_quality ^ (rng.random(3_000) < 0.03))
    assert [
        {(cond.feature, cond.above, round(cond.value, 1)) for cond in rule}
        for rule in model.rules
    ] == [
        {("symbols_per_word", True, 0.8)},
        {("words", False, 0.3), ("capital_share", True, 0.6)},
    ]


@pytest.mark.parametrize("labels", [[], [False] * 9, [True] * 9, [True, False] * 9])
def test_non_separable_labels_produce_no_rules(labels):
    assert (
        DecisionList.learn(
            np.ones((len(labels), len(FEATURES))), np.array(labels, bool)
        ).rules
        == ()
    )


def test_learned_rules_generalize_to_held_out_documents(spark, larger_dir):
    result_df = quality_verdicts(spark, larger_dir).join(
        read_corpus_table(spark, larger_dir, "labels"), "doc_id"
    )
    outcomes = collect_rows(
        result_df.where(is_held_out() & ~col("base_failed")).select("kept", "quality")
    )
    assert (False, 0) in outcomes
    assert np.mean([kept == quality for kept, quality in outcomes]) >= 0.98


def test_classifier_generalizes_to_held_out_documents(spark, larger_dir):
    scored_df = quality_scores(spark, larger_dir).join(
        read_corpus_table(spark, larger_dir, "labels"), "doc_id"
    )
    outcomes = collect_rows(scored_df.where("held_out").select("quality", "predicted"))
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for quality, predicted in outcomes
                    if quality == label
                ]
            )
            >= 0.9
        )


def test_three_class_model_generalizes_to_unseen_words_via_subwords():
    texts = pa.array(
        [
            f"{stem}{suffix}"
            for suffix in ("ization", "###", "lich")
            for stem in ("ab", "ko", "tur", "me")
        ]
    )
    model = SubwordClassifier.untrained(3, FAST_TRAINING).descend(
        texts, np.repeat([0, 1, 2], 4), np.linspace(1, 0, 300), 0
    )
    probabilities = model.probabilities(pa.array(["wexization", "wex###", "wexlich"]))
    assert probabilities.argmax(axis=1).tolist() == [0, 1, 2]
    assert probabilities.sum(axis=1) == pytest.approx(1)


def test_model_is_independent_of_partitioning_and_scores_every_document(
    spark, odd_docs, odd_rows
):
    labels_df = make_df(
        spark,
        [(doc_id, doc_id % 3) for doc_id, _ in odd_rows] + [(None, 1), (3, None)],
        LABELS_SCHEMA,
    )
    model_a, model_b = (
        fit_classifier(odd_docs.repartition(n), labels_df.repartition(n), FAST_TRAINING)
        for n in (1, 3)
    )
    assert np.array_equal(model_a.embeddings, model_b.embeddings)
    assert score_documents(odd_docs, model_a).where(
        col("score").between(0, 1)
    ).count() == len(odd_rows)


def test_scores_default_to_one_half_without_labels(spark, odd_docs):
    scored_df = score_documents(
        odd_docs,
        fit_classifier(odd_docs, make_df(spark, [], LABELS_SCHEMA), FAST_TRAINING),
    )
    assert set(collect_rows(scored_df.select("score", "predicted"))) == {(0.5, 0)}


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs_df = make_df(
        spark, [(i % 40, "text") for i in range(200)], plain.DOCUMENTS_SCHEMA
    )
    labels_df = make_df(spark, [(i % 100, 1) for i in range(300)], LABELS_SCHEMA)
    assert [
        sample_labelled_documents(
            docs_df, labels_df, size, "quality", "doc_id", "text"
        ).count()
        for size in (25, 99)
    ] == [25, 40]
