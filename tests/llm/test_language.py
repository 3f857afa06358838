"""Tests for language identification: filter lookups, false positive correction and held-out accuracy."""

from base64 import b64encode

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from corpus_pipeline import keep_known_languages
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from timebraid.llm import LanguageFilter, fit_language_filter, identify_languages
from timebraid.llm.corpus import read_corpus_table
from timebraid.llm.reports import document_languages
from timebraid.llm.words import character_ngrams

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def random_hashes(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def test_ngrams_do_not_cross_padded_word_boundaries():
    counts = [
        np.bincount(word_indices, minlength=3).tolist()
        for _, word_indices in character_ngrams(pa.array(["añ", "", "b"]), 4)
    ]
    assert counts == [[2, 0, 1], [3, 0, 2], [2, 0, 1], [1, 0, 0]]


def test_lookup_returns_all_matching_languages_with_expected_false_positive_rates():
    shared_hashes = random_hashes(50, 99)
    model = LanguageFilter.of(
        {
            f"l{n}": np.concatenate([shared_hashes, random_hashes(300 * n, n)])
            for n in range(11)
        },
        2,
    )
    assert (model.containing(shared_hashes) == [0xFF, 0b111]).all()
    false_positives = np.unpackbits(
        model.containing(random_hashes(200_000, 77)), axis=1, bitorder="little"
    )
    assert false_positives.mean(axis=0)[:11] == pytest.approx(
        model.false_positive_rates, abs=0.01
    )


def test_prediction_corrects_for_false_positives_in_dense_filter():
    words = [
        "".join(
            np.random.default_rng(seed).choice(list("abcdefghijklmnopqrstuvwxyz"), 9)
        )
        for seed in range(200)
    ]
    known_hashes = np.unique(
        np.concatenate(
            [hashes for hashes, _ in character_ngrams(pa.array(words[:5]), 4)]
        )
    )
    model = LanguageFilter.of(
        {"crowded": random_hashes(16_000, 1), "sparse": known_hashes}, slots_per_ngram=1
    )
    languages, scores = model.predict(pa.array([" ".join(words[:15])]))
    assert model.false_positive_rates[0] > scores[0]
    assert languages.to_pylist() == ["sparse"]


def test_accuracy_on_held_out_documents(spark, larger_dir):
    predictions_df = document_languages(spark, larger_dir).join(
        read_corpus_table(spark, larger_dir, "documents"), "doc_id"
    )
    outcomes = collect_rows(
        predictions_df.where("held_out").select(expr("lang = lang_pred and accepted"))
    )
    assert len(outcomes) > 200 and np.mean(outcomes) >= 0.99


def test_rejects_texts_without_letters_or_in_unknown_script(spark):
    labelled_rows = [
        (1, "the other thing", "en"),
        (None, "the thing", "en"),
        (3, "für schöne", "de"),
        (4, "zz", None),
    ]
    model = fit_language_filter(
        make_df(spark, [*labelled_rows, (5, None, "fr")], LABELLED_SCHEMA)
    )
    texts = [None, "", "12 ?!", "THE THING!", "schöne", "日本語"]
    predictions_df = identify_languages(
        make_df(spark, list(zip(texts)), "text string"), model
    )
    expected = [("und", False)] * 3 + [("en", True), ("de", True)]
    assert collect_rows(predictions_df.select("lang_pred", "accepted"))[:5] == expected
    assert collect_rows(predictions_df.select(F.round("score", 1), "accepted"))[2:] == [
        (0, False),
        (1, True),
        (1, True),
        (0, False),
    ]


def test_drops_unknown_languages_and_gibberish_in_known_script_but_keeps_short_documents(
    spark, larger_dir
):
    # The Italian, Finnish and Dutch sentences and the gibberish are synthetic test data.
    rng = np.random.default_rng(0)
    unknown_texts = [
        "Il vecchio pescatore tornava ogni sera al porto con la barca piena di reti e raccontava storie ai bambini",
        "Vanha kalastaja palasi joka ilta satamaan vene täynnä verkkoja ja kertoi tarinoita kylän lapsille",
        "De oude visser keerde elke avond terug naar de haven met een boot vol netten en vertelde verhalen",
        " ".join(map("".join, rng.choice(list("abcdefghijklmnopqrstuvwxyz"), (80, 6)))),
        b64encode(rng.bytes(600)).decode(),
    ]
    corpus_rows = collect_rows(
        read_corpus_table(spark, larger_dir, "documents").select(
            "doc_id", "text", "lang"
        )
    )
    prefixes = (text.split()[:6] for _, text, _ in corpus_rows)
    short_rows = [
        (None, " ".join(words), None)
        for words in prefixes
        if len(words) == 6 and "".join(words).isalpha()
    ]
    docs = make_df(
        spark,
        [*corpus_rows, *short_rows, *((None, text, None) for text in unknown_texts)],
        LABELLED_SCHEMA,
    )
    assert len(short_rows) > 100
    assert_same_rows(
        keep_known_languages(spark, docs, larger_dir), [*corpus_rows, *short_rows]
    )


def test_acceptance_threshold_adapts_to_language_with_large_character_set(spark):
    # Generate synthetic texts from random ideographs so that few long n-grams repeat.
    weights = 1 / np.arange(1, 3_001)
    code_points = 0x4E00 + np.random.default_rng(0).choice(
        3_000, (320, 500), p=weights / weights.sum()
    )
    docs = make_df(
        spark,
        [
            (doc_id, "".join(map(chr, row)), "zh")
            for doc_id, row in enumerate(code_points)
        ],
        LABELLED_SCHEMA,
    )
    predictions_df = identify_languages(
        docs.where("doc_id >= 300"), fit_language_filter(docs.where("doc_id < 300"))
    )
    assert collect_rows(predictions_df.select("accepted")) == [(True,)] * 20


def test_tie_break_prefers_language_with_more_training_rows(spark):
    docs = make_df(
        spark,
        [(1, "same", "aa"), (2, "same", "zz"), (2, "same", "zz")],
        LABELLED_SCHEMA,
    )
    assert_same_rows(
        identify_languages(docs, fit_language_filter(docs)).select("lang_pred"),
        [("zz",)] * 3,
    )


def test_all_texts_are_undetermined_without_training_labels(spark, odd_docs):
    predictions_df = identify_languages(
        odd_docs, fit_language_filter(make_df(spark, [], LABELLED_SCHEMA))
    )
    assert set(collect_rows(predictions_df.select("lang_pred", "score"))) == {
        ("und", 0.0)
    }
