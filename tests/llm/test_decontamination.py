"""Tests for benchmark decontamination, using a brute-force n-gram search as the reference."""

import random

import pytest

from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm import plain
from timebraid.llm import decontamination, find_contamination
from timebraid.session import configured

BENCHMARK_SCHEMA = "item_id bigint, text string"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def run_contamination_check(spark, docs: list[tuple], items: list[tuple], **options):
    result_df = find_contamination(
        make_df(spark, docs, plain.DOCUMENTS_SCHEMA),
        make_df(spark, items, BENCHMARK_SCHEMA),
        **options
    )
    return result_df.select("doc_id", "n_words", "n_hit", "item_ids")


def test_ngram_matching_ignores_only_ascii_case_and_punctuation(spark):
    items = [
        (10, PASSAGE),
        (9, PASSAGE),
        (9, PASSAGE),
        (3, "Éa b"),
        (None, "solo"),
        (4, "?!"),
        (5, None),
    ]
    docs = [
        (1, "So: ONE, two-three\nfour five six seven eight nine ten; eleven!"),
        (2, "one two three four five six seven eight nine"),
        (3, "éa b Éa B"),
        (3, "solo solo"),
        (None, "Éa b"),
        (6, None),
    ]
    expected = [
        (1, 12, 11, ["10", "9"]),
        (2, 9, 0, []),
        (3, 4, 2, ["3"]),
        (3, 2, 2, []),
    ]
    expected += [(None, 2, 2, ["3"]), (6, 0, 0, [])]
    assert_same_rows(
        run_contamination_check(spark, docs + docs[:1], items), expected + expected[:1]
    )


@pytest.mark.parametrize(
    "broadcast_bytes, filter_slots",
    [(1 << 20, 1 << 20), (0, 1 << 20), (0, 1)],
    ids=["broadcast", "shuffled", "shuffled behind a full filter"],
)
def test_matches_reference_on_small_vocabulary_with_near_misses(
    spark, odd_rows, monkeypatch, broadcast_bytes, filter_slots
):
    monkeypatch.setattr(decontamination, "_FILTER_SLOTS", filter_slots)
    rng = random.Random(1)
    items = [
        (item_id, " ".join(rng.choices("ab", k=rng.randint(7, 14))))
        for item_id in range(25)
    ]
    items += [(30, "c"), (31, "d a"), (32, "w0 w1 w4 w9")]
    docs = odd_rows + [
        (100 + n, " ".join(rng.choices("abcd", [30, 30, 1, 1], k=n))) for n in range(80)
    ]
    expected = [
        (doc_id, *overlap)
        for (doc_id, _), overlap in zip(
            docs, plain.find_benchmark_overlaps([text for _, text in docs], items)
        )
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            run_contamination_check(
                spark, docs, items, broadcast_bytes=broadcast_bytes
            ),
            expected,
        )


def test_lower_containment_threshold_tolerates_one_changed_word(spark):
    ten_words = PASSAGE.rsplit(" ", 2)[0]
    docs = [
        (1, ten_words.replace("five", "5")),
        (2, ten_words.replace("three", "3").replace("eight", "8")),
    ]
    assert sorted(
        collect_rows(
            run_contamination_check(spark, docs, [(1, ten_words)], containment=0.6)
        )
    ) == [(1, 10, 10, ["1"]), (2, 10, 0, [])]


def test_empty_benchmark_yields_no_matches(spark):
    assert collect_rows(run_contamination_check(spark, [(1, PASSAGE)], [])) == [
        (1, 12, 0, [])
    ]
