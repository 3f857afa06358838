"""Interpretable quality rules learned from labels, as a decision list of threshold conditions.

Sequential covering learns one rule at a time. Each rule is grown on two thirds of the examples by adding
the condition with the highest information gain, then pruned on the remaining third. The examples it
covers are then removed. The list is applied as one ``CASE WHEN``, without a Python UDF or a shuffle.
"""

import operator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnull, lit, when

from timebraid.llm.samples import sample_labelled_documents
from timebraid.llm.text_statistics import with_text_statistics

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Features available to rules, as (numerator, optional denominator) text statistics columns.
FEATURES = {
    "words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
}

_MIN_COVERED = 3
_MAX_CONDITIONS = 4


class Threshold(NamedTuple):
    """A rule condition: ``feature > value`` if ``above`` is true, otherwise ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        """Evaluate the condition on values of its feature."""
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


Rule = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules. The first rule whose conditions all hold rejects a document; otherwise it is kept."""

    rules: tuple[Rule, ...] = ()

    @classmethod
    def learn(cls, features: np.ndarray, is_bad: np.ndarray) -> "DecisionList":
        """Learn rules that cover the bad examples. Rows must be in random order, and columns must match ``FEATURES``."""
        rules = []
        while is_bad.sum() >= _MIN_COVERED:
            grow_mask = np.zeros(len(is_bad), bool)
            for class_mask in (is_bad, ~is_bad):
                grow_mask[class_mask] = np.arange(class_mask.sum()) % 3 < 2
            rule = _prune_rule(
                _grow_rule(features[grow_mask], is_bad[grow_mask]),
                features[~grow_mask],
                is_bad[~grow_mask],
            )
            covered = _coverage_mask(rule, features)
            if not rule or (covered & is_bad).sum() < _MIN_COVERED:
                break
            rules.append(rule)
            features = features[~covered]
            is_bad = is_bad[~covered]
        return cls(tuple(rules))

    def first_match(self) -> Column:
        """Build an expression over the text statistics that gives the first matching rule's description, or null."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            is_match = reduce(
                operator.and_,
                (
                    condition.holds(_feature_column(condition.feature))
                    for condition in rule
                ),
            )
            case_expr = case_expr.when(is_match, " and ".join(map(str, rule)))
        return case_expr


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 10_000,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DecisionList:
    """Learn rules that reject documents labelled 0, from at most ``sample_size`` labelled documents.

    Only their statistics are collected to the driver. Documents that fail the base rules are excluded, since
    learned rules never apply to them. With too few bad examples the list is empty and rejects nothing.
    """
    sample = with_text_statistics(
        sample_labelled_documents(
            docs, labels, sample_size, label_column, id_column, text_column
        )
    )
    columns = [(col("label") == 0).cast("double"), *map(_feature_column, FEATURES)]
    rows = sorted(sample.where(~_fails_base_rules()).select("draw", *columns).collect())
    examples = np.array([row[1:] for row in rows]).reshape(-1, len(columns))
    return DecisionList.learn(examples[:, 1:], examples[:, 0] > 0)


def apply_quality_rules(
    docs: DataFrame, rules: DecisionList, text_column: str = "text"
) -> DataFrame:
    """Add or replace the text statistics columns, ``base_failed``, ``rejected_by`` and ``kept``.

    The base rules reject texts with fewer than ``MIN_WORDS`` words, including null and empty ones, or with over
    ``MAX_REPEATED_PERCENT`` percent of their words in repeated windows. The learned rules apply to the rest.
    """
    with_stats = with_text_statistics(docs, text_column).withColumn(
        "base_failed", _fails_base_rules()
    )
    evaluated = with_stats.withColumn(
        "rejected_by", when(col("base_failed"), "base").otherwise(rules.first_match())
    )
    return evaluated.withColumn("kept", isnull("rejected_by"))


def _fails_base_rules() -> Column:
    num_words = col("n_words")
    return (num_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * num_words
    )


def _feature_column(name: str) -> Column:
    numerator, denominator = FEATURES[name]
    return col(numerator) / (greatest(denominator, lit(1)) if denominator else lit(1))


def _coverage_mask(rule: Rule, features: np.ndarray) -> np.ndarray:
    columns = dict(zip(FEATURES, features.T))
    return reduce(
        operator.and_,
        (condition.holds(columns[condition.feature]) for condition in rule),
        np.ones(len(features), bool),
    )


def _grow_rule(features: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Greedily add conditions until no good example is covered, there is no gain, or the length limit is reached."""
    rule: Rule = ()
    while len(rule) < _MAX_CONDITIONS and not is_bad.all():
        candidates = (
            _find_best_threshold(name, above, values, is_bad)
            for name, values in zip(FEATURES, features.T)
            for above in (True, False)
        )
        gain, condition = max(candidates, key=operator.itemgetter(0))
        if gain <= 0:
            break
        rule += (condition,)
        covered = _coverage_mask((condition,), features)
        features, is_bad = features[covered], is_bad[covered]
    return rule


def _find_best_threshold(
    name: str, above: bool, values: np.ndarray, is_bad: np.ndarray
) -> tuple[float, Threshold]:
    """Return the highest FOIL gain and its threshold, the midpoint between two adjacent values."""
    order = np.argsort(-values if above else values, kind="stable")
    sorted_values = values[order]
    true_positives = np.cumsum(is_bad[order])[:-1]
    precision = np.maximum(true_positives, 1) / np.arange(1, len(values))
    gains = np.where(
        sorted_values[:-1] != sorted_values[1:],
        true_positives * np.log2(precision / is_bad.mean()),
        0,
    )
    split_idx = int(gains.argmax())
    return float(gains[split_idx]), Threshold(
        name, above, float(sorted_values[split_idx : split_idx + 2].mean())
    )


def _prune_rule(rule: Rule, features: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Return the shortest prefix with the best accuracy, or an empty rule if none covers more bad examples than good."""
    best_rule, best_score = (), 0
    for length in range(1, len(rule) + 1):
        covered = _coverage_mask(rule[:length], features)
        score = (covered & is_bad).sum() - (covered & ~is_bad).sum()
        if score > best_score:
            best_rule, best_score = rule[:length], score
    return best_rule
