"""Text classification with supervised subword embeddings.

Words, word bigrams and character n-grams are hashed into the buckets of an embedding table. A
document is represented by its mean feature embedding, which a softmax layer maps to class
probabilities. Both are trained with stochastic gradient descent (SGD): Spark tasks train on shards
of the sample, and their models are averaged after each pass.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from timebraid.llm.batches import prepare_workers, segment_sums, with_computed_columns
from timebraid.llm.columns import to_valid_text
from timebraid.llm.samples import sample_labelled_documents
from timebraid.llm.words import Words, chain_hash, character_ngrams
from timebraid.sources.scratch import scratch_scope, stage

_LONGEST_NGRAM = 4
_EXAMPLES_PER_SHARD = 1_000
# All repeated-word bigrams share one bucket, so repetition is detected even for unseen words.
_ECHO = 0
# An embedding receives only its share of a document's gradient (about 1%), while the output layer receives all of it.
_EMBEDDING_LEARNING_RATE = 4.0
_OUTPUT_LEARNING_RATE = 0.01


@dataclass(frozen=True)
class Training:
    """Model and training hyperparameters. Each shard runs ``passes * steps`` updates."""

    sample_size: int = 6_000
    buckets: int = 1 << 17
    dimensions: int = 8
    passes: int = 3
    steps: int = 4_000
    learning_rate: float = 1.0


@dataclass(frozen=True, eq=False)
class SubwordClassifier:
    """Linear classifier with one ``embeddings`` row per hash bucket and one ``output`` and ``bias`` column per class."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, num_classes: int, config: Training) -> "SubwordClassifier":
        """Initialize a model that predicts uniform probabilities. Features unseen in training keep zero embeddings."""
        embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
        output = np.random.default_rng(0).standard_normal(
            (config.dimensions, num_classes), np.float32
        )
        return cls(embeddings, output, np.zeros(num_classes, np.float32))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return one row of class probabilities per text.

        Mean pooling and the output layer are both linear, so the layer is applied to the embedding
        table first. Each feature then needs one scalar lookup per class instead of a full vector.
        """
        words = Words.of(texts)
        subword_ids, word_indices, bigram_ids = _extract_features(
            words, len(self.embeddings)
        )
        feature_counts = words.totals(np.bincount(word_indices)) + np.diff(words.bounds)
        logit_sums = [
            words.totals(np.bincount(word_indices, logits[subword_ids]))
            + segment_sums(logits[bigram_ids], words.bounds)
            for logits in self.output.T @ self.embeddings.T
        ]
        return _softmax((logit_sums / np.maximum(feature_counts, 1)).T + self.bias)

    def descend(
        self, texts: pa.Array, labels: np.ndarray, learning_rates: np.ndarray, seed: int
    ) -> "SubwordClassifier":
        """Return a new model after one SGD step per learning rate, reshuffling the examples every epoch."""
        embeddings = self.embeddings.copy()
        output = self.output.copy()
        bias = self.bias.copy()
        features = [
            _bag_of_features(texts.slice(index, 1), len(embeddings))
            for index in range(len(texts))
        ]
        for lr, example_index in zip(
            learning_rates.tolist(), _iter_shuffled_indices(len(features), seed)
        ):
            bucket_ids, weights = features[example_index]
            vectors = embeddings.take(bucket_ids, axis=0)
            hidden = weights @ vectors
            error = _softmax(hidden @ output + bias)
            error[labels[example_index]] -= 1
            embeddings[bucket_ids] = vectors - np.outer(
                weights, output @ error * (lr * _EMBEDDING_LEARNING_RATE)
            )
            output -= np.outer(hidden, error * (lr * _OUTPUT_LEARNING_RATE))
            bias -= error * (lr * _OUTPUT_LEARNING_RATE)
        return replace(self, embeddings=embeddings, output=output, bias=bias)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    config: Training = Training(),
    num_classes: int = 2,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SubwordClassifier:
    """Train a classifier on at most ``config.sample_size`` labelled documents.

    Labels that are null or outside 0 to ``num_classes - 1`` are ignored. If none remain, an untrained
    model is returned. The same input rows produce the same model on any cluster.
    """
    model = SubwordClassifier.untrained(num_classes, config)
    valid_labels = labels.where(
        col(label_column).cast("int").between(0, num_classes - 1)
    )
    prepare_workers(docs.sparkSession)
    with scratch_scope():
        sample = stage(
            sample_labelled_documents(
                docs,
                valid_labels,
                config.sample_size,
                label_column,
                id_column,
                text_column,
            )
        )
        num_shards = math.ceil(sample.count() / _EXAMPLES_PER_SHARD)
        if not num_shards:
            return model
        lr_schedule = np.linspace(
            config.learning_rate, 0, config.passes * config.steps, endpoint=False
        )
        for pass_index, learning_rates in enumerate(
            np.split(lr_schedule, config.passes)
        ):
            model = _train_and_average_shards(
                model, sample, num_shards, learning_rates, pass_index
            )
    return model


def score_documents(
    docs: DataFrame,
    model: SubwordClassifier,
    label: int = 1,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` (the probability of ``label``) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Existing columns with these names are replaced. Text that is null or has no words is scored from
    the bias alone. Does not shuffle.
    """
    scored = with_computed_columns(
        docs,
        to_valid_text(text_column),
        lambda texts: [model.probabilities(texts)[:, label]],
        "score double",
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _train_and_average_shards(
    model: SubwordClassifier,
    sample: DataFrame,
    num_shards: int,
    learning_rates: np.ndarray,
    seed: int,
) -> SubwordClassifier:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        trained = model.descend(
            shard["text"].combine_chunks(),
            shard["label"].to_numpy(),
            learning_rates,
            seed,
        )
        return pa.table({"model": [pickle.dumps(trained)]})

    sharded = sample.withColumn(
        "shard", pmod(F.hash("draw", lit(seed)), lit(num_shards))
    )
    results = (
        sharded.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "model binary")
    )
    shard_models = [pickle.loads(row.model) for row in results.collect()]
    return SubwordClassifier(
        **{
            name: np.mean([vars(m)[name] for m in shard_models], axis=0)
            for name in vars(model)
        }
    )


def _extract_features(
    words: Words, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bucket ids of distinct words and their n-grams, their word indices, and a bigram bucket per occurrence."""
    hashes = words.hashes()
    subword_hashes, word_indices = zip(
        (hashes, np.arange(len(hashes))),
        *character_ngrams(words.distinct, _LONGEST_NGRAM),
    )
    current = hashes[words.index]
    previous = np.roll(current, 1)
    previous[words.bounds[:-1][np.diff(words.bounds) > 0]] = 0
    bigram_ids = np.where(
        previous == current,
        _ECHO,
        _rows(chain_hash(previous >> np.uint64(1), current), num_buckets),
    )
    return (
        _rows(np.concatenate(subword_hashes), num_buckets),
        np.concatenate(word_indices),
        bigram_ids,
    )


def _rows(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map the upper 32 bits of each hash to a bucket id, excluding the reserved ``_ECHO`` bucket."""
    shift = np.uint64(32)
    return ((hashes >> shift) * np.uint64(num_buckets - 1) >> shift).view(np.int64) + 1


def _bag_of_features(text: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct bucket ids of a single text and their relative frequencies."""
    words = Words.of(text)
    subword_ids, word_indices, bigram_ids = _extract_features(words, num_buckets)
    bucket_ids, inverse = np.unique(
        np.concatenate([subword_ids, bigram_ids]), return_inverse=True
    )
    counts = np.bincount(
        inverse,
        np.concatenate(
            [np.bincount(words.index)[word_indices], np.ones(len(bigram_ids))]
        ),
    )
    return bucket_ids.astype(np.int32), (counts / max(counts.sum(), 1)).astype(
        np.float32
    )


def _iter_shuffled_indices(num_examples: int, seed: int) -> Iterator[int]:
    rng = np.random.default_rng(seed)
    while True:
        yield from rng.permutation(num_examples).tolist()


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
