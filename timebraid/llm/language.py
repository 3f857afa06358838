"""Language identification with a bit-sliced Bloom filter of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are stored slot by slot, one bit per language, so the AND of an n-gram's slots is the
set of all languages that contain it. A text is assigned to the language that matches the most of its
n-grams, after each count is corrected for that filter's false positive rate.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, expr, lit

from timebraid.llm.batches import prepare_workers, slice_by_bytes, with_computed_columns
from timebraid.llm.columns import to_valid_text, uniform
from timebraid.llm.words import Words, character_ngrams
from timebraid.sources.scratch import scratch_scope, stage

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_MAX_NGRAM_LENGTH = 4
# Shorter n-grams are shared by nearly all texts in the same alphabet, regardless of language.
_MIN_LONG_NGRAM_LENGTH = 3
_NUM_HASHES = 3
_SLOTS_PER_NGRAM = 12
# An n-gram over this many times more frequent in another language is treated as a foreign quotation and dropped.
_FOREIGN_RATIO = 10


@dataclass(frozen=True, eq=False)
class LanguageFilter:
    """A bit-sliced Bloom filter: bit ``i`` of ``slots[s]`` is slot ``s`` of the filter for ``languages[i]``.

    ``usual_long_shares[i]`` is that filter's expected hit rate for long n-grams in unseen text of its own language.
    """

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray
    usual_long_shares: np.ndarray

    @classmethod
    def of(
        cls, ngrams: Mapping[str, np.ndarray], slots_per_ngram: int = _SLOTS_PER_NGRAM
    ) -> "LanguageFilter":
        """Build a filter from each language's n-gram hashes. Earlier languages win ties."""
        num_slots = (
            1 << (slots_per_ngram * max([64, *map(len, ngrams.values())])).bit_length()
        )
        slots = np.zeros((num_slots, (len(ngrams) + 7) // 8), np.uint8)
        fp_rates = []
        for lang_idx, hashes in enumerate(ngrams.values()):
            occupied_slots = np.unique(
                np.concatenate(list(_iter_slot_indices(hashes, num_slots)))
            )
            slots[occupied_slots, lang_idx // 8] |= 1 << lang_idx % 8
            fp_rates.append((len(occupied_slots) / num_slots) ** _NUM_HASHES)
        return cls(tuple(ngrams), slots, np.array(fp_rates), np.ones(len(ngrams)))

    def containing(self, hashes: np.ndarray) -> np.ndarray:
        """Return a bitmask of the matching languages for each n-gram hash."""
        probes = (
            self.slots.take(indices, axis=0)
            for indices in _iter_slot_indices(hashes, len(self.slots))
        )
        return reduce(np.bitwise_and, probes)

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's language and score, the estimated fraction of its n-grams found in that language."""
        return self.assess(texts)[:2]

    def assess(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the ``predict`` results plus resemblance, the ratio of observed to expected long n-gram hit rate."""
        words = Words.of(texts)
        hits = np.zeros((len(self.languages), 2, len(words.distinct)), np.int32)
        lookups = np.zeros((2, len(words.distinct)), np.int32)
        for length, (hashes, word_ids) in enumerate(_letter_ngrams(words), 1):
            masks = self.containing(hashes)
            length_bucket = int(length >= _MIN_LONG_NGRAM_LENGTH)
            lookups[length_bucket] += np.bincount(
                word_ids, minlength=len(words.distinct)
            )
            for lang_idx, counts in enumerate(hits[:, length_bucket]):
                counts += np.bincount(
                    word_ids[masks[:, lang_idx // 8] & (1 << lang_idx % 8) > 0],
                    minlength=len(counts),
                )

        num_ngrams = words.totals(lookups.sum(axis=0))
        num_long_ngrams = words.totals(lookups[1])
        best_lang_idx = np.full(len(texts), len(self.languages))
        best_score = np.full(len(texts), -np.inf)
        resemblance = np.zeros(len(texts))
        for lang_idx, (counts, fp_rate, expected) in enumerate(
            zip(hits, self.false_positive_rates, self.usual_long_shares)
        ):
            score = (
                words.totals(counts.sum(axis=0)) / np.maximum(num_ngrams, 1) - fp_rate
            ) / (1 - fp_rate)
            long_hit_rate = (
                words.totals(counts[1]) / np.maximum(num_long_ngrams, 1) - fp_rate
            ) / (1 - fp_rate)
            is_better = (score > best_score) & (num_ngrams > 0)
            best_lang_idx[is_better], best_score[is_better] = lang_idx, score[is_better]
            resemblance[is_better] = (
                long_hit_rate[is_better] / expected if expected else 1
            )
        return (
            pa.array([*self.languages, UNDETERMINED]).take(best_lang_idx),
            best_score.clip(0, 1),
            resemblance.clip(0, 1),
        )


def fit_language_filter(
    labelled_docs: DataFrame,
    sample_per_language: int = 2_000,
    ngrams_per_language: int = 100_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageFilter:
    """Fit a language filter on a uniform sample of about ``sample_per_language`` texts per language.

    An n-gram needs a relative frequency of at least ``1 / ngrams_per_language`` in its language,
    which bounds the filter size. Rows with a null language are ignored and texts are deduplicated.
    The id is used only for sampling. Without training data, the filter contains no languages.
    """
    language = col(language_column).cast("string")
    train_docs = labelled_docs.where(language.isNotNull())
    doc_counts = (
        train_docs.groupBy(language.alias("name"))
        .count()
        .orderBy(desc("count"), "name")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} has more than {MAX_LANGUAGES} values")
    if not doc_counts:
        return LanguageFilter.of({})

    languages = [name for name, _ in doc_counts]
    lang_idx = (array_position(lit(languages), language) - 1).cast("int")
    sample_rate = lit([sample_per_language / count for _, count in doc_counts])[
        lang_idx
    ]
    sample = train_docs.where(uniform(id_column, text_column) < sample_rate).select(
        lang_idx, to_valid_text(text_column)
    )
    prepare_workers(train_docs.sparkSession)
    partial_counts = sample.distinct().mapInArrow(
        _count_ngrams, "language int, ngram bigint, n double, long boolean"
    )
    with scratch_scope():
        ngram_counts = stage(
            partial_counts.groupBy("language", "ngram", "long").agg(
                F.sum("n").alias("n")
            )
        )
        totals = np.ones((len(languages), 2))
        for index, *sums in (
            ngram_counts.groupBy("language")
            .agg(F.sum("n"), expr("sum(if(long, n, 0))"))
            .collect()
        ):
            totals[index] = sums
        frequency = col("n") / lit(totals[:, 0].tolist())[col("language")]
        selected_ngrams = _select_characteristic_ngrams(
            ngram_counts, frequency, 1 / ngrams_per_language
        ).toArrow()
    lang_indices = selected_ngrams["language"].to_numpy()
    hashes = selected_ngrams["ngram"].to_numpy().view(np.uint64)
    model = LanguageFilter.of(
        {name: hashes[lang_indices == index] for index, name in enumerate(languages)}
    )
    # Exclude singleton n-grams from the expected hit rate: they would be misses if their text were held out.
    recurring = selected_ngrams.filter(pc.field("long") & (pc.field("n") > 1))
    expected_hits = np.bincount(
        recurring["language"].to_numpy(), recurring["n"].to_numpy(), len(languages)
    )
    return replace(model, usual_long_shares=expected_hits / totals[:, 1])


def identify_languages(
    docs: DataFrame,
    model: LanguageFilter,
    min_score: float = 0.25,
    text_column: str = "text",
    min_resemblance: float = 0.35,
) -> DataFrame:
    """Add or replace the columns ``lang_pred``, ``score`` (from 0 to 1) and ``accepted``.

    A text that is null or has no letters is ``und`` with score 0, and is never accepted. Any other text is
    accepted if it scores at least ``min_score`` and its 3- and 4-gram hit rate is at least ``min_resemblance``
    times the expected rate for the predicted language. Matching only single letters gives a score of about
    0.25. Ties go to the language with more labelled rows. No shuffle is required.
    """

    def predict_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        languages, scores, resemblances = model.assess(texts)
        return (
            languages,
            scores,
            (scores >= min_score) & (resemblances >= min_resemblance),
        )

    scored = with_computed_columns(
        docs,
        to_valid_text(text_column),
        predict_batch,
        "lang_pred string, score double, accepted boolean",
    )
    return scored.withColumn(
        "accepted", (col("lang_pred") != UNDETERMINED) & col("accepted")
    )


def _select_characteristic_ngrams(
    ngram_counts: DataFrame, frequency: Column, min_frequency: float
) -> DataFrame:
    frequent = ngram_counts.withColumn("share", frequency).where(
        col("share") >= min_frequency
    )
    with_top_share = frequent.withColumn(
        "top_share", F.max("share").over(Window.partitionBy("ngram"))
    )
    return with_top_share.where(
        col("share") * _FOREIGN_RATIO >= col("top_share")
    ).select("language", "ngram", "n", "long")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch[1]):
            languages, texts = batch[row_slice].columns
            for language in pc.unique(languages):
                words = Words.of(texts.filter(pc.equal(languages, language)))
                word_counts = np.bincount(words.index)
                for length, (hashes, word_ids) in enumerate(_letter_ngrams(words), 1):
                    ngrams, inverse = np.unique(hashes, return_inverse=True)
                    counts = np.bincount(inverse, word_counts[word_ids]).astype(float)
                    columns = [
                        pa.repeat(language, len(ngrams)),
                        ngrams.view(np.int64),
                        counts,
                    ]
                    is_long = pa.repeat(length >= _MIN_LONG_NGRAM_LENGTH, len(ngrams))
                    yield pa.record_batch(
                        [*columns, is_long], names=["language", "ngram", "n", "long"]
                    )


def _letter_ngrams(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    letters = pc.utf8_lower(pc.replace_substring_regex(words.distinct, r"\PL+", ""))
    return character_ngrams(letters, _MAX_NGRAM_LENGTH)


def _iter_slot_indices(hashes: np.ndarray, num_slots: int) -> Iterator[np.ndarray]:
    """Yield slot indices by double hashing: the high 32 bits give the first slot and the low 32 bits the step."""
    start = (hashes >> np.uint64(32)).astype(np.uint32)
    step = hashes.astype(np.uint32) | 1
    for probe in range(_NUM_HASHES):
        yield (start + probe * step) & (num_slots - 1)
