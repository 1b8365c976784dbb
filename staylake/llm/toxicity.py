"""A toxicity classifier: logistic regression on character n-grams that are scaled by their naive
Bayes log-count ratios (Wang and Manning, 2012).

N-grams are extracted from each lowercased, space-padded word, so they match a stem in any of its
forms. A feature value is the number of distinct words in a text that contain the n-gram, divided by
the square root of the text's distinct word count. The margin is therefore a sum over words, and
each word's contribution is computed only once per batch.

Repeated insults add nothing to that sum, while every new non-toxic word dilutes it. Long texts are
therefore also scored in sliding windows that cover the full text, and the maximum margin is used.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staylake.llm.arrays import distinct, expand_indices, splitmix64, sizes_to_offsets
from staylake.llm.batches import map_partitions, slice_batches, select_texts
from staylake.llm.memory import releasing_memory
from staylake.llm.training import (
    Sample,
    SparseRows,
    fit_logistic,
    sample_labelled_texts,
    log_odds,
    sigmoid,
)
from staylake.llm.words import ALPHANUMERIC_MASK, TokenizedTexts

NGRAM_SIZES = range(3, 9)
MAX_FEATURES = 50_000
WINDOW_WORDS = 1000
WINDOW_STEP = 500

_BUCKET_BITS = 23
_BUCKETS = 1 << _BUCKET_BITS
# An n-gram is selected if its G-test against the label is significant at p = 0.005 and it is at
# least twice as frequent in one class. Those with weaker ratios are the most common and would
# contribute the least.
_MIN_G_STATISTIC = 7.88
_MIN_LOG_COUNT_RATIO = np.log(2)
# Added to every text's length so that a single word cannot dominate a very short text's score.
_LENGTH_OFFSET = 50
_FIT_SLICE_BYTES = 1 << 16
_BUCKETS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted model: selected n-gram hash buckets, their ratio-scaled weights and an intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    @releasing_memory()
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 4000,
        max_bytes: int = 12 << 20,
        penalty: float = 0.05,
    ) -> "ToxicityClassifier":
        """Fit the classifier on `labels` (`doc_id`, `label`), where 1 is toxic and 0 is not.

        Training uses a random sample of up to `max_rows` untruncated texts and about `max_bytes`
        per label. Classes are weighted equally, however rare toxic texts are. Null and conflicting
        labels are dropped. If either class is missing, every text scores the smoothed positive rate.
        """
        sample = sample_labelled_texts(docs, labels, max_rows, max_bytes)
        if not sample.has_both_labels:
            return cls(np.zeros(0, int), np.zeros(0), log_odds(sample.prior))

        buckets, ratios = _select_ngram_features(sample)
        features = _scaled_features(sample.texts, buckets, ratios)
        weights, intercept = fit_logistic(
            features, sample.labels, prior=0.5, penalty=penalty
        )
        return cls(buckets, weights * ratios, intercept)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and a `score` from 0 to 1; higher is more likely toxic.

        The score is the maximum over the full text and its windows of `WINDOW_WORDS` words, with no
        truncation. A null or empty text is scored from the intercept alone. Duplicate rows and null
        ids are scored like any other row, other columns are ignored, and empty input gives an empty
        result.
        """

        def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            bucket_weights = np.zeros(_BUCKETS, np.float32)
            bucket_weights[self.buckets] = self.weights
            for batch in slice_batches(batches):
                bag = _BagOfWords(batch["text"])
                word_weights = np.bincount(
                    bag.ngram_word, bucket_weights[bag.ngram_bucket], bag.words
                )
                margins = (
                    np.bincount(bag.row, word_weights[bag.word], len(batch)) * bag.scale
                )
                np.maximum.at(margins, *bag.window_margins(word_weights))
                yield {
                    "doc_id": batch["doc_id"],
                    "score": sigmoid(margins + self.intercept),
                }

        return map_partitions(
            select_texts(docs), score_partition, "doc_id bigint, score double"
        )


class _BagOfWords:
    """The distinct (`row`, `word`) pairs in a batch, and the hashed n-grams of each word."""

    def __init__(self, texts: pa.Array):
        tokens = TokenizedTexts(pc.utf8_lower(texts), ALPHANUMERIC_MASK)
        encoded = pa.array(tokens.hashes).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        self.words = len(encoded.dictionary)
        pairs = distinct(
            np.repeat(np.arange(len(texts)), tokens.counts) << 32 | word_ids
        )
        self.row = pairs >> 32
        self.word = pairs & 0xFFFFFFFF
        self.scale = 1 / np.sqrt(
            np.bincount(self.row, minlength=len(texts)) + _LENGTH_OFFSET
        )
        self._in_order = word_ids
        self._offsets = tokens.offsets

        word_to_token = np.empty(self.words, np.int64)
        word_to_token[word_ids] = np.arange(len(word_ids))
        code_points = np.frombuffer(
            tokens.spelled(word_to_token).encode("utf-32-le"), np.uint32
        )
        char_to_word = np.cumsum(code_points == ord(" ")) - 1
        hashes = splitmix64(code_points)
        ngram_word_ids = []
        buckets = []
        for size in range(2, NGRAM_SIZES.stop):
            hashes = splitmix64(hashes[:-1] + code_points[size - 1 :])
            if size in NGRAM_SIZES:
                within_word = np.flatnonzero(
                    char_to_word[: len(hashes)] == char_to_word[size - 2 : -1]
                )
                ngram_word_ids.append(char_to_word[within_word])
                buckets.append(hashes[within_word] >> np.uint64(64 - _BUCKET_BITS))
        self.ngram_word = np.concatenate(ngram_word_ids)
        self.ngram_bucket = np.concatenate(buckets).view(np.int64)

    def window_margins(self, word_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and margin of each sliding window in texts over `WINDOW_WORDS` words.

        The last window is aligned with the end of its text.
        """
        last_start = np.diff(self._offsets) - WINDOW_WORDS
        row, window_idx = expand_indices(
            np.where(last_start > 0, -(-last_start // WINDOW_STEP) + 1, 0)
        )
        starts = self._offsets[row] + np.minimum(
            window_idx * WINDOW_STEP, last_start[row]
        )
        word_ids = np.sort(self._in_order[starts[:, None] + np.arange(WINDOW_WORDS)])
        distinct_mask = np.diff(word_ids, prepend=-1) > 0
        scale = 1 / np.sqrt(distinct_mask.sum(axis=1) + _LENGTH_OFFSET)
        return row, word_weights[word_ids].sum(axis=1, where=distinct_mask) * scale


def _extract_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row, bucket, value) arrays of the nonzero features, one small batch at a time."""
    row_offset = 0
    for batch in slice_batches([pa.record_batch({"text": texts})], _FIT_SLICE_BYTES):
        bag = _BagOfWords(batch["text"])
        ngram_counts = np.bincount(bag.ngram_word, minlength=bag.words)
        buckets_by_word = bag.ngram_bucket[np.argsort(bag.ngram_word, kind="stable")]
        pair_idx, ngram_idx = expand_indices(ngram_counts[bag.word])
        bucket = buckets_by_word[
            sizes_to_offsets(ngram_counts)[bag.word][pair_idx] + ngram_idx
        ]
        packed_keys, counts = np.unique(
            bag.row[pair_idx] << _BUCKET_BITS | bucket, return_counts=True
        )
        row = packed_keys >> _BUCKET_BITS
        yield row_offset + row, packed_keys & (_BUCKETS - 1), counts * bag.scale[row]
        row_offset += len(batch)


def _scaled_features(
    texts: pa.Array, buckets: np.ndarray, ratios: np.ndarray
) -> SparseRows:
    """Build a sparse matrix with a row per text and a column per bucket, scaled by `ratios`."""
    bucket_to_column = np.full(_BUCKETS, len(buckets), np.min_scalar_type(len(buckets)))
    bucket_to_column[buckets] = np.arange(len(buckets))
    chunks = []
    for row, bucket, value in _extract_features(texts):
        selected = np.flatnonzero(bucket_to_column[bucket] < len(buckets))
        row = row[selected].astype(np.min_scalar_type(len(texts)))
        column = bucket_to_column[bucket[selected]]
        chunks.append(
            (row, column, (value[selected] * ratios[column]).astype(np.float32))
        )
    return SparseRows(chunks, (len(texts), len(buckets)))


@releasing_memory()
def _select_ngram_features(sample: Sample) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative n-gram buckets and their log-count ratios."""
    doc_freqs = np.zeros((2, _BUCKETS), np.min_scalar_type(len(sample.labels)))
    for row, bucket, _ in _extract_features(sample.texts):
        np.add.at(
            doc_freqs.ravel(),
            sample.labels[row] * _BUCKETS + bucket,
            doc_freqs.dtype.type(1),
        )

    chunks = []
    class_counts = np.bincount(sample.labels)[:, None]
    for start in range(0, _BUCKETS, _BUCKETS_PER_BATCH):
        candidates = start + np.flatnonzero(
            doc_freqs[:, start : start + _BUCKETS_PER_BATCH].sum(0) > 1
        )
        g_stats, ratios = _association_stats(
            doc_freqs[:, candidates].astype(np.int64), class_counts
        )
        is_informative = (g_stats >= _MIN_G_STATISTIC) & (
            abs(ratios) >= _MIN_LOG_COUNT_RATIO
        )
        chunks.append(
            (
                candidates[is_informative],
                g_stats[is_informative],
                ratios[is_informative],
            )
        )
    buckets, g_stats, ratios = map(np.concatenate, zip(*chunks))
    selected = np.argsort(-g_stats, kind="stable")[:MAX_FEATURES]
    return buckets[selected], ratios[selected]


def _association_stats(
    doc_freqs: np.ndarray, class_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each bucket's G statistic and log-count ratio from per-class document frequencies."""
    class_priors = class_counts / class_counts.sum()
    g_stats = np.zeros(doc_freqs.shape[1])
    for observed in (doc_freqs, class_counts - doc_freqs):
        expected = np.maximum(observed.sum(axis=0), 1) * class_priors
        g_stats += 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
            axis=0
        )
    clean_rate, toxic_rate = (doc_freqs + class_priors) / class_counts
    return g_stats, np.log(toxic_rate / clean_rate)
