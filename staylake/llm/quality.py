"""Compression-based document quality classifier.

A Zstandard dictionary is trained for each label (good and bad). The difference between a text's two
compressed sizes, divided by their sum, is calibrated into a probability by logistic regression.
Repetitive text compresses well with either dictionary, and the difference is mostly noise for short
text, so compression ratio and length are also used as features.

The sample is split into folds, each with a dictionary pair trained on the other folds. Calibration
therefore uses only out-of-fold features, matching the unseen text encountered during scoring.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from staylake.llm.batches import map_partitions, slice_batches, select_texts
from staylake.llm.training import fit_logistic, sample_labelled_texts, log_odds, sigmoid

FOLDS = 3

_COMPRESSION_LEVEL = 3
_CHUNK_BYTES = 2048
# Smoothing term for the fixed frame overhead, which would otherwise dominate very short texts.
_PADDING_BYTES = 32
_L2_PENALTY = 0.05


@dataclass(frozen=True)
class QualityClassifier:
    """Quality model made of (bad, good) dictionary pairs and logistic regression coefficients."""

    dictionaries: Sequence[tuple[bytes, bytes]]
    weights: np.ndarray
    intercept: float
    prior: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 3000,
        max_bytes: int = 8 << 20,
        dictionary_bytes: int = 4 << 10,
    ) -> "QualityClassifier":
        """Train on `labels` (`doc_id`, `label`), where 1 is good and 0 is bad.

        Uses a random sample of up to `max_rows` whole texts and about `max_bytes` per label. Null
        and conflicting labels are dropped. If either label has fewer than two distinct texts, the
        model always predicts the prior (the smoothed fraction of good labels). Small dictionaries
        capture a label's style, while large ones learn its vocabulary and need far more labels.
        """
        sample = sample_labelled_texts(docs, labels, max_rows, max_bytes)
        if np.bincount(sample.labels, minlength=2).min() < 2:
            return cls([], np.zeros(0), log_odds(sample.prior), sample.prior)

        texts = sample.texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
        is_good = sample.labels == 1
        fold_ids = np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) % FOLDS
        dictionaries, fold_results = [], []
        for held_out in (fold_ids == fold for fold in range(FOLDS)):
            pair = tuple(
                _train_dictionary(texts[mask & ~held_out], dictionary_bytes)
                for mask in (~is_good, is_good)
            )
            fold_results.append(
                (
                    _CompressionFeaturizer(pair).measure(texts[held_out]),
                    sample.labels[held_out],
                )
            )
            dictionaries.append(pair)

        features, targets = map(np.concatenate, zip(*fold_results))
        mean = features.mean(axis=0)
        std = features.std(axis=0) + 1e-3
        weights, intercept = fit_logistic(
            (features - mean) / std, targets, sample.prior, _L2_PENALTY
        )
        return cls(
            dictionaries,
            weights / std,
            intercept - weights @ (mean / std),
            sample.prior,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the probability that its text is good.

        Texts are compressed without truncation. Null or empty texts get the prior. Duplicate rows
        and null ids are scored normally, other columns are ignored, and empty input returns an
        empty result.
        """

        def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            featurizers = [_CompressionFeaturizer(pair) for pair in self.dictionaries]
            for batch in slice_batches(batches):
                texts = batch["text"].cast(pa.binary()).to_pylist()
                margin = sum(
                    featurizer.measure(texts) @ self.weights / len(featurizers)
                    for featurizer in featurizers
                )
                has_text = [bool(text) for text in texts]
                score = np.where(has_text, sigmoid(margin + self.intercept), self.prior)
                yield {"doc_id": batch["doc_id"], "score": score}

        return map_partitions(
            select_texts(docs), score_partition, "doc_id bigint, score double"
        )


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    chunks = [
        t[start : start + _CHUNK_BYTES]
        for t in texts
        for start in range(0, len(t), _CHUNK_BYTES)
    ]
    # Training needs far more input than the dictionary size. With less, use a raw-content dictionary.
    if sum(map(len, chunks)) <= 8 * max(size, _CHUNK_BYTES):
        return b"\n" + b"".join(chunks)
    return zstandard.train_dictionary(
        size, chunks, k=256, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


class _CompressionFeaturizer:
    def __init__(self, dictionaries: tuple[bytes, bytes]):
        self._bad, self._good = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_content_size=False,
                write_dict_id=False,
            )
            for content in dictionaries
        )

    def measure(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return a feature vector for each text.

        The features are the normalised compressed size difference, log compression ratio and log
        length, plus their squares and pairwise products.
        """
        sizes = [
            (len(t), len(self._bad.compress(t)), len(self._good.compress(t)))
            for t in texts
        ]
        raw, bad, good = np.reshape(sizes, (-1, 3)).T + _PADDING_BYTES
        features = [
            (bad - good) / (bad + good),
            np.log(np.maximum(bad, good) / raw),
            np.log(raw),
        ]
        return np.column_stack(
            [*features, *(a * b for a, b in combinations_with_replacement(features, 2))]
        )
