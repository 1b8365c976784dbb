"""Shared text classifier training utilities: bounded sampling and logistic regression."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    octet_length,
    xxhash64,
)

from staylake.llm.batches import select_texts
from staylake.llm.memory import releasing_memory

_NEWTON_STEPS = 200


class Sample(NamedTuple):
    """Deterministically shuffled labelled texts, and the positive rate across all labelled rows."""

    texts: pa.Array
    labels: np.ndarray
    prior: float

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)


@releasing_memory()
def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Sample up to `max_rows` full texts per label, exceeding `max_bytes` by at most one text each.

    Labels that are null, are neither 0 nor 1, conflict or have no matching document are dropped.
    Texts are deduplicated so that a large group of duplicates cannot exhaust the byte budget.
    """
    texts = select_texts(docs)
    valid_labels = (
        labels.select(col("doc_id").cast("bigint"), col("label").cast("int"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(texts.select("doc_id"), "doc_id", "semi")
        .select("doc_id", "label", xxhash64("doc_id").alias("draw"))
    )
    n_positive, n_rows = valid_labels.agg(
        count_if(col("label") == 1), count("*")
    ).first()

    def sample_class(label: int, class_count: int) -> DataFrame:
        # Pre-filter to about twice the sample size so that few rows reach the sort-and-limit task.
        fraction = (2 * max_rows + 100) / max(class_count, 1)
        is_candidate = (col("label") == label) & (
            col("draw") <= 2.0**64 * (fraction - 0.5)
        )
        return valid_labels.filter(is_candidate).orderBy("draw").limit(max_rows)

    text_bytes = octet_length("text")
    preceding_bytes = (
        F.sum(text_bytes).over(Window.partitionBy("label").orderBy("draw", "text"))
        - text_bytes
    )
    table = (
        texts.join(
            broadcast(
                sample_class(0, n_rows - n_positive).union(sample_class(1, n_positive))
            ),
            "doc_id",
        )
        .groupBy("label", "text")
        .agg(F.min("draw").alias("draw"))
        .withColumn("before", preceding_bytes)
        .filter(col("before") < max_bytes)
        .toArrow()
        .sort_by([("draw", "ascending"), ("before", "ascending")])
    )
    return Sample(
        table["text"].combine_chunks(),
        table["label"].to_numpy(),
        (n_positive + 1) / (n_rows + 2),
    )


class SparseRows(NamedTuple):
    """A sparse COO matrix in small (rows, columns, values) chunks that are never concatenated."""

    pieces: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    shape: tuple[int, int]

    @property
    def T(self) -> "SparseRows":
        return SparseRows(
            [(c, r, values) for r, c, values in self.pieces], self.shape[::-1]
        )

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(r, vector[c] * values, self.shape[0])
            for r, c, values in self.pieces
        )


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


def log_odds(probability: float) -> float:
    """Convert a probability to log-odds; the inverse of `sigmoid`."""
    return float(np.log(probability / (1 - probability)))


def fit_logistic(
    features: np.ndarray | SparseRows, labels: np.ndarray, prior: float, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression by Newton's method; return the weights and intercept.

    Rows are weighted so that the positive rate equals `prior`. Both classes must be present.
    """
    positive_rate = labels.mean()
    sample_weights = np.where(
        labels == 1, prior / positive_rate, (1 - prior) / (1 - positive_rate)
    )
    ridge = np.append(np.full(features.shape[1], penalty), 1e-6)

    def compute_margins(params: np.ndarray) -> np.ndarray:
        return features @ params[:-1] + params[-1]

    def multiply_transpose(row_values: np.ndarray) -> np.ndarray:
        return np.append(features.T @ row_values, row_values.sum())

    def compute_loss(params: np.ndarray) -> float:
        margin = compute_margins(params)
        return (
            sample_weights @ (np.logaddexp(0, margin) - labels * margin)
            + ridge @ params**2 / 2
        )

    params = np.zeros(len(ridge))
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(compute_margins(params))
        gradient = (
            multiply_transpose(sample_weights * (predicted - labels)) + ridge * params
        )
        curvature = sample_weights * predicted * (1 - predicted)
        step = _solve_conjugate_gradient(
            lambda v, curvature=curvature: multiply_transpose(
                curvature * compute_margins(v)
            )
            + ridge * v,
            gradient,
        )
        if gradient @ step < 1e-6:
            return params[:-1], float(params[-1])
        current_loss = compute_loss(params)
        while compute_loss(params - step) > current_loss:
            step /= 2
        params -= step
    raise ArithmeticError("logistic regression did not converge")


def _solve_conjugate_gradient(matvec, rhs: np.ndarray) -> np.ndarray:
    """Approximately solve a positive definite system with the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while residual @ residual > 1e-3 * (rhs @ rhs):
        product = matvec(direction)
        step_size = residual @ residual / (direction @ product)
        solution = solution + step_size * direction
        next_residual = residual - step_size * product
        direction = (
            next_residual
            + (next_residual @ next_residual) / (residual @ residual) * direction
        )
        residual = next_residual
    return solution
