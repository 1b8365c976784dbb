"""Tests for the language model's token counts, normalisation and held-out log-likelihood."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from staylake.llm import queries
from staylake.llm.language_model import END, SUFFIX_CLASSES, LogBilinearModel, Network
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    split_into_words,
)
from tests.support import to_tuples


def tokenize_with_end_token(text: str | None) -> list[str]:
    return [*split_into_words(text), END]


def make_small_network() -> Network:
    rng = np.random.default_rng(15)
    network = Network(np.arange(1, 7) / 21, dimensions=3)
    network.parameters = {
        name: rng.normal(size=p.shape) for name, p in network.parameters.items()
    }
    return network


def test_nce_loss_gradients_match_finite_differences():
    network = make_small_network()
    contexts = np.array([[6, 6], [1, 6], [1, 1]])
    targets = np.array([1, 1, 4])
    noise = np.array([0, 4])

    def compute_loss() -> float:
        context, position, target, bias = network.parameters.values()
        logits = (
            context[contexts].reshape(3, -1) @ position @ target.T + bias - math.log(2)
        )
        return np.logaddexp(
            0, np.append(-logits[range(3), targets], logits[:, noise])
        ).sum()

    for name, gradient in network.gradients(contexts, targets, noise).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            network.parameters[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-3
            )


def test_probabilities_sum_to_one_for_every_context():
    network = make_small_network()
    normalisers = network.log_normalisers()
    for context in np.ndindex(7, 7):
        log_probs = network.log_probabilities(
            np.tile(context, (6, 1)), np.arange(6), normalisers
        )
        assert np.exp(log_probs).sum() == pytest.approx(1, rel=1e-5)


@pytest.mark.parametrize("broadcast_tokens", [0, 300])
def test_scores_match_reference_regardless_of_broadcast_size(spark, broadcast_tokens):
    rng = random.Random(16)
    texts = [
        *EDGE_CASE_TEXTS,
        "Same WORDS",
        "same words",
        *(generate_text(rng, 60) for _ in range(40)),
    ]
    ids = [*range(len(texts) - 3), 7, 7, None]
    docs = documents(spark, texts, ids)
    train_filter = col("doc_id") % 4 != 0
    model = LogBilinearModel.fit(
        docs,
        train_filter,
        shortlist_size=20,
        phases=2,
        broadcast_tokens=broadcast_tokens,
    )
    counts = Counter(
        t
        for n, text in zip(ids, texts)
        if n and n % 4
        for t in tokenize_with_end_token(text)
    )
    assert (model.train_tokens, model.train_types) == (counts.total(), len(counts))

    classes = {row.token: row["class"] for row in model.counts.collect()}
    shortlist = {
        token: SUFFIX_CLASSES + n for n, token in enumerate(model.shortlist.to_pylist())
    }
    mass = np.full(SUFFIX_CLASSES, 0.1)
    for token in counts.keys() - shortlist.keys():
        mass[classes[token]] += counts[token] + 0.1
    context, position, target, bias = model.network.parameters.values()

    def compute_expected(text: str | None) -> tuple:
        tokens = tokenize_with_end_token(text)
        total = counts.total() + 0.1 * (len(counts) + 1)
        symbols = [
            len(bias),
            len(bias),
            *(shortlist.get(t, classes[t]) for t in tokens),
        ]
        score = sum(
            math.log10((counts[t] + 0.1) / mass[classes[t]])
            for t in tokens
            if t not in shortlist
        )
        for (prev2, prev1, symbol), count in Counter(
            zip(symbols, symbols[1:], symbols[2:])
        ).items():
            predicted = context[[prev1, prev2]].ravel().astype(float) @ position
            weights = model.network.prior * np.exp(target @ predicted + bias)
            score += count * math.log10(weights[symbol] / weights.sum())
        unigram_score = sum(math.log10((counts[t] + 0.1) / total) for t in tokens)
        return len(tokens), sum(counts[t] > 0 for t in tokens), unigram_score, score

    actual = sorted(to_tuples(model.score(docs)), key=lambda row: (row[0] is None, row))
    expected = sorted(
        ((n, *compute_expected(t)) for n, t in zip(ids, texts)),
        key=lambda row: (row[0] is None, row),
    )
    for row, expected_row in zip(actual, expected, strict=True):
        assert row[:4] == (*expected_row[:3], pytest.approx(expected_row[3], rel=1e-9))
        assert row[4] == pytest.approx(expected_row[4], abs=1e-5 * row[1])


def test_scoring_handles_empty_training_set_and_empty_input(spark):
    docs = documents(spark, ["two words", None])
    model = LogBilinearModel.fit(docs, lit(False))
    for row in model.score(docs).collect():
        assert (row.n_known, row.unigram_score) == (0, pytest.approx(0))
        assert -20 < row.score < 0
    empty_df = documents(spark, [])
    assert LogBilinearModel.fit(empty_df, lit(True)).score(empty_df).isEmpty()


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    rows = collect_by_id(
        queries.language_model_scores(spark, str(data_root / "sf0.01"))
    ).values()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 10 == 0) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.9
