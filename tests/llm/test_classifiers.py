"""Tests for the quality and toxicity classifiers, evaluated on held-out rows."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from staylake.llm import queries
from staylake.llm.quality import QualityClassifier
from staylake.llm.toxicity import ToxicityClassifier
from staylake.llm.training import fit_logistic, sample_labelled_texts, sigmoid
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    generate_text,
    compute_roc_auc,
)
from tests.support import run_sql, to_tuples

CLASSIFIERS = [QualityClassifier, ToxicityClassifier]


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


@pytest.mark.parametrize(
    ("query", "column", "fold", "cut", "least_ranking"),
    [
        (queries.quality_scores, "quality", (5, 0), 0.3, 0.98),
        (queries.toxicity_scores, "toxic", (3, 1), 0.7, 0.97),
    ],
)
def test_held_out_auc_and_accuracy_meet_thresholds(
    spark, data_root, query, column, fold, cut, least_ranking
):
    data_dir = data_root / "sf0.1"
    scored = collect_by_id(query(spark, str(data_dir)))
    for doc_id, row in scored.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1])
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= cut)
    labels = to_tuples(run_sql(f"SELECT doc_id, {column} FROM labels", data_dir))
    rows, y_true = zip(
        *(
            (scored[doc_id], label)
            for doc_id, label in labels
            if scored[doc_id].held_out
        )
    )
    assert compute_roc_auc([row.score for row in rows], y_true) >= least_ranking
    assert np.mean([row.predicted == label for row, label in zip(rows, y_true)]) >= 0.97


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_scores_ignore_held_out_labels_and_extra_columns(
    spark, data_root, tmp_path, query
):
    data_dir = data_root / "sf0.001"
    baseline = collect_by_id(query(spark, str(data_dir)))
    held_out_ids = [doc_id for doc_id, row in baseline.items() if row.held_out]
    flipped = ", ".join(
        f"xor({c}, (doc_id IN {held_out_ids})::INT) AS {c}"
        for c in ("quality", "toxic")
    )
    pq.write_table(
        run_sql(f"SELECT doc_id, {flipped} FROM labels", data_dir),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        run_sql("SELECT doc_id, text FROM documents", data_dir),
        tmp_path / "documents.parquet",
    )
    assert collect_by_id(query(spark, str(tmp_path))) == baseline


def test_detects_toxic_stem_in_unseen_forms_and_at_end_of_text(spark):
    rng = random.Random(12)

    def generate_insults(count: int) -> str:
        return " ".join(f"grumbl{suffix}" for suffix in generate_words(rng, count))

    texts = [
        f"{generate_text(rng, 80)} {generate_insults(3 * (doc_id % 2))}"
        for doc_id in range(120)
    ]
    model = ToxicityClassifier.fit(
        documents(spark, texts),
        make_labels_df(spark, ((doc_id, doc_id % 2) for doc_id in range(120))),
    )
    clean = generate_text(rng, 3000)
    unseen = [
        clean,
        f"{clean} {generate_insults(60)}",
        f"{generate_text(rng, 60)} GRUMBLE, grumbling... Grumbled!",
    ]
    scores = [row.score for row in model.score(documents(spark, unseen)).collect()]
    assert scores[0] < 0.3 and min(scores[1:]) > 0.7


def test_detects_sparse_insults_in_very_long_text(spark):
    rng = random.Random(21)
    # These insults are made up for the test.
    insults = ["grumblak", "snorfdig", "blatchum"]

    def generate_toxic_text(num_insults: int) -> str:
        return " ".join(
            f"{generate_text(rng, 59)} {insults[i % 3]}" for i in range(num_insults)
        )

    texts = [
        generate_toxic_text(10) if doc_id % 2 else generate_text(rng, 600)
        for doc_id in range(120)
    ]
    model = ToxicityClassifier.fit(
        documents(spark, texts),
        make_labels_df(spark, ((doc_id, doc_id % 2) for doc_id in range(120))),
    )
    clean = generate_text(rng, 50_123)
    toxic_span = " ".join(insults)
    unseen = [
        clean,
        generate_toxic_text(834),
        f"{toxic_span} {clean}",
        f"{clean} {toxic_span}",
    ]
    scores = [row.score for row in model.score(documents(spark, unseen)).collect()]
    assert scores[0] < 0.3 and min(scores[1:]) > 0.7, scores


@pytest.mark.parametrize("classifier", CLASSIFIERS)
def test_fits_and_scores_edge_case_texts(spark, classifier):
    rng = random.Random(13)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 40) for _ in range(9))]
    labels = make_labels_df(
        spark, ((doc_id, doc_id % 2) for doc_id in range(len(texts)))
    )
    model = classifier.fit(documents(spark, texts), labels)
    ids = [None, 1, 1, *range(len(texts) * 2 - 3)]
    scored = model.score(documents(spark, texts * 2, ids)).collect()
    scores = [row.score for row in scored]
    assert [row.doc_id for row in scored] == ids and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] and scores[: len(texts)] == pytest.approx(
        scores[len(texts) :]
    )
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("classifier", CLASSIFIERS)
@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, classifier, labels, score):
    docs = documents(spark, ["some text", None])
    scored = classifier.fit(docs, make_labels_df(spark, labels)).score(docs)
    assert [row.score for row in scored.collect()] == pytest.approx([score] * 2)


def test_sampling_respects_limits_and_excludes_invalid_labels(spark):
    docs = documents(spark, [f"text {doc_id:05}" for doc_id in range(100)])
    invalid = [(90, 0), (90, 1), (91, None), (92, 2), (None, 1), (500, 1)]
    labels = make_labels_df(
        spark, [*((doc_id, int(doc_id < 3)) for doc_id in range(50)), (0, 1), *invalid]
    )
    sample = sample_labelled_texts(docs, labels, max_rows=20, max_bytes=10**6)
    assert (np.bincount(sample.labels).tolist(), sample.prior) == ([20, 3], 4 / 52)
    assert np.bincount(
        sample_labelled_texts(docs, labels, 20, max_bytes=45).labels
    ).tolist() == [5, 3]


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(14)
    features = rng.normal(size=(20_000, 2))
    labels = (rng.random(len(features)) < sigmoid(features @ [2, -1] + 0.5)).astype(int)
    weights, intercept = fit_logistic(features, labels, labels.mean(), penalty=0.01)
    assert [*weights, intercept] == pytest.approx([2, -1, 0.5], abs=0.1)
