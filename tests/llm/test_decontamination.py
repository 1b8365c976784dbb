"""Tests that retrieval finds every match above its threshold and only real leaks are reported."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from staylake.llm import queries
from staylake.llm.decontamination import Decontaminator, build_completion_items
from staylake.llm.wand import InvertedIndex
from staylake.operators.joins import BROADCAST_LIMIT_SETTING
from staylake.session import override_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)
from tests.support import run_sql, to_tuples


def make_items_df(spark, rows):
    df = spark.createDataFrame(rows, "item_id long, question string, answer string")
    return add_conflicting_columns(df)


@pytest.mark.parametrize("block_size", [1, 4, 1000])
@pytest.mark.parametrize("threshold", [0.2, 1.5, 3])
def test_block_max_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(17)
    impacts = rng.random((60, 300)) ** 3 * (
        rng.random((60, 300)) < np.geomspace(0.9, 0.05, 60)[:, None]
    )
    query_terms = rng.random((80, 60)) < 0.2
    terms, entries = np.nonzero(impacts)
    index = InvertedIndex(terms, entries, impacts[terms, entries], block_size)
    query_ids, entry_ids, scores = index.search(*np.nonzero(query_terms), threshold)
    all_scores = query_terms @ impacts
    assert len(query_ids) > 0
    assert sorted(zip(query_ids, entry_ids)) == sorted(
        zip(*np.nonzero(all_scores >= threshold))
    )
    np.testing.assert_allclose(scores, all_scores[query_ids, entry_ids])


def test_passage_score_is_normalised_bm25(spark):
    items = make_items_df(spark, [(1, "a b c d e", "f a"), (2, "a x y z w", None)])
    actual = (
        Decontaminator(term_words=1)
        .matches(documents(spark, ["a b c d e"]), items)
        .first()
    )
    length_norm = 1.2 * (0.25 + 0.75 * 7 / 6)
    common = math.log(1.2) * 2 * 2.2 / (2 + length_norm)
    rare = math.log(2) * 2.2 / (1 + length_norm)
    assert tuple(actual) == pytest.approx(
        (0, 1, (common + 4 * rare) / (common + 5 * rare), 1, 0, 5 / 7)
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 2500])
def test_detects_leak_variants_at_any_position_without_false_positives(
    spark, shard_bytes
):
    rng = random.Random(18)
    items = [
        (
            n,
            generate_text(rng, rng.randint(12, 45)),
            generate_text(rng, rng.randint(1, 12)),
        )
        for n in range(20)
    ]
    items += [
        (20, generate_text(rng, 400), "straße"),
        items[0],
        (21, None, None),
        (22, "too short", None),
    ]
    texts = [*EDGE_CASE_TEXTS, "too short"]
    expected = set()

    def add_document(
        passage: str, item_id: int | None, prefix_words: int | None = None
    ) -> None:
        if item_id is not None:
            expected.add((len(texts), item_id))
        texts.append(
            f"{generate_text(rng, prefix_words or rng.randint(0, 200))} {passage} {generate_text(rng, 30)}"
        )

    for item_id, question, answer in items[:21]:
        item_text = f"{question} {answer}"
        add_document(item_text, item_id)
        add_document(item_text.upper().replace(" ", ",\n“", 5), item_id)
        add_document(
            replace_random_words(rng, item_text, len(item_text.split()) // 20), item_id
        )
        add_document(question, item_id)
        add_document(
            " ".join(rng.sample(item_text.split(), len(item_text.split()))), None
        )
        add_document(" ".join(question.split()[:5]), None)
    add_document(items[3][1], 3, prefix_words=40_000)

    decontaminator = Decontaminator(shard_bytes=shard_bytes)
    matches = decontaminator.matches(
        documents(spark, texts), make_items_df(spark, items)
    ).collect()
    assert Counter((row.doc_id, row.item_id) for row in matches) == Counter(expected)
    last_match = max(matches)
    assert (last_match.question_overlap, last_match.answer_overlap) == (1, 0)


def test_flags_long_excerpt_of_long_item(spark):
    rng = random.Random(23)
    question = generate_text(rng, 300)
    answer = generate_text(rng, 100)
    long, at_limit, short = (
        " ".join(question.split()[60 : 60 + size]) for size in (150, 50, 49)
    )
    excerpts = [long, replace_random_words(rng, long, 8), answer, at_limit, short]
    docs = documents(
        spark,
        [
            f"{generate_text(rng, 90)} {excerpt} {generate_text(rng, 30)}"
            for excerpt in excerpts
        ],
    )
    matches_df = Decontaminator().matches(
        docs, make_items_df(spark, [(1, question, answer)])
    )
    assert sorted(row.doc_id for row in matches_df.collect()) == [0, 1, 2, 3]


def test_report_has_one_row_per_input_row_and_handles_empty_input(spark):
    leak = "which river runs through the made-up town"
    docs = documents(spark, [leak, leak, None, leak], [1, 1, 2, None])
    items = make_items_df(spark, [(None, leak, "the wend"), (5, leak, None)])
    report = (
        Decontaminator().report(docs, items).select("doc_id", "contaminated", "n_items")
    )
    assert Counter(to_tuples(report)) == {
        (1, True, 2): 2,
        (2, False, 0): 1,
        (None, True, 2): 1,
    }
    assert (
        Decontaminator().report(docs, items.limit(0)).where("NOT contaminated").count()
        == 4
    )
    assert Decontaminator().report(documents(spark, []), items).isEmpty()


def test_index_above_broadcast_limit_is_not_collected(spark, monkeypatch):
    rng = random.Random(24)
    rows = [(n, generate_text(rng, 30), generate_text(rng, 8)) for n in range(12)]
    docs = documents(
        spark,
        [*(f"{generate_text(rng, 50)} {q} {a}" for _, q, a in rows), *EDGE_CASE_TEXTS],
    )
    items = make_items_df(spark, rows)
    decontaminator = Decontaminator(shard_bytes=1000)

    def fail_if_called(*_):
        raise AssertionError("the index left the tasks")

    with monkeypatch.context() as patch, override_settings(
        spark, {BROADCAST_LIMIT_SETTING: "0"}
    ):
        for method in ("collect", "toArrow", "toPandas"):
            patch.setattr(type(docs), method, fail_if_called)
        # The driver may still read single-row aggregates.
        patch.setattr(type(docs), "first", lambda df: list(df.toLocalIterator())[0])
        patch.setattr(spark.sparkContext, "broadcast", fail_if_called)
        matches_df = decontaminator.matches(docs, items)
    matches = sorted(matches_df.collect())
    assert "Exchange" not in matches_df._jdf.queryExecution().executedPlan().toString()
    np.testing.assert_allclose(matches, [(n, n, 1, 1, 1, 1) for n in range(12)])


def test_splits_passage_into_question_and_completion(spark):
    passages = spark.createDataFrame(
        [(1, "a b\nc d"), (2, None)], "item_id long, text string"
    )
    assert to_tuples(build_completion_items(passages)) == [
        (1, "a b c", "d"),
        (2, "", ""),
    ]


def test_query_flags_only_documents_containing_benchmark_passages(spark, data_root):
    data_dir = data_root / "sf0.01"
    reference_sql = """SELECT DISTINCT doc_id FROM documents d, benchmark b
        WHERE contains(lower(d.text), lower(b.text))"""
    flagged = (
        queries.benchmark_leaks(spark, str(data_dir))
        .where("contaminated")
        .select("doc_id")
    )
    assert (
        sorted(to_tuples(flagged))
        == sorted(to_tuples(run_sql(reference_sql, data_dir)))
        != []
    )
