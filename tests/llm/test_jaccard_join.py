"""Tests that the Jaccard similarity join has no false negatives or false positives."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from staylake.llm import queries
from staylake.llm.arrays import sizes_to_offsets
from staylake.llm.jaccard_join import (
    PartEnum,
    count_links,
    deduplicate_documents,
    cluster_similar_documents,
)
from staylake.llm.statements import JACCARD_COMPONENTS_SQL
from staylake.llm.words import PackedHashSets
from staylake.operators.joins import BROADCAST_LIMIT_SETTING
from staylake.session import override_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    replace_random_words,
    is_similar,
    generate_text,
    build_shingle_set,
)
from tests.support import assert_matches_sql, to_tuples


def assert_matches_brute_force(result_df, texts, width, threshold):
    sets = [build_shingle_set(text, width) for text in texts]
    expected = zip(
        range(len(texts)), map(len, sets), brute_force_components(sets, threshold)
    )
    assert sorted(to_tuples(result_df)) == list(expected)


@pytest.mark.parametrize(
    "scheme",
    [
        PartEnum(Fraction(85, 100)),
        PartEnum(Fraction(8, 10)),
        PartEnum(Fraction(1, 2)),
        PartEnum(Fraction(1)),
        PartEnum(Fraction(9, 10), cells=5, slack=2, surplus=0),
    ],
)
def test_pairs_at_threshold_share_guaranteed_number_of_signatures(scheme):
    rng = np.random.default_rng(2)
    for overlap in [*range(1, 120), *rng.integers(120, 3000, 40).tolist()] * 3:
        differences = int(overlap / scheme.threshold) - overlap
        hashes = rng.integers(0, 1 << 64, overlap + differences, np.uint64)
        num_left_only = rng.choice([0, differences // 2, rng.integers(differences + 1)])
        pair = [
            np.sort(hashes[: overlap + num_left_only]),
            np.sort(hashes[num_left_only:]),
        ]
        sigs = scheme.signatures(
            PackedHashSets(
                np.concatenate(pair), sizes_to_offsets([len(s) for s in pair])
            )
        )
        shared = np.intersect1d(*(sigs.keys[sigs.owners == owner] for owner in (0, 1)))
        shared_tags = (
            sigs.tags[(sigs.owners == n) & np.isin(sigs.keys, shared)] for n in (0, 1)
        )
        assert len(shared) > max(tags.min(initial=len(shared)) for tags in shared_tags)


def test_components_match_brute_force(spark):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one two",
        "ONE\ttwo\n",
        "two one",
        "ä b",
        "Ä b",
    ]
    for length in (5, 12, 30, 60, 150, 400):
        for _ in range(4):
            text = generate_text(rng, length)
            for _ in range(5):
                texts += [
                    text,
                    f"{text} {generate_text(rng, rng.randint(1, 1 + length // 4))}",
                ]
                text = replace_random_words(rng, text, rng.randint(1, 1 + length // 40))
    rng.shuffle(texts)
    assert_matches_brute_force(
        cluster_similar_documents(documents(spark, texts), 4, 0.85), texts, 4, 0.85
    )


def test_multi_block_cluster_matches_brute_force_without_broadcasts(spark):
    rng = random.Random(4)
    base = generate_text(rng, 120)
    texts = [
        base,
        *(replace_random_words(rng, base, rng.randint(1, 2)) for _ in range(60)),
    ]
    # Outliers do not match the base text, but each has one near-duplicate, likely in another block.
    outliers = [replace_random_words(rng, base, 4) for _ in range(30)]
    texts += [
        *outliers,
        *(replace_random_words(rng, text, 2) for text in outliers + texts[1:31]),
    ]
    rng.shuffle(texts)
    with override_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        assert_matches_brute_force(
            cluster_similar_documents(documents(spark, texts), block_sets=12),
            texts,
            5,
            0.8,
        )


def test_counts_links_once_across_blocks_and_duplicates(spark):
    rng = random.Random(21)
    base = generate_text(rng, 100)
    near_duplicates = [
        replace_random_words(rng, base, rng.randint(0, 2)) for _ in range(40)
    ]
    texts = [
        *near_duplicates,
        *near_duplicates[:10],
        None,
        None,
        "alone",
        "twin",
        "twin",
    ]
    sets = [build_shingle_set(text, 5) for text in texts]
    expected = [
        sum(is_similar(left, right, 0.8) for right in sets) - bool(left)
        for left in sets
    ]
    result_df = count_links(documents(spark, texts), block_sets=12).select(
        "doc_id", "n_links"
    )
    assert sorted(to_tuples(result_df)) == list(enumerate(expected))


def test_handles_null_ids_duplicate_ids_and_similarity_at_threshold(spark):
    four = "a b c d"
    five = "a b c d e"
    six = "b c d e f g"
    texts = [five, four, six, four, four, "p", "p", "q"]
    ids = [1, 2, 3, None, 2, 5, 6, 6]
    result_df = cluster_similar_documents(
        documents(spark, texts, ids), shingle_words=1, threshold=0.8
    )
    components = [1, 1, 3, None, 1, 5, 5, 5]
    assert Counter(to_tuples(result_df.drop("n_shingles"))) == Counter(
        zip(ids, components)
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    texts = ["a b", "A B", "c", "c", "e", "d", None, "", "f"]
    ids = [2, 1, 3, 3, 4, 4, 5, 6, None]
    docs = documents(spark, texts, ids)
    deduplicated_df = deduplicate_documents(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(1, "A B"), (3, "c"), (4, "d"), (5, None), (6, ""), (None, "f")]
    assert Counter(to_tuples(deduplicated_df.select("doc_id", "text"))) == Counter(
        expected
    )


def test_empty_input_returns_empty_result(spark):
    assert cluster_similar_documents(documents(spark, [])).isEmpty()


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        cluster_similar_documents(documents(spark, []), threshold=0)


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(
        queries.jaccard_components(spark, str(data_dir)),
        JACCARD_COMPONENTS_SQL,
        data_dir,
    )
