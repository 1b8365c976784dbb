"""Tests comparing vectorised word hashing and shared-key detection with pure Python references."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from staylake.llm.batches import slice_batches, select_texts
from staylake.llm.collisions import KeyBatch, find_shared_keys
from staylake.llm.words import TokenizedTexts
from tests.llm.corpus import documents, build_shingle_set, split_into_words


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("aAbÄä\x00 \t\n ", max_size=40), max_size=6), st.integers(1, 4))
def test_shingle_hashes_match_iff_shingles_match(texts, width):
    tokenized = TokenizedTexts(pa.array(["left out", *texts], pa.string()).slice(1))
    assert tokenized.counts.tolist() == [len(split_into_words(text)) for text in texts]
    packed = tokenized.text_shingles(width)
    hash_sets = [
        set(packed.hashes[a:b].tolist())
        for a, b in zip(packed.offsets, packed.offsets[1:])
    ]
    shingle_sets = [build_shingle_set(text, width) for text in texts]
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


def test_slices_preserve_rows_and_exceed_size_limit_by_at_most_one_row():
    texts = ["x" * size for size in (0, 3, 50, 4, 4, 4, 0, 9, 1)]
    batches = [
        s["text"].to_pylist()
        for s in slice_batches([pa.record_batch({"text": texts})], 10)
    ]
    assert sum(batches, []) == texts
    assert all(sum(map(len, batch[1:])) < 10 for batch in batches)


def test_invalid_utf8_is_replaced_before_python_decoding(spark):
    # The 0xFF byte is deliberately invalid UTF-8.
    corrupt_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert select_texts(corrupt_df).first().text == "a�b"


def test_finds_shared_keys_within_and_across_partitions(spark):
    rng = np.random.default_rng(1)
    doc_keys = [
        [7, *rng.integers(100, 900, 3).tolist(), 5000 + n, 5000 + n] for n in range(200)
    ]

    def extract_keys(batch):
        keys = np.array([text.split() for text in batch["text"].to_pylist()]).astype(
            np.uint64
        )
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), 6)
        return KeyBatch(keys.ravel(), doc_ids, np.tile(np.arange(6), len(batch)))

    texts_df = select_texts(
        documents(spark, [" ".join(map(str, keys)) for keys in doc_keys])
    ).repartition(5)
    doc_ids_by_key = defaultdict(set)
    for doc_id, keys in enumerate(doc_keys):
        for key in keys:
            doc_ids_by_key[key].add(doc_id)
    expected = Counter(
        (key, doc_id, tag, doc_id == min(doc_ids_by_key[key]))
        for doc_id, keys in enumerate(doc_keys)
        for tag, key in enumerate(keys)
        if len(doc_ids_by_key[key]) > 1
    )
    assert (
        Counter(map(tuple, find_shared_keys(texts_df, extract_keys, 1200).collect()))
        == expected
    )
