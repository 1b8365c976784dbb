"""Tests for the BPE automaton against the `tokenizers` library and a reference implementation."""

import hashlib
import os
import random
import sys
from itertools import product
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from staylake.llm import queries
from staylake.llm.bpe import WORD_PATTERN, TokenAutomaton
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents
from tests.support import run_sql, to_tuples


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )


def apply_reference_merges(
    word: bytes, merges: list[tuple[bytes, bytes]]
) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    for pair in merges:
        i = 0
        while i < len(tokens):
            if tuple(tokens[i : i + 2]) == pair:
                tokens[i : i + 2] = [b"".join(pair)]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_accepts_exactly_the_reference_tokenizations(seed):
    rng = random.Random(seed)
    vocab = [b"a", b"b"]
    merges = []
    while len(merges) < 10:
        left, right = rng.choices(vocab, k=2)
        if left + right not in vocab and len(left + right) <= 5:
            vocab.append(left + right)
            merges.append((left, right))
    labels = [bytes([byte]) for byte in range(256)] + vocab[2:]
    automaton = TokenAutomaton(labels, merges, {})
    for letters in product(b"ab", repeat=9):
        word = bytes(letters)
        assert [
            labels[token] for token in automaton.path(word)
        ] == apply_reference_merges(word, merges)
    for tokens in product(vocab, repeat=3):
        is_canonical = apply_reference_merges(b"".join(tokens), merges) == list(tokens)
        assert (
            automaton.accepts([labels.index(token) for token in tokens]) == is_canonical
        )


def test_pre_tokenization_matches_library_for_all_characters(library):
    characters = "".join(
        chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000
    )
    expected = [span for _, span in library.pre_tokenizer.pre_tokenize_str(characters)]
    assert [match.span() for match in WORD_PATTERN.finditer(characters)] == expected


def test_edge_case_texts_match_library_encoding_and_round_trip(spark, library):
    rng = random.Random(8)
    pieces = [
        *"aet's 0\n\t\x1c\x85 é日😀.<|>",
        "'ll",
        "  ",
        "<|endoftext|>",
        "<|endof",
        " the",
    ]
    texts = [*EDGE_CASE_TEXTS, " " * 5000, "ab" * 20_000, "=" * 3001, "日本語" * 5000]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(1000)]
    codec = queries.load_codec(spark)
    encoded_df = codec.encode(documents(spark, texts))
    encoded = collect_by_id(encoded_df)
    decoded = collect_by_id(codec.decode(encoded_df))
    for doc_id, text in enumerate(texts):
        assert (
            encoded[doc_id].ids
            == library.encode(text or "", add_special_tokens=False).ids
        )
        assert decoded[doc_id].text == (text or "")


def test_decoding_invalid_sequences_matches_library(spark, library):
    rng = random.Random(9)
    sequences = [rng.choices([*range(90, 260), 50256, 60000], k=6) for _ in range(300)]
    rows = [*enumerate(sequences), (-1, None), (-2, [64, None, -5, 65])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    decoded = dict(to_tuples(queries.load_codec(spark).decode(encoded_df)))
    expected = dict(
        enumerate(library.decode_batch(sequences, skip_special_tokens=False))
    )
    assert decoded == expected | {-1: "", -2: "ab"}


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    codec = queries.load_codec(spark)
    encoded_df = codec.encode(documents(spark, ["a", "a", "b"], [1, 1, None]))
    assert to_tuples(encoded_df) == [(1, [64]), (1, [64]), (None, [65])]
    assert codec.decode(codec.encode(documents(spark, []))).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenAutomaton.from_json(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
        )


def test_round_trip_query_digests_match_library(spark, data_root, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    data_dir = data_root / "sf0.001"
    actual = collect_by_id(queries.bpe_round_trip(spark, str(data_dir)))
    for doc_id, text in to_tuples(
        run_sql("SELECT doc_id, text FROM documents", data_dir)
    ):
        ids = library.encode(text, add_special_tokens=False).ids
        assert tuple(actual[doc_id]) == (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(text),
        )
