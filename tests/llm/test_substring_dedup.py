"""Substring deduplication removes only repeated paragraphs and passages, keeping the first copy."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylake.llm.substring_dedup import Banding, SubstringDedup
from staylake.llm.words import PackedHashSets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    brute_force_components,
    documents,
    replace_random_words,
    generate_text,
    build_shingle_set,
    split_into_words,
)
from tests.support import to_tuples


def brute_force_substring_dedup(
    texts: list[str | None], min_words: int = 50
) -> list[list[str]]:
    """Return each document's remaining words after comparing all windows and paragraph pairs."""
    words = [split_into_words(text) for text in texts]
    removed = set()
    first_doc_by_window = {}
    paragraphs = []
    for doc_id, text in enumerate(texts):
        for offset in range(len(words[doc_id]) - min_words + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[doc_id][offset : offset + min_words]), doc_id
                )
                < doc_id
            ):
                removed.update(
                    (doc_id, pos) for pos in range(offset, offset + min_words)
                )
        offset = 0
        lines = filter(split_into_words, (text or "").split("\n"))
        for is_short, group in groupby(
            lines, lambda line: len(split_into_words(line)) < min_words
        ):
            start, group = offset, list(group)
            for line in group:
                length = len(split_into_words(line))
                paragraphs.append(
                    (doc_id, range(offset, offset + length), build_shingle_set(line, 5))
                )
                offset += length
            if (
                is_short
                and len(group_shingles := build_shingle_set(" ".join(group), 5))
                > min_words - 5
            ):
                paragraphs.append((doc_id, range(start, offset), group_shingles))
    paragraphs.sort(key=lambda p: (p[0], p[1].start, p[1].stop))
    passage, prev_match = [], (None, None)
    for (doc_id, span, _), root in zip(
        paragraphs, brute_force_components((p[2] for p in paragraphs), 0.8)
    ):
        if (source_id := paragraphs[root][0]) < doc_id:
            max_gap = min_words - 1 if prev_match == (doc_id, source_id) else 0
            if (
                prev_match[0] != doc_id
                or span.start > max(p.stop for _, p in passage) + max_gap
            ):
                passage = []
            passage, prev_match = [*passage, (root, span)], (doc_id, source_id)
            if (
                sum(dict(sorted((cluster, len(p)) for cluster, p in passage)).values())
                >= min_words
            ):
                removed.update((doc_id, pos) for _, p in passage for pos in p)
    return [
        [w for pos, w in enumerate(ws) if (doc_id, pos) not in removed]
        for doc_id, ws in enumerate(words)
    ]


def test_tuned_banding_meets_target_recall():
    banding = Banding.tuned(0.8, 0.99)
    assert (
        banding.recall(0.8)
        >= 0.99
        > Banding(banding.bands - 1, banding.rows).recall(0.8)
    )
    hashes = np.random.default_rng(5).integers(0, 1 << 64, (2000, 100), np.uint64)
    base_keys, similar_keys, dissimilar_keys = (
        banding.keys(
            PackedHashSets(part.ravel(), np.arange(0, part.size + 1, part.shape[1]))
        )
        for part in (hashes[:, :90], hashes[:, 10:], hashes[:, 70:])
    )
    assert (base_keys == similar_keys).any(axis=1).mean() >= 0.98
    assert (base_keys == dissimilar_keys).any(axis=1).mean() <= 0.02
    with pytest.raises(ValueError, match="recall"):
        Banding.tuned(0.01, 0.999)


def test_dedup_matches_brute_force(spark):
    rng = random.Random(6)
    passages = [generate_text(rng, length) for length in (30, 49, 50, 51, 80, 120, 200)]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for _ in range(80):
        passage = rng.choice(passages)
        variant = rng.choice(
            [
                passage,
                passage.upper(),
                passage.replace(" ", "\n", 3),
                replace_random_words(rng, passage, 1),
            ]
        )
        parts = [
            generate_text(rng, rng.randint(0, 90)),
            variant,
            generate_text(rng, rng.randint(0, 90)),
        ]
        texts.append(rng.choice(" \n").join(parts))
    rng.shuffle(texts)

    report = collect_by_id(SubstringDedup().report(documents(spark, texts)))
    for doc_id, (text, expected) in enumerate(
        zip(texts, brute_force_substring_dedup(texts))
    ):
        assert split_into_words(report[doc_id].text) == expected
        assert report[doc_id].removed_words == len(split_into_words(text)) - len(
            expected
        )
        for span in reversed(report[doc_id].removed_spans):
            text = text[: span.start] + text[span.end :]
        assert report[doc_id].text == text
        assert report[doc_id].shares_text or not report[doc_id].removed_words
    first_doc_id = min(
        doc_id for doc_id, text in enumerate(texts) if passages[2] in (text or "")
    )
    assert report[first_doc_id].shares_text and not report[texts.index("x")].shares_text


def test_dedup_preserves_line_breaks_schema_and_unique_documents(spark):
    rng = random.Random(7)
    passage, unique_text, prefix, line = (
        generate_text(rng, length) for length in (90, 60, 40, 40)
    )
    words = passage.split()
    # This edit breaks every 50-word window, so only paragraph similarity can detect the duplicate.
    near_duplicate = " ".join([*words[:45], "changed", *words[46:]])
    rows = [
        (1, f"first\n{passage}", f"first\n{passage}"),
        (2, f"{prefix} {passage} after", f"{prefix} after"),
        (3, f"above\n{near_duplicate}\nbelow", "above\nbelow"),
        (4, f"{line} {passage}\nnext", f"{line}\nnext"),
        (4, f"{line} {passage}\nnext", f"{line}\nnext"),
        (5, f"{unique_text}\n{unique_text}", f"{unique_text}\n{unique_text}"),
        (6, None, None),
        (None, passage, passage),
        (7, passage, passage),
        (7, "another text under the same id", "another text under the same id"),
    ]
    ids, texts, expected = zip(*rows)
    docs_df = documents(spark, [*texts, f" {passage}\n"], [*ids, 8]).withColumn(
        "n", F.length("text")
    )
    deduped_df = SubstringDedup().apply(docs_df, length_column="n")
    assert deduped_df.dtypes == docs_df.dtypes
    lengths = [text and len(text) for text in expected]
    result = to_tuples(deduped_df.select("doc_id", "text", "n", "cut"))
    assert Counter(result) == Counter(zip(ids, expected, lengths, ["kept"] * len(ids)))


def test_removes_near_duplicate_passage_of_short_paragraphs(spark):
    rng = random.Random(22)

    def replace_words(line: str, *positions: int) -> str:
        return " ".join(
            "changed" if i in positions else word for i, word in enumerate(line.split())
        )

    a, b, c, d, e, f, g, h, prefix, suffix = (
        generate_text(rng, length)
        for length in (25, 48, 23, 30, 20, 30, 20, 30, 40, 40)
    )
    sources = [f"{a}\n{b}\n{c}", f"{d}\n{e}\n{f}", f"{g}\n{h}"]
    # None of these inputs shares a 50-word window with an earlier document.
    expected_by_input = {
        f"{a}\n{replace_words(b, 15, 30)}\n{c}": "",
        f"{prefix}\n{d}\n{replace_words(e, 10)}\n{f}": f"{prefix}\n{replace_words(e, 10)}",
        f"{replace_words(g, 0)}\n{h}\n{suffix}": suffix,
        a: a,
        f"{c}\n{c}\n{c}": f"{c}\n{c}\n{c}",
    }
    report = sorted(
        SubstringDedup()
        .report(documents(spark, [*sources, *expected_by_input]))
        .collect()
    )
    assert [row.removed_words for row in report] == [0, 0, 0, 96, 60, 50, 0, 0]
    assert [row.text for row in report] == [*sources, *expected_by_input.values()]
    assert [row.shares_text for row in report] == [True] * 6 + [False] * 2


def test_empty_input_returns_empty_result(spark):
    assert SubstringDedup().apply(documents(spark, [])).isEmpty()
