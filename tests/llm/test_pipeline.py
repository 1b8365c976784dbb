"""End-to-end pipeline tests on a small corpus with one injected case per stage."""

import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from staylake.llm.queries import TOKENIZER_FILE, read_table
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_id,
    documents,
    replace_random_words,
    generate_words,
    generate_text,
)


def write_tables(
    data_dir: Path, rows: list[tuple], toxic_labels: dict[int, int], passages: list[str]
) -> str:
    def to_array(values, dtype) -> pa.Array:
        return pa.array(list(values), dtype)

    tables = {
        "documents": {
            "doc_id": to_array((doc_id for doc_id, _ in rows), pa.int64()),
            "text": to_array((text for _, text in rows), pa.string()),
            "n_chars": to_array((len(text or "") for _, text in rows), pa.int64()),
            **{
                name: to_array(["kept"] * len(rows), pa.string())
                for name in CONFLICTING_COLUMN_NAMES
            },
        },
        "labels": {
            "doc_id": to_array(toxic_labels, pa.int64()),
            "toxic": to_array(toxic_labels.values(), pa.int32()),
        },
        "benchmark": {
            "item_id": to_array(range(len(passages)), pa.int64()),
            "text": to_array(passages, pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def library() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


def test_each_stage_removes_only_expected_documents(spark, tmp_path, library):
    rng = random.Random(20)

    def generate_toxic_text() -> str:
        return " ".join(
            [
                generate_text(rng, 80),
                *(f"grumbl{suffix}" for suffix in generate_words(rng, 4)),
            ]
        )

    passage = generate_text(rng, 60)
    benchmark_item = generate_text(rng, 25)
    texts = {
        doc_id: generate_toxic_text() if doc_id < 30 else generate_text(rng, 120)
        for doc_id in range(90)
    }
    texts |= {
        100: generate_toxic_text(),
        101: texts[40],
        102: replace_random_words(rng, texts[41], 1),
    }
    texts |= {
        doc_id: f"{generate_text(rng, 70)} {passage} {generate_text(rng, 70)}"
        for doc_id in (103, 104)
    }
    texts |= {
        105: passage,
        106: f"{generate_text(rng, 99)} {benchmark_item}",
        107: None,
        108: "",
    }
    texts[109] = generate_text(rng, 20_000)
    texts[None] = "no id"
    rows = [*texts.items(), (50, texts[50]), (None, generate_toxic_text())]
    data_dir = write_tables(
        tmp_path,
        rows,
        {doc_id: int(doc_id < 30) for doc_id in range(90)},
        [benchmark_item],
    )

    docs = read_table(spark, data_dir, "documents")
    dtypes, remaining_ids = docs.dtypes, set(texts)
    removed_by_stage = [{*range(30), 100}, {101, 102}, {105}, {106}]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_by_stage):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}.parquet")
        docs = read_table(spark, data_dir, name)
        remaining_ids = remaining_ids - removed_ids
        assert (name, docs.dtypes, set(collect_by_id(docs))) == (
            name,
            dtypes,
            remaining_ids,
        )

    texts[104] = texts[104].replace(f"{passage} ", "")
    output_rows = docs.collect()
    tokens = collect_by_id(corpus_pipeline.tokenize(spark, docs, data_dir))
    assert len(output_rows) == len(remaining_ids)
    for row in output_rows:
        text = texts[row.doc_id]
        assert tuple(row) == (
            row.doc_id,
            text,
            len(text or ""),
            *["kept"] * len(CONFLICTING_COLUMN_NAMES),
        )
        assert tokens[row.doc_id].ids == library.encode(text or "").ids


def test_tokenize_stage_round_trips_text(spark, tmp_path):
    texts = [generate_text(random.Random(25), 200), "ÄÖ 日本語 😀\r\n", "", None]
    tokens = collect_by_id(
        corpus_pipeline.tokenize(spark, documents(spark, texts), str(tmp_path))
    )
    for doc_id, text in enumerate(texts):
        assert (
            tokens[doc_id].decoded_sha256 == sha256((text or "").encode()).hexdigest()
        )


def test_empty_input_returns_empty_result(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(tmp_path, [], {}, []))
    assert (
        result.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
        and result.isEmpty()
    )
