"""Prepare raw documents for LLM training: filter, deduplicate, decontaminate, tokenize.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, sha2, size, xxhash64

from staylake.llm.decontamination import Decontaminator, build_completion_items
from staylake.llm.jaccard_join import deduplicate_documents
from staylake.llm.queries import (
    TOXICITY_THRESHOLD,
    load_codec,
    read_table,
    repartition_if_small,
)
from staylake.llm.substring_dedup import SubstringDedup
from staylake.llm.toxicity import ToxicityClassifier
from staylake.operators.joins import broadcast_if_small
from staylake.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a classifier trained on the labelled `documents` table."""
    labels = read_table(spark, sf_dir, "labels").selectExpr("doc_id", "toxic AS label")
    classifier = ToxicityClassifier.fit(read_table(spark, sf_dir, "documents"), labels)
    return _exclude_documents(
        docs,
        lambda texts: classifier.score(texts).filter(
            col("score") >= TOXICITY_THRESHOLD
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return deduplicate_documents(
        repartition_if_small(docs), shingle_words=5, threshold=0.8
    )


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that appear in earlier documents, dropping any document this empties."""
    return SubstringDedup().apply(repartition_if_small(docs), length_column="n_chars")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a passage from the `benchmark` table."""
    items = build_completion_items(read_table(spark, sf_dir, "benchmark"))
    return _exclude_documents(
        docs, lambda texts: Decontaminator().matches(texts, items)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `doc_id`, token `ids`, `n_tokens` and SHA-256 of the decoded text."""
    encoded = load_codec(spark).encode(repartition_if_small(docs), round_trip=True)
    return encoded.select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", remove_duplicate_passages),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to `documents`, materializing each intermediate result as Parquet.

    Null and empty texts pass every stage and produce no tokens; long texts are not truncated.
    Rows that share an id are kept or dropped together by the filters, and the second stage keeps
    one of them. Rows with a null id are filtered but not deduplicated. Extra columns, regardless
    of name, are passed through until the last stage. Empty input produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)


def _exclude_documents(
    docs: DataFrame, find_rejected: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Anti-join `docs` against the `doc_id` values returned by `find_rejected`."""
    join_key = coalesce(docs["doc_id"].cast("bigint"), xxhash64(docs["text"]))
    rejected = find_rejected(
        repartition_if_small(docs.select(join_key.alias("doc_id"), "text"))
    )
    rejected_ids = broadcast_if_small(
        materialize(rejected.select("doc_id"), "rejected")
    )
    return docs.join(rejected_ids, join_key == rejected_ids["doc_id"], "anti")
