"""Queries that run each operator on a full table, given a Spark session and a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from staylake.llm.bpe import BytePairCodec
from staylake.llm.decontamination import Decontaminator, build_completion_items
from staylake.llm.html_extraction import extract_main_text
from staylake.llm.jaccard_join import cluster_similar_documents
from staylake.llm.language_model import LogBilinearModel
from staylake.llm.license_rules import PLAIN_NAME_RULES, RULES
from staylake.llm.licenses import scan_licenses
from staylake.llm.quality import QualityClassifier
from staylake.llm.substring_dedup import SubstringDedup
from staylake.llm.toxicity import ToxicityClassifier
from staylake.llm.vector_search import quantize_vector, find_top_k_neighbours
from staylake.session import apply_defaults
from staylake.sources.files import iter_input_file_sizes

TOKENIZER_FILE = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7

_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`."""
    return apply_defaults(spark).read.parquet(f"{data_dir}/{table}.parquet")


def repartition_if_small(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition by `key` if the input is too small for its scan to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_files = len(df.inputFiles())
    if (
        0 < 2 * num_files <= parallelism
        and sum(iter_input_file_sizes(df)) <= _ROW_GROUP_BYTES
    ):
        return df.repartition(parallelism, key)
    return df


def load_codec(spark: SparkSession, tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the BPE codec from `TOKENIZER_FILE`, by default in the local `$TOKENIZER_DIR`."""
    base_dir = tokenizer_dir or f"file://{Path(os.environ['TOKENIZER_DIR']).resolve()}"
    return BytePairCodec(spark, f"{base_dir}/{TOKENIZER_FILE}")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _in_fold(num_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def _classify(
    classifier: type[QualityClassifier] | type[ToxicityClassifier],
    docs: DataFrame,
    labels: DataFrame,
    held_out: Column,
    threshold: float,
) -> DataFrame:
    scored = classifier.fit(docs, labels.filter(~held_out)).score(
        repartition_if_small(docs)
    )
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector("embedding", 64).alias("vector")
    )
    return find_top_k_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = load_codec(spark, tokenizer_dir)
    return codec.encode(
        repartition_if_small(_read_documents(spark, data_dir)), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    docs = _read_documents(spark, data_dir)
    return _classify(QualityClassifier, docs, labels, _in_fold(5, 0), QUALITY_THRESHOLD)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document.

    Matches of the three plain-name rules count even when another rule's match covers them.
    """
    plain_rule_ids = [RULES.index(rule) for rule in PLAIN_NAME_RULES]
    findings = scan_licenses(repartition_if_small(_read_documents(spark, data_dir)))
    findings = findings.withColumn(
        "base", F.filter("detections", lambda x: x["rule"].isin(plain_rule_ids))
    )

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return findings.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels(col("base.label")).alias("base_labels"),
        format_labels(concat("base.label", "labels")).alias("labels"),
        "score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated by a benchmark passage, and by how much."""
    items = build_completion_items(read_table(spark, data_dir, "benchmark"))
    return Decontaminator().report(
        repartition_if_small(_read_documents(spark, data_dir)), items
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS label"
    )
    docs = _read_documents(spark, data_dir)
    return _classify(
        ToxicityClassifier, docs, labels, _in_fold(3, 1), TOXICITY_THRESHOLD
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus."""
    docs = repartition_if_small(_read_documents(spark, data_dir))
    held_out = _in_fold(10, 0)
    model = LogBilinearModel.fit(docs, learn_from=~held_out)
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    return cluster_similar_documents(
        repartition_if_small(_read_documents(spark, data_dir)),
        shingle_words=4,
        threshold=0.85,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    texts = extract_main_text(
        repartition_if_small(read_table(spark, data_dir, "pages"), "page_id")
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages found in earlier documents and report the removed spans."""
    report = SubstringDedup().report(
        repartition_if_small(_read_documents(spark, data_dir))
    )
    return report.select(
        "doc_id", "shares_text", "removed_words", "removed_spans", "text"
    )
