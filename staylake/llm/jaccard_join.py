"""Exact Jaccard self-join on word shingles using PartEnum (Arasu, Ganti and Kaushik, 2006).

Similar sets have similar sizes, so their Hamming distance is bounded within a size band. The
shingle domain is split into enough partitions that some contain at most `slack` differences, and
each partition is split into `cells`. A signature hashes a set's shingles in all but `slack` cells
of a partition. All such cell combinations are enumerated, so at least one has no differences.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct, xxhash64

from staylake.llm.arrays import (
    expand_indices,
    list_sums,
    splitmix64,
    sizes_to_offsets,
    pack,
)
from staylake.llm.batches import map_texts, select_texts
from staylake.llm.collisions import KeyBatch, find_shared_keys
from staylake.llm.linking import (
    SETS_PER_BLOCK,
    SHINGLE_SET_SCHEMA,
    count_similar_neighbours,
    threshold_to_fraction,
    build_verified_edges,
)
from staylake.llm.words import PackedHashSets, TokenizedTexts
from staylake.operators.components import connected_components
from staylake.operators.joins import broadcast_if_small, lookup_join
from staylake.sources.scratch import materialize


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme in which sets with similarity >= `threshold` always share a signature.

    `surplus` is the fraction of extra partitions beyond the required minimum, so that similar sets
    share several signatures. This lets a set omit the signatures of empty cells, which would
    collide with those of unrelated sets.
    """

    threshold: Fraction
    cells: int = 3
    slack: int = 1
    surplus: float = 0.15

    @cached_property
    def _band_tops(self) -> np.ndarray:
        """The maximum set size in each band. Similar sets fall in the same or adjacent bands."""
        upper_bounds = [1]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(
                max(
                    int(upper_bounds[-1] / self.threshold),
                    upper_bounds[-1] * 9 // 8 + 1,
                )
            )
        return np.array(upper_bounds)

    @cached_property
    def _choices(self) -> list[list[int]]:
        return [
            list(subset)
            for subset in combinations(range(self.cells), self.cells - self.slack)
        ]

    @property
    def signatures_per_shingle(self) -> float:
        diffs_per_shingle = float(1 / self.threshold - 1) * (1 + self.surplus)
        return 2 * len(self._choices) * diffs_per_shingle / (self.slack + 1)

    def _differences(self, size: np.ndarray) -> np.ndarray:
        """Return a similar pair's maximum Hamming distance if one set has at most `size` shingles."""
        ratio = 1 / self.threshold - 1
        return size * ratio.numerator // ratio.denominator

    def signatures(self, sets: PackedHashSets) -> KeyBatch:
        """Compute the signatures of each set, using the set's index as the owner.

        A pair is matched in the band of its smaller set. The tag is the number of signatures beyond
        the first that the set is guaranteed to share with any similar set in that band.
        """
        min_match_sizes = -(
            -sets.sizes * self.threshold.numerator // self.threshold.denominator
        )
        bands = np.searchsorted(self._band_tops, sets.sizes)
        lower_bands = np.searchsorted(self._band_tops, min_match_sizes)
        signature_batches = (
            self._in_band(sets, np.flatnonzero(sets.sizes), bands),
            self._in_band(sets, np.flatnonzero(lower_bands < bands), lower_bands),
        )
        return KeyBatch(*map(np.concatenate, zip(*signature_batches)))

    def _in_band(
        self, sets: PackedHashSets, set_indices: np.ndarray, bands: np.ndarray
    ) -> KeyBatch:
        sizes = sets.sizes[set_indices]
        bands = bands[set_indices]
        upper_bounds = self._band_tops[bands]
        min_partitions = (self._differences(upper_bounds) + 1) / (self.slack + 1)
        num_partitions = np.ceil(min_partitions * (1 + self.surplus)).astype(np.int64)
        offsets = sizes_to_offsets(num_partitions)

        # Cells are equal ranges of the hash domain, so sorted hashes are already grouped by cell.
        row, position = expand_indices(sizes)
        hashes = sets.hashes[sets.offsets[set_indices][row] + position]
        cell = (hashes >> np.uint64(32)).astype(np.int64) * (
            num_partitions * self.cells
        )[row] >> 32
        cell_counts = np.bincount(
            cell + (offsets * self.cells)[row], minlength=offsets[-1] * self.cells
        )
        cell_hashes = list_sums(
            splitmix64(hashes), sizes_to_offsets(cell_counts)
        ).reshape(-1, self.cells)
        is_nonempty = (cell_counts > 0).reshape(-1, self.cells)

        # Minimum number of differences needed to change all of a set's non-empty signatures.
        min_diffs = list_sums(
            np.minimum(is_nonempty.sum(axis=1), self.slack + 1), offsets
        )
        guaranteed_matches = min_diffs - self._differences(
            np.minimum(sizes, upper_bounds)
        )

        row, partition = expand_indices(num_partitions)
        partition_salt = splitmix64((bands[row] << 32) + partition)[:, None]
        combination_ids = np.arange(len(self._choices), dtype=np.uint64)
        keys = cell_hashes[:, self._choices].sum(axis=2) + splitmix64(
            partition_salt + combination_ids
        )
        emit_mask = (
            is_nonempty[:, self._choices].any(axis=2)
            | (guaranteed_matches < 1)[row, None]
        )
        row = np.broadcast_to(row[:, None], emit_mask.shape)[emit_mask]
        return KeyBatch(
            keys[emit_mask],
            set_indices[row],
            np.maximum(guaranteed_matches - 1, 0)[row],
        )


def cluster_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Cluster near-duplicates and return each document's `doc_id`, `n_shingles` and `component_id`.

    Text is split on ASCII whitespace, with A-Z lowercased. A text of fewer than `shingle_words`
    words is one shingle. Two documents are linked when the Jaccard similarity of their shingle sets
    is at least `threshold`, and `component_id` is the smallest id in the connected component.
    Shingles are compared by their 64-bit hashes.

    Null or blank texts are never linked. Neither are rows with a null id, whose component is null.
    Rows with duplicate ids each get a result and belong to the same component. Other columns are
    ignored, and empty input gives an empty result.
    """
    scheme = PartEnum(threshold_to_fraction(threshold))
    texts = select_texts(docs).withColumn("text_hash", xxhash64("text"))
    fingerprints = materialize(
        _fingerprint_shingle_sets(texts, shingle_words), "shingle-profiles"
    )
    duplicates = materialize(_find_exact_duplicates(fingerprints), "copies")
    duplicate_keys = broadcast_if_small(duplicates.select("doc_id", "text_hash"))
    canonical_docs = texts.dropna(subset="doc_id").join(
        duplicate_keys, ["doc_id", "text_hash"], "anti"
    )

    def compute_signatures(batch: pa.RecordBatch) -> KeyBatch:
        signatures = scheme.signatures(
            TokenizedTexts(batch["text"]).text_shingles(shingle_words)
        )
        return signatures._replace(owners=batch["doc_id"].to_numpy()[signatures.owners])

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        sets = TokenizedTexts(batch["text"]).text_shingles(shingle_words)
        return {"node": batch["doc_id"], "size": sets.sizes, "shingles": pack(*sets)}

    def build_shingle_sets(nodes: DataFrame) -> DataFrame:
        candidates = canonical_docs.join(
            broadcast_if_small(nodes.toDF("doc_id")), "doc_id", "semi"
        )
        return map_texts(candidates, shingle_batch, SHINGLE_SET_SCHEMA).filter(
            "size > 0"
        )

    num_shingles, num_rows = fingerprints.agg(F.sum("n_shingles"), count("*")).first()
    estimated_keys = (
        num_shingles or 0
    ) * scheme.signatures_per_shingle + num_rows * scheme.cells
    buckets = find_shared_keys(
        canonical_docs, compute_signatures, estimated_keys
    ).selectExpr("key AS bucket", "owner AS node", "tag AS spare")
    edges = build_verified_edges(
        buckets, build_shingle_sets, scheme.threshold, block_sets
    )
    labels = connected_components(edges.union(duplicates.select("doc_id", "original")))
    labelled = fingerprints.join(
        broadcast_if_small(labels), col("doc_id") == col("node"), "left"
    )
    return labelled.select(
        "doc_id", "n_shingles", coalesce("label", "doc_id").alias("component_id")
    )


def count_links(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Extend `cluster_similar_documents` with `n_links`, the number of directly linked documents.

    Unlike clustering, this requires comparing all pairs of distinct sets in a component. An id with
    several texts counts once per text and is assigned the maximum of their link counts.
    """

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        sets = TokenizedTexts(batch["text"]).text_shingles(shingle_words)
        columns = {
            "node": sets.fingerprints(),
            "size": sets.sizes,
            "shingles": pack(*sets),
        }
        return {"doc_id": batch["doc_id"], "family": batch["family"], **columns}

    components = materialize(
        cluster_similar_documents(docs, shingle_words, threshold, block_sets),
        "components",
    )
    members = components.filter("doc_id != component_id").selectExpr(
        "explode(array(doc_id, component_id)) AS doc_id", "component_id AS family"
    )
    members = broadcast_if_small(materialize(members.distinct(), "linked"))
    schema = f"doc_id bigint, family bigint, {SHINGLE_SET_SCHEMA}"
    doc_sets = map_texts(
        select_texts(docs).join(members, "doc_id"), shingle_batch, schema
    ).filter("size > 0")
    doc_sets = materialize(doc_sets.dropDuplicates(["doc_id", "node"]), "held-sets")

    sets = doc_sets.groupBy("family", "node", "size", "shingles").agg(
        count("*").alias("weight")
    )
    sets = materialize(sets, "distinct-sets")
    neighbour_counts = count_similar_neighbours(
        sets, threshold_to_fraction(threshold), block_sets
    ).join(sets, "node")
    link_counts = materialize(
        neighbour_counts.selectExpr("node", "partners + weight - 1 AS n_links"), "links"
    )
    grouped_by_id = lookup_join(
        doc_sets, link_counts, {"node": col("node")}, ["doc_id"]
    ).groupBy("doc_id")
    max_link_counts = grouped_by_id.agg(F.max("n_links").alias("n_links"))
    return components.join(max_link_counts, "doc_id", "left").fillna(0, "n_links")


def deduplicate_documents(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the row with the smallest id in each component, preserving all columns of `docs`.

    Rows with a null id are never linked, so they are kept. If several rows share a retained id,
    the one whose text sorts first is kept.
    """
    components = cluster_similar_documents(docs, shingle_words, threshold)
    grouped_by_id = components.groupBy(
        "doc_id", (col("doc_id") == col("component_id")).alias("stays")
    )
    ids_to_dedupe = materialize(
        grouped_by_id.count().filter("count > 1 OR NOT stays"), "dropped-or-repeated"
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(broadcast_if_small(ids), docs["doc_id"] == ids["doc_id"], how)

    retained_docs = filter_by_ids(ids_to_dedupe, "anti")
    tied_ids = ids_to_dedupe.filter("stays")
    if tied_ids.isEmpty():
        return retained_docs
    tied_rows = filter_by_ids(tied_ids, "semi").select(
        "doc_id", struct("*").alias("row")
    )
    first_row = min_by("row", struct("row.text", col("row").cast("string")))
    return retained_docs.union(
        tied_rows.groupBy("doc_id").agg(first_row.alias("row")).select("row.*")
    )


def _fingerprint_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each row's shingle set size and 128-bit fingerprint, split into two 64-bit columns."""

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        sets = TokenizedTexts(batch["text"]).text_shingles(shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_shingles": sets.sizes,
            "high": sets.fingerprints(seed=0),
            "low": sets.fingerprints(seed=1),
        }

    schema = (
        "doc_id bigint, text_hash bigint, n_shingles bigint, high bigint, low bigint"
    )
    return map_texts(texts, fingerprint_batch, schema)


def _find_exact_duplicates(fingerprints: DataFrame) -> DataFrame:
    """Return rows with the same shingle set as a smaller id. `original` is the smallest such id."""
    nonempty = fingerprints.filter("n_shingles > 0")
    canonical_ids = nonempty.groupBy("high", "low").agg(
        F.min("doc_id").alias("original"), count("doc_id").alias("holders")
    )
    canonical_ids = materialize(
        canonical_ids.filter("holders > 1").drop("holders"), "originals"
    )
    matched = lookup_join(
        nonempty, canonical_ids, {"high": col("high"), "low": col("low")}, ["doc_id"]
    )
    return matched.filter("doc_id > original").select("doc_id", "text_hash", "original")
