"""Deduplicate paragraphs and passages across documents using MinHash LSH.

Paragraphs whose banded MinHash signatures collide are verified by exact Jaccard similarity and
clustered, and each cluster is kept only in its earliest document. Short paragraphs are hashed both
individually and merged with adjacent short ones, and are removed when they add up to a passage.

A passage copied into a longer paragraph, or across several, may not make any two paragraphs
similar. To catch these, every sliding window of `min_words` words is also hashed, using one band of
one MinHash, which adjacent windows usually share. Colliding windows are verified by exact match.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    floor,
    inline,
    lag,
    lit,
    make_valid_utf8,
    row_number,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from staylake.llm.arrays import (
    interval_mask,
    expand_indices,
    splitmix64,
    sizes_to_offsets,
    pack,
    is_run_start,
    find_true_runs,
    unpack,
)
from staylake.llm.batches import map_texts, select_texts
from staylake.llm.collisions import KeyBatch, find_shared_keys
from staylake.llm.linking import (
    SHINGLE_SET_SCHEMA,
    threshold_to_fraction,
    build_verified_edges,
)
from staylake.llm.words import PackedHashSets, TokenizedTexts
from staylake.operators.components import connected_components
from staylake.operators.joins import broadcast_if_small, lookup_join
from staylake.sources.scratch import materialize

_DEDUP_RESULT_SCHEMA = "text string, removed_words bigint, removed_spans array<struct<start: int, end: int>>"
_TYPICAL_WORD_BYTES = 6


@dataclass(frozen=True)
class Banding:
    """MinHash LSH with `bands` bands of `rows` hashes each. Sets collide if any full band matches."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int = 128) -> "Banding":
        """Return the most selective banding that achieves `recall` for pairs at `threshold`."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the collision probability for two sets with the given Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, sets: PackedHashSets) -> np.ndarray:
        """Return one row of band keys per set. All sets must be non-empty."""
        hashes = sets.hashes.astype(np.uint32)
        multipliers = splitmix64(np.arange(self.bands * self.rows)).astype(
            np.uint32
        ) | np.uint32(1)
        keys = np.repeat(
            splitmix64(np.arange(self.bands))[:, None], len(sets.sizes), axis=1
        )
        for i, multiplier in enumerate(multipliers):
            band = i // self.rows
            keys[band] = splitmix64(
                keys[band] + np.minimum.reduceat(hashes * multiplier, sets.offsets[:-1])
            )
        return keys.T


@dataclass(frozen=True)
class SubstringDedup:
    """Removes text that already appears in a document with a smaller `doc_id`.

    Every non-blank line is a paragraph, as is a full run of short lines that together reach
    `min_words` words. A paragraph is a duplicate if it is transitively linked to one in an earlier
    document by a Jaccard similarity of at least `threshold` on shingles of `shingle_words` words.
    A pair exactly at the threshold is detected with probability `recall`.

    Duplicate paragraphs form a passage if they are adjacent, or if they share a source document
    and are fewer than `min_words` words apart, for example around an edited line. A passage is
    removed if its distinct paragraphs total at least `min_words` words. Any exact match of that
    many words with an earlier document is always removed. Words are split on ASCII whitespace and
    compared by 64-bit hash after lowercasing A-Z.

    Duplicates within a single document are kept, as are null, empty and short texts. Duplicate rows
    count as one document and get the same result. Rows whose id is null or maps to different texts
    are left unchanged and cause no removals elsewhere. Empty input returns an empty result.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, deduplicated `text`, `removed_words` and `removed_spans`.

        Spans are half-open ranges of code points in the original text. `shares_text` is also true
        for a document that keeps text removed from others. Other columns are ignored.
        """
        deduped_df = self._with_cuts(docs.select("doc_id", "text"))
        return deduped_df.select("doc_id", "cut.*", "shares_text")

    def apply(self, docs: DataFrame, length_column: str | None = None) -> DataFrame:
        """Deduplicate the text of `docs`, keeping all columns and dropping fully removed documents.

        If `length_column` exists, it is set to the new character count where the text changed.
        """
        is_modified = col("cut.removed_words") > 0
        text = col("cut.text")
        row = col("rest").withField("text", text)
        if length_column in docs.columns:
            length = F.length(text).cast(docs.schema[length_column].dataType)
            row = row.withField(
                length_column, when(is_modified, length).otherwise(row[length_column])
            )
        deduped_df = self._with_cuts(docs).where(~is_modified | (text != ""))
        return deduped_df.select(row.alias("row")).select("row.*")

    def _with_cuts(self, docs: DataFrame) -> DataFrame:
        texts, total_bytes = _filter_unambiguous_ids(select_texts(docs))
        duplicates = self._repeated_paragraphs(texts).union(
            self._repeated_windows(texts, total_bytes)
        )
        word_range = when(col("start").isNotNull(), array("start", "end"))
        ranges_by_doc = duplicates.groupBy("doc_id").agg(
            collect_set(word_range).alias("runs")
        )
        df = docs.select(
            col("doc_id").cast("bigint"),
            make_valid_utf8(col("text").cast("string")).alias("text"),
            struct("*").withField("text", lit("")).alias("rest"),
        )
        joined = df.join(
            broadcast_if_small(materialize(ranges_by_doc, "repeats")), "doc_id", "left"
        )
        shares_text = col("runs").isNotNull().alias("shares_text")
        return joined.select(
            "doc_id",
            "rest",
            shares_text,
            _remove_spans_column("text", "runs").alias("cut"),
        )

    def _paragraphs(self, batch: pa.RecordBatch) -> tuple[dict, PackedHashSets]:
        """Return each paragraph's location and shingle set. Identical sets share a `node` id."""
        words = TokenizedTexts(batch["text"])
        line_breaks = np.flatnonzero(unpack(batch["text"], np.uint8)[0] == ord("\n"))
        line_bounds = np.union1d(
            words.offsets, np.searchsorted(words.starts, line_breaks)
        )
        is_long = np.diff(line_bounds) >= self.min_words
        run_bounds = np.union1d(
            words.offsets, [line_bounds[:-1][is_long], line_bounds[1:][is_long]]
        )
        is_run = (np.diff(run_bounds) >= self.min_words) & (
            np.diff(line_bounds.searchsorted(run_bounds)) > 1
        )
        first_word = np.append(line_bounds[:-1], run_bounds[:-1][is_run])
        length = np.append(np.diff(line_bounds), np.diff(run_bounds)[is_run])
        sets = words.shingles(self.shingle_words, first_word, length)
        # Drop runs of short lines that reach the minimum length only through repetition.
        keep_mask = sets.sizes > self.min_words - self.shingle_words
        keep_mask[: len(is_long)] = True
        sets = PackedHashSets(
            sets.hashes[np.repeat(keep_mask, sets.sizes)],
            sizes_to_offsets(sets.sizes[keep_mask]),
        )
        first_word = first_word[keep_mask]
        length = length[keep_mask]
        row = np.searchsorted(words.offsets, first_word, side="right") - 1
        start = first_word - words.offsets[row]
        locations = {
            "doc_id": batch["doc_id"].take(row),
            "start": start,
            "end": start + length,
        }
        return {**locations, "node": sets.fingerprints()}, sets

    def _repeated_paragraphs(self, texts: DataFrame) -> DataFrame:
        """Return each shared paragraph's `doc_id` and word range (null `start` for the kept copy)."""
        banding = Banding.tuned(self.threshold, self.recall)
        schema = "doc_id bigint, start int, end int, node bigint"
        paragraphs = map_texts(texts, lambda batch: self._paragraphs(batch)[0], schema)
        paragraphs = materialize(paragraphs, "paragraphs")

        def extract_band_keys(batch: pa.RecordBatch) -> KeyBatch:
            locations, sets = self._paragraphs(batch)
            nodes, unique_indices = np.unique(locations["node"], return_index=True)
            keys = banding.keys(sets)[unique_indices].ravel()
            return KeyBatch(
                keys, np.repeat(nodes, banding.bands), np.zeros(len(keys), np.int32)
            )

        collisions = find_shared_keys(
            texts, extract_band_keys, paragraphs.count() * banding.bands
        )
        edges = build_verified_edges(
            collisions.selectExpr("key AS bucket", "owner AS node", "0 AS spare"),
            lambda nodes: self._paragraph_sets(texts, paragraphs, nodes),
            threshold_to_fraction(self.threshold),
        )
        labels = connected_components(edges)
        clustered = lookup_join(paragraphs, labels, {"node": col("node")}, ["doc_id"])
        clustered = clustered.withColumn("cluster", coalesce("label", "node"))
        canonical_docs = clustered.groupBy("cluster").agg(
            F.min("doc_id").alias("keeper"), F.max("doc_id").alias("latest")
        )
        canonical_docs = materialize(
            canonical_docs.where("keeper < latest").drop("latest"), "keepers"
        )
        joined = lookup_join(
            clustered, canonical_docs, {"cluster": col("cluster")}, ["doc_id"]
        )
        duplicate = struct("doc_id", "start", "end")
        canonical = duplicate.withField("doc_id", col("keeper")).withField(
            "start", lit(None).cast("int")
        )
        return self._in_passages(joined.where("doc_id > keeper")).select(
            inline(array(duplicate, canonical))
        )

    def _in_passages(self, duplicates: DataFrame) -> DataFrame:
        """Return the duplicate paragraphs that belong to a passage long enough to remove."""
        doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
        prev_end = F.max("end").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        same_source = col("keeper") == lag("keeper").over(doc_window)
        max_gap = when(same_source, self.min_words - 1).otherwise(0)
        word_count = col("end") - col("start")
        cluster_window = Window.partitionBy("doc_id", "passage", "cluster").orderBy(
            word_count.desc()
        )
        return (
            duplicates.withColumn("opens", col("start") - prev_end > max_gap)
            .withColumn("passage", count_if("opens").over(doc_window))
            .withColumn(
                "words", when(row_number().over(cluster_window) == 1, word_count)
            )
            .withColumn(
                "total", F.sum("words").over(Window.partitionBy("doc_id", "passage"))
            )
            .where(col("total") >= self.min_words)
        )

    def _paragraph_sets(
        self, texts: DataFrame, paragraphs: DataFrame, nodes: DataFrame
    ) -> DataFrame:
        """Build the shingle set of each node in `nodes` from its earliest occurrence."""

        def build_shingles(batch: pa.RecordBatch) -> dict:
            words = TokenizedTexts(batch["text"])
            locations = batch["places"].flatten()
            start = locations.field("start").to_numpy()
            end = locations.field("end").to_numpy()
            first_word = start + np.repeat(
                words.offsets[:-1], pc.list_value_length(batch["places"])
            )
            sets = words.shingles(self.shingle_words, first_word, end - start)
            return {
                "node": sets.fingerprints(),
                "size": sets.sizes,
                "shingles": pack(*sets),
            }

        first_occurrences = (
            paragraphs.join(broadcast_if_small(nodes), "node", "semi")
            .groupBy("node")
            .agg(F.min(struct("doc_id", "start", "end")).alias("place"))
            .groupBy("place.doc_id")
            .agg(collect_list("place").alias("places"))
        )
        return map_texts(
            _with_texts(first_occurrences, texts), build_shingles, SHINGLE_SET_SCHEMA
        )

    def _stretches(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, first word, length and hash of each run of windows sharing a MinHash.

        Shingles are half a window long, so common phrases and lines do not cause collisions.
        """
        width = (self.min_words + 1) // 2
        minhashes = words.run_hashes(
            np.arange(max(len(words.starts) - width + 1, 0)), width
        )
        covered = 1
        shingles_in_window = self.min_words - width + 1
        while covered < shingles_in_window:
            step = min(covered, shingles_in_window - covered)
            minhashes = np.minimum(minhashes[:-step], minhashes[step:])
            covered = covered + step
        row, offset = expand_indices(np.maximum(words.counts - self.min_words + 1, 0))
        first_word = words.offsets[row] + offset
        run_starts = np.flatnonzero(is_run_start(row, minhashes[first_word]))
        return (
            row[run_starts],
            first_word[run_starts],
            np.diff(run_starts, append=len(row)),
            minhashes[first_word[run_starts]],
        )

    def _repeated_windows(self, texts: DataFrame, total_bytes: int) -> DataFrame:
        """Return each `doc_id` with shared windows, and any word ranges found in earlier documents."""

        def extract_minhash_keys(batch: pa.RecordBatch) -> KeyBatch:
            words = TokenizedTexts(batch["text"])
            row, first_word, _, minhash = self._stretches(words)
            return KeyBatch(
                minhash,
                batch["doc_id"].to_numpy()[row],
                first_word - words.offsets[row],
            )

        def extract_window_keys(batch: pa.RecordBatch) -> KeyBatch:
            words = TokenizedTexts(batch["text"])
            starts = batch["starts"]
            row, first_word, length, _ = self._stretches(words)
            candidate_starts = (
                np.repeat(words.offsets[:-1], pc.list_value_length(starts))
                + starts.flatten()
            )
            run_index, offset = expand_indices(
                length * np.isin(first_word, candidate_starts)
            )
            row = row[run_index]
            first_word = first_word[run_index] + offset
            hashes = words.run_hashes(first_word, self.min_words)
            return KeyBatch(
                hashes, batch["doc_id"].to_numpy()[row], first_word - words.offsets[row]
            )

        avg_run_length = self.min_words / 4 + 1
        collisions = find_shared_keys(
            texts,
            extract_minhash_keys,
            total_bytes / _TYPICAL_WORD_BYTES / avg_run_length,
        )
        doc_id = col("owner").alias("doc_id")
        starts = sort_array(collect_set("tag")).alias("starts")
        candidates = materialize(collisions.groupBy(doc_id).agg(starts), "suspects")
        num_runs = candidates.agg(F.sum(size("starts"))).first()[0] or 0
        candidate_texts = texts.join(broadcast_if_small(candidates), "doc_id")
        exact_matches = find_shared_keys(
            candidate_texts, extract_window_keys, num_runs * avg_run_length
        )

        # Windows starting less than one window length apart overlap, so merge them into one range.
        start = when(~col("first"), col("tag"))
        ranges = exact_matches.groupBy(doc_id, floor(start / self.min_words)).agg(
            F.min(start).alias("start"), (F.max(start) + self.min_words).alias("end")
        )
        return ranges.select("doc_id", "start", "end")


def _filter_unambiguous_ids(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows whose id maps to exactly one distinct text, and the total text size in bytes."""
    texts = texts.dropna(subset="doc_id")
    digests = texts.selectExpr(
        "doc_id", "xxhash64(text) AS digest", "octet_length(text) AS size"
    )
    stats_by_id = digests.groupBy("doc_id").agg(
        (F.min("digest") != F.max("digest")).alias("ambiguous"),
        F.sum("size").alias("size"),
    )
    any_ambiguous, total_bytes = stats_by_id.agg(
        bool_or("ambiguous"), F.sum("size")
    ).first()
    if any_ambiguous:
        ambiguous_ids = materialize(
            stats_by_id.where("ambiguous").select("doc_id"), "ambiguous-ids"
        )
        texts = texts.join(broadcast_if_small(ambiguous_ids), "doc_id", "anti")
    return texts, total_bytes or 0


def _with_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(broadcast_if_small(materialize(df, "wanted")), "doc_id")


def _remove_spans_column(text_column: str, ranges_column: str) -> Column:
    schema = StructType.fromDDL(_DEDUP_RESULT_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def remove_spans_udf(texts: pa.Array, word_ranges: pa.Array) -> pa.Array:
        rows = (
            _remove_spans(text.as_py(), ranges.as_py())
            for text, ranges in zip(texts, word_ranges)
        )
        return pa.array(rows, arrow_type, size=len(texts))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return remove_spans_udf.asNondeterministic()(text_column, ranges_column)


def _remove_spans(text: str | None, word_ranges: list[list[int]] | None) -> dict:
    """Remove word ranges from a text, along with the whitespace on one side of each range."""
    if not word_ranges:
        return {"text": text, "removed_words": 0, "removed_spans": []}
    words = TokenizedTexts(pa.array([text]))
    is_removed = interval_mask(len(words.starts), *np.array(word_ranges).T)
    continuation_offsets = np.flatnonzero(
        np.frombuffer(text.encode(), np.uint8) >> 6 == 0b10
    )
    # Gap i is the whitespace before word i, in code points.
    gap_starts, gap_ends = (
        (byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)).tolist()
        for byte_offsets in (
            np.append(0, words.ends),
            np.append(words.starts, words.text_starts[-1]),
        )
    )
    spans, segments, cursor = [], [], 0
    for start_word, end_word in zip(*find_true_runs(is_removed)):
        at_start = start_word == 0
        at_end = end_word == len(is_removed)
        ends_line = "\n" in text[gap_starts[end_word] : gap_ends[end_word]]
        start = (
            gap_starts[start_word]
            if at_start or at_end or ends_line
            else gap_ends[start_word]
        )
        end = (
            gap_ends[end_word]
            if at_start or at_end or not ends_line
            else gap_starts[end_word]
        )
        spans.append({"start": start, "end": end})
        segments.append(text[cursor:start])
        cursor = end
    remaining = "".join([*segments, text[cursor:]])
    return {
        "text": remaining,
        "removed_words": int(is_removed.sum()),
        "removed_spans": spans,
    }
