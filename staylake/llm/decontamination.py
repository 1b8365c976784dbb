"""Detect training documents contaminated with test items.

The items are indexed for BM25. Every passage of every document queries that index, and each
candidate item is verified by measuring how much of its question and answer the document contains.

The index is built in shards and materialized. A small index is broadcast; for a larger one, each
search task reads its shards from storage. In both cases the corpus text is never shuffled.
"""

import math
import pickle
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    ceil,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    log1p,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    struct,
    xxhash64,
)

from staylake.llm.arrays import (
    interval_mask,
    distinct,
    expand_indices,
    sizes_to_offsets,
)
from staylake.llm.batches import (
    map_partitions,
    map_texts,
    slice_batches,
    select_texts,
    sanitize_text,
)
from staylake.llm.wand import InvertedIndex
from staylake.llm.words import ALPHANUMERIC_MASK, TokenizedTexts
from staylake.operators.joins import broadcast_if_small, fits_broadcast, lookup_join
from staylake.sources.scratch import materialize

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75

# Non-ASCII whitespace, quotes, dashes and sentence punctuation.
_UNICODE_PUNCTUATION_PATTERN = re.compile(r"[\xa0¡«»¿\u2000-\u206f\u3000-\u3002\ufeff]")
_MATCH_SCHEMA = (
    "doc_id bigint, item_id bigint, score double,"
    " question_overlap double, answer_overlap double, overlap double"
)
# Bytes of text searched each time a stored shard is deserialized.
_BLOCK_BYTES = 16 << 20


def build_completion_items(
    passages: DataFrame, answer_fraction: float = 0.25
) -> DataFrame:
    """Build test items by splitting each `text` into a `question` prefix and an `answer` suffix."""
    words = regexp_extract_all(sanitize_text(), lit(r"\S+"), 0)
    question_length = ceil(size(words) * (1 - answer_fraction)).cast("int")
    return passages.select(
        "item_id",
        array_join(F.slice(words, 1, question_length), " ").alias("question"),
        array_join(F.slice(words, question_length + 1, size(words)), " ").alias(
            "answer"
        ),
    )


@dataclass(frozen=True)
class Decontaminator:
    """Matches documents against test items (`item_id`, `question`, `answer`).

    Matching ignores case and punctuation. Terms are n-grams of `term_words` words. Each item is
    indexed in chunks of up to `piece_words` words. Passages are twice as long and overlap by half,
    so a copied chunk is fully contained in one of them. A chunk is retrieved when a passage scores
    at least `min_score` times the BM25 score of the chunk's own text.

    An item's word is matched if it is part of an n-gram of `run_words` words that also occurs in
    the document; a shorter question or answer must match in full. A document is contaminated if the
    matched fraction reaches `min_question_overlap` for the question, or `min_overlap` for the whole
    item or any window of `excerpt_words` words. The window catches partial copies of long items.

    A null text, question or answer is treated as empty. Items of fewer than `run_words` words are
    ignored as too short to show contamination, and duplicate items count once. Texts and items may
    be of any length, and other columns are ignored. Each index shard holds about `shard_bytes` of
    items.
    """

    min_score: float = 0.35
    min_overlap: float = 0.5
    min_question_overlap: float = 0.8
    term_words: int = 2
    run_words: int = 5
    piece_words: int = 64
    shard_bytes: int = 8 << 20
    excerpt_words: int = 100

    def matches(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return verified (`doc_id`, `item_id`) pairs with their best `score` and overlap ratios."""
        shards = self._index(items)
        search = (
            self._search_broadcast if fits_broadcast(shards) else self._search_stored
        )
        return search(select_texts(docs), shards)

    def report(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `contaminated` flag and number of matched items (`n_items`).

        `score`, `question_overlap` and `answer_overlap` are the maximums over those items, or 0.
        Rows with the same id, including null, get the same result. If there are no items, nothing
        is contaminated; if there are no documents, the result is empty.
        """
        metrics = ("score", "question_overlap", "answer_overlap")
        match_stats = self.matches(docs, items).groupBy(col("doc_id").alias("leaked"))
        match_stats = match_stats.agg(
            count_distinct(struct("item_id")).alias("n_items"),
            *(F.max(metric).alias(metric) for metric in metrics),
        )
        match_stats = broadcast_if_small(materialize(match_stats, "leaks"))
        doc_ids = select_texts(docs).select("doc_id")
        joined = doc_ids.join(
            match_stats, col("doc_id").eqNullSafe(col("leaked")), "left"
        )
        return joined.fillna(0, ["n_items", *metrics]).select(
            "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", *metrics
        )

    def _search_broadcast(self, texts: DataFrame, shards: DataFrame) -> DataFrame:
        broadcast_shards = texts.sparkSession.sparkContext.broadcast(
            [row.shard for row in shards.collect()]
        )

        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            loaded_shards = [_deserialize(shard) for shard in broadcast_shards.value]
            return (
                self._match(batch, shard)
                for batch in slice_batches(batches)
                for shard in loaded_shards
            )

        return map_partitions(texts, search_partition, _MATCH_SCHEMA)

    def _search_stored(self, texts: DataFrame, shards: DataFrame) -> DataFrame:
        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for pairs in batches:
                for pair in zip(pairs["block"], pairs["shard"]):
                    block, shard = (
                        _deserialize(payload.as_buffer()) for payload in pair
                    )
                    yield from (
                        self._match(batch, shard) for batch in slice_batches(block)
                    )

        blocks = map_partitions(texts, _pack_blocks, "block binary")
        return map_partitions(
            blocks.crossJoin(shards.hint("shuffle_replicate_nl")),
            search_partition,
            _MATCH_SCHEMA,
        )

    def _index(self, items: DataFrame) -> DataFrame:
        """Materialize the index with one serialized `shard` per row. BM25 weights are global."""
        text_cols = (sanitize_text(name).alias(name) for name in ("question", "answer"))
        items = items.select(col("item_id").cast("bigint"), *text_cols).distinct()
        items = materialize(
            items.withColumn("item", monotonically_increasing_id()), "items"
        )
        texts = items.select("item", concat_ws(" ", "question", "answer").alias("text"))

        schema = "item bigint, piece bigint, length bigint, term bigint"
        occurrences = map_texts(texts, self._item_terms, schema)
        term_freqs = materialize(
            occurrences.groupBy(*occurrences.columns).count(), "term-counts"
        )
        doc_freqs = materialize(
            term_freqs.groupBy("term").agg(count("*").alias("holders")), "terms"
        )
        chunks = term_freqs.select("item", "piece", "length").distinct()
        num_chunks, mean_length = chunks.agg(count("*"), avg("length")).first()
        total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1

        idf = log1p((num_chunks - col("holders") + 0.5) / (col("holders") + 0.5))
        length_norm = K1 * (1 - B + B * col("length") / lit(mean_length))
        weight = idf * col("count") * (K1 + 1) / (col("count") + length_norm)
        postings = lookup_join(term_freqs, doc_freqs, {"term": col("term")}, ["item"])

        num_shards = math.ceil(total_bytes / self.shard_bytes)
        shard_id = pmod(xxhash64("item"), lit(num_shards)).alias("shard")
        postings = postings.select(
            shard_id, "item", "piece", "term", weight.alias("weight")
        )
        cogrouped = (
            items.select("*", shard_id)
            .groupBy("shard")
            .cogroup(postings.groupBy("shard"))
        )
        return materialize(
            cogrouped.applyInArrow(_build_shard, "shard binary"), "index"
        )

    def _terms(
        self, tokens: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, word position and hash of every term."""
        row, position = expand_indices(
            np.maximum(tokens.counts - self.term_words + 1, 0)
        )
        hashes = tokens.run_hashes(tokens.offsets[row] + position, self.term_words)
        return row, position, hashes.view(np.int64)

    def _item_terms(self, batch: pa.RecordBatch) -> dict:
        tokens = _normalize_words(batch["text"])
        row, position, hashes = self._terms(tokens)
        num_terms = np.bincount(row, minlength=len(batch))[row]
        num_chunks = -(-num_terms // self.piece_words)
        columns = {
            "item": batch["item"].to_numpy()[row],
            "piece": position * num_chunks // num_terms,
            "length": num_terms // num_chunks,
            "term": hashes,
        }
        has_min_length = tokens.counts[row] >= self.run_words
        return {name: values[has_min_length] for name, values in columns.items()}

    def _retrieve(
        self, tokens: TokenizedTexts, shard: "_Shard"
    ) -> dict[tuple[int, int], float]:
        """Retrieve candidate (row, item) pairs, each with its best passage score."""
        row, position, hashes = self._terms(tokens)
        term_idx = shard.terms.get_indexer(hashes)
        row, position, term_idx = (
            row[term_idx >= 0],
            position[term_idx >= 0],
            term_idx[term_idx >= 0],
        )
        # Passages are keyed by start offset. Each term is in two, except at the start of a text.
        passage_start = position - position % self.piece_words
        starts = (passage_start, np.maximum(passage_start - self.piece_words, 0))
        pairs = distinct(
            np.concatenate(
                [(tokens.offsets[row] + start) << 32 | term_idx for start in starts]
            )
        )
        passages, chunks, scores = shard.index.search(
            pairs >> 32, pairs & 0xFFFFFFFF, self.min_score
        )

        rows = np.searchsorted(tokens.offsets, passages, side="right") - 1
        best_scores: dict[tuple[int, int], float] = defaultdict(float)
        for pair, score in zip(
            zip(rows.tolist(), shard.item_of[chunks].tolist()), scores.tolist()
        ):
            best_scores[pair] = min(max(best_scores[pair], score), 1)
        return best_scores

    def _match(self, batch: pa.RecordBatch, shard: "_Shard") -> dict:
        tokens = _normalize_words(batch["text"])
        matches = []
        for (row, item_idx), score in self._retrieve(tokens, shard).items():
            question_mask = self._repeated(shard.questions, item_idx, tokens, row)
            answer_mask = self._repeated(shard.answers, item_idx, tokens, row)
            item_mask = np.concatenate([question_mask, answer_mask])
            overlaps = [
                mask.sum() / max(len(mask), 1)
                for mask in (question_mask, answer_mask, item_mask)
            ]
            prefix_sums = sizes_to_offsets(item_mask)
            width = self.excerpt_words
            max_overlap = np.max(
                (prefix_sums[width:] - prefix_sums[:-width]) / width,
                initial=overlaps[2],
            )
            if (
                overlaps[0] >= self.min_question_overlap
                or max_overlap >= self.min_overlap
            ):
                matches.append(
                    (
                        batch["doc_id"][row].as_py(),
                        shard.item_ids[item_idx],
                        score,
                        *overlaps,
                    )
                )
        names = (
            "doc_id",
            "item_id",
            "score",
            "question_overlap",
            "answer_overlap",
            "overlap",
        )
        return {name: [match[i] for match in matches] for i, name in enumerate(names)}

    def _repeated(
        self,
        item_tokens: TokenizedTexts,
        item_idx: int,
        doc_tokens: TokenizedTexts,
        row: int,
    ) -> np.ndarray:
        """Return a mask of the question or answer words covered by n-grams found in the document."""
        num_words = item_tokens.counts[item_idx]
        width = max(min(num_words, self.run_words), 1)
        item_ngrams, doc_ngrams = (
            tokens.run_hashes(
                np.arange(tokens.offsets[i], tokens.offsets[i + 1] - width + 1), width
            )
            for tokens, i in ((item_tokens, item_idx), (doc_tokens, row))
        )
        starts = np.flatnonzero(np.isin(item_ngrams, doc_ngrams))
        return interval_mask(num_words, starts, starts + width)


class _Shard:
    """An in-memory shard of the item index. Weights are normalized to sum to 1 per chunk."""

    def __init__(self, items: pa.Table, postings: pa.Table):
        items = items.sort_by("item")
        self.item_ids = items["item_id"].to_pylist()
        self.questions = _normalize_words(items["question"])
        self.answers = _normalize_words(items["answer"])

        item_idx = np.searchsorted(
            items["item"].to_numpy(), postings["item"].to_numpy()
        )
        chunk_keys, chunk_idx = np.unique(
            item_idx << 32 | postings["piece"].to_numpy(), return_inverse=True
        )
        terms, term_idx = np.unique(postings["term"].to_numpy(), return_inverse=True)
        weights = postings["weight"].to_numpy()
        self.item_of = chunk_keys >> 32
        self.terms = pd.Index(terms)
        self.index = InvertedIndex(
            term_idx, chunk_idx, weights / np.bincount(chunk_idx, weights)[chunk_idx]
        )


def _build_shard(items: pa.Table, postings: pa.Table) -> pa.Table:
    return pa.table({"shard": [_packed(_Shard(items, postings))]})


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Serialize batches into `block` rows of about `_BLOCK_BYTES` each before compression."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BLOCK_BYTES:
            yield {"block": [_packed(buffer)]}
            buffer, buffered_bytes = [], 0
    if buffer:
        yield {"block": [_packed(buffer)]}


def _packed(value: object) -> bytes:
    return zstandard.compress(pickle.dumps(value), level=1)


def _deserialize(payload: bytes | pa.Buffer):
    return pickle.loads(zstandard.decompress(payload))


def _normalize_words(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    normalized = [
        _UNICODE_PUNCTUATION_PATTERN.sub(" ", text.casefold())
        for text in texts.to_pylist()
    ]
    return TokenizedTexts(pa.array(normalized, pa.string()), ALPHANUMERIC_MASK)
