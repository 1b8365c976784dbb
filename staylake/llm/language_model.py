"""A log-bilinear trigram model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The network predicts *symbols*: each shortlisted (most frequent) token is its own symbol, and all
other tokens are hashed into suffix classes by their last two bytes. Within a class, a token's
probability is proportional to its smoothed corpus count, with one pseudo-count reserved for unseen
tokens. Probabilities therefore sum to 1 over a vocabulary of any size. The vocabulary is stored in
a table, while the network has a fixed size.

Training runs for one epoch, split into a few phases. In each phase, every task starts from the same
parameters and trains on its own partition, and the resulting parameters are averaged.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    inline,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from staylake.llm.arrays import (
    expand_indices,
    list_sums,
    splitmix64,
    sizes_to_offsets,
    unpack,
)
from staylake.llm.batches import map_partitions, map_texts, slice_batches, select_texts
from staylake.llm.training import sigmoid
from staylake.sources.scratch import materialize

SMOOTHING = 0.1
# End-of-text token. It cannot collide with a word because words are never empty.
END = ""
CONTEXT_SIZE = 2
SUFFIX_CLASSES = 512
# Maximum number of token counts to broadcast. Broadcasting the most frequent tokens keeps hot keys
# out of the join that looks up the remaining counts.
MAX_BROADCAST_TOKENS = 1 << 18

_MAX_BROADCAST_TOKEN_LENGTH = 256
_SLICE_BYTES = 1 << 21
_BATCH_SIZE = 1024
_NOISE_SAMPLES = 32
_LEARNING_RATE = 0.15
_TOKENS_PER_TASK = 500_000
_NETWORKS_PER_TASK = 16


class Tokens:
    """Dictionary-encoded tokens for a batch of texts: `ids` index into the distinct `types`."""

    def __init__(self, texts: pa.Array):
        split_texts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        pieces = split_texts.flatten()
        is_word = pc.binary_length(pieces).to_numpy() > 0
        n_words = list_sums(
            is_word, sizes_to_offsets(pc.list_value_length(split_texts).to_numpy())
        )
        encoded = pieces.filter(is_word).dictionary_encode()
        self.types = pa.concat_arrays(
            [encoded.dictionary, pa.array([END], pieces.type)]
        )
        self.ids = np.insert(
            encoded.indices.to_numpy(), np.cumsum(n_words), len(self.types) - 1
        )
        self.counts = n_words + 1


def _suffix_classes(types: pa.Array) -> np.ndarray:
    content, offsets = unpack(types, np.uint8)
    padded = np.concatenate([np.zeros(2, np.uint8), content])
    sizes = np.diff(offsets)
    last_byte = padded[offsets[1:] + 1] * (sizes > 0)
    prev_byte = padded[offsets[1:]] * (sizes > 1)
    return (
        splitmix64(prev_byte.astype(np.int64) << 8 | last_byte)
        % np.uint64(SUFFIX_CLASSES)
    ).astype(np.int32)


def _encode_symbols(types: pa.Array, shortlist: pa.Array) -> np.ndarray:
    shortlist_index = pc.index_in(types, shortlist).fill_null(-1).to_numpy()
    return np.where(
        shortlist_index < 0, _suffix_classes(types), SUFFIX_CLASSES + shortlist_index
    )


class Network:
    """Scores a symbol as the dot product of its embedding and a linear projection of its context.

    Scores are relative to `prior`, the unigram symbol distribution, also used to sample noise.
    """

    def __init__(self, prior: np.ndarray, dimensions: int):
        rng = np.random.default_rng(0)
        self.prior = prior
        parameters = {
            # The last row is the padding embedding for positions before the start of a text.
            "context": rng.normal(0, 0.1, (len(prior) + 1, dimensions)),
            "position": np.tile(np.eye(dimensions), (CONTEXT_SIZE, 1)),
            "target": rng.normal(0, 0.1, (len(prior), dimensions)),
            "bias": np.zeros(len(prior)),
        }
        self.parameters = {
            name: value.astype(np.float32) for name, value in parameters.items()
        }
        self.squares = {
            name: np.ones_like(value) for name, value in self.parameters.items()
        }

    def contexts(self, symbols: np.ndarray, text_lengths: np.ndarray) -> np.ndarray:
        """Return the symbols preceding each symbol within its text, nearest first."""
        positions = expand_indices(text_lengths)[1]
        pad_id = len(self.prior)
        lags = range(1, CONTEXT_SIZE + 1)
        return np.column_stack(
            [np.where(positions < n, pad_id, np.roll(symbols, n)) for n in lags]
        )

    def gradients(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> dict:
        """Compute the gradients of the NCE loss, with `noise` samples shared across the batch."""
        context, position, target, bias = self.parameters.values()
        inputs = context[contexts].reshape(len(targets), -1)
        predicted = inputs @ position
        pos_vectors = target[targets]
        neg_vectors = target[noise]
        logit_bias = bias - np.float32(math.log(len(noise)))
        pos_error = (
            sigmoid(np.einsum("ij,ij->i", predicted, pos_vectors) + logit_bias[targets])
            - 1
        )
        neg_error = sigmoid(predicted @ neg_vectors.T + logit_bias[noise])

        prediction_grad = pos_error[:, None] * pos_vectors + neg_error @ neg_vectors
        target_grad = np.concatenate(
            [pos_error[:, None] * predicted, neg_error.T @ predicted]
        )
        symbols = np.concatenate([targets, noise])
        return {
            "context": _row_sums(
                contexts.ravel(), prediction_grad @ position.T, context.shape
            ),
            "position": inputs.T @ prediction_grad,
            "target": _row_sums(symbols, target_grad, target.shape),
            "bias": np.bincount(
                symbols, np.concatenate([pos_error, neg_error.sum(axis=0)]), len(bias)
            ),
        }

    def learn(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one pass of AdaGrad over the examples, in random order."""
        batches = np.array_split(
            rng.permutation(len(targets)), math.ceil(len(targets) / _BATCH_SIZE)
        )
        noise_samples = rng.choice(
            len(self.prior), (len(batches), _NOISE_SAMPLES), p=self.prior
        )
        for batch, noise in zip(batches, noise_samples):
            for name, gradient in self.gradients(
                contexts[batch], targets[batch], noise
            ).items():
                self.squares[name] += gradient**2
                self.parameters[name] -= (
                    _LEARNING_RATE * gradient / np.sqrt(self.squares[name])
                )

    def move_towards(self, other: "Network", weight: float) -> None:
        """Update this network in place to the weighted mean of both, giving `other` this weight."""
        for state, other_state in (
            (self.parameters, other.parameters),
            (self.squares, other.squares),
        ):
            for name in state:
                state[name] += weight * (other_state[name] - state[name])

    def log_normalisers(self) -> np.ndarray:
        """Compute the log-sum-exp of all symbol scores for every context.

        Each exponential factorises into one term for each of the two context symbols, so a
        single matrix product gives all the sums.
        """
        context, position, target, bias = self.parameters.values()
        factors, shifts = [], []
        for weights in np.split(position, CONTEXT_SIZE):
            scores = context @ weights @ target.T
            shifts.append(scores.max(axis=1, keepdims=True))
            factors.append(np.exp(scores - shifts[-1], dtype=np.float64))
        sums = (factors[0] * (self.prior * np.exp(bias))) @ factors[1].T
        return np.log(sums).astype(np.float32) + shifts[0] + shifts[1].T

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray, normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its context."""
        context, position, target, bias = self.parameters.values()
        result = (np.log(self.prior) + bias)[targets] - normalisers[tuple(contexts.T)]
        for start in range(0, len(targets), 16 * _BATCH_SIZE):
            batch = slice(start, start + 16 * _BATCH_SIZE)
            predicted = context[contexts[batch]].reshape(-1, len(position)) @ position
            result[batch] += np.einsum("ij,ij->i", predicted, target[targets[batch]])
        return result


def _row_sums(
    rows: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    sums = np.zeros(shape, values.dtype)
    np.add.at(
        sums.ravel(),
        (rows[:, None] * shape[1] + np.arange(shape[1])).ravel(),
        values.ravel(),
    )
    return sums


@dataclass(frozen=True)
class LogBilinearModel:
    """A trained log-bilinear language model.

    `counts` is a materialized table of every `token` and its training `count`, and `frequent` is
    the subset that is broadcast. `class_mass` is the smoothed count of each suffix class.
    """

    network: Network
    shortlist: pa.Array
    class_mass: np.ndarray
    counts: DataFrame
    frequent: pa.Table
    train_tokens: int
    train_types: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        learn_from: Column,
        shortlist_size: int = 1536,
        dimensions: int = 24,
        phases: int = 4,
        broadcast_tokens: int = MAX_BROADCAST_TOKENS,
    ) -> "LogBilinearModel":
        """Train on all rows where `learn_from` is true, including duplicates.

        Texts are split on ASCII whitespace, with A-Z lowercased and `END` appended.
        Non-training rows do not affect probabilities, only which counts are broadcast.
        """
        texts = select_texts(docs, coalesce(learn_from, lit(False)).alias("learn"))
        counts = materialize(_count_tokens(texts), "token-counts")
        train_counts = counts.filter("count > 0")
        is_short = octet_length("token") <= _MAX_BROADCAST_TOKEN_LENGTH
        sorted_counts = train_counts.filter(is_short).orderBy(desc("count"), "token")
        top_tokens = sorted_counts.limit(shortlist_size).toArrow()
        class_stats = (
            train_counts.groupBy("class").agg(F.sum("count"), count("*")).collect()
        )

        # Class mass excludes shortlisted tokens and includes one pseudo-count for unseen tokens.
        top_mass = top_tokens["count"].to_numpy() + SMOOTHING
        class_mass = SMOOTHING - np.bincount(
            top_tokens["class"].to_numpy(), top_mass, SUFFIX_CLASSES
        )
        for class_id, n_tokens, n_types in class_stats:
            class_mass[class_id] += n_tokens + SMOOTHING * n_types
        mass = np.concatenate([class_mass, top_mass])
        n_tokens, n_types = (
            sum(row[column] for row in class_stats) for column in (1, 2)
        )

        network = Network(mass / mass.sum(), dimensions)
        shortlist = top_tokens["token"].combine_chunks()
        doc_phase = pmod(xxhash64("doc_id"), lit(phases))
        for phase in range(phases if n_tokens else 0):
            phase_texts = texts.filter(col("learn") & (doc_phase == phase))
            n_tasks = math.ceil(n_tokens / phases / _TOKENS_PER_TASK)
            network = _train_phase(phase_texts, n_tasks, network, shortlist)

        frequent = pa.concat_tables(
            [
                top_tokens,
                _most_frequent_tokens(counts.filter(is_short), broadcast_tokens),
            ]
        )
        frequent = frequent.select(["token", "count"]).combine_chunks()
        return cls(network, shortlist, class_mass, counts, frequent, n_tokens, n_types)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `unigram_score` and `score` for each row.

        `n_known` counts the tokens seen in training. The scores are log10 probabilities of the
        whole text under a smoothed unigram model and the full model, respectively. A null or empty
        text is scored as `END` alone. Duplicate rows and null ids are scored normally, other
        columns are ignored, and empty input produces an empty result.
        """
        partial_scores = self._score_frequent(docs).withColumn(
            "row", monotonically_increasing_id()
        )
        partial_scores = materialize(partial_scores, "partial-scores")
        train_count = coalesce("count", lit(0))
        rare_scores = (
            partial_scores.select("row", inline("rare"))
            .join(
                self.counts.filter("count > 0").select("token", "count"),
                "token",
                "left",
            )
            .groupBy("row")
            .agg(
                F.sum(when(train_count > 0, col("times"))).alias("rare_known"),
                F.sum(col("times") * log10(train_count + SMOOTHING)).alias("rare_logs"),
            )
        )
        log_total = math.log10(self.train_tokens + SMOOTHING * (self.train_types + 1))
        joined = partial_scores.drop("rare").join(rare_scores, "row", "left")
        return joined.fillna(0, ["rare_known", "rare_logs"]).select(
            "doc_id",
            "n_tokens",
            expr("known + rare_known").alias("n_known"),
            (expr("logs + rare_logs") - col("n_tokens") * log_total).alias(
                "unigram_score"
            ),
            expr("score + rare_logs").alias("score"),
        )

    def _score_frequent(self, docs: DataFrame) -> DataFrame:
        """Compute partial scores from the broadcast counts, listing the other tokens in `rare`."""
        network = self.network
        shortlist = self.shortlist
        class_mass = self.class_mass
        broadcast_lookups = docs.sparkSession.sparkContext.broadcast(
            (self.frequent, network.log_normalisers())
        )

        def score_batch(batch: pa.RecordBatch) -> dict:
            frequent, normalisers = broadcast_lookups.value
            tokens = Tokens(batch["text"])
            matched_counts = frequent["count"].take(
                pc.index_in(tokens.types, frequent["token"])
            )
            train_counts = matched_counts.fill_null(0).to_numpy()
            is_rare = matched_counts.is_null().to_numpy()
            log_counts = np.where(is_rare, 0, np.log10(train_counts + SMOOTHING))
            symbols = _encode_symbols(tokens.types, shortlist)
            in_class_logp = log_counts - np.log10(class_mass)[symbols % SUFFIX_CLASSES]
            in_class_logp[symbols >= SUFFIX_CLASSES] = 0

            targets = symbols[tokens.ids]
            offsets = sizes_to_offsets(tokens.counts)
            contexts = network.contexts(targets, tokens.counts)
            symbol_logp = network.log_probabilities(
                contexts, targets, normalisers
            ) / math.log(10)
            return {
                "doc_id": batch["doc_id"],
                "n_tokens": tokens.counts,
                "known": list_sums((train_counts > 0)[tokens.ids], offsets),
                "logs": list_sums(log_counts[tokens.ids], offsets),
                "score": list_sums(symbol_logp + in_class_logp[tokens.ids], offsets),
                "rare": _token_counts_per_text(tokens, is_rare),
            }

        schema = (
            "doc_id bigint, n_tokens bigint, known bigint, logs double, score double,"
            " rare array<struct<token: string, times: bigint>>"
        )
        return map_texts(select_texts(docs), score_batch, schema, _SLICE_BYTES)


def _token_counts_per_text(tokens: Tokens, type_mask: np.ndarray) -> pa.ListArray:
    """Count the occurrences in each text of the token types selected by `type_mask`."""
    row_ids = np.repeat(np.arange(len(tokens.counts)), tokens.counts)
    keys, counts = np.unique(
        (row_ids << 32 | tokens.ids)[type_mask[tokens.ids]], return_counts=True
    )
    fields = [tokens.types.take(keys & 0xFFFFFFFF), pa.array(counts)]
    offsets = np.searchsorted(keys >> 32, np.arange(len(tokens.counts) + 1))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["token", "times"])
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return each `token` with its suffix `class`, training `count` and `total` over all rows."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        tokens = Tokens(batch["text"])
        is_train = np.repeat(
            batch["learn"].to_numpy(zero_copy_only=False), tokens.counts
        )
        return {
            "token": tokens.types,
            "class": _suffix_classes(tokens.types),
            "count": np.bincount(tokens.ids[is_train], minlength=len(tokens.types)),
            "total": np.bincount(tokens.ids),
        }

    schema = "token string, class int, count bigint, total bigint"
    by_token = map_texts(texts, count_batch, schema, _SLICE_BYTES).groupBy(
        "token", "class"
    )
    return by_token.agg(F.sum("count").alias("count"), F.sum("total").alias("total"))


def _most_frequent_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` most frequent tokens, using a histogram of totals to avoid a sort."""
    bucket = floor(4 * log2("total"))
    min_bucket, running_total = math.inf, 0
    for bucket_id, n_tokens in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        running_total += n_tokens
        if running_total <= limit:
            min_bucket = bucket_id
    return counts.filter(bucket >= min_bucket).toArrow()


def _train_phase(
    texts: DataFrame, n_tasks: int, initial: Network, shortlist: pa.Array
) -> Network:
    """Train copies of `initial` in up to `n_tasks` tasks and average them by tree aggregation."""
    state = pickle.dumps(initial)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        network, n_tokens = pickle.loads(state), 0
        for batch in slice_batches(batches):
            tokens = Tokens(batch["text"])
            targets = _encode_symbols(tokens.types, shortlist)[tokens.ids]
            rng = np.random.default_rng(targets.sum())
            network.learn(network.contexts(targets, tokens.counts), targets, rng)
            n_tokens += len(targets)
        yield {"tokens": [n_tokens], "network": [pickle.dumps(network)]}

    schema = "tokens bigint, network binary"
    networks = map_partitions(texts.coalesce(n_tasks), train_partition, schema)
    while n_tasks > 1:
        n_tasks = math.ceil(n_tasks / _NETWORKS_PER_TASK)
        sorted_networks = networks.repartition(n_tasks).sortWithinPartitions("tokens")
        networks = map_partitions(sorted_networks, _average_networks, schema)
    rows = networks.collect()
    return pickle.loads(rows[0].network) if rows else initial


def _average_networks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Average the networks, weighted by their training token counts."""
    mean, n_tokens = None, 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        network = pickle.loads(row["network"])
        n_tokens = n_tokens + row["tokens"]
        mean = mean or network
        mean.move_towards(network, row["tokens"] / max(n_tokens, 1))
    if mean:
        yield {"tokens": [n_tokens], "network": [pickle.dumps(mean)]}
