"""Byte-level BPE as a deterministic automaton (Berglund, Martens and van der Merwe, 2024).

Transitions are labelled with tokens, and the automaton accepts exactly the token sequences that BPE
produces. It starts as a single state with a self-loop per byte. Each merge (u, v) then:

- adds a transition uv, leading to the same state, wherever u followed by v can be read;
- redirects the transitions for u to a new copy of their target that has no transition for v.

Encoding finds the unique path whose labels concatenate to the word. Decoding concatenates labels.
"""

import json
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staylake.llm.arrays import sizes_to_offsets, unpack
from staylake.llm.batches import map_partitions, slice_batches, select_texts
from staylake.llm.memory import releasing_memory
from staylake.sources.files import FileSystemClient

# Letters and numbers added after Unicode 16. The `tokenizers` library treats them as symbols.
_POST_UNICODE_16_RANGES = (
    "558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D"
    " 107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F"
    " 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA"
    " 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24"
    " 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479"
    " 3D000-3FC3F"
)
_POST_UNICODE_16_CHARS = regex.sub(
    r" ?(\w+)", lambda match: chr(int(match[1], 16)), _POST_UNICODE_16_RANGES
)
# The intersection is only a fast path: most characters then need a single comparison.
_LETTER, _NUMBER = (
    rf"[\p{{{category}}}--[[^\x00-՗]&&[{_POST_UNICODE_16_CHARS}]]]" for category in "LN"
)

# Pre-tokenization pattern that byte-level tokenizers use to split text into words before merging.
WORD_PATTERN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?{_LETTER}+| ?{_NUMBER}+| ?[^\s{_LETTER}{_NUMBER}]+|\s+(?!\S)|\s+",
    regex.VERSION1,
)

_MAX_CACHED_WORDS = 1 << 18
_MAX_CACHED_WORD_LENGTH = 64
_START_STATE = 0


class TokenAutomaton:
    """A tokenizer compiled from `labels` indexed by token id, ordered `merges` and `special_tokens`.

    All transitions for a token share one target state, so a state only stores which tokens it
    disallows. Tokens are assigned columns so that each merge disallows one contiguous range, and a
    state's row holds the sorted bounds of its disallowed ranges.
    """

    def __init__(
        self,
        labels: Sequence[bytes],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
    ):
        self.labels = list(labels)
        self.specials = dict(special_tokens)
        special_ids = set(special_tokens.values())
        vocab = {
            label: token
            for token, label in enumerate(labels)
            if token not in special_ids
        }
        byte_tokens = [vocab[bytes([byte])] for byte in range(256)]
        self._compile(
            byte_tokens, [(vocab[u], vocab[v], vocab[u + v]) for u, v in merges]
        )
        self._index_labels()

    @classmethod
    def from_json(cls, text: str) -> "TokenAutomaton":
        """Compile a byte-level BPE tokenizer from the `tokenizers` library's JSON format."""
        spec = json.loads(text)
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or spec["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(option) for option in unsupported_options)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        ):
            raise ValueError("only plain byte-level BPE tokenizers can be compiled")

        # Printable bytes map to themselves; space and the rest map to code points from 256 up.
        remapped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, start=256))

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        labels = {
            id_: to_bytes(token)
            for token, id_ in model["vocab"].items()
            if token not in special_tokens
        }
        labels |= {id_: token.encode() for token, id_ in special_tokens.items()}
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        ordered_labels = [labels.get(id_, b"") for id_ in range(max(labels) + 1)]
        return cls(
            ordered_labels,
            [(to_bytes(u), to_bytes(v)) for u, v in merge_pairs],
            special_tokens,
        )

    def _compile(
        self, byte_tokens: list[int], merges: list[tuple[int, int, int]]
    ) -> None:
        # A state that disallows v also disallows tokens that later merges build by appending to v.
        # Their columns directly follow v's, latest merge first: from column[v] to range_end[v].
        vocab_size = len(self.labels)
        subtree_size = [1] * vocab_size
        column = [0] * vocab_size
        range_end = [0] * vocab_size
        for u, _, uv in reversed(merges):
            subtree_size[u] += subtree_size[uv]
        rows = [array("I")]
        target = dict.fromkeys(byte_tokens, _START_STATE)
        next_column = 0
        for token in byte_tokens:
            column[token] = next_column
            range_end[token] = next_column = next_column + subtree_size[token]

        defined_tokens = set(byte_tokens)
        for u, v, uv in merges:
            if uv in defined_tokens or not {u, v} <= defined_tokens:
                raise ValueError(
                    f"{self.labels[uv]!r} is made twice, or before its parts"
                )
            defined_tokens.add(uv)
            if (
                u not in target
                or v not in target
                or bisect_right(rows[target[u]], column[v]) % 2
            ):
                continue
            rows.append(_mask_column_range(rows[target[u]], column[v], range_end[v]))
            target[uv], target[u] = target[v], len(rows) - 1
            range_end[uv] = range_end[u]
            column[uv] = range_end[u] = range_end[u] - subtree_size[uv]

        state_ids = {
            old: new for new, old in enumerate(sorted({_START_STATE, *target.values()}))
        }
        self._rows, self._column = [rows[old] for old in state_ids], column
        self._target = [state_ids.get(target.get(token)) for token in range(vocab_size)]

    def _index_labels(self) -> None:
        """Build a byte trie of the transition labels, storing the longest prefix match per node."""
        self._child: dict[int, int] = {}
        self._longest, self._shorter = [-1], [-1] * len(self.labels)
        reachable_tokens = (
            token for token, state in enumerate(self._target) if state is not None
        )
        for token in sorted(
            reachable_tokens, key=lambda token: len(self.labels[token])
        ):
            node = 0
            for byte in self.labels[token]:
                edge_key = node << 8 | byte
                if edge_key not in self._child:
                    self._child[edge_key] = len(self._longest)
                    self._longest.append(self._longest[node])
                node = self._child[edge_key]
            self._shorter[token], self._longest[node] = self._longest[node], token

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether `tokens` is exactly the BPE encoding of the word it decodes to."""
        state = _START_STATE
        for token in tokens:
            is_disallowed = bisect_right(self._rows[state], self._column[token]) % 2
            state = self._target[token]
            if is_disallowed or state is None:
                return False
        return True

    def path(self, word: bytes) -> list[int]:
        """Return the tokens on the path that encodes `word`.

        Tries the longest match first and backtracks at dead ends. Each prefix of the word has only
        one path, so no position is entered twice and the search runs in linear time.
        """
        rows = self._rows
        column = self._column
        target = self._target
        labels = self.labels
        get_child = self._child.get
        fallback = self._shorter
        tokens: list[int] = []
        pos = 0
        length = len(word)
        row = rows[_START_STATE]
        while pos < length:
            node, lookahead = 0, pos
            while lookahead < length and (
                child := get_child(node << 8 | word[lookahead])
            ):
                node, lookahead = child, lookahead + 1
            token = self._longest[node]
            while token < 0 or bisect_right(row, column[token]) & 1:
                if token < 0:
                    token = tokens.pop()
                    pos -= len(labels[token])
                    row = rows[target[tokens[-1]] if tokens else _START_STATE]
                token = fallback[token]
            tokens.append(token)
            pos += len(labels[token])
            row = rows[target[token]]
        return tokens


def _mask_column_range(row: array, start: int, end: int) -> array:
    """Return a copy of a state's row that also disallows the columns in `[start, end)`."""
    left = bisect_left(row, start)
    right = bisect_right(row, end)
    bounds = [bound for bound, index in ((start, left), (end, right)) if index % 2 == 0]
    return row[:left] + array("I", bounds) + row[right:]


class _Encoder(dict):
    """Text encoder with a bounded cache of packed token ids, keyed by word."""

    def __init__(self, automaton: TokenAutomaton):
        super().__init__()
        self._automaton = automaton
        longest_first = sorted(automaton.specials, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    def __missing__(self, word: str) -> bytes:
        packed = array("i", self._automaton.path(word.encode())).tobytes()
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = packed
        return packed

    def _packed(self, text: str) -> bytes:
        special_tokens = self._automaton.specials
        return b"".join(
            (
                array("i", [special_tokens[segment]])
                if segment in special_tokens
                else b"".join(
                    map(
                        self.__getitem__,
                        WORD_PATTERN.findall(segment, concurrent=False),
                    )
                )
            )
            for segment in self._special.split(text)
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        packed = pa.array(map(self._packed, texts.to_pylist()), pa.binary())
        ids, offsets = unpack(packed, np.int32)
        return pa.ListArray.from_arrays(offsets, ids)


def _decoder(automaton: TokenAutomaton) -> Callable[[pa.ListArray], list[str]]:
    labels = pa.array([*automaton.labels, b""], pa.binary())
    unknown_id = len(automaton.labels)

    def decode_batch(id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = labels.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
        return [content.decode(errors="replace") for content in joined.to_pylist()]

    return decode_batch


class BytePairCodec:
    """Encodes and decodes DataFrames with the tokenizer file at `path`.

    The broadcast size depends only on the tokenizer: about 5 MB for 50,000 merges.
    """

    @releasing_memory()
    def __init__(self, spark: SparkSession, path: str):
        automaton = TokenAutomaton.from_json(FileSystemClient(spark).read_text(path))
        self._automaton = spark.sparkContext.broadcast(automaton)

    def encode(self, docs: DataFrame, round_trip: bool = False) -> DataFrame:
        """Return each row's `doc_id` and token `ids`, plus the `decoded` text if `round_trip` is set.

        No special tokens are added, but any that appear in the text map to their ids. Null or empty
        text produces no tokens. Texts and words have no length limit. Duplicate rows and null ids
        are preserved, other columns are ignored, and empty input produces empty output.
        """
        automaton = self._automaton

        def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            encode_batch = _Encoder(automaton.value)
            decode_batch = _decoder(automaton.value)
            for batch in slice_batches(batches):
                columns = {
                    "doc_id": batch["doc_id"],
                    "ids": encode_batch(batch["text"]),
                }
                if round_trip:
                    columns["decoded"] = decode_batch(columns["ids"])
                yield columns

        schema = "doc_id bigint, ids array<int>" + (
            ", decoded string" if round_trip else ""
        )
        return map_partitions(select_texts(docs), encode_partition, schema)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode each row's token `ids` and return `doc_id` and `text`.

        Null lists, null ids and unknown ids decode to empty strings. Invalid UTF-8 bytes become
        replacement characters.
        """
        automaton = self._automaton

        def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            decode_batch = _decoder(automaton.value)
            for batch in batches:
                yield {"doc_id": batch["doc_id"], "text": decode_batch(batch["ids"])}

        ids_df = encoded_df.select(
            col("doc_id").cast("bigint"), col("ids").cast("array<int>")
        )
        return map_partitions(ids_df, decode_partition, "doc_id bigint, text string")
