"""Exact BPE encoding using dynamic programming over prefixes, plus decoding.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning that
encoding the pair's bytes yields the same two tokens (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). Every prefix of a pre-token therefore has a unique last token. An Aho-Corasick
automaton lists the tokens that are suffixes of the prefix, and the correct one is compatible with the
last token of the preceding prefix. Token IDs are recovered by backtracking from the end.
"""

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from varloom.functions.vectorized import flatten_strings
from varloom.llm.pretokenizing import PreTokenizer
from varloom.llm.texts import binary_slices, factorize, map_texts

# Pre-tokens up to this many bytes are vectorized by byte position. Longer ones are too rare to benefit.
_MAX_VECTORIZED_LENGTH = 256
_CACHE_BITS = 20
_DECODE_BATCH_SIZE = 256


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible bytes to themselves, the rest to code points from U+0100."""
    placeholders = map(chr, count(256))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(placeholders)
        )
        for byte in range(256)
    ]


class Merges:
    """The merge table of a tokenizer file. Tokens are indexed by rank: single bytes first, then merges in order."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (
                pre_tokenizer.get("type"),
                pre_tokenizer.get("add_prefix_space"),
                pre_tokenizer.get("use_regex", True),
            )
            != ("ByteLevel", False, True)
            or config["normalizer"]
            or any(map(model.get, unsupported_options))
            or any(
                token[flag]
                for token in config["added_tokens"]
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(
                "The tokenizer must be plain byte-level BPE, without normalizer or prefix space"
            )
        ranks = {token_str: byte for byte, token_str in enumerate(_bytes_to_unicode())}
        self.contents = [bytes([byte]) for byte in range(256)]
        self._parts = [None] * 256
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    f"The merge of {left!r} and {right!r} does not make a new token of earlier ones"
                )
            ranks[left + right] = len(self.contents)
            self._parts.append((ranks[left], ranks[right]))
            self.contents.append(
                self.contents[ranks[left]] + self.contents[ranks[right]]
            )
        self._merged = {pair: token for token, pair in enumerate(self._parts)}
        self.ids = np.array(
            [model["vocab"][token_str] for token_str in ranks], dtype=np.int32
        )
        self.special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

    def are_compatible(self, left: int, right: int, until: int | None = None) -> bool:
        """Return True if no merge (ranked below `until`, if given) crosses the boundary between the two tokens.

        Merges at the boundary are undone in reverse rank order. Each newly adjacent pair would have been
        merged if it ranks before the merge just undone. On ties, the leftmost merge applies first.
        """
        until = until or len(self._parts)
        while self._merged.get((left, right), until) >= until:
            if max(left, right) < 256:
                return True
            if left > right:
                until, left = left, self._parts[left][1]
            else:
                until, right = right + 1, self._parts[right][0]
        return False

    def reachable(self) -> dict[bytes, int]:
        """Return the tokens whose bytes encode to the token itself. Only these can appear in an encoding."""
        reachable_tokens = set(range(256))
        for token, pair in enumerate(self._parts[256:], 256):
            if reachable_tokens.issuperset(pair) and self.are_compatible(
                *pair, until=token
            ):
                reachable_tokens.add(token)
        return {self.contents[token]: token for token in reachable_tokens}


class SuffixAutomaton:
    """A table-driven Aho-Corasick automaton. The next state after reading `byte` is `moves[rows[state], byte]`.

    `longest[state]` is the longest token that is a suffix of the input so far; `shorter` links to the next longest.
    """

    def __init__(self, tokens: dict[bytes, int]):
        prefixes = sorted(
            {token[:length] for token in tokens for length in range(len(token) + 1)},
            key=len,
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        parents = np.array([states[prefix[:-1]] for prefix in prefixes])
        last_bytes = np.array([prefix[-1] if prefix else 0 for prefix in prefixes])
        self.longest = np.array([tokens.get(prefix, -1) for prefix in prefixes])
        self.shorter = np.full(self.longest.max() + 1, -1)
        has_children = np.bincount(parents, minlength=len(prefixes)) > 0
        self.rows = np.cumsum(has_children) - 1
        self.moves = np.zeros((has_children.sum(), 256), dtype=np.int32)
        failure_links = np.zeros_like(parents)
        for start, end in pairwise(np.cumsum(np.bincount(list(map(len, prefixes))))):
            level = np.arange(start, end)
            failure_links[level] = self.moves[
                self.rows[failure_links[parents[level]]], last_bytes[level]
            ]
            self.moves[self.rows[parents[level]], last_bytes[level]] = level
            internal_nodes = level[has_children[level]]
            leaves = level[~has_children[level]]
            self.moves[self.rows[internal_nodes]] = self.moves[
                self.rows[failure_links[internal_nodes]]
            ]
            self.rows[leaves] = self.rows[failure_links[leaves]]
            exact_matches = self.longest[level]
            suffix_matches = self.longest[failure_links[level]]
            self.shorter[exact_matches[exact_matches >= 0]] = suffix_matches[
                exact_matches >= 0
            ]
            self.longest[level] = np.where(
                exact_matches >= 0, exact_matches, suffix_matches
            )


class Encoder:
    """Encodes batches of texts. Memory usage depends on the vocabulary size, not the corpus size."""

    def __init__(self, tokenizer_json: str, special_tokens: bool = True):
        self._merges = Merges(tokenizer_json)
        self._splitter = PreTokenizer()
        self._automaton = SuffixAutomaton(self._merges.reachable())
        self._sizes = np.array(list(map(len, self._merges.contents)))
        self._special_ids = self._merges.special_ids if special_tokens else {}
        self._memo = np.full(1 << _CACHE_BITS, -1)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs for each text. Each distinct pre-token in the batch is encoded only once."""
        data, offsets = flatten_strings(texts)
        special_spans = list(self._special_spans(data.tobytes(), offsets))
        is_split = self._splitter.cuts(
            data, np.append(offsets, special_spans).astype(np.int64)
        )
        for start, end in special_spans:
            is_split[start + 1 : end] = False
        splits = np.flatnonzero(is_split)
        codes, pretokens = factorize(binary_slices(data, splits))
        encoded = self._encode_pieces(*flatten_strings(pretokens))
        if special_spans:
            special_indices = pc.index_in(
                pretokens, pa.array(list(self._special_ids), pretokens.type)
            )
            special_id_lists = pa.array(
                [[token_id] for token_id in self._special_ids.values()], encoded.type
            )
            encoded = pc.coalesce(special_id_lists.take(special_indices), encoded)
        id_lists = encoded.take(codes)
        return pa.ListArray.from_arrays(
            id_lists.offsets.take(np.searchsorted(splits, offsets)), id_lists.values
        )

    def _special_spans(
        self, data: bytes, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        if present := sorted(
            (token for token in self._special_ids if token in data),
            key=len,
            reverse=True,
        ):
            pattern = re.compile(b"|".join(map(re.escape, present)))
            for start, end in pairwise(offsets.tolist()):
                yield from (
                    match.span() for match in pattern.finditer(data, start, end)
                )

    def _encode_pieces(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        last_tokens = np.zeros(len(data), dtype=np.int64)
        is_token_end = np.zeros(len(data), dtype=bool)
        is_short = np.diff(offsets) <= _MAX_VECTORIZED_LENGTH
        starts = offsets[:-1][is_short]
        ends = offsets[1:][is_short]
        self._fill_in_step(data, starts, ends, last_tokens)
        while len(ends):
            is_token_end[ends - 1] = True
            ends = ends - self._sizes[last_tokens[ends - 1]]
            starts, ends = starts[ends > starts], ends[ends > starts]
        for start, end in zip(
            offsets[:-1][~is_short].tolist(), offsets[1:][~is_short].tolist()
        ):
            last_tokens[start:end] = self.last_tokens(data[start:end].tobytes())
            while end > start:
                is_token_end[end - 1] = True
                end -= self._sizes.item(last_tokens.item(end - 1))
        token_ends = np.flatnonzero(is_token_end)
        list_offsets = np.searchsorted(token_ends, offsets).astype(np.int32)
        return pa.ListArray.from_arrays(
            list_offsets, self._merges.ids[last_tokens[token_ends]]
        )

    def last_tokens(self, pretoken: bytes) -> list[int]:
        """Return the last token of each prefix of a single pre-token."""
        automaton = self._automaton
        are_compatible = lru_cache(1 << 16)(self._merges.are_compatible)
        state, result = 0, []
        for byte in pretoken:
            state = automaton.moves.item(automaton.rows.item(state), byte)
            token = automaton.longest.item(state)
            while (size := self._sizes.item(token)) <= len(
                result
            ) and not are_compatible(result[-size], token):
                token = automaton.shorter.item(token)
            result.append(token)
        return result

    def _fill_in_step(
        self, data: np.ndarray, positions: np.ndarray, ends: np.ndarray, out: np.ndarray
    ) -> None:
        """Compute `last_tokens` for many pre-tokens at once, writing to `out` at each prefix's last byte."""
        automaton = self._automaton
        states = np.zeros_like(positions)
        length = 0
        while len(positions):
            states = automaton.moves[automaton.rows[states], data[positions]]
            length = length + 1
            pending = positions
            tokens = automaton.longest[states]
            while len(pending):
                out[pending] = tokens
                has_previous = self._sizes[tokens] < length
                pending = pending[has_previous]
                tokens = tokens[has_previous]
                is_incompatible = ~self._are_compatible(
                    out[pending - self._sizes[tokens]], tokens
                )
                pending = pending[is_incompatible]
                tokens = automaton.shorter[tokens[is_incompatible]]
            has_next = positions + 1 < ends
            positions = positions[has_next] + 1
            ends = ends[has_next]
            states = states[has_next]

    def _are_compatible(
        self, left_tokens: np.ndarray, right_tokens: np.ndarray
    ) -> np.ndarray:
        """Check pair compatibility using a fixed-size, direct-mapped cache. A collision evicts the existing entry."""
        pair_keys = left_tokens * len(self._sizes) + right_tokens
        slots = (
            pair_keys.view(np.uint64) * 0x9E3779B97F4A7C15 >> 64 - _CACHE_BITS
        ).view(np.int64)
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
        results = (
            self._merges.are_compatible(*divmod(key, len(self._sizes)))
            for key in new_keys.tolist()
        )
        self._memo[slots[misses]] = entries[misses] = (
            2 * new_keys + np.fromiter(results, bool, len(new_keys))
        )[inverse]
        return entries & 1 == 1


class Decoder:
    """Decodes lists of token IDs into text."""

    def __init__(self, tokenizer_json: str):
        merges = Merges(tokenizer_json)
        vocab = dict(zip(merges.ids.tolist(), merges.contents)) | {
            i: token for token, i in merges.special_ids.items()
        }
        self._contents = pa.array(
            [vocab.get(i, b"") for i in range(max(vocab) + 2)], pa.large_binary()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = np.minimum(
            id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32),
            len(self._contents) - 1,
        )
        data, token_offsets = flatten_strings(self._contents.take(ids))
        list_offsets = np.cumulative_sum(
            id_lists.value_lengths().fill_null(0).to_numpy(), include_initial=True
        )
        texts = binary_slices(data, token_offsets[list_offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


class PrefixBpe:
    """A byte-level BPE tokenizer. Its `tokenizers` file scales with the vocabulary and is broadcast once.

    If `special_tokens` is True, special tokens in the text map to their IDs, as in the `tokenizers` library.
    Otherwise they are encoded as ordinary text. No tokens are added, and no truncation or padding is applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_path: str | Path,
        special_tokens: bool = True,
    ):
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        # Validate on the driver so an unsupported file fails fast instead of in every task.
        Merges(tokenizer_json)
        self._shared = spark.sparkContext.broadcast((tokenizer_json, special_tokens))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `ids` (token IDs of the full, untruncated text) and `n_tokens` columns.

        Null and empty texts produce no IDs. All rows are preserved, including duplicates, and empty input
        gives empty output. Does not shuffle.
        """
        broadcast = self._shared
        encoded_df = docs.withColumn(
            "ids",
            map_texts(lambda: _get_worker_encoder(broadcast).encode, "array<int>"),
        )
        return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add or replace the `decoded` column with the text decoded from `ids`, including special tokens.

        Null lists and null or unknown IDs decode to empty strings. Invalid UTF-8 is replaced with U+FFFD.
        """
        broadcast = self._shared

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(broadcast.value[0])
            for id_lists in batches:
                for start in range(0, len(id_lists), _DECODE_BATCH_SIZE):
                    yield decoder.decode(id_lists[start : start + _DECODE_BATCH_SIZE])

        return encoded_df.withColumn(
            "decoded", arrow_udf(decode, "string")(col("ids").cast("array<int>"))
        )


def _get_worker_encoder(broadcast: Broadcast) -> Encoder:
    """Return the encoder shared by a worker process's tasks. It is cached on the broadcast and released with it."""
    if not hasattr(broadcast, "encoder"):
        broadcast.encoder = Encoder(*broadcast.value)
    return broadcast.encoder
