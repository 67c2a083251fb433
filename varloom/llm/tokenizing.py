"""Byte-level BPE tokenization using the `tokenizers` library, with a cache to avoid re-encoding repeated words."""

import json
import os
import string
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from tokenizers import Tokenizer

from varloom.functions.vectorized import flatten_strings
from varloom.llm.texts import binary_slices, factorize, hash_strings

# UTF-8 lead bytes of all Unicode whitespace characters.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_WORD_STARTS = frozenset(
    bytes([ord(" "), byte]) for byte in range(256) if not _MAY_START_SPACE[byte]
)
# The word cache is cleared when it exceeds either limit.
_REMEMBERED_WORDS = 1_400_000
_REMEMBERED_BYTES = 32 << 20
_SLOT_BITS = 23
_WORDS_PER_CALL = 256


class WordCachingTokenizer:
    """Produces the same ids as encoding whole texts with `tokenizers` (without special tokens), several times faster.

    Texts are first split into words at boundaries that the byte-level pre-tokenizer also uses.
    This leaves the token ids unchanged, and most of the resulting words are cache hits.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            (
                pre_tokenizer.get("type"),
                pre_tokenizer.get("add_prefix_space"),
                pre_tokenizer.get("use_regex", True),
            )
            != ("ByteLevel", False, True)
            or config["normalizer"]
            or not all(token["special"] for token in config["added_tokens"])
        ):
            raise ValueError(
                "The tokenizer must be plain byte-level BPE, without normalizer or prefix space"
            )
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.encode_special_tokens = True
        self._library.no_truncation()
        self._library.no_padding()
        vocabulary = config["model"]["vocab"]
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self.greatest_id = len(self._token_bytes) - 1
        self._forget()

    def _forget(self) -> None:
        """Reset the cache.

        Each slot points to the last word hashed to it, initially an empty sentinel that never matches a real word.
        """
        self._slots = np.zeros(1 << _SLOT_BITS, dtype=np.int32)
        self._known_words = self._known_ids = pa.array([b""], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten_strings(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        codes, words = factorize(binary_slices(data, word_offsets))
        cache_indices = self._remember(words)
        id_bytes, id_offsets = flatten_strings(
            self._known_ids.take(cache_indices[codes])
        )
        return (
            id_bytes.view(np.uint32),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, encoding and caching any misses."""
        if (
            len(self._known_words) > _REMEMBERED_WORDS
            or self._known_ids.nbytes > _REMEMBERED_BYTES
        ):
            self._forget()
        slots = (hash_strings(words) >> 64 - _SLOT_BITS).view(np.int64)
        cache_indices = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._known_words.take(cache_indices), words)
        )
        self._slots[slots[misses]] = cache_indices[misses] = len(
            self._known_words
        ) + np.arange(len(misses))
        words = words.take(misses)
        batches = (
            words[i : i + _WORDS_PER_CALL].to_numpy(False)
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        self._known_words = pa.concat_arrays([self._known_words, words])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *map(self._encode_words, batches)]
        )
        pa.default_memory_pool().release_unused()
        return cache_indices

    def _encode_words(self, words: np.ndarray) -> pa.Array:
        # To reduce tokenizer overhead, append a word to the previous one if it always starts a new pre-token.
        starts = [
            i for i, word in enumerate(words) if not i or word[:2] not in _WORD_STARTS
        ]
        segments = [
            b"".join(words[start:end]).decode()
            for start, end in pairwise([*starts, len(words)])
        ]
        (encoding,) = self._library.encode_batch_fast(
            [segments], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, dtype=np.uint32)
        token_starts = np.cumulative_sum(self._token_bytes[ids], include_initial=True)
        return binary_slices(
            ids, np.searchsorted(token_starts, np.cumsum([0, *map(len, words)]))
        )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets at which the pre-tokenizer is guaranteed to split.

    Splits occur before the last space preceding a word, on both sides of the last line feed
    preceding a word, and before a period or comma that follows a letter.
    """
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    spaces, newlines = (np.flatnonzero(data[:-1] == byte) for byte in b" \n")
    spaces, newlines = (
        positions[~_MAY_START_SPACE[data[positions + 1]]]
        for positions in (spaces, newlines)
    )
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    for positions in (
        spaces,
        newlines,
        newlines + 1,
        before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1,
    ):
        is_boundary[positions] = True
    # Don't split before a text's last byte, because the lookahead there reads from the next text.
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def get_worker_tokenizer(broadcast_json: Broadcast) -> WordCachingTokenizer:
    """Return the tokenizer shared by a worker process's tasks. It is cached on the broadcast and released with it."""
    if not hasattr(broadcast_json, "tokenizer"):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        broadcast_json.tokenizer = WordCachingTokenizer(broadcast_json.value)
    return broadcast_json.tokenizer
