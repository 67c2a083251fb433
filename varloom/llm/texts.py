"""Arrow and NumPy helpers for processing texts in bounded-size chunks, splitting words and hashing."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Maximum bytes of text a task processes at once. A longer text gets its own chunk.
CHUNK_BYTES = 2 * 1024 * 1024

TextFunction = Callable[[pa.Array], pa.Array]


def sanitized_text_column() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce("text", lit("")))


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of `texts` of at most `chunk_bytes` bytes. An oversized text gets its own slice."""
    offsets = np.cumulative_sum(
        pc.binary_length(texts).to_numpy(), dtype=np.int64, include_initial=True
    )
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, side="right"))
            - 1,
        )
        yield slice(start, end)
        start = end


def map_texts(
    func_factory: Callable[[], TextFunction],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a vectorized function to the `text` column as an Arrow UDF, returning one value per text.

    Each task calls `func_factory` once and applies the returned function to every chunk. Texts are never split.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            for chunk in iter_chunks(texts, chunk_bytes):
                yield func(texts[chunk])

    return arrow_udf(process_batches, result_type)(sanitized_text_column())


@dataclass(frozen=True)
class Words:
    """A batch's flattened words (`values`), each word's text index (`owners`) and per-text word counts (`counts`)."""

    values: pa.Array
    owners: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    words_by_text = pc.ascii_split_whitespace(texts)
    values = words_by_text.flatten()
    text_indices = pc.list_parent_indices(words_by_text).to_numpy()
    is_word = pc.binary_length(values).to_numpy() > 0
    if not is_word.all():
        values = values.filter(is_word)
        text_indices = text_indices[is_word]
    return Words(values, text_indices, np.bincount(text_indices, minlength=len(texts)))


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode `values`, returning the codes and the distinct values in order of first appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's bytes."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, byte_strings, repeat(seed)),
        np.uint64,
        len(byte_strings),
    )


def hash_columns(*columns: np.ndarray, seed: int = 1) -> np.ndarray:
    """Compute a 64-bit hash per row, mixing in each unsigned column with the SplitMix64 finalizer."""
    state = np.full(len(columns[0]), seed * 0x9E3779B97F4A7C15 % 2**64, dtype=np.uint64)
    for column in columns:
        state += column
        state ^= state >> 30
        state *= 0xBF58476D1CE4E5B9
        state ^= state >> 27
        state *= 0x94D049BB133111EB
        state ^= state >> 31
    return state


def binary_slices(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array whose element i is the bytes of `data[offsets[i]:offsets[i + 1]]`."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def make_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
