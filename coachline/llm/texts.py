"""Executor-side text utilities: split Arrow batches into size-bounded chunks and access their bytes or words."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from coachline.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    get_row_indices,
    slice_by_cost,
    concat_ranges,
    row_sums,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Per-row overhead: intermediate arrays grow with row count as well as byte size, so even empty texts use memory.
_ROW_BYTES = 256
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield chunks of about ``chunk_bytes`` bytes in order, never splitting a text. Nulls become empty strings."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for row_slice in slice_by_cost(sizes + _ROW_BYTES, chunk_bytes):
        yield to_large_string_array(texts[row_slice])


def to_large_string_array(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Copy ``texts`` to a ``large_string`` array, replacing nulls with empty strings.

    The copy starts at offset 0, which some Arrow kernels assume.
    """
    parts = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    return (
        pa.concat_arrays([pa.array([], texts.type), *parts])
        .fill_null("")
        .cast(pa.large_string())
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    text_col: Column | str,
    return_type: str,
    chunk_bytes: int = 2**20,
) -> Column:
    """Apply ``func`` to `chunks` of ``text_col`` as an Arrow UDF, returning a column of ``return_type``."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, chunks(batch, chunk_bytes))
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)(
        (F.col(text_col) if isinstance(text_col, str) else text_col).cast("string")
    )


def broadcast_with_code(spark: SparkSession, obj: Any) -> Broadcast:
    """Broadcast an object of bounded size with its code. Each Python worker loads it once and reuses its caches."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(obj),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def to_struct_array(**fields: Any) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a large string or large binary array's bytes, and the value offsets into it."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. This is the inverse of `get_bytes_and_offsets`."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


class Words:
    """The words matching `WORD_PATTERN` in a chunk of texts. ``counts`` holds the word count of each text."""

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = get_bytes_and_offsets(texts)
        is_word_byte = (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.lengths = (
            np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - self.starts
        )
        self.counts = np.diff(np.searchsorted(self.starts, self.bounds))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        head_blocks = (
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        hashes = mix64(head_blocks) + self.lengths.view(np.uint64)
        long_word_indices = np.flatnonzero(self.lengths > 8)
        tail_block_counts = (self.lengths[long_word_indices] - 1) // 8
        word_indices = long_word_indices[get_row_indices(tail_block_counts)]
        byte_offsets = 8 * concat_ranges(1, tail_block_counts)
        tail_blocks = (
            uint64_view[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[word_indices] - byte_offsets, 8)]
        )
        hashes[long_word_indices] += row_sums(
            mix64(mix64(tail_blocks) + byte_offsets.view(np.uint64) * GOLDEN_GAMMA),
            tail_block_counts,
        )
        return hashes

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.starts + self.lengths]).ravel()]
        )
        encoded = (
            cut(self.data, offsets)
            .take(np.arange(1, len(offsets) - 1, 2))
            .dictionary_encode()
        )
        return encoded.dictionary, encoded.indices.to_numpy()


class WordCache:
    """Cache the results of ``compute`` for up to ``capacity`` words, since most words in a corpus recur.

    Entries are never evicted, because frequent words tend to be cached first.
    """

    _LONGEST_WORD = 64

    def __init__(
        self, compute: Callable[[list[str]], Sequence[Any]], capacity: int = 300_000
    ):
        self._compute, self._capacity = compute, capacity
        self._known: dict[str, Any] = {}

    def __call__(self, words: list[str]) -> list[Any]:
        values = list(map(self._known.get, words))
        miss_indices = [index for index, value in enumerate(values) if value is None]
        for index, value in zip(
            miss_indices,
            self._compute([words[index] for index in miss_indices]),
            strict=True,
        ):
            values[index] = value
            if (
                len(self._known) < self._capacity
                and len(words[index]) <= self._LONGEST_WORD
            ):
                self._known[words[index]] = value
        return values
