"""Vectorised helpers for processing Arrow batches of text within a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from storkline.llm.corpus import text_or_empty

SLICE_BYTES = 1 << 20
# The word cache is scanned once per slice, so larger slices amortise the cost.
CACHED_SLICE_BYTES = 8 << 20
_MEMO_BYTES = 48 << 20


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about `slice_bytes` to bound memory use. Individual texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    for start, stop in pairwise([0, *split_points.tolist(), len(texts)]):
        yield slice(start, stop)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of the `text` column as an Arrow UDF. It must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[part]) for part in iter_slices(texts, slice_bytes)]
        )

    return F.arrow_udf(apply, return_type)(text_or_empty())


def struct_array(**fields: Any) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their n + 1 offsets."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow string or binary array from `data` and the byte `offsets` that delimit its values."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the words in order, with the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(texts.cast(pa.string()))
    )
    words = word_lists.flatten()
    text_indices = pc.list_parent_indices(word_lists).to_numpy()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        (words, text_indices)
        if non_empty.all()
        else (words.filter(non_empty), text_indices[non_empty])
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, deterministic across tasks."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def hash_windows(
    values: np.ndarray, text_indices: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of each sliding window of `width` values within a single text."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for shift in range(width):
        hashes += values[shift : shift + num_windows]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    starts = np.flatnonzero(text_indices[:num_windows] == text_indices[width - 1 :])
    return hashes[starts], starts


def group_positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and position within its group, given the sizes of consecutive groups."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - (np.cumsum(counts) - counts)[groups]


class WordCache:
    """Memory-bounded cache for an expensive per-word function, which is evaluated only on cache misses."""

    def __init__(self, func: Callable[[pa.Array], pa.Array]):
        self._function = func
        self._words = pa.array([], pa.string())
        self._values = func(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        # Release the large dictionary-encoding hash table, which Arrow would retain even while the worker is idle.
        pa.default_memory_pool().release_unused()
        values = pa.concat_arrays(
            [self._values, self._function(encoded.dictionary[num_cached:])]
        )
        self._words, self._values = encoded.dictionary, values
        # Frequent words tend to appear early, so evict the newest entries first.
        while self._words.nbytes + self._values.nbytes > _MEMO_BYTES:
            num_retained = 3 * len(self._words) // 4
            self._words, self._values = (
                self._words[:num_retained],
                self._values[:num_retained],
            )
        return values.take(encoded.indices[num_cached:])


def cache_per_worker(
    spark: SparkSession, build: Callable[[Any], Any], settings: Any
) -> Callable[[], Any]:
    """Return a getter that calls `build(settings)` once per Python worker. `settings` must be plain, bounded data.

    Workers reuse broadcast values across tasks, so the built object is cached inside the broadcast value.
    """
    broadcast = spark.sparkContext.broadcast({"settings": settings})

    def get_or_build() -> Any:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["settings"])
        return broadcast.value["built"]

    return get_or_build
