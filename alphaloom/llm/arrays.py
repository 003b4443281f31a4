"""Arrow and NumPy helpers for vectorised text processing within a Spark task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

BATCH_BYTES = 4 << 20
WORD_CACHE_SIZE = 1_000_000

Kernel = Callable[[pa.Array], pa.Array]


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Broadcast `factory` with its closure and return a getter that runs it once per Python worker.

    This lets all of a worker's tasks share vocabularies and word caches. The result is stored on
    the broadcast value, which the worker releases when it moves on to other work.
    """
    # Spark's default broadcast pickling would require this package on the executors.
    broadcast = spark.sparkContext.broadcast({"prepare": cloudpickle.dumps(factory)})

    def get_or_create():
        if "result" not in broadcast.value:
            broadcast.value["result"] = cloudpickle.loads(broadcast.value["prepare"])()
        return broadcast.value["result"]

    return get_or_create


def make_batched_udf(
    spark: SparkSession,
    kernel_factory: Callable[[], Kernel],
    result_type: str,
    limit: int = BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create a UDF that applies a kernel to size-bounded batches of non-null binaries or arrays.

    The kernel is built once per worker using `cache_per_worker`.
    """
    get_kernel = cache_per_worker(spark, kernel_factory)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _iter_releasing_memory(batches):
            for row_slice in bounded_slices(np.diff(get_offsets(batch)), limit):
                yield get_kernel()(batch[row_slice])

    # Mark as nondeterministic so the optimiser does not duplicate the call wherever it is used.
    return arrow_udf(apply_kernel, result_type).asNondeterministic()


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices whose sizes total at most `limit`. An oversized row gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        max_end = ends[start] - sizes[start] + limit
        stop = max(start + 1, int(np.searchsorted(ends, max_end, side="right")))
        yield slice(start, stop)
        start = stop


def bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the size of a binary or array column."""
    for batch in _iter_releasing_memory(batches):
        for row_slice in bounded_slices(np.diff(get_offsets(batch[column])), limit):
            yield batch[row_slice]


def _iter_releasing_memory(batches: Iterable) -> Iterator:
    """Yield each batch, then release unused Arrow memory.

    Arrow's allocator retains freed pages, so a reused worker would otherwise stay at peak usage.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the offsets of a binary or list array: each element's start, then the final end."""
    data_type = values.type
    is_large = data_type in (
        pa.large_binary(),
        pa.large_string(),
    ) or pa.types.is_large_list(data_type)
    offset_dtype = np.dtype(np.int64 if is_large else np.int32)
    byte_offset = values.offset * offset_dtype.itemsize
    return np.frombuffer(
        values.buffers()[1], offset_dtype, len(values) + 1, byte_offset
    ).astype(np.int64)


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes and each text's offsets into it."""
    offsets = get_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of `flatten_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `sizes` with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """Sum the rows in each segment, giving zero for empty ones. `offsets` must span all rows."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def common_prefix_lengths(items: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length of each segment's longest common prefix with the previous segment."""
    sizes = np.diff(offsets)
    prefix_lengths = np.minimum(sizes, np.append(0, sizes)[:-1])
    segment_ids = offsets_to_segment_ids(sizes_to_offsets(prefix_lengths))
    positions = ranges(offsets[:-1], prefix_lengths)
    mismatches = items[positions] != items[positions - sizes[segment_ids - 1]]
    np.minimum.at(
        prefix_lengths,
        segment_ids[mismatches],
        positions[mismatches] - offsets[segment_ids[mismatches]],
    )
    return prefix_lengths


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists_by_segment(
    lists: pa.ListArray, segment_offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the lists in each segment into a single list."""
    offsets = get_offsets(lists)
    return build_list_array(lists.flatten(), offsets[segment_offsets] - offsets[0])


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(
    data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each flagged byte. Return the words and each text's offsets into them."""
    is_boundary = np.append(is_word_start, True)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return build_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, offsets
    )


def split_at_pretoken_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Apply `split_words` at positions where common BPE pre-tokenizer patterns always split.

    Splits occur after a run of ASCII letters and before the last character of a whitespace run.
    That character stays attached to the following text only if it is a space. Most of the resulting
    chunks are single words.
    """
    data, offsets = flatten_binary_array(texts)
    is_last_whitespace = is_ascii_whitespace(data)
    # In UTF-8, all non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    may_be_whitespace = (
        is_last_whitespace | (data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))
    )
    is_last_whitespace &= ~np.roll(may_be_whitespace, -1)
    is_last_whitespace[offsets[offsets > 0] - 1] = False
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    after_letters = np.roll(is_letter, 1) & ~is_letter & (data < 0x80)
    after_control_whitespace = np.roll(is_last_whitespace & (data != 0x20), 1)
    return split_words(
        data, offsets, is_last_whitespace | after_letters | after_control_whitespace
    )


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the whitespace-delimited words, each with a trailing space, and per-text offsets."""
    data, offsets = flatten_binary_array(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    is_whitespace = is_ascii_whitespace(data)
    after_whitespace = np.concatenate([[True], is_whitespace[:-1]])
    normalized = np.where(is_whitespace, np.uint8(0x20), data)[
        ~(is_whitespace & after_whitespace)
    ]
    words = build_binary_array(
        normalized, np.concatenate([[0], np.flatnonzero(normalized == 0x20) + 1])
    )
    return words, np.searchsorted(
        np.flatnonzero(after_whitespace & ~is_whitespace), offsets
    )


def lower_ascii(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    data, offsets = flatten_binary_array(texts)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    return build_binary_array(data | (is_upper.view(np.uint8) << 5), offsets)


class WordCache:
    """Memoises an expensive per-word function within a worker.

    When over capacity, it evicts the newest half of its entries, since frequent words tend to be
    seen early. Eviction bounds memory usage and does not affect results.
    """

    def __init__(self, compute: Kernel, capacity: int = WORD_CACHE_SIZE):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.binary())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        while max(len(self._words), self._words.nbytes // 16) > self._capacity:
            half = len(self._words) // 2
            self._words, self._results = self._words[:half], self._results[:half]
        encoded = words.dictionary_encode()
        # Build the hash table from the batch's words, since they are far fewer than the cached ones.
        batch_indices = np.asarray(
            pc.index_in(self._words, encoded.dictionary).fill_null(-1)
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = encoded.dictionary.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays([self._results, self._compute(new_words)])
        return self._results.take(cache_indices).take(encoded.indices)
