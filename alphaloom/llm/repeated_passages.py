"""Remove every long substring that occurs more than once in a corpus, using suffix arrays.

A window is the first `window_size` bytes of a suffix. It is repeated if and only if it equals a
neighbour in the suffix array. That array is too large for one machine, so it is built in blocks:

1. Runs of windows are partitioned by anchor, so equal windows land in the same block. A run whose
   anchor is unique cannot have a duplicate and is not shuffled. Neither is a periodic region from
   its third period on, which is recorded as a single span.
2. The remaining runs are shuffled as pieces of text, deduplicated and with an occurrence count.
3. A hot anchor with too many distinct pieces for one block, such as the edge of a common passage,
   has its pieces repartitioned by longer anchors. The longest anchor is the window itself, which
   guarantees termination.
4. Each block's suffixes are sorted bucket by bucket with a difference cover (`suffix_sort`), and
   the repeats are mapped back to every occurrence of their piece.

Anchors are only used for partitioning. Windows are always compared by their bytes.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    conv,
    count_if,
    first,
    length,
    lit,
    regexp_extract,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import BinaryType, LongType

from alphaloom.errors import SettingError
from alphaloom.llm.anchors import NO_ANCHOR, Anchors, find_periodic_spans
from alphaloom.llm.arrays import (
    bounded_batches,
    bounded_slices,
    sizes_to_offsets,
    flatten_binary_array,
    build_binary_array,
    get_offsets,
    offsets_to_segment_ids,
    ranges,
    segment_sums,
)
from alphaloom.llm.rows import row_key, text_bytes, unwrap_row, wrap_row
from alphaloom.llm.scratch import Scratch, store
from alphaloom.llm.suffix_sort import SuffixSorter
from alphaloom.plans.batches import map_groups, schema_with
from alphaloom.plans.groups import union_by_name

MIN_BYTES = 200
PIECES_PER_ANCHOR = 2_048

_BLOCK_BYTES = 1 << 20
_LONG = LongType()

# Match a hex-encoded UTF-8 character that is missing its first byte or its last byte, respectively.
_LEADING_PARTIAL_CHAR_PATTERN = "^([89AB].)*"
_TRAILING_PARTIAL_CHAR_PATTERN = "([CD].|E.([89AB].)?|F.([89AB].){0,2})$"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    pieces_per_anchor: int = PIECES_PER_ANCHOR,
) -> DataFrame:
    """Remove every substring of `text` that has at least `min_bytes` bytes and also occurs elsewhere.

    Adds `spans` (the maximal removed ranges, as `start` and `stop` UTF-8 byte offsets), `kept_bytes`
    (the remaining bytes) and `kept_text` (the same, minus partial characters at span boundaries).

    All occurrences are removed, so no tie-breaking is needed. Occurrences may overlap or lie in the
    same text, but never cross text boundaries. Null, empty and short texts have no spans, and their
    `kept_text` is the original text. Texts may be of any length. `doc_id` may be null or non-unique;
    a duplicate row counts as another occurrence of its text. `pieces_per_anchor` only limits
    per-task memory.
    """
    if min_bytes < 1 or pieces_per_anchor < 1:
        raise SettingError("min_bytes and pieces_per_anchor must be positive")
    initial_count = lit(1).cast("long")
    texts = docs.select(
        row_key().alias("key"),
        text_bytes().alias("bytes"),
        initial_count.alias("copies"),
    )
    with Scratch() as scratch:
        spans = _merge_spans(
            _find_repeated_spans(texts, min_bytes, pieces_per_anchor, scratch)
        )
        spans = store(spans, "repeated-spans")

    joined = wrap_row(docs, key=row_key()).join(spans, "key", "left")
    joined = joined.withColumn("spans", coalesce("spans", array()))
    kept_slices = _slices_outside_spans(text_bytes("row.text"), col("spans"))
    trimmed_slices = transform(kept_slices, _trim_partial_characters)
    has_spans = size("spans") > 0
    return unwrap_row(
        joined,
        spans=col("spans"),
        kept_bytes=array_join(kept_slices, "").cast("binary"),
        kept_text=when(has_spans, array_join(trimmed_slices, "")).otherwise(
            col("row.text")
        ),
    )


def _find_repeated_spans(
    texts: DataFrame, window_size: int, pieces_per_anchor: int, scratch: Scratch
) -> DataFrame:
    """Return spans (key, start, stop) covering the repeated windows in texts (key, bytes, copies)."""
    occurrences_by_width, pieces_to_sort = {}, []
    for anchor_width in sorted(
        {-(-window_size // 3), window_size - window_size // 12, window_size}
    ):
        unique_runs = scratch.store(
            _find_unique_anchor_runs(texts, window_size, anchor_width), "lone-runs"
        )
        pieces = _find_candidate_runs(
            texts.join(unique_runs, "key", "left"), window_size, anchor_width
        )
        pieces = scratch.store(pieces, "pieces")
        periodic_spans = pieces.select(
            "key", col("offset").alias("start"), "stop"
        ).dropna()
        pieces = pieces.filter(col("stop").isNull())
        locations = pieces.select(
            "key", "offset", _piece_key(anchor_width).alias("piece")
        )
        occurrences_by_width[anchor_width] = locations, periodic_spans

        distinct_pieces = pieces.groupBy("anchor", "bytes").agg(
            F.sum("copies").alias("copies")
        )
        distinct_pieces = scratch.store(
            distinct_pieces.withColumn("key", _piece_key(anchor_width)),
            "distinct-pieces",
        )
        hot_anchors = (
            distinct_pieces.groupBy("anchor")
            .count()
            .filter(col("count") > pieces_per_anchor)
        )
        hot_anchors = scratch.store(hot_anchors.select("anchor"), "crowded-anchors")
        if anchor_width == window_size or hot_anchors.isEmpty():
            pieces_to_sort.append(distinct_pieces)
            break
        pieces_to_sort.append(distinct_pieces.join(hot_anchors, "anchor", "left_anti"))
        hot_pieces = distinct_pieces.join(hot_anchors, "anchor", "left_semi").select(
            *texts.columns
        )
        texts = scratch.store(hot_pieces, "crowded-pieces")

    repeats = scratch.store(
        _find_repeats_by_block(union_by_name(pieces_to_sort), window_size),
        "piece-spans",
    )
    shifted_bounds = [
        (col(name) + col("offset")).alias(name) for name in ("start", "stop")
    ]
    spans = repeats.limit(0)
    for anchor_width, (locations, periodic_spans) in reversed(
        occurrences_by_width.items()
    ):
        piece_spans = spans.unionByName(
            repeats.filter(col("key.width") == anchor_width)
        )
        spans = locations.join(piece_spans.withColumnRenamed("key", "piece"), "piece")
        spans = spans.select("key", *shifted_bounds).unionByName(periodic_spans)
    return spans


def _piece_key(anchor_width: int) -> Column:
    """Build a piece's key from its anchor width and 180 bits of the SHA-256 of its `bytes`."""
    digest = sha2("bytes", 256)
    digest_parts = [
        conv(substring(digest, start, 15), 16, 10).cast("long") for start in (1, 16, 31)
    ]
    digest_fields = (part.alias(f"digest_{i}") for i, part in enumerate(digest_parts))
    return struct(lit(anchor_width).alias("width"), *digest_fields)


def _find_unique_anchor_runs(
    texts: DataFrame, window_size: int, anchor_width: int
) -> DataFrame:
    """Return, for each key, the offsets of the runs whose anchor occurs only once, as `lone`.

    Finding the unique runs rather than the shared ones avoids a potentially skewed join on the anchor.
    """

    def extract_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "bytes"):
            data, offsets = flatten_binary_array(batch["bytes"])
            anchors = Anchors(data, offsets, window_size, anchor_width)
            runs = anchors.runs(find_periodic_spans(data, offsets, window_size))
            run_batch = batch.select(["key", "copies"]).take(runs.text)
            run_batch = run_batch.append_column(
                "offset", pa.array(runs.first_window - offsets[runs.text])
            )
            run_batch = run_batch.append_column(
                "anchor", pa.array(anchors.hashes(runs.anchor_start))
            )
            yield run_batch.filter(runs.anchor_start != NO_ANCHOR)

    runs = texts.mapInArrow(
        extract_runs, schema_with(texts, ["key", "copies"], offset=_LONG, anchor=_LONG)
    )
    # A struct in the aggregation buffer would force a sort, so aggregate each key field separately.
    key_fields = texts.schema["key"].dataType.names
    key_aggs = [first(col("key")[name]).alias(name) for name in key_fields]
    return (
        runs.groupBy("anchor")
        .agg(
            F.sum("copies").alias("copies"), first("offset").alias("offset"), *key_aggs
        )
        .filter(col("copies") == 1)
        .select(struct(*key_fields).alias("key"), "offset")
        .repartition("key")
        .groupBy("key")
        .agg(collect_list("offset").alias("lone"))
    )


def _find_candidate_runs(
    texts: DataFrame, window_size: int, anchor_width: int
) -> DataFrame:
    """Return the `offset`, `anchor` and `bytes` of each run that is not listed in `lone`.

    Periodic runs have empty `bytes` and carry the `stop` offset of their span instead.
    """

    def extract_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "bytes"):
            data, offsets = flatten_binary_array(batch["bytes"])
            anchors = Anchors(data, offsets, window_size, anchor_width)
            runs = anchors.runs(find_periodic_spans(data, offsets, window_size))
            unique_starts = offsets[
                offsets_to_segment_ids(get_offsets(batch["lone"]))
            ] + np.asarray(batch["lone"].flatten())
            candidates = np.delete(
                np.arange(len(runs.text)),
                np.searchsorted(runs.first_window, unique_starts),
            )
            is_periodic = runs.anchor_start == NO_ANCHOR
            run_lengths = runs.n_windows + window_size - 1
            sizes = np.where(is_periodic, 0, run_lengths)
            for batch_slice in bounded_slices(sizes[candidates], _BLOCK_BYTES):
                run_idx = candidates[batch_slice]
                text_idx = runs.text[run_idx]
                starts = runs.first_window[run_idx]
                piece_bytes = data[ranges(starts, sizes[run_idx])]
                piece_offsets = starts - offsets[text_idx]
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(text_idx),
                        "copies": batch["copies"].take(text_idx),
                        "offset": piece_offsets,
                        "stop": pa.array(
                            piece_offsets + run_lengths[run_idx],
                            mask=~is_periodic[run_idx],
                        ),
                        "anchor": anchors.hashes(runs.anchor_start[run_idx]),
                        "bytes": build_binary_array(
                            piece_bytes, sizes_to_offsets(sizes[run_idx])
                        ),
                    }
                )

    new_fields = {
        "offset": _LONG,
        "stop": _LONG,
        "anchor": _LONG,
        "bytes": BinaryType(),
    }
    schema = schema_with(texts, ["key", "copies"], **new_fields)
    return texts.withColumn("lone", coalesce("lone", array())).mapInArrow(
        extract_pieces, schema
    )


def _find_repeats_by_block(pieces: DataFrame, window_size: int) -> DataFrame:
    """Return spans (key, start, stop) covering the repeated windows in `pieces`.

    Pieces with the same anchor are never split across blocks.
    """

    def find_repeats(table: pa.Table, group_starts: np.ndarray) -> pa.Table:
        group_offsets = np.append(group_starts, len(table))
        sizes = segment_sums(
            np.diff(get_offsets(table["bytes"].combine_chunks())), group_offsets
        )
        blocks = (
            table[group_offsets[group_slice.start] : group_offsets[group_slice.stop]]
            for group_slice in bounded_slices(sizes, _BLOCK_BYTES)
        )
        return pa.concat_tables(
            _find_repeats_in_block(block, window_size) for block in blocks
        )

    schema = schema_with(pieces, ["key"], start=_LONG, stop=_LONG)
    return map_groups(pieces, ["anchor"], find_repeats, schema)


def _find_repeats_in_block(block: pa.Table, window_size: int) -> pa.Table:
    data, offsets = flatten_binary_array(block["bytes"].combine_chunks())
    n_windows = np.diff(offsets) - window_size + 1
    window_starts = ranges(offsets[:-1], n_windows)
    is_repeated = np.zeros(len(data), bool)
    is_repeated[window_starts] = np.repeat(np.asarray(block["copies"]) > 1, n_windows)

    sorter = SuffixSorter(data, window_size)
    for suffixes in sorter.sorted_buckets(window_starts):
        prefixes = sorter.prefixes(suffixes, window_size)
        equals_next = prefixes[:-1] == prefixes[1:]
        is_repeated[suffixes[:-1][equals_next]] = True
        is_repeated[suffixes[1:][equals_next]] = True

    continues_span = np.concatenate(
        [[False], is_repeated[:-1] & is_repeated[1:], [False]]
    )
    continues_span[offsets] = False
    first_windows = np.flatnonzero(is_repeated & ~continues_span[:-1])
    last_windows = np.flatnonzero(is_repeated & ~continues_span[1:])
    piece_idx = np.searchsorted(offsets, first_windows, side="right") - 1
    spans = {
        "start": first_windows - offsets[piece_idx],
        "stop": last_windows + window_size - offsets[piece_idx],
    }
    return pa.table({"key": block["key"].take(piece_idx), **spans})


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each key's overlapping or adjacent spans into a sorted `spans` array."""
    span_window = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("is_new", coalesce(col("start") > prev_max_stop, lit(True)))
        .withColumn("run", count_if("is_new").over(span_window))
        .groupBy("key", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _slices_outside_spans(data: Column, spans: Column) -> Column:
    """Return the bytes before, between and after the spans, as strings that may be invalid UTF-8."""

    def extract_slices(text: Column) -> Column:
        starts = array_prepend(spans["stop"], lit(0).cast("long"))
        stops = array_append(spans["start"], length(text).cast("long"))
        return zip_with(
            starts,
            stops,
            lambda start, stop: substring(text, start + 1, stop - start).cast("string"),
        )

    # Bind the text to a lambda argument so it is copied out of the row once, not once per slice.
    return transform(array(data), extract_slices)[0]


def _trim_partial_characters(stretch: Column) -> Column:
    """Strip incomplete UTF-8 characters from both ends of a string."""
    data = stretch.cast("binary")

    def count_matching_bytes(start: int, pattern: str) -> Column:
        hex_digits = regexp_extract(F.hex(substring(data, start, 3)), pattern, 0)
        return shiftright(length(hex_digits), 1)

    n_leading = count_matching_bytes(1, _LEADING_PARTIAL_CHAR_PATTERN)
    n_trailing = count_matching_bytes(-3, _TRAILING_PARTIAL_CHAR_PATTERN)
    return substring(data, n_leading + 1, length(data) - n_leading - n_trailing).cast(
        "string"
    )
