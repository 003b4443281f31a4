"""Encode conversations as paths of fixed-size steps, split into segments of bounded length.

Paths store no text: each step is 160 bits of a turn's SHA-256 plus its text length. Each segment
starts with a step that hashes all preceding turns, so identical prefixes yield identical segments.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    left,
    length,
    lit,
    lpad,
    octet_length,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
)

from alphaloom.llm.scratch import Scratch, store
from alphaloom.llm.sorting import range_sort
from alphaloom.plans.groups import union_by_name

_DIGEST_BYTES = 20

STEP_DTYPE = np.dtype([("digest", f"S{_DIGEST_BYTES}"), ("n_chars", ">u4")])
SEGMENT_KEY = ["conv_id", "first_depth"]


def build_turn_paths(
    turns: DataFrame,
    conversations: DataFrame | None,
    segment_turns: int,
    scratch: Scratch,
) -> DataFrame:
    """Return a segment `path` per `conv_id` and each multiple of `segment_turns` it reaches."""
    turns = _clean_turns(turns)
    turn_content = concat_ws(":", octet_length("role").cast("string"), "role", "text")
    step = _step(turn_content, length("text")).alias("step")

    # Most conversations fit in one segment ordered by `turn`. Only the rest need a computed depth.
    turn_counts = turns.groupBy("conv_id", "turn").count().groupBy("conv_id")
    is_irregular = (F.max("count") > 1) | (F.sum("count") >= segment_turns)
    irregular_ids = turn_counts.agg(is_irregular.alias("is_irregular")).filter(
        "is_irregular"
    )
    irregular_ids = scratch.store(irregular_ids, "irregular-conversations")
    entry_dfs = [turns.select("conv_id", struct("turn", step).alias("entry"))]
    if conversations is not None:
        entry_dfs.append(conversations.select(col("conv_id").cast("long")).dropna())
    regular_entries = union_by_name(entry_dfs).join(
        irregular_ids, "conv_id", "left_anti"
    )
    segments = _aggregate_segments(
        regular_entries.withColumn("first_depth", lit(0).cast("long"))
    )
    segments = segments.withColumn("before", lit(""))
    if not irregular_ids.isEmpty():
        numbered = with_turn_depth(turns.join(irregular_ids, "conv_id", "left_semi"))
        segments = segments.unionByName(
            _split_into_segments(numbered.select("*", step), segment_turns, scratch)
        )
    path = concat(_step(col("before"), lit(0)), "steps")
    return scratch.store(segments.select(*SEGMENT_KEY, path.alias("path")), "paths")


def with_turn_depth(turns: DataFrame) -> DataFrame:
    """Return each turn's `conv_id`, 1-based `depth`, `role` and `text`; null strings become empty.

    Turns are ordered by `turn` (nulls first), with ties broken by role and text. The range sort
    distributes even a single long conversation across many tasks.
    """
    ordered = store(
        range_sort(_clean_turns(turns), "conv_id", "turn", "role", "text"), "turns"
    )
    aggregates = count("*").alias("n"), F.max("place").alias("last_place")
    partition_stats = ordered.groupBy("conv_id", "part").agg(*aggregates)
    running_count = F.sum("n").over(Window.partitionBy("conv_id").orderBy("part"))
    offsets = partition_stats.select(
        "conv_id", "part", (running_count - col("last_place")).alias("shift")
    )
    depth = (col("place") + col("shift")).alias("depth")
    return ordered.join(offsets, ["conv_id", "part"]).select(
        "conv_id", depth, "role", "text"
    )


def _clean_turns(turns: DataFrame) -> DataFrame:
    selected = turns.select(col("conv_id").cast("long"), "turn", "role", "text")
    return selected.dropna(subset="conv_id").fillna("", ["role", "text"])


def _step(content: Column, n_chars: Column) -> Column:
    digest = left(sha2(content, 256), lit(2 * _DIGEST_BYTES))
    return unhex(concat(digest, lpad(F.hex(n_chars), 8, "0")))


def _aggregate_segments(entries: DataFrame) -> DataFrame:
    """Concatenate each segment's `steps` in sorted entry order, skipping null entries."""
    steps = sort_array(collect_list("entry"))["step"].cast("array<string>")
    return entries.groupBy(SEGMENT_KEY).agg(
        array_join(steps, "").cast("binary").alias("steps")
    )


def _split_into_segments(
    steps: DataFrame, segment_turns: int, scratch: Scratch
) -> DataFrame:
    """Group steps into segments and add `before`, the running sums of earlier segments' digests."""
    depth = col("depth")
    first_depth = (depth - 1 - (depth - 1) % segment_turns).alias("first_depth")
    entries = steps.select(
        "conv_id", first_depth, struct("depth", "step").alias("entry")
    )
    boundaries = steps.filter(depth % segment_turns == 0).select(
        "conv_id", depth.alias("first_depth")
    )
    segments = scratch.store(
        _aggregate_segments(union_by_name([entries, boundaries])), "segments"
    )

    digest = sha2(concat_ws(":", "first_depth", sha2("steps", 256)), 256)
    digest_parts = (
        conv(substring(digest, n, 16), 16, 10).cast("decimal(20)") for n in (1, 17, 33)
    )
    window = Window.partitionBy("conv_id").orderBy("first_depth")
    prefix_sums = (
        F.sum(x).over(window.rowsBetween(Window.unboundedPreceding, -1))
        for x in digest_parts
    )
    prefixes = segments.select(
        *SEGMENT_KEY, concat_ws(":", *prefix_sums).alias("before")
    )
    return segments.join(prefixes, SEGMENT_KEY)
