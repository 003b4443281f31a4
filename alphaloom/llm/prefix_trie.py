"""Build a distributed prefix trie of conversations, range-partitioned by sampled splitter paths.

Each conversation is encoded as a path with one step per turn. When sorted by path and id, the
conversations under any node are contiguous. Splitters partition that order into shards, so a node
can span multiple shards only if it lies on a splitter's path. The trie of the splitter paths, called
the skeleton, is broadcast.

Each shard computes its non-skeleton nodes locally. For skeleton nodes it emits partial aggregates,
which are then merged. Splitters can also fall between duplicates of one conversation, so a very
common prefix does not skew the shards.

Long conversations are split into segments (`build_turn_paths`), and later segments form separate
tries. If any exist, a second pass adds their statistics to the preceding segments.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    length,
    lit,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType

from alphaloom.errors import SettingError
from alphaloom.llm.arrays import (
    sizes_to_offsets,
    flatten_binary_array,
    build_list_array,
    cache_per_worker,
    offsets_to_segment_ids,
    common_prefix_lengths,
)
from alphaloom.llm.scratch import Scratch, store
from alphaloom.llm.turn_paths import (
    SEGMENT_KEY,
    STEP_DTYPE,
    with_turn_depth,
    build_turn_paths,
)
from alphaloom.plans.batches import map_groups, map_rows, schema_with, spans

SHARD_STEPS = 1 << 19
SEGMENT_TURNS = 4_096
MAX_SKELETON_STEPS = 1 << 21

_SHARDS_PER_TASK = 4
_SAMPLES_PER_SHARD = 8
_ROWS_AT_ONCE = 10_000

_NODE = ["conv_id", "depth"]
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_chars"]
_BEYOND = ["more_children", "more_leaves", "more_chars"]


class PrefixTrie(NamedTuple):
    """A prefix trie whose nodes are keyed by `conv_id` (the minimum id under the node) and `depth`.

    `nodes` also has `parent_conv_id`, `n_convs` (conversations under the node), `n_children`, and
    the subtree totals `n_leaves` and `saved_chars` (code points saved by deduplicating shared turns).

    `endings` lists the ids of the conversations that end at each node in its `ended` column, as
    sorted chunks of bounded length. A node may have any number of chunks.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with the `role` and `text` of their last turn (null at the root).

        Together with `endings`, this represents every conversation with shared prefixes stored once.
        """
        return self.nodes.join(with_turn_depth(turns), _NODE, "left")

    def with_ending_digests(self) -> DataFrame:
        """Add `ends_sha256`, the digest of the sorted, comma-joined ids that end at each node."""
        joined_ids = array_join(col("ended").cast("array<string>"), ",").cast("binary")
        chunks = self.endings.select(
            *_NODE, col("ended")[0].alias("first"), joined_ids.alias("ids")
        )
        sorted_chunks = chunks.repartition(*_NODE).sortWithinPartitions(*_NODE, "first")
        digests = sorted_chunks.mapInArrow(
            _digest_runs, "conv_id long, depth long, ends_sha256 string"
        )
        joined = self.nodes.join(digests, _NODE, "left")
        return joined.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_steps: int = SHARD_STEPS,
    segment_turns: int = SEGMENT_TURNS,
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of turns, rooted at depth 0.

    `turns` has `conv_id`, `turn`, `role` and `text`; other columns are ignored. A `conv_id` that
    appears only in `conversations` has no turns and ends at the root. If there are no ids at all,
    the trie has no root.

    Turns are ordered by `turn`, nulls first, with ties broken by role and text. A null role or text
    is treated as empty, and texts may be of any length. A duplicate row counts as an additional
    turn, and rows with a null id are ignored. `shard_steps` and `segment_turns` only control task
    size and do not affect the trie.
    """
    if shard_steps < 1 or segment_turns < 1:
        raise SettingError("shard_steps and segment_turns must be positive")
    is_later_segment_root = col("parent_conv_id").isNull() & (col("depth") > 0)
    with Scratch() as scratch:
        paths = build_turn_paths(turns, conversations, segment_turns, scratch)
        skeleton = _Skeleton(_splitters(paths, shard_steps))
        trie = _build_segment_tries(
            paths.withColumns(dict.fromkeys(_BEYOND, lit(0))), skeleton, segment_turns
        )
        if not paths.filter(col("first_depth") > 0).isEmpty():
            paths = _add_later_segment_stats(
                paths, trie.nodes.filter(is_later_segment_root)
            )
            trie = _build_segment_tries(paths, skeleton, segment_turns)
    return PrefixTrie(trie.nodes.filter(~is_later_segment_root), trie.endings)


def _add_later_segment_stats(paths: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each later segment trie's statistics to the earlier segments of its minimum `conv_id`."""
    depth_desc_window = Window.partitionBy("conv_id").orderBy(desc("first_depth"))
    later_segments_window = depth_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    segment_stats = paths.select(SEGMENT_KEY).join(
        roots.withColumn("first_depth", roots.depth), SEGMENT_KEY, "left"
    )
    later_stats = segment_stats.select(
        *SEGMENT_KEY,
        lag("n_children").over(depth_desc_window),
        F.sum(col("n_leaves") - 1).over(later_segments_window),
        F.sum("saved_chars").over(later_segments_window),
    )
    return paths.join(
        later_stats.toDF(*SEGMENT_KEY, *_BEYOND).fillna(0, _BEYOND), SEGMENT_KEY
    )


def _build_segment_tries(
    paths: DataFrame, skeleton: "_Skeleton", segment_turns: int
) -> PrefixTrie:
    """Build the tries of all segments. A full segment's last node is also the next trie's root."""
    shard_nodes = store(_sweep_shards(paths, skeleton), "trie")
    is_skeleton_node = col("joint").isNotNull()
    skeleton_nodes = (
        shard_nodes.filter(is_skeleton_node)
        .groupBy("joint", "parent_joint", "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in _SUMS),
        )
    )
    skeleton_nodes = store(skeleton_nodes, "trie-skeleton")
    parents = skeleton_nodes.select(
        col("joint").alias("parent_joint"), col("conv_id").alias("least")
    )
    nodes = (
        shard_nodes.filter(~is_skeleton_node)
        .unionByName(skeleton_nodes, allowMissingColumns=True)
        .join(broadcast(parents), "parent_joint", "left")
        .select(
            *_NODE, coalesce("least", "parent_conv_id").alias("parent_conv_id"), *_SUMS
        )
    )
    is_segment_boundary = col("parent_conv_id").isNotNull() & (
        col("depth") % segment_turns == 0
    )
    endings = (
        shard_nodes.filter((size("ended") > 0) & ~is_segment_boundary)
        .join(broadcast(parents.toDF("joint", "least")), "joint", "left")
        .select(coalesce("least", "conv_id").alias("conv_id"), "depth", "ended")
    )
    return PrefixTrie(nodes, endings)


def _splitters(paths: DataFrame, shard_steps: int) -> list[tuple[bytes, int]]:
    """Return the (path, id) upper bound of every shard but the last, using a size-capped sample."""
    n_steps = (length("path") / STEP_DTYPE.itemsize).cast("long")
    n_paths, total_steps = paths.agg(count("*"), F.sum(n_steps)).first()
    if not n_paths:
        return []
    n_tasks = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_shards = min(_SHARDS_PER_TASK * n_tasks, n_paths // (2 * _SAMPLES_PER_SHARD))
    n_shards = max(min_shards, -(-total_steps // shard_steps))
    stride = -(-total_steps // (n_shards * _SAMPLES_PER_SHARD))
    while True:
        sample = paths.filter(pmod(xxhash64(*SEGMENT_KEY), lit(stride)) < n_steps)
        if (sample.agg(F.sum(n_steps)).first()[0] or 0) <= MAX_SKELETON_STEPS:
            break
        stride *= 2
    keys = sorted((bytes(row.path), row.conv_id) for row in sample.collect())
    spacing = max(1, len(keys) // n_shards)
    return keys[spacing - 1 :: spacing]


class _Skeleton:
    """The trie of the splitter paths. Each node has an integer id, stored in the `joint` column."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self._splitters = splitters
        steps, self._bounds = _unpack_steps(
            pa.array([path for path, _ in splitters], pa.binary())
        )
        path_idx, depth = _step_positions(self._bounds)
        self._joints = _assign_node_ids(
            depth, depth >= common_prefix_lengths(steps, self._bounds)[path_idx]
        )

    def shards(self, batch: pa.RecordBatch) -> np.ndarray:
        keys = zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist())
        return np.array([bisect_left(self._splitters, key) for key in keys], np.int64)

    def last_path(self, shard: int) -> tuple[bytes, np.ndarray]:
        """Return a shard's upper-bound splitter path and its node ids; empty if out of range."""
        if not 0 <= shard < len(self._splitters):
            return b"", self._joints[:0]
        start, stop = self._bounds[shard : shard + 2]
        return self._splitters[shard][0], self._joints[start:stop]


def _sweep_shards(paths: DataFrame, skeleton: _Skeleton) -> DataFrame:
    get_skeleton = cache_per_worker(paths.sparkSession, lambda: skeleton)

    def build_nodes(table: pa.Table, group_starts: np.ndarray) -> pa.Table:
        shard_slices = spans(group_starts, len(table))
        return pa.concat_tables(
            _build_shard_nodes(table[shard], get_skeleton()) for shard in shard_slices
        )

    sharded = map_rows(
        paths,
        paths.columns,
        lambda batch: {"shard": get_skeleton().shards(batch)},
        shard=LongType(),
    )
    long_fields = dict.fromkeys(
        [*_NODE, "parent_conv_id", *_SUMS, "joint", "parent_joint"], LongType()
    )
    schema = schema_with(paths, [], **long_fields, ended=ArrayType(LongType()))
    return map_groups(
        sharded, ["shard"], build_nodes, schema, order=["path", "conv_id"]
    )


def _build_shard_nodes(table: pa.Table, skeleton: _Skeleton) -> pa.Table:
    """Build the nodes on one shard's sorted paths, with statistics aggregated over that shard.

    A path's contribution to a node depends only on the previous path, which for a shard's first
    path is a splitter. A skeleton node's statistics can therefore be summed across shards.
    """
    shard = table["shard"][0].as_py()
    conv_ids = np.asarray(table["conv_id"])
    prev_path, lower_skeleton_ids = skeleton.last_path(shard - 1)
    _, upper_skeleton_ids = skeleton.last_path(shard)
    shard_paths = table["path"].combine_chunks()
    steps, offsets = _unpack_steps(
        pa.concat_arrays([pa.array([prev_path], shard_paths.type), shard_paths])
    )
    prefix_lengths = common_prefix_lengths(steps, offsets)[1:]
    diverges_from_prev = prefix_lengths < np.diff(offsets)[:-1]
    steps = steps[offsets[1] :]
    offsets = offsets[1:] - offsets[1]

    path_idx, depth = _step_positions(offsets)
    is_new = depth >= prefix_lengths[path_idx]
    node_ids = _assign_node_ids(depth, is_new | (path_idx == 0))
    _, first_step = np.unique(node_ids, return_index=True)
    parent_ids = node_ids[first_step - 1]
    is_root = depth[first_step] == 0
    first_depth, more_children, more_leaves, more_chars = (
        np.asarray(table[name])[path_idx] for name in ("first_depth", *_BEYOND)
    )

    def sum_by_node(step_values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(first_step), np.int64)
        np.add.at(sums, node_ids, step_values.astype(np.int64))
        return sums

    min_conv_ids = conv_ids[path_idx[first_step]]
    np.minimum.at(min_conv_ids, node_ids, conv_ids[path_idx])
    saved_cumsum = sizes_to_offsets(steps["n_chars"] * ~is_new)
    skeleton_ids = np.full(len(first_step), -1)
    skeleton_ids[node_ids[: prefix_lengths[0]]] = lower_skeleton_ids[
        : prefix_lengths[0]
    ]
    skeleton_ids[node_ids[len(node_ids) - len(upper_skeleton_ids) :]] = (
        upper_skeleton_ids
    )
    end_node_ids = node_ids[offsets[1:] - 1]
    end_offsets = sizes_to_offsets(np.bincount(end_node_ids, minlength=len(first_step)))
    return pa.table(
        {
            "conv_id": min_conv_ids,
            "depth": (first_depth + depth)[first_step],
            "parent_conv_id": pa.array(min_conv_ids[parent_ids], mask=is_root),
            "n_convs": np.bincount(node_ids),
            "n_children": sum_by_node(
                np.where(np.roll(depth, -1) > 0, np.roll(is_new, -1), more_children)
            ),
            "n_leaves": sum_by_node(
                (is_new | diverges_from_prev[path_idx]) + more_leaves
            ),
            "saved_chars": sum_by_node(
                saved_cumsum[offsets[path_idx + 1]] - saved_cumsum[:-1] + more_chars
            ),
            "joint": pa.array(skeleton_ids, mask=skeleton_ids < 0),
            "parent_joint": pa.array(
                skeleton_ids[parent_ids], mask=is_root | (skeleton_ids[parent_ids] < 0)
            ),
            "ended": build_list_array(
                conv_ids[np.argsort(end_node_ids, kind="stable")], end_offsets
            ),
        }
    )


def _unpack_steps(paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_binary_array(paths)
    return data.view(STEP_DTYPE), offsets // STEP_DTYPE.itemsize


def _step_positions(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each step's path index and its depth within that path."""
    path_idx = offsets_to_segment_ids(offsets)
    return path_idx, np.arange(offsets[-1]) - offsets[path_idx]


def _assign_node_ids(depth: np.ndarray, is_new_node: np.ndarray) -> np.ndarray:
    """Assign each step of the sorted paths the id of the latest node created at its depth."""
    depth_order = np.argsort(depth, kind="stable")
    node_ids = np.empty(len(depth), np.int64)
    node_ids[depth_order] = np.cumsum(is_new_node[depth_order]) - 1
    return node_ids


def _digest_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's id chunks sequentially, since partial SHA-256 digests cannot be merged."""

    def hash_node(node_key: tuple[int, int], chunks: Iterator[dict]) -> dict:
        hasher = hashlib.sha256(next(chunks)["ids"])
        for chunk in chunks:
            hasher.update(b"," + chunk["ids"])
        return dict(zip(_NODE, node_key), ends_sha256=hasher.hexdigest())

    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    node_groups = groupby(chunks, lambda chunk: (chunk["conv_id"], chunk["depth"]))
    for records in batched((hash_node(*group) for group in node_groups), _ROWS_AT_ONCE):
        yield pa.RecordBatch.from_pylist(records)
