"""Near-duplicate embedding detection: cross-polytope LSH candidates, verified by exact cosine.

Each bucket probe carries an id and a short sketch instead of the vector. Only probes whose sketch
is similar to another in the same bucket are joined back to their vectors and compared exactly.

Pairs are never shuffled. Each pair is counted in the first bucket where it collides, and a task
emits only each vector's link count and one edge towards its component root.

Skew is handled in three steps. Identical vectors are deduplicated into one point. Points within
half the threshold angle of a dense cluster's centre form a clique, whose pairs are all linked by
the triangle inequality. The rest of an oversized bucket is split into tiles of bounded size.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exists,
    first,
    forall,
    inline,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from alphaloom.errors import SettingError
from alphaloom.llm.arrays import (
    make_batched_udf,
    sizes_to_offsets,
    flatten_binary_array,
    get_offsets,
)
from alphaloom.llm.components import union_components, with_component_leaders
from alphaloom.llm.cross_polytope import (
    CrossPolytopes,
    probes_home_bucket,
    sketch_cutoff,
    sketched_directions,
    sketches,
    unit,
)
from alphaloom.llm.rows import constant
from alphaloom.llm.scratch import Scratch
from alphaloom.llm.tiles import bucket_slices, explode_to_tiles
from alphaloom.plans.batches import map_groups, schema_with, to_matrix, to_vectors
from alphaloom.plans.sizing import can_broadcast

THRESHOLD = 0.9
RECALL = 0.999
SLICE_ROWS = 8_192

_MAX_CLIQUES = 1_024
_MIN_CLIQUE_ROWS = 64
_SAMPLE_ROWS = 1_024
_VALUES_AT_ONCE = 1 << 17
_PAIRS_AT_ONCE = 1 << 19

# Fraction of the false-negative budget given to the sketch filter. The LSH tables get the rest.
_SKETCH_LOSS = 0.1

_PROBES = "array<struct<table int, is_home boolean, places array<int>>>"
_TILE = ["dimension", "table", "low", "high", "bucket"]


def similar_vector_groups(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns only `vec_id`, `n_links` and `component_id` (the component's minimum id) for each row.

    Two rows are linked if their `embedding`s have a cosine similarity of at least `threshold`. A
    pair exactly at the threshold is found with probability `recall`, more similar pairs with higher
    probability, and identical vectors always. An unattainable recall raises `SettingError`.
    Duplicate rows are linked like any other identical vectors, and null ids rank last.

    Vectors that are null, empty or all zeros, or that contain a null or non-finite value, are never
    linked. Neither are vectors of different dimensions. `slice_rows` bounds memory use per task.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise SettingError("threshold must lie in (0, 1], and recall in (0, 1)")
    digest_udf = make_batched_udf(
        embeddings.sparkSession, lambda: _hash_vectors, "binary", _VALUES_AT_ONCE
    )
    vector = _valid_vector_or_empty(col("embedding")).alias("vector")
    vectors_df = embeddings.select(col("vec_id").alias("rank"), vector)
    with Scratch() as scratch:
        vectors_df = scratch.store(
            vectors_df.withColumn("digest", digest_udf("vector")), "vectors"
        )
        points = (
            vectors_df.dropna(subset="digest")
            .groupBy("digest")
            .agg(first("vector").alias("vector"), count("*").alias("copies"))
        )
        points = scratch.store(
            points.withColumn("node", monotonically_increasing_id()), "points"
        )
        search = _Search.fitted_to(points, threshold, recall, slice_rows)
        points = scratch.store(search.with_codes(points), "coded-points")
        points = search.with_cliques(points, scratch)
        matches = search.matches(points, scratch).unionByName(_clique_matches(points))
        matches = scratch.store(matches, "matches")

        match_counts = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        n_links = coalesce("n_links", lit(0)) + col("copies") - 1
        link_counts = points.join(match_counts, "node", "left").withColumn(
            "n_links", n_links
        )
        link_counts = scratch.store(
            link_counts.select("digest", "node", "n_links"), "link-counts"
        )
        edges = matches.filter(col("root") < col("node")).select("node", "root")
        components = with_component_leaders(
            vectors_df.join(link_counts, "digest", "left").drop("digest", "vector"),
            edges,
        )
    return components.select(
        col("rank").alias("vec_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        col("leader").alias("component_id"),
    )


def _valid_vector_or_empty(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite & exists(vector, lambda x: x != 0), vector).otherwise(array())


def _hash_vectors(vectors: pa.Array) -> pa.Array:
    """Return a content hash for each vector, or null if the vector is empty."""
    values, offsets = _flatten_vectors(vectors)
    digests = (
        (
            hashlib.blake2b(values[start:stop], digest_size=16).digest()
            if start < stop
            else None
        )
        for start, stop in pairwise(offsets.tolist())
    )
    return pa.array(digests, pa.binary())


def _flatten_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return np.asarray(vectors.flatten()), sizes_to_offsets(
        np.diff(get_offsets(vectors))
    )


def _clique_matches(points: DataFrame) -> DataFrame:
    """Link each clique member to all the others. At most `_MAX_CLIQUES` cliques are broadcast."""
    members = points.dropna(subset="clique")
    cliques = members.groupBy("clique").agg(
        F.sum("copies").alias("n"), F.min("node").alias("root")
    )
    n_links = (col("n") - col("copies")).alias("n_links")
    return members.join(broadcast(cliques), "clique").select("node", "root", n_links)


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct vector dimension."""
    dimensions = np.diff(get_offsets(vectors))
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield indices, unit(to_matrix(vectors.take(indices)))


@dataclass(frozen=True)
class _Search:
    hashing: CrossPolytopes
    threshold: float
    sketch_threshold: float
    slice_rows: int

    @classmethod
    def fitted_to(
        cls, points: DataFrame, threshold: float, recall: float, slice_rows: int
    ) -> "_Search":
        """Tune the LSH parameters on a bounded sample so that most buckets fit in one slice.

        The recall guarantee does not depend on the sample.
        """
        size = F.size("vector")
        n_points, modal_dim, max_dim = points.agg(
            count("*"), mode(size, True), F.max(size)
        ).first()
        table = CrossPolytopes(1, 1)
        stride = lit(max(1, n_points // _SAMPLE_ROWS))
        sampled_df = points.filter(
            (size == modal_dim) & (pmod(xxhash64("digest"), stride) == 0)
        )
        if (
            sample := sampled_df.select("vector")
            .limit(4 * _SAMPLE_ROWS)
            .toArrow()["vector"]
        ):
            table = CrossPolytopes.for_fill(
                to_matrix(sample), n_points, threshold, slice_rows / 4
            )
        dimension = max_dim or 1
        miss_rate = _SKETCH_LOSS * (1 - recall)
        hashing = table.for_recall(dimension, threshold, recall + miss_rate)
        return cls(
            hashing,
            threshold,
            sketch_cutoff(dimension, threshold, miss_rate),
            slice_rows,
        )

    def with_codes(self, points: DataFrame) -> DataFrame:
        schema = "codes array<int>, sketch binary"
        codes_udf = make_batched_udf(
            points.sparkSession, lambda: self._codes, schema, _VALUES_AT_ONCE
        )
        return points.withColumn("coded", codes_udf("vector")).select(
            *points.columns, "coded.*"
        )

    def _codes(self, vectors: pa.Array) -> pa.Array:
        codes = np.empty(
            (len(vectors), self.hashing.n_tables, self.hashing.n_hashes, 2), np.int32
        )
        sketch_bytes = np.empty(len(vectors), object)
        for indices, directions in _group_by_dimension(vectors):
            codes[indices] = self.hashing.codes(directions)
            sketch_bytes[indices] = [
                sketch.tobytes() for sketch in sketches(directions)
            ]
        fields = [to_vectors(codes), pa.array(sketch_bytes, pa.binary())]
        return pa.StructArray.from_arrays(fields, ["codes", "sketch"])

    def with_cliques(self, points: DataFrame, scratch: Scratch) -> DataFrame:
        """Add a `clique` column, set for points near the centre of a dense cluster.

        A centre is one point from a large group that shares its home buckets in two tables. This is
        only an optimization: all pairs outside a clique are still handled by the tiles.
        """
        home_indices = [
            probe["places"] for probe in self.hashing.probes() if probe["is_home"]
        ]
        home_key = array(
            *(col("codes")[i] for indices in home_indices[:2] for i in indices)
        )
        dense_clusters = (
            points.groupBy(home_key.alias("home"))
            .agg(count("*").alias("n"), F.min("node").alias("node"))
            .filter(col("n") > min(_MIN_CLIQUE_ROWS, self.slice_rows // 4))
            .orderBy(desc("n"), "home")
            .limit(_MAX_CLIQUES)
        )
        centres = (
            points.join(broadcast(dense_clusters), "node")
            .select("n", "vector")
            .toArrow()
        )
        if not centres:
            return points.withColumn("clique", lit(None).cast("int"))
        centres = centres.sort_by([("n", "descending")])["vector"].combine_chunks()
        assign_cliques = partial(self._cliques, centres=centres)
        clique_udf = make_batched_udf(
            points.sparkSession, lambda: assign_cliques, "int", _VALUES_AT_ONCE
        )
        return scratch.store(
            points.withColumn("clique", clique_udf("vector")), "clique-points"
        )

    def _cliques(self, vectors: pa.Array, centres: pa.Array) -> pa.Array:
        half_angle_cosine = math.sqrt((1 + self.threshold) / 2) + 1e-12
        cliques = np.full(len(vectors), -1, np.int32)
        for centre_ids, centre_directions in _group_by_dimension(centres):
            for indices, directions in _group_by_dimension(vectors):
                if directions.shape[1] == centre_directions.shape[1]:
                    is_near = directions @ centre_directions.T >= half_angle_cosine
                    cliques[indices] = np.where(
                        is_near.any(1), centre_ids[is_near.argmax(1)], -1
                    )
        return pa.array(cliques, mask=cliques < 0)

    def matches(self, points: DataFrame, scratch: Scratch) -> DataFrame:
        """Return (node, root, n_links) rows for pairs outside cliques. A node may have several."""
        probes = self._visits(points, scratch)
        candidates = map_groups(
            probes, _TILE, self._screen, probes.drop("sketch").schema
        )
        vectors = points.select("node", "vector", "codes", "copies")
        candidate_vectors = scratch.store(candidates, "close-visits").join(
            vectors, "node"
        )
        schema = schema_with(points, ["node"], root=LongType(), n_links=LongType())
        return map_groups(candidate_vectors, _TILE, self._verify, schema)

    def _visits(self, points: DataFrame, scratch: Scratch) -> DataFrame:
        """Explode each point's sketch into one row per probed bucket and tile it belongs to."""
        vertices = [
            col("codes")[col("places")[h]] for h in range(self.hashing.n_hashes)
        ]
        probes = points.select(
            "*", inline(constant(self.hashing.probes(), _PROBES))
        ).select(
            *("node", "clique", "sketch", "table", "is_home"),
            F.size("vector").alias("dimension"),
            xxhash64("table", *vertices).alias("bucket"),
        )
        skewed_buckets = bucket_slices(probes, "clique", self.slice_rows)
        skewed_buckets = scratch.store(
            skewed_buckets.filter(col("n_rows") > self.slice_rows), "slices"
        )
        if not (n_skewed := skewed_buckets.count()):
            return probes.withColumns(dict.fromkeys(["slice", "low", "high"], lit(0)))
        if can_broadcast(points.sparkSession, n_skewed * len(skewed_buckets.columns)):
            skewed_buckets = broadcast(skewed_buckets)
        sliced = probes.join(skewed_buckets, "bucket", "left").fillna(
            {"n_inner": 0, "n_outer": 1}
        )
        return explode_to_tiles(sliced, col("clique"))

    def _screen(self, probes: pa.Table, tile_starts: np.ndarray) -> pa.Table:
        """Keep only the probes that are in at least one pair of similar sketches."""
        flat_sketches = flatten_binary_array(probes["sketch"].combine_chunks())
        is_candidate = np.zeros(len(probes), bool)
        for pairs in _iter_similar_pairs(
            probes,
            tile_starts,
            flat_sketches,
            sketched_directions,
            self.sketch_threshold,
        ):
            is_candidate[pairs] = True
        return probes.drop_columns("sketch").filter(is_candidate)

    def _verify(self, probes: pa.Table, tile_starts: np.ndarray) -> pa.Table:
        unique_nodes, node = np.unique(probes["node"], return_inverse=True)
        copies = np.asarray(probes["copies"])
        table = np.asarray(probes["table"])
        codes = to_matrix(probes["codes"]).reshape(
            len(probes), self.hashing.n_tables, -1, 2
        )
        flat_vectors = _flatten_vectors(probes["vector"].combine_chunks())

        roots = np.arange(len(unique_nodes))
        n_links = np.zeros(len(unique_nodes), np.int64)
        for pairs in _iter_similar_pairs(
            probes, tile_starts, flat_vectors, unit, self.threshold
        ):
            pairs = _filter_first_collisions(pairs, codes, table, node)
            np.add.at(n_links, node[pairs], copies[pairs[::-1]])
            roots = union_components(roots, *node[pairs])
        matches = pa.table(
            {"node": unique_nodes, "root": unique_nodes[roots], "n_links": n_links}
        )
        return matches.filter(n_links > 0)


def _iter_similar_pairs(
    probes: pa.Table,
    tile_starts: np.ndarray,
    flat_vectors: tuple[np.ndarray, np.ndarray],
    to_directions: Callable[[np.ndarray], np.ndarray],
    min_cosine: float,
) -> Iterator[np.ndarray]:
    """Yield bounded batches of (query, home) row index pairs that reach `min_cosine` in each tile.

    `flat_vectors` holds the probes' flattened values and their offsets. Pairs within a clique are
    excluded, as are pairs within a slice unless the tile consists of that slice alone.
    """
    values, offsets = flat_vectors
    is_home = np.asarray(probes["is_home"])
    sentinel_ids = -1 - np.arange(len(probes))
    clique_ids = np.where(
        probes["clique"].is_valid(), probes["clique"].fill_null(0), sentinel_ids
    )
    slice_ids = np.where(
        np.asarray(probes["low"]) < np.asarray(probes["high"]),
        probes["slice"],
        sentinel_ids,
    )
    batch, n_pairs = [], 0
    for start, stop in pairwise([*tile_starts.tolist(), len(probes)]):
        directions = to_directions(
            values[offsets[start] : offsets[stop]].reshape(stop - start, -1)
        )
        home_rows = np.flatnonzero(is_home[start:stop])
        home_directions = directions[home_rows].T
        block_size = _PAIRS_AT_ONCE // max(len(home_rows), 1) + 1
        for block_start in range(0, stop - start, block_size):
            hits = np.flatnonzero(
                directions[block_start : block_start + block_size] @ home_directions
                >= min_cosine
            )
            query_idx, home_idx = np.divmod(hits, len(home_rows))
            pairs = start + np.stack([block_start + query_idx, home_rows[home_idx]])
            batch.append(
                pairs[
                    :,
                    np.not_equal(*clique_ids[pairs]) & np.not_equal(*slice_ids[pairs]),
                ]
            )
            n_pairs += batch[-1].shape[1]
            if n_pairs >= _PAIRS_AT_ONCE:
                yield np.hstack(batch)
                batch, n_pairs = [], 0
    if batch:
        yield np.hstack(batch)


def _filter_first_collisions(
    pairs: np.ndarray, codes: np.ndarray, table: np.ndarray, node: np.ndarray
) -> np.ndarray:
    """Deduplicate pairs by dropping those that already collided in an earlier table.

    If both nodes probe each other's home bucket, only the smaller node's probe is kept.
    """
    for earlier_table in range(codes.shape[1]):
        left, right = codes[pairs, earlier_table]
        has_collided = probes_home_bucket(left, right) | probes_home_bucket(right, left)
        pairs = pairs[:, ~has_collided | (table[pairs[0]] <= earlier_table)]
    left, right = codes[pairs, table[pairs]]
    return pairs[
        :,
        probes_home_bucket(left, right)
        & (np.less(*node[pairs]) | ~probes_home_bucket(right, left)),
    ]
