"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

A pivot table holds each fingerprint's Hamming distance to a set of reference fingerprints (pivots).
By the triangle inequality, the difference between two fingerprints' distances to any pivot is a
lower bound on their own distance. This prunes most pairs, and the rest are verified exactly.

A single table for the whole corpus would still be quadratic, so tables are built per bucket.
Buckets have bounded size and every near-duplicate pair shares at least one, so no link is missed.

A dense cluster of similar fingerprints cannot be split this way. However, most of its members link
to the few nearest its centroid, and members already connected need not be compared with each other.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import LongType

from alphaloom.errors import SettingError
from alphaloom.llm.arrays import (
    make_batched_udf,
    bounded_slices,
    sizes_to_offsets,
    flatten_binary_array,
    lower_ascii,
    offsets_to_segment_ids,
    ranges,
    split_on_whitespace,
)
from alphaloom.llm.components import union_components, with_component_leaders
from alphaloom.llm.rows import constant, row_key, text_bytes, unwrap_row, wrap_row
from alphaloom.llm.scratch import Scratch, store
from alphaloom.llm.tiles import bucket_slices, explode_to_tiles
from alphaloom.plans.batches import extended, map_groups, schema_with, spans
from alphaloom.plans.groups import union_by_name

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
N_PIVOTS = 32
BUCKET_ROWS = 2_048

_SHINGLES_AT_ONCE = 1 << 15
_TABLE_ROWS = 512
_MAX_OUTER_SLICES = 8
_EVERY_SIXTEENTH_BIT = np.uint64(0x0001000100010001)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs`.

    Fingerprints are linked if they differ in at most `max_distance` bits. A component's id is its
    smallest `doc_id`, and is null only if all its ids are null. Null, empty and blank texts have
    fingerprint zero and are linked like any other. Texts may be of any length, and duplicate rows
    are preserved. `bucket_rows` bounds memory per task and does not affect the result.
    """
    components_df = _assign_components(docs, shingle_words, max_distance, bucket_rows)
    return components_df.select(
        col("rank.key.id").alias("doc_id"),
        col("node").alias("fingerprint"),
        col("leader.key.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest `doc_id` in each of the `near_duplicate_groups`.

    Null ids sort last, ties are broken by a hash of the text, and exact duplicates are kept once.
    Texts are joined only against the keys of duplicate rows, so they are not shuffled at all when
    those keys are few enough to broadcast.
    """
    components_df = _assign_components(docs, shingle_words, max_distance, BUCKET_ROWS)
    is_leader = (col("rank") == col("leader")).alias("leads")
    key_counts_df = components_df.groupBy(
        col("rank.key").alias("key"), is_leader
    ).count()
    duplicate_keys_df = store(
        key_counts_df.filter(~col("leads") | (col("count") > 1)), "surplus-rows"
    )
    keyed_df = wrap_row(docs, key=row_key())
    deduplicated_df = keyed_df.join(duplicate_keys_df, "key", "left_anti")
    duplicate_leaders_df = duplicate_keys_df.filter("leads")
    if not duplicate_leaders_df.isEmpty():
        leader_copies_df = keyed_df.join(
            store(duplicate_leaders_df, "repeated-leaders"), "key", "left_semi"
        )
        deduplicated_df = deduplicated_df.unionByName(
            leader_copies_df.dropDuplicates(["key"])
        )
    return unwrap_row(deduplicated_df)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_rows: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance <= 12:
        raise SettingError(
            "shingle_words must be positive, and max_distance from 0 to 12"
        )
    fingerprint_udf = make_batched_udf(
        docs.sparkSession,
        lambda: partial(fingerprints, shingle_words=shingle_words),
        "long",
    )
    rank = struct(col("doc_id").isNull().alias("has_no_id"), row_key().alias("key"))
    fingerprints_df = docs.select(
        rank.alias("rank"), fingerprint_udf(text_bytes()).alias("node")
    )
    with Scratch() as scratch:
        fingerprints_df = scratch.store(fingerprints_df, "fingerprints")
        links_df = find_near_duplicate_links(
            fingerprints_df.select("node").distinct(),
            max_distance,
            bucket_rows,
            scratch,
        )
        return with_component_leaders(fingerprints_df, links_df)


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half of its shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count
    every time, and a text with fewer than `shingle_words` words forms a single shingle.
    """
    words, text_offsets = split_on_whitespace(lower_ascii(texts))
    data, word_offsets = flatten_binary_array(words)
    n_words = np.diff(text_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_ids = offsets_to_segment_ids(sizes_to_offsets(n_shingles))
    first_words = ranges(text_offsets[:-1], n_shingles)
    get_shingle = data.tobytes().__getitem__

    bit_counts = np.zeros((len(texts), 4, 16), np.int64)
    for batch_start in range(0, len(text_ids), _SHINGLES_AT_ONCE):
        batch = slice(batch_start, batch_start + _SHINGLES_AT_ONCE)
        end_words = np.minimum(
            first_words[batch] + shingle_words, text_offsets[text_ids[batch] + 1]
        )
        starts = word_offsets[first_words[batch]]
        stops = word_offsets[end_words] - 1
        shingles = map(get_shingle, map(slice, starts.tolist(), stops.tolist()))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        text_starts = np.flatnonzero(np.diff(text_ids[batch], prepend=-1))
        # Count four bits per addition, each in a 16-bit lane that a batch is too small to overflow.
        for bit in range(16):
            sums = np.add.reduceat(
                (hashes >> np.uint64(bit)) & _EVERY_SIXTEENTH_BIT, text_starts
            )
            bit_counts[text_ids[batch][text_starts], :, bit] += sums.view(
                "<u2"
            ).reshape(-1, 4)
    is_set = 2 * bit_counts.reshape(-1, 64) > n_shingles[:, None]
    return pa.array(np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel())


def find_near_duplicate_links(
    nodes_df: DataFrame, max_distance: int, bucket_rows: int, scratch: Scratch
) -> DataFrame:
    """Return (node, root) links with the same connected components as all near-duplicate pairs.

    Nodes are distinct fingerprints. When their bits are split into `max_distance` + 1 bands,
    near-duplicates match exactly in at least one band. An oversized bucket is tiled if few of its
    members lie outside its largest known component. Otherwise it is split recursively on the bits
    that still vary within it.
    """
    # Any larger bucket has at least one varying bit per band, which guarantees termination.
    bucket_rows = max(bucket_rows, 2**max_distance)
    # Spark does not constant-fold higher-order functions, so evaluate the initial masks just once.
    masks_expr = _split_bit_masks(lit(-1).cast("long"), max_distance + 1)
    band_masks = constant(
        nodes_df.sparkSession.range(1).select(masks_expr).first()[0], "array<long>"
    )
    pending_df = nodes_df.select(
        lit(0).alias("bucket"), "node", band_masks.alias("parts")
    )
    entry_dfs, link_dfs = [], []
    while True:
        entries_df = pending_df.select("bucket", "node", explode("parts").alias("part"))
        bucket = xxhash64("bucket", "part", col("node").bitwiseAND(col("part")))
        entries_df = scratch.store(
            entries_df.select(bucket.alias("bucket"), "node"), "buckets"
        )
        bucket_sizes_df = entries_df.groupBy("bucket").count()
        oversized_df = scratch.store(
            bucket_sizes_df.filter(col("count") > bucket_rows), "crowded-buckets"
        )
        if oversized_df.isEmpty():
            entry_dfs.append(entries_df)
            break
        entry_dfs.append(entries_df.join(oversized_df, "bucket", "left_anti"))
        members_df = scratch.store(entries_df.join(oversized_df, "bucket"), "crowds")
        members_df = _with_hub_roots(members_df, max_distance, bucket_rows, scratch)
        link_dfs.append(members_df.select("node", "root"))

        slices_df = scratch.store(
            bucket_slices(members_df, "root", bucket_rows), "slices"
        )
        needs_split = col("n_outer") > _MAX_OUTER_SLICES
        tiles_df = explode_to_tiles(
            members_df.join(slices_df.filter(~needs_split), "bucket"), col("root")
        )
        tile_id = xxhash64("bucket", "low", "high")
        is_query = col("slice") == col("low")
        entry_dfs.append(
            tiles_df.select(tile_id.alias("bucket"), "node", is_query.alias("asks"))
        )
        if slices_df.filter(needs_split).isEmpty():
            break
        varying_bits = bit_or("node").bitwiseXOR(bit_and("node")).alias("varying")
        to_split_df = (
            members_df.groupBy("bucket")
            .agg(varying_bits)
            .join(slices_df.filter(needs_split), "bucket")
        )
        to_split_df = to_split_df.withColumn(
            "parts", _split_bit_masks(col("varying"), max_distance + 1)
        )
        pending_df = members_df.join(
            scratch.store(to_split_df, "loose-buckets"), "bucket"
        )

    query_default = {"asks": coalesce("asks", lit(True)) if link_dfs else lit(True)}
    entries_df = union_by_name(entry_dfs).withColumns(query_default)
    schema = schema_with(entries_df, ["node"], root=LongType())
    link_dfs.append(
        map_groups(
            entries_df, ["bucket"], partial(_find_spanning_links, max_distance), schema
        )
    )
    endpoints = [
        greatest("node", "root").alias("node"),
        least("node", "root").alias("root"),
    ]
    return union_by_name(link_dfs).filter(col("node") != col("root")).select(endpoints)


def _with_hub_roots(
    members_df: DataFrame, max_distance: int, bucket_rows: int, scratch: Scratch
) -> DataFrame:
    """Return `bucket`, `node` and `root`, the smallest hub node connected to each bucket member.

    A bucket's hubs are the members nearest to its centroid (bitwise majority), and are replicated
    to each of its slices. A node that is not connected to any hub is its own root.
    """
    majority_bits = (
        f"shiftleft(bigint(2 * sum(getbit(node, {n})) > count(*)), {n})"
        for n in range(64)
    )
    centroids_df = members_df.groupBy("bucket").agg(
        expr(" | ".join(majority_bits)).alias("centre")
    )
    distance = bit_count(col("node").bitwiseXOR(col("centre")))
    distance_rank = row_number().over(
        Window.partitionBy("bucket").orderBy(distance, xxhash64("node"))
    )
    hubs_df = members_df.join(
        scratch.store(centroids_df, "centres"), "bucket"
    ).withColumn("place", distance_rank)
    hubs_df = hubs_df.filter(col("place") <= min(_TABLE_ROWS, bucket_rows // 4 + 1))
    hubs_df = hubs_df.select(members_df.columns)

    def find_roots(batch: pa.Table, slice_starts: np.ndarray) -> pa.Table:
        nodes = np.asarray(batch["node"])
        is_query = np.asarray(batch["asks"])
        slices = spans(slice_starts, len(batch))
        roots = np.concatenate(
            [
                _find_component_roots(nodes[span], is_query[span], max_distance)
                for span in slices
            ]
        )
        return extended(batch.select(["bucket", "node"]), root=roots).filter(~is_query)

    n_slices = ceil(col("count") / bucket_rows)
    hub_columns = {"slice": explode(sequence(lit(0), n_slices - 1)), "asks": lit(True)}
    member_columns = {"slice": pmod(xxhash64("node"), n_slices), "asks": lit(False)}
    sliced_df = hubs_df.withColumns(hub_columns).unionByName(
        members_df.withColumns(member_columns)
    )
    schema = schema_with(members_df, ["bucket", "node"], root=LongType())
    return scratch.store(
        map_groups(sliced_df, ["bucket", "slice"], find_roots, schema), "hub-roots"
    )


def _split_bit_masks(bits: Column, n_bands: int) -> Column:
    """Distribute the set bits of `bits` round-robin across `n_bands` masks."""
    single_bits = expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(single_bits, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(set_bits, lambda _, i: i % n_bands == band)
        return aggregate(
            band_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(n_bands - 1)), build_mask)


def _find_spanning_links(
    max_distance: int, entries: pa.Table, bucket_rows: np.ndarray
) -> pa.Table:
    """Return a spanning forest of the near-duplicate components, with fewer links than entries.

    `bucket_rows` holds each bucket's start offset. Small buckets share a pivot table, which is safe
    because a near-duplicate pair from two different buckets is still a valid link.
    """
    nodes = np.asarray(entries["node"])
    is_query = np.asarray(entries["asks"])
    offsets = np.append(bucket_rows, len(nodes))
    roots = np.empty_like(nodes)
    for buckets in bounded_slices(np.diff(offsets), _TABLE_ROWS):
        batch = slice(offsets[buckets.start], offsets[buckets.stop])
        roots[batch] = _find_component_roots(
            nodes[batch], is_query[batch], max_distance
        )
    return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)


def _find_component_roots(
    nodes: np.ndarray, asks: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the smallest query node connected to each node, or the node itself if there is none.

    `asks` marks the query nodes. Only pairs that include a query node are compared.
    """
    order = np.lexsort((nodes, ~asks))
    simhashes = nodes[order]
    roots = np.arange(len(nodes))
    for left, right in iter_pivot_candidates(
        simhashes, max_distance, np.count_nonzero(asks)
    ):
        is_match = hamming_distance(simhashes[left], simhashes[right]) <= max_distance
        roots = union_components(roots, left[is_match], right[is_match])
    return simhashes[roots[np.argsort(order)]]


def iter_pivot_candidates(
    simhashes: np.ndarray, max_distance: int, n_queries: int | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs whose distances to every pivot differ by at most `max_distance`.

    If `n_queries` is given, only pairs whose smaller index is below it are yielded.

    For each pivot and distance, a bitmap marks the fingerprints whose distance to that pivot is
    within range. A fingerprint's candidates are the intersection of its bitmaps.
    """
    pivots = np.random.default_rng(HASH_SEED).integers(-(2**63), 2**63, N_PIVOTS)
    pivot_distances = hamming_distance(pivots[:, None], simhashes).astype(np.int8)
    differences = pivot_distances[:, None, :] - np.arange(65, dtype=np.int8)[:, None]
    bitmaps = np.packbits(np.abs(differences) <= max_distance, axis=2)
    query_distances = pivot_distances[:, :n_queries]
    for start in range(0, query_distances.shape[1], _TABLE_ROWS):
        query_bitmaps = bitmaps[
            np.arange(N_PIVOTS)[:, None],
            query_distances[:, start : start + _TABLE_ROWS],
        ]
        is_candidate = np.unpackbits(np.bitwise_and.reduce(query_bitmaps), axis=1).view(
            bool
        )
        left, right = np.divmod(np.flatnonzero(is_candidate), is_candidate.shape[1])
        is_ordered = start + left < right
        yield start + left[is_ordered], right[is_ordered]


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
