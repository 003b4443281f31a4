import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pytest import approx

from alphaloom.errors import SettingError
from alphaloom.llm import cross_polytope, embedding_dedup, queries
from alphaloom.llm.cross_polytope import (
    CrossPolytopes,
    hadamard_transform,
    probes_home_bucket,
    unit,
)
from alphaloom.llm.embedding_dedup import similar_vector_groups
from tests.llm import corpus
from tests.support import make_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(vectors: np.ndarray, threshold: float = 0.9) -> list[tuple]:
    adjacency = (unit(vectors) @ unit(vectors).T >= threshold) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = corpus.components(len(vectors), np.argwhere(adjacency).tolist())
    return list(zip(range(len(vectors)), adjacency.sum(axis=1).tolist(), component_ids))


def found(spark, vectors: np.ndarray, **kwargs) -> list[tuple]:
    vectors_df = make_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    return sorted(map(tuple, similar_vector_groups(vectors_df, **kwargs).collect()))


def make_vectors_at_cosine(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    vectors, noise = unit(vectors), rng.normal(size=vectors.shape)
    orthogonal = unit(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_fast_transform_matches_hadamard_matrix():
    expected = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)) == approx(np.array(expected))


@pytest.mark.parametrize(
    ("n_vectors", "dimension"), [(1_000, 20), (10**10, 64), (10**6, 200)]
)
def test_recall_at_threshold_holds_across_dataset_sizes(n_vectors, dimension):
    rng = np.random.default_rng(7)
    vectors = unit(rng.normal(size=(500, dimension)))
    lsh = CrossPolytopes.for_fill(vectors, n_vectors, 0.9, 1 / 32).for_recall(
        dimension, 0.9, 0.99
    )
    codes = lsh.codes(vectors)
    neighbor_codes = lsh.codes(make_vectors_at_cosine(rng, vectors, 0.9))
    assert (
        probes_home_bucket(codes, neighbor_codes)
        | probes_home_bucket(neighbor_codes, codes)
    ).any(axis=1).mean() >= 0.97
    assert probes_home_bucket(codes, neighbor_codes[::-1]).any(axis=1).mean() <= 0.02


@pytest.mark.parametrize("common", [0, 8, 12])
def test_random_collisions_are_near_target_bucket_occupancy(common):
    vectors = unit(
        np.random.default_rng(2).normal(size=(40_000, 64)) + common * np.eye(64)[0]
    )
    lsh = CrossPolytopes.for_fill(vectors[:1_000], len(vectors), 0.9, 50)
    home_buckets = replace(lsh, n_tables=12).codes(vectors)[..., 0] @ 128 ** np.arange(
        lsh.n_hashes
    )
    mean_collisions = [
        (np.unique_counts(bucket_ids).counts ** 2).sum() / len(bucket_ids) - 1
        for bucket_ids in home_buckets.T
    ]
    assert 10 < np.mean(mean_collisions) < 100


def test_rejects_unachievable_recall():
    with pytest.raises(SettingError, match="recall"):
        CrossPolytopes(1, 4).for_recall(64, 0.3, 0.9)


@pytest.mark.parametrize("dimension", [3, 64, 700])
def test_sketch_filter_keeps_similar_pairs_and_drops_dissimilar_pairs(dimension):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(2_000, dimension))
    vector_sets = (
        unit(vectors),
        make_vectors_at_cosine(rng, vectors, 0.9),
        make_vectors_at_cosine(rng, vectors, 0.75),
    )
    sketches = map(cross_polytope.sketches, vector_sets)
    base, similar, dissimilar = map(cross_polytope.sketched_directions, sketches)
    cutoff = cross_polytope.sketch_cutoff(dimension, 0.9, 1e-4)
    assert ((base * similar).sum(axis=1) >= cutoff).mean() >= 0.998
    assert ((base * dissimilar).sum(axis=1) >= cutoff).mean() <= 0.002


@pytest.mark.parametrize("common", [0, 12])
def test_query_finds_injected_pairs_and_shuffles_few_vectors(
    spark, tmp_path, monkeypatch, common
):
    rng = np.random.default_rng(4)
    vectors = unit(rng.normal(size=(4_000, 64)) + common * np.eye(64)[0])
    vectors = np.vstack([vectors, make_vectors_at_cosine(rng, vectors[:200], 0.9001)])
    vectors_df = make_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    shuffled_row_counts = corpus.track_grouped_row_counts(monkeypatch, embedding_dedup)
    rows = sorted(queries.similar_embeddings(spark, str(tmp_path)).collect())

    neighbor_counts, expected = (
        [row[1] for row in result] for result in (rows, brute_force_dedup(vectors))
    )
    assert (
        np.less_equal(neighbor_counts, expected).all()
        and sum(neighbor_counts) >= 0.99 * sum(expected) > 395
    )
    n_sketches, n_vectors = shuffled_row_counts
    assert n_sketches <= 16 * len(vectors) and n_vectors < n_sketches / 5


def test_matches_nearly_all_pairs_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(0)
    above, below = rng.normal(size=(2, 500, 64))
    vectors = [
        above,
        make_vectors_at_cosine(rng, above, 0.9001),
        below,
        make_vectors_at_cosine(rng, below, 0.8999),
    ]
    neighbor_counts = [n for _, n, _ in found(spark, np.vstack(vectors))]
    assert (
        sum(neighbor_counts[:1_000]) >= 990
        and max(neighbor_counts) == 1
        and not any(neighbor_counts[1_000:])
    )


def test_dense_clusters_match_brute_force_with_cliques_and_tiling(scattered):
    rng = np.random.default_rng(1)
    centroids = unit(rng.normal(size=(2, 64)))
    tight_cluster = centroids[0] + rng.normal(size=(200, 64)) * rng.uniform(
        0.002, 0.05, (200, 1)
    )
    loose_cluster = centroids[1] + rng.normal(0, 0.04, (80, 64))
    chain = [rng.normal(size=(1, 64))]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.93))
    vectors = rng.permutation(
        np.vstack(
            [
                tight_cluster,
                loose_cluster,
                *chain,
                tight_cluster[[0] * 50],
                loose_cluster[:5],
            ]
        )
    )
    assert found(
        scattered, vectors, recall=1 - 1e-7, slice_rows=16
    ) == brute_force_dedup(vectors)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1e300, 1.0]),
        (21, [1e-300, -0.0]),
    ]
    rows += [
        (22, [-1.0, 0.0]),
        (23, [1.0, 0.0, 0.0]),
        (None, [0.0, 5.0]),
        (24, [1.0] * 3_000),
    ]
    vectors_df = corpus.with_clashing_columns(make_df(spark, VECTORS_SCHEMA, rows))
    expected = [(vec_id, 0, vec_id) for vec_id in [*range(12), 22, 23, None, 24]]
    expected += [(vec_id, 3, 20) for vec_id in (20, 20, None, 21)]
    assert Counter(map(tuple, similar_vector_groups(vectors_df).collect())) == Counter(
        expected
    )


def test_empty_input_returns_no_groups(spark):
    assert similar_vector_groups(make_df(spark, VECTORS_SCHEMA, [])).collect() == []
