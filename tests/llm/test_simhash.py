import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from alphaloom.llm import simhash
from alphaloom.llm.components import with_component_leaders
from alphaloom.llm.scratch import Scratch
from alphaloom.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    iter_pivot_candidates,
)
from tests.llm import corpus
from tests.support import make_df


def reference_fingerprint(text: str | None, shingle_words: int = 4) -> int:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(1, len(words) - shingle_words + 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force(
    rows: list[tuple], shingle_words: int = 4, max_distance: int = 4
) -> Counter:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = [reference_fingerprint(text, shingle_words) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    leaders = corpus.components(len(rows), edges)
    ids = [doc_id for doc_id, _ in rows]
    return Counter(zip(ids, fingerprints, (ids[leader] for leader in leaders)))


def found(groups_df) -> Counter:
    return Counter(
        (doc_id, fingerprint % 2**64, leader)
        for doc_id, fingerprint, leader in groups_df.collect()
    )


def make_near_duplicate_chain(seed: int, n_copies: int) -> list[str]:
    """Generate texts by successive one-word edits, so the ends only match transitively."""
    rng = random.Random(seed)
    words = corpus.generate_prose(seed, 400).split()
    texts = []
    for i in range(n_copies):
        words[rng.randrange(len(words))] = f"edit{i}"
        texts.append(" ".join(words))
    return texts


def test_edge_case_rows_match_brute_force(spark):
    uppercase_text = (
        corpus.generate_prose(1, 80).encode().upper().decode().replace(" ", " \t")
    )
    rows = corpus.make_edge_case_rows(40_000) + list(
        enumerate([uppercase_text, *make_near_duplicate_chain(6, 20)], 100)
    )
    docs = corpus.with_clashing_columns(corpus.documents(spark, rows))
    assert found(near_duplicate_groups(docs)) == brute_force(rows)


@pytest.mark.parametrize(("shingle_words", "max_distance"), [(4, 4), (3, 3)])
def test_splitting_oversized_buckets_preserves_groups(
    scattered, shingle_words, max_distance
):
    base_text = corpus.generate_prose(9, 150)
    texts = [
        *make_near_duplicate_chain(7, 150),
        *(f"{base_text} and {i} more" for i in range(250)),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -200))
    docs = corpus.documents(scattered, rows)
    groups_df = near_duplicate_groups(docs, shingle_words, max_distance, bucket_rows=24)
    expected = brute_force(rows, shingle_words, max_distance)
    assert found(groups_df) == expected
    assert 2 < len({leader for _, _, leader in expected}) < 200


def make_clustered_fingerprints(n_fingerprints: int, mean_flips: float) -> np.ndarray:
    rng = np.random.default_rng(5)
    flip_masks = np.packbits(
        rng.random((2 * n_fingerprints, 64)) < mean_flips / 64, axis=1
    ).view(np.int64)
    return np.sort(
        rng.permutation(np.unique(flip_masks))[:n_fingerprints] ^ -0x1234_5678_9ABC_DEF0
    )


def flood_fill_components(fingerprints: np.ndarray) -> list[int]:
    """Label components by flood fill, comparing each visited fingerprint to all unvisited ones."""
    bits = fingerprints.view(np.uint64)
    leaders = np.arange(len(fingerprints))
    unvisited, unvisited_bits = leaders.copy(), bits
    while len(unvisited):
        component = [unvisited[0]]
        for node in component:
            if (
                is_neighbor := np.bitwise_count(unvisited_bits ^ bits[node]) <= 4
            ).any():
                component += unvisited[is_neighbor].tolist()
                unvisited = unvisited[~is_neighbor]
                unvisited_bits = unvisited_bits[~is_neighbor]
        leaders[component] = component[0]
    return leaders.tolist()


@pytest.mark.parametrize(
    ("n_prints", "mean_flips", "bucket_rows", "entries_each"),
    [(100_000, 4, 2_048, 20), (6_000, 9, 32, 30)],
)
def test_dense_cluster_has_bounded_fan_out_and_correct_components(
    spark, monkeypatch, n_prints, mean_flips, bucket_rows, entries_each
):
    fingerprints = make_clustered_fingerprints(n_prints, mean_flips)
    row_counts = corpus.track_grouped_row_counts(monkeypatch, simhash)
    with Scratch() as scratch:
        nodes_df = spark.createDataFrame(pa.table({"node": fingerprints}))
        edges = simhash.find_near_duplicate_links(
            nodes_df, 4, bucket_rows, scratch
        ).toArrow()
    edge_indices = np.searchsorted(
        fingerprints, [edges["node"], edges["root"]]
    ).T.tolist()
    assert corpus.components(n_prints, edge_indices) == flood_fill_components(
        fingerprints
    )
    assert sum(row_counts) <= entries_each * n_prints


def test_pivot_filter_has_full_recall_and_few_false_positives():
    rng = np.random.default_rng(1)
    originals = rng.integers(-(2**63), 2**63, 600)
    flip_masks = [
        np.bitwise_or.reduce(1 << rng.choice(64, 4, replace=False)) for _ in originals
    ]
    batches = iter_pivot_candidates(
        np.concatenate([originals, originals ^ flip_masks]), 4
    )
    candidates = {
        pair for left, right in batches for pair in zip(left.tolist(), right.tolist())
    }
    assert {(i, i + 600) for i in range(600)} <= candidates
    assert len(candidates) < 610


@pytest.mark.parametrize("session_name", ["spark", "scattered"])
def test_dedup_keeps_exactly_one_row_per_group(request, session_name):
    spark = request.getfixturevalue(session_name)
    text_a, text_b, text_c = (corpus.generate_prose(seed, 300) for seed in range(3))
    rows = [
        (5, text_a),
        (3, f" {text_a}"),
        (3, f" {text_a}"),
        (None, text_a),
        (3, text_b),
    ]
    rows += [(None, text_c), (None, text_c), (9, None), (8, "")]
    docs = corpus.with_clashing_columns(corpus.documents(spark, rows))
    deduped_rows = drop_near_duplicates(docs).collect()
    expected = [(3, f" {text_a}"), (3, text_b), (None, text_c), (8, "")]
    assert Counter((row.doc_id, row.text) for row in deduped_rows) == Counter(expected)
    corpus.assert_conflicting_columns_preserved(deduped_rows)


@pytest.mark.parametrize(
    ("session_name", "n_shuffles"), [("spark", 0), ("scattered", 2)]
)
def test_dedup_shuffles_at_most_the_two_join_inputs(request, session_name, n_shuffles):
    text = corpus.generate_prose(0, 300)
    rows = [(1, text), (2, f" {text}"), (3, corpus.generate_prose(1, 300))]
    deduped_df = drop_near_duplicates(
        corpus.documents(request.getfixturevalue(session_name), rows)
    )
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == n_shuffles
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3]


def test_connected_components_handle_path_and_star_graphs_across_partitions(scattered):
    node_ids = random.Random(0).sample(range(600), 600)
    edges = [
        *zip(node_ids[:299], node_ids[1:300]),
        *((999, node) for node in node_ids[300:590]),
    ]
    edges_df = make_df(
        scattered, "node long, root long", [sorted(edge)[::-1] for edge in edges * 2]
    )
    nodes_df = make_df(
        scattered, "node long, rank long", [(node, node) for node in range(1000)]
    )
    leaders = {
        row.node: row.leader
        for row in with_component_leaders(nodes_df, edges_df).collect()
    }
    assert leaders == dict(enumerate(corpus.components(1000, edges)))


def test_empty_input_returns_no_groups(no_documents):
    assert near_duplicate_groups(no_documents).collect() == []
