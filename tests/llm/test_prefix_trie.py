"""Compare the prefix trie with a tuple-based reference. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, size

from alphaloom.llm import prefix_trie as module
from alphaloom.llm.prefix_trie import build_prefix_trie
from alphaloom.llm.scratch import Scratch
from alphaloom.llm.turn_paths import STEP_DTYPE, build_turn_paths
from tests.llm import corpus
from tests.support import make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def build_conversation_paths(rows: list[tuple]) -> dict[int, tuple]:
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {
        conv_id: tuple(turn[2:] for turn in sorted(conv_turns))
        for conv_id, conv_turns in turns.items()
    }


def brute_force_trie(paths: dict[int, tuple]) -> Counter:
    ids_by_prefix = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    n_children = Counter(node[:-1] for node in ids_by_prefix if node)
    nodes = Counter()
    for node, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if paths[conv_id] == node
        )
        nodes[
            ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(ids),
            n_children[node],
            sum(not n_children[other] for other in subtree),
            sum(
                (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
                for other in subtree
                if other
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        ] += 1
    return nodes


def found(trie) -> Counter:
    return Counter(map(tuple, trie.with_ending_digests().collect()))


def make_branching_rows(n_conversations: int) -> list[tuple]:
    """Generate shuffled turns from a few distinct texts so that paths branch often.

    About a third of the conversations are identical.
    """
    rng = random.Random(3)
    rows = []
    for conv_id in rng.sample(range(-500, 5_000), n_conversations):
        texts = rng.choices(["hi", "hi", "é🙂", "", "bye"], k=rng.randint(1, 6))
        for turn, text in enumerate(["hi", "bye", "hi"] if conv_id % 3 == 0 else texts):
            rows.append((conv_id, turn, ["user", "assistant"][turn % 2], text))
    return rng.sample(rows, len(rows))


def test_matches_hand_computed_example(spark):
    rows = [
        (7, 0, "user", "abc"),
        (7, 1, "bot", "de"),
        (3, 0, "user", "abc"),
        (3, 1, "bot", "x"),
    ]
    rows += [(9, 0, "user", "abc"), (9, 1, "bot", "de"), (5, 0, "user", "abc")]
    trie = build_prefix_trie(
        make_df(spark, TURNS_SCHEMA, rows), make_df(spark, "conv_id long", [(1,), (7,)])
    )
    assert sorted(map(tuple, trie.nodes.collect())) == [
        (1, 0, None, 5, 1, 2, 11),
        (3, 1, 1, 4, 2, 2, 11),
        (3, 2, 3, 1, 0, 1, 0),
        (7, 2, 3, 2, 0, 1, 2),
    ]
    endings = trie.endings.select(explode("ended"), "conv_id", "depth").collect()
    assert sorted(map(tuple, endings)) == [
        (1, 1, 0),
        (3, 3, 2),
        (5, 3, 1),
        (7, 7, 2),
        (9, 7, 2),
    ]


@pytest.mark.parametrize("sizes", [(1, 100), (30, 100), (10**6, 100), (30, 1), (7, 3)])
def test_trie_is_independent_of_shard_and_segment_sizes(scattered, sizes):
    rows = make_branching_rows(400)
    trie = build_prefix_trie(
        make_df(scattered, TURNS_SCHEMA, rows).repartition(3), None, *sizes
    )
    assert found(trie) == brute_force_trie(build_conversation_paths(rows))


def test_long_conversation_is_split_into_bounded_segments(scattered):
    rows = [(1, turn // 2, "user", "ab"[turn % 3 == 0]) for turn in range(1_000)]
    with Scratch() as scratch:
        paths = build_turn_paths(
            make_df(scattered, TURNS_SCHEMA, rows), None, 64, scratch
        ).collect()
    segment_sizes = {
        row.first_depth: len(row.path) // STEP_DTYPE.itemsize - 1 for row in paths
    }
    assert segment_sizes == {
        start: min(64, 1_000 - start) for start in range(0, 1_000, 64)
    }


def test_duplicate_conversations_are_distributed_across_shards(spark):
    rows = [(conv_id, 0, "user", "hello") for conv_id in range(3_000)]
    trie = build_prefix_trie(make_df(spark, TURNS_SCHEMA, rows), shard_steps=100)
    assert trie.endings.agg(F.max(size("ended"))).first()[0] < 150
    assert found(trie) == brute_force_trie(build_conversation_paths(rows))


def test_skeleton_respects_max_steps(spark, monkeypatch):
    skeletons = []
    monkeypatch.setattr(module, "MAX_SKELETON_STEPS", 40)
    original_sweep = module._sweep_shards
    monkeypatch.setattr(
        module,
        "_sweep_shards",
        lambda *args: skeletons.append(args[1]) or original_sweep(*args),
    )
    rows = make_branching_rows(200) + [
        (10**12, turn, "user", "hi") for turn in range(300)
    ]
    trie = build_prefix_trie(make_df(spark, TURNS_SCHEMA, rows), shard_steps=5)
    assert found(trie) == brute_force_trie(build_conversation_paths(rows))
    assert sum(len(skeletons[0].last_path(shard)[1]) for shard in range(1_000)) <= 40


def test_edge_case_turns_match_brute_force(scattered):
    rows = [
        (n // 2, None, None, text) for n, text in enumerate(corpus.EDGE_CASE_TEXTS * 2)
    ]
    rows += [
        (20, 0, "ab", "c"),
        (21, 0, "a", "bc"),
        (22, 0, "", ""),
        (23, 5, None, None),
    ]
    rows += [(24, 1, "user", "b"), (24, 1, "user", "a"), (24, None, "user", "z")] * 2
    rows += [(25, n, "user", text) for n, text in enumerate("zzaab")]
    rows += [
        (conv_id, 0, "user", "é" * 10**6) for conv_id in (2**63 - 1, -(2**63), None)
    ]
    turns = corpus.with_clashing_columns(
        make_df(scattered, TURNS_SCHEMA, rows)
    ).withColumn("path", lit(1))
    assert found(build_prefix_trie(turns, shard_steps=7)) == brute_force_trie(
        build_conversation_paths(rows)
    )


def test_conversations_can_be_rebuilt_from_trie(spark):
    rows = make_branching_rows(60) + [(9_001, None, None, "b"), (9_001, None, "", "a")]
    rows += [
        (9_002 + n, turn, "user", "hi") for n in (0, 1) for turn in range(20_000 + n)
    ]
    turns = make_df(spark, TURNS_SCHEMA, rows)
    trie = build_prefix_trie(turns, shard_steps=500)
    nodes = {(row.conv_id, row.depth): row for row in trie.with_turns(turns).collect()}
    rebuilt = {}
    for conv_id, last_depth, terminal_ids in trie.endings.collect():
        path = []
        for depth in range(last_depth, 0, -1):
            path.append((nodes[conv_id, depth].role, nodes[conv_id, depth].text))
            conv_id = nodes[conv_id, depth].parent_conv_id
        rebuilt |= dict.fromkeys(terminal_ids, tuple(reversed(path)))
    assert rebuilt == build_conversation_paths(rows) and len(nodes) < 20_200


def test_empty_input_returns_no_nodes(spark):
    assert not found(build_prefix_trie(make_df(spark, TURNS_SCHEMA, [])))
