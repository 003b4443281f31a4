import random
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from alphaloom.llm.sharding import assign_shards, write_shards
from tests.llm import corpus
from tests.support import make_df

ROWS = "doc_id long, text string, weight long"


def min_max_shard_size(sizes: list[int], n_shards: int) -> int:
    """Minimize the largest shard size over all contiguous partitions by dynamic programming."""
    prefix_sums = [0, *accumulate(sizes)]
    best = prefix_sums
    for _ in range(n_shards - 1):
        best = [
            min(max(best[i], total - prefix_sums[i]) for i in range(n + 1))
            for n, total in enumerate(prefix_sums)
        ]
    return best[-1]


def run_sharding(spark, rows: list[tuple], n_shards: int) -> list:
    df = corpus.with_clashing_columns(make_df(spark, ROWS, rows)).withColumn(
        "shard", lit("old")
    )
    return assign_shards(
        df, n_shards, col("weight"), col("text"), col("doc_id")
    ).collect()


def assert_minimax(result: list, rows: list[tuple], n_shards: int) -> Counter:
    assert Counter(row[:3] for row in result) == Counter(rows)
    sorted_rows = sorted(result, key=lambda row: (row.shard, row.slot))
    keys = [
        (row.text is not None, row.text or "", row.doc_id or 0) for row in sorted_rows
    ]
    assert keys == sorted(keys)
    group_sizes = Counter()
    shard_sizes = Counter()
    slots = defaultdict(list)
    for row in sorted_rows:
        group_sizes[row.text] += max(row.weight or 1, 1)
        shard_sizes[row.shard] += max(row.weight or 1, 1)
        slots[row.shard].append(row.slot)
    assert len({(row.text, row.shard) for row in result}) == len(group_sizes)
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )
    assert set(slots) <= set(range(n_shards)) and len(slots) == min(
        n_shards, len(group_sizes)
    )
    assert max(shard_sizes.values()) == min_max_shard_size(
        list(group_sizes.values()), n_shards
    )
    return shard_sizes


@pytest.mark.parametrize("n_shards", [1, 3, 8])
def test_minimizes_largest_shard_size(scattered, n_shards):
    rng = random.Random(n_shards)
    rows = [
        (i, f"{rng.randrange(900):03d}", int(rng.paretovariate(1.5) * 20))
        for i in range(1500)
    ]
    result = run_sharding(scattered, rows, n_shards)
    assert_minimax(result, rows, n_shards)
    corpus.assert_conflicting_columns_preserved(result)


def test_hot_key_stays_in_one_shard_and_other_shards_are_balanced(scattered):
    rows = [(i, f"{i:03d}", 10) for i in range(700)]
    rows += [(i, "299 hot", 10) for i in range(700, 1_400)]
    sizes = assert_minimax(run_sharding(scattered, rows, 8), rows, 8)
    assert max(sizes.values()) == 7_000 and sorted(sizes.values())[-2] <= 14_000 / 8


@pytest.mark.parametrize("n_shards", [2, 8])
def test_null_and_duplicate_rows_get_unique_slots(spark, n_shards):
    rows = [(None, None, None), (1, None, 3), (2, "", 0), (3, "x" * 100_000, -4)]
    rows += [(None, "b", 2**40)] + [(4, "a", 2)] * 3
    assert_minimax(run_sharding(spark, rows, n_shards), rows, n_shards)


def test_shard_boundary_search_reads_bounded_number_of_rows(spark):
    # One large group among small ones forces many binary search iterations.
    df = spark.range(100_000).withColumn(
        "size", expr("if(id = 30000, 90000, 1 + id % 19)")
    )
    spark.sparkContext.setJobGroup("sharding", "rows read")
    assign_shards(df, 8, col("size"), col("id"), col("id"))
    spark.sparkContext.setJobGroup("other", "")
    tracker = spark.sparkContext.statusTracker()
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("sharding"))
    # Long sessions evict skipped stages first. Those read no records, so they can be ignored.
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    records_read = sum(
        jvm_context.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in stages
    )
    assert 400_000 < records_read < 800_000


def test_write_shards_handles_nulls_duplicates_and_empty_input(spark, tmp_path):
    schema = "text string, slot long, shard int"
    rows = [(None, 0, 0), ("a", 1, 0), ("a", 1, 0)]
    write_shards(make_df(spark, schema, rows), f"{tmp_path}/some")
    assert Counter(
        map(tuple, spark.read.parquet(f"{tmp_path}/some").collect())
    ) == Counter(rows)
    write_shards(make_df(spark, schema, []), f"{tmp_path}/none")
    assert not list(tmp_path.glob("none/shard=*"))


def test_empty_input_returns_no_shards(spark):
    assert run_sharding(spark, [], 8) == []


def test_shard_is_written_as_multiple_files_in_slot_order(scattered, tmp_path):
    rows = [(shard, slot) for slot in reversed(range(200)) for shard in (0, 1)]
    write_shards(
        make_df(scattered, "shard int, slot long", rows), str(tmp_path / "out")
    )
    for shard in (0, 1):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(200))
