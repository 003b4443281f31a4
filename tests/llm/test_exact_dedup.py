import hashlib
import os
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from alphaloom.llm import exact_dedup
from alphaloom.llm.exact_dedup import (
    find_exact_duplicates,
    mark_duplicates,
    mark_duplicates_in_files,
)
from tests.llm import corpus


def assert_duplicates_marked(marked_rows: list, input_rows: list[tuple]) -> None:
    ids_by_text = defaultdict(list)
    for doc_id, text in input_rows:
        ids_by_text[text or ""].append(doc_id)
    assert Counter((row.doc_id, row.text) for row in marked_rows) == Counter(input_rows)
    for row in marked_rows:
        group_ids = ids_by_text[row.text or ""]
        assert row.keep_id == max(
            (doc_id for doc_id in group_ids if doc_id is not None), default=None
        )
        assert row.group_size == len(group_ids)
        assert row.text_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
        assert row.kept is False or row.doc_id == row.keep_id
    assert Counter(row.text or "" for row in marked_rows if row.kept) == Counter(
        list(ids_by_text)
    )


def write_input_batch(source_dir, file_name: str, rows: list[tuple]) -> None:
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.table(list(zip(*rows)), names=["doc_id", "text"]), source_dir / file_name
    )


@pytest.fixture
def n_fetched(monkeypatch) -> list[int]:
    """Record how many rows each lookup fetches from the files. No other text is shuffled."""
    counts, original_rows_at = [], exact_dedup.rows_at

    def rows_at_spy(*args):
        counts.append((fetched_df := original_rows_at(*args)).count())
        return fetched_df

    monkeypatch.setattr(exact_dedup, "rows_at", rows_at_spy)
    return counts


def test_keeps_one_row_per_text_on_edge_case_input(spark):
    rows = corpus.make_edge_case_rows()
    rows += [
        (200, corpus.generate_prose(0, 30_000)),
        (-5, "a"),
        (None, "a"),
        (201, "A"),
        (202, "a "),
    ]
    rows += [(None, "no id")] * 2
    docs_df = corpus.with_clashing_columns(corpus.documents(spark, rows))
    marked_df = mark_duplicates(docs_df.withColumn("kept", docs_df.text))
    assert_duplicates_marked(marked_df.collect(), rows)
    corpus.assert_conflicting_columns_preserved(marked_df.collect())


def test_resolves_hash_collisions_by_comparing_bytes(scattered, tmp_path):
    rows = [(doc_id, f"text {doc_id % 700}") for doc_id in range(1_000)]
    source_dir = tmp_path / "in box"
    state_dir = tmp_path / "state"
    write_input_batch(source_dir, "all.parquet", rows)
    marked_df = mark_duplicates_in_files(
        scattered, str(source_dir), str(state_dir), digest_bytes=1
    )
    assert_duplicates_marked(marked_df.collect(), rows)


def test_state_survives_restart_and_batch_replay_is_idempotent(scattered, tmp_path):
    source_dir = tmp_path / "source"
    state_dir = tmp_path / "state"
    batches = [
        [(5, "a"), (6, "b"), (7, "b")],
        [(9, "a"), (1, "c")],
        [(2, "a"), (3, "c")],
    ]
    write_input_batch(source_dir, "0.parquet", batches[0])
    mark_duplicates_in_files(scattered, str(source_dir), str(state_dir))
    # Simulate a crash after the first micro-batch is written but before it is committed.
    for commit_file in (state_dir / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    write_input_batch(source_dir, "1.parquet", batches[1])
    write_input_batch(source_dir, "2.parquet", batches[2])
    os.utime(source_dir / "2.parquet", (10**9, 10**9))
    marked_df = mark_duplicates_in_files(
        scattered, str(source_dir), str(state_dir), files_per_batch=1
    )
    assert_duplicates_marked(
        marked_df.collect(), [row for rows in batches for row in rows]
    )
    assert sorted(path.name for path in state_dir.glob("checkpoint/commits/[0-9]")) == [
        "0",
        "1",
        "2",
    ]
    assert "RocksDB" in (state_dir / "checkpoint" / "offsets" / "2").read_text()


def test_fetches_only_hash_matches_across_multiple_batches(
    scattered, tmp_path, n_fetched
):
    rows = [(doc_id, f"text {doc_id % 150}") for doc_id in range(200)]
    for name, file_rows in (
        ("a b", rows[:120]),
        ("é", rows[120:140]),
        ("z", rows[140:]),
    ):
        write_input_batch(tmp_path / "source", f"{name}.parquet", file_rows)
    marked_df = mark_duplicates_in_files(
        scattered, f"{tmp_path}/source", f"{tmp_path}/state", lot_rows=35
    )
    assert_duplicates_marked(marked_df.collect(), rows)
    assert n_fetched == [100, 100]


def test_incremental_run_reads_only_new_files_and_matching_old_rows(
    spark, tmp_path, n_fetched
):
    source_dir = tmp_path / "source"
    state_dir = str(tmp_path / "state")
    write_input_batch(source_dir, "1.parquet", [(1, "a"), (2, "b"), (3, "b")])
    write_input_batch(source_dir, "2.parquet", [(4, "c"), (5, "c"), (6, "b")])
    find_exact_duplicates(spark, str(source_dir), state_dir)
    # Corrupt this file so that any attempt to read it again fails.
    (source_dir / "2.parquet").write_bytes(b"no longer Parquet")
    write_input_batch(source_dir, "0.parquet", [(0, "b"), (8, "d")])
    result_df = find_exact_duplicates(spark, str(source_dir), state_dir).select(
        "doc_id", "keep_id", "group_size"
    )
    expected = [
        (i, max(ids), len(ids)) for ids in ([0, 2, 3, 6], [1], [4, 5], [8]) for i in ids
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    assert n_fetched == [5, 2]


def test_resolves_hash_collisions_across_runs_after_failure(
    spark, tmp_path, monkeypatch
):
    rows = [(doc_id, f"text {doc_id * 7 % 400}") for doc_id in range(900)]
    args = spark, f"{tmp_path}/source", f"{tmp_path}/state", None, 1
    write_input_batch(tmp_path / "source", "c.parquet", rows[:300])
    find_exact_duplicates(*args)
    write_input_batch(tmp_path / "source", "b.parquet", rows[300:600])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(exact_dedup, "_false_hits", lambda *_: 1 / 0)
        find_exact_duplicates(*args)
    write_input_batch(tmp_path / "source", "a.parquet", rows[600:])
    assert_duplicates_marked(mark_duplicates_in_files(*args).collect(), rows)


def test_empty_input_returns_no_rows(no_documents):
    assert mark_duplicates(no_documents).collect() == []


def test_texts_without_hash_match_are_not_shuffled(scattered, capsys):
    mark_duplicates(
        corpus.documents(scattered, [(1, "a"), (2, "a"), (3, "b")])
    ).explain()
    plan = capsys.readouterr().out
    assert (
        "Union" in plan
        and "hashpartitioning" not in plan[plan.index("BroadcastHashJoin") :]
    )
