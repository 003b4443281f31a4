"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from alphaloom.errors import MissingInputError, SchemaError
from alphaloom.operators.signals import create_signal, reversal
from alphaloom.queries import streams_sql
from alphaloom.session import configured
from alphaloom.sources.assets import load_assets
from alphaloom.sources.dated_table import PERIOD_SETTING, DatedTable
from alphaloom.sources.tables import ASSETS, WEIGHTS
from alphaloom.streaming.feed import LiveAssets, LiveFeedHealth
from alphaloom.streaming.histories import load_recent_histories
from alphaloom.streaming.portfolios import LivePortfolioMonitor, LiveTurnover
from alphaloom.streaming.signals import LiveSignal, LiveSignalHealth, LiveWeights
from tests.support import (
    assert_same_rows,
    column,
    get_file_mtimes,
    day,
    make_df,
    run_sql,
    write_table,
)

EXPECTED_SQL = {
    LiveAssets: streams_sql.STREAM_ASSET_UPDATES,
    LiveFeedHealth: streams_sql.STREAM_FEED_HEALTH,
    LiveSignal: streams_sql.STREAM_CREATE_SIGNAL,
    LiveWeights: streams_sql.STREAM_REBALANCE,
    LiveSignalHealth: streams_sql.STREAM_SIGNAL_MONITOR,
    LivePortfolioMonitor: streams_sql.STREAM_PORTFOLIO_MONITOR,
    LiveTurnover: streams_sql.STREAM_TURNOVER,
}


def make_out_of_order_batches(path: str) -> list:
    """Split a table into newer rows, older rows, then late and duplicate rows from any date."""
    rows = pq.read_table(path).sort_by("date")
    rand = np.random.default_rng(0).random(len(rows))
    is_older = np.arange(len(rows)) < len(rows) // 2
    masks = [~is_older & (rand > 0.1), is_older & (rand > 0.1), rand < 0.15]
    return [rows.filter(mask) for mask in masks]


def run_with_a_crash(stream, spark, data: str, folder: Path):
    """Process two files, crash before the second batch is committed, then restart with a third."""
    extra_args = [ASSETS.path_in(data)] if stream is LivePortfolioMonitor else []

    class CrashingStream(stream):
        def update(self, batch, batch_id):
            super().update(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("power cut")

    source = folder / "source"
    out = str(folder / "out")
    source.mkdir()
    first, second, third = make_out_of_order_batches(stream.source.path_in(data))
    pq.write_table(first, source / "1.parquet")
    pq.write_table(second, source / "2.parquet")
    with pytest.raises(StreamingQueryException, match="power cut"):
        CrashingStream(spark, out, *extra_args).catch_up(str(source), files_per_batch=1)
    pq.write_table(third, source / "3.parquet")
    job = stream(spark, out, *extra_args)
    job.catch_up(str(source))
    return job


@pytest.fixture(scope="module")
def restarted(spark, awkward_dir, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        yield {
            stream: pool.submit(
                run_with_a_crash,
                stream,
                spark,
                awkward_dir,
                tmp_path_factory.mktemp("stream"),
            )
            for stream in EXPECTED_SQL
        }


@pytest.mark.parametrize("stream", EXPECTED_SQL)
def test_stream_matches_batch_after_late_data_and_crash(restarted, awkward_dir, stream):
    expected = run_sql(EXPECTED_SQL[stream], awkward_dir)
    assert_same_rows(
        restarted[stream].result().read().select(*expected.column_names), expected
    )


def test_invalid_updates_are_quarantined_once(restarted, awkward_dir):
    expected_sql = f"SELECT update_id FROM {streams_sql.UPDATES} WHERE NOT is_valid"
    quarantined = restarted[LiveAssets].result().quarantine().select("update_id")
    assert_same_rows(quarantined, run_sql(expected_sql, awkward_dir))


def test_stream_accepts_empty_source_but_rejects_missing_path_or_bad_schema(
    spark, awkward_dir, tmp_path
):
    source = tmp_path / "source"
    job = LiveTurnover(spark, str(tmp_path / "out"))
    with pytest.raises(MissingInputError):
        job.catch_up(str(source))
    source.mkdir()
    assert job.catch_up(str(source)).isEmpty()
    with pytest.raises(SchemaError, match="weight is missing"):
        job.catch_up(ASSETS.path_in(awkward_dir))


def test_bounded_lookback_matches_full_history_signal(spark, awkward_dir, tmp_path):
    rows = pq.read_table(ASSETS.path_in(awkward_dir))
    barrid_col = pc.field("barrid")
    date_col = pc.field("date")
    # Security D is halted for months just before the last batch, and E gets a very late row.
    rows = rows.filter(
        ~((barrid_col == "D") & (date_col > day(-200)) & (date_col < day(35)))
    )
    in_last_batch = (date_col >= day(30)) | (
        (barrid_col == "E") & (date_col == day(-250))
    )
    source = tmp_path / "source"
    source.mkdir()
    job = LiveSignal(spark, str(tmp_path / "out"), reversal, lookback=21)
    for i, predicate in enumerate([~in_last_batch, in_last_batch]):
        pq.write_table(rows.filter(predicate), source / f"{i}.parquet")
        result = job.catch_up(str(source))
    assert_same_rows(result, create_signal(load_assets(spark, str(source)), reversal))


def test_loads_full_history_only_when_recent_lookback_is_insufficient(spark, tmp_path):
    days = {"steady": range(-400, 0), "halted": [-400, -399, -1, -1], "untouched": [-1]}
    history = [(day(n), name) for name, offsets in days.items() for n in offsets]
    history = make_df(spark, "date date, barrid string", history)
    table = DatedTable(spark, str(tmp_path / "table"), history.schema)
    table.append(history)
    changes = make_df(
        spark, "barrid string, since date", [("steady", day(0)), ("halted", day(0))]
    )
    starts = (
        load_recent_histories(table, changes, lead_in=2)
        .groupBy("barrid")
        .agg(F.min("date"))
    )
    assert dict(starts.collect()) == {"steady": day(-17), "halted": day(-400)}


def test_new_date_with_new_security_leaves_existing_files_untouched(spark, tmp_path):
    source = tmp_path / "source"
    out = tmp_path / "out"
    job = LiveTurnover(spark, str(out))
    history = [("p", day(n), "A", n / 1000) for n in range(-100, 25)]
    make_df(spark, WEIGHTS.schema(), history).write.parquet(str(source))
    job.catch_up(str(source))
    # Corrupt the partitions before the lookback window so that reading them would fail the stream.
    for path in (out / "changes").glob("month=2017-*/*.parquet"):
        path.write_bytes(b"not Parquet")
    mtimes_before = {name: get_file_mtimes(out / name) for name in ("changes", "daily")}

    write_table(source, WEIGHTS, [("p", day(25), "A", 0.5), ("p", day(25), "NEW", 0.1)])
    assert column(job.catch_up(str(source)), "two_sided_turnover")[-1] == pytest.approx(
        0.476
    )
    for name, mtimes in mtimes_before.items():
        old_files = {
            path: mtime for path, mtime in mtimes.items() if path.endswith(".parquet")
        }
        assert (
            len(old_files) == 5
            and old_files.items() < get_file_mtimes(out / name).items()
        )


def test_feed_health_uses_rocksdb_state_store_regardless_of_session_config(
    spark, restarted
):
    job = restarted[LiveFeedHealth].result()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    assert "RocksDB" in Path(job.folder, "checkpoint", "offsets", "0").read_text()


def dated(spark, values: dict[int, int]):
    return make_df(
        spark, "date date, value long", [(day(n), value) for n, value in values.items()]
    )


@pytest.mark.parametrize("period", ["day", "month"])
def test_replace_can_empty_a_partition(spark, tmp_path, period):
    df = dated(spark, {0: 1, 1: 2, 40: 3})
    path = str(tmp_path / "table")
    with configured(spark, {PERIOD_SETTING: period}):
        DatedTable(spark, path, df.schema).overwrite(df)
    table = DatedTable(spark, path, df.schema)
    table.replace(
        dated(spark, {1: 0, 40: 0, 70: 0}).select("date"), dated(spark, {1: 5, 70: 6})
    )
    assert column(table.read(), "value") == [1, 5, 6]
    assert column(spark.read.parquet(path), period)[0] == day(0)


def test_recover_restores_data_after_crash_during_commit(spark, tmp_path, monkeypatch):
    df = dated(spark, {0: 1, 1: 2})
    path = str(tmp_path / "table")
    interrupted_table = DatedTable(spark, path, df.schema)
    interrupted_table.overwrite(df)
    monkeypatch.setattr(interrupted_table, "recover", lambda: None)
    interrupted_table.replace(dated(spark, {1: 0}).select("date"), dated(spark, {1: 5}))
    # Simulate a crash after the partition's old files are removed but before new ones are moved in.
    dated(spark, {}).write.mode("overwrite").parquet(f"{path}/month={day(0)}")

    table = DatedTable(spark, path, df.schema)
    table.recover()
    assert column(table.read(), "value") == [1, 5]
