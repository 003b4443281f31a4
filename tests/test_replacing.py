"""Tests that jobs overwrite only their own output and back it up instead of deleting it."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, rand, when

from alphaloom.cli import main
from alphaloom.errors import SettingError
from alphaloom.plans.workspace import save
from alphaloom.sources.dated_table import DatedTable
from alphaloom.sources.folders import Folder
from alphaloom.sources.replacing import BACKUP_DIR, require_replaceable
from alphaloom.sources.tables import ASSETS, WEIGHTS
from alphaloom.sources.weight_store import commit_year, read_weights, write_weights
from tests.support import column, get_file_mtimes, day, make_df, write_table

WRITERS = {
    "plain": save,
    "all_years": lambda df, path: write_weights(df, path, keep_others=False),
    "some_years": write_weights,
    "dated": lambda df, path: DatedTable(df.sparkSession, path, df.schema).overwrite(
        df
    ),
}


@pytest.fixture(params=WRITERS)
def write(request, spark):
    """Return a function that writes one holding with a given weight, parametrized by writer."""

    def write_holding(path: Path, weight: float) -> None:
        WRITERS[request.param](holdings(spark, {0: weight}), str(path))

    return write_holding


def holdings(spark, weights: dict[int, float]):
    return make_df(
        spark, WEIGHTS.schema(), [("book", day(n), "A", w) for n, w in weights.items()]
    )


def read_data_files(folder: Path) -> dict[str, bytes]:
    """Recursively read the part files under a folder, keyed by file name."""
    return {path.name: path.read_bytes() for path in folder.rglob("part-*")}


def assert_write_rejected(write, path: Path) -> None:
    mtimes_before = get_file_mtimes(path.parent)
    with pytest.raises(SettingError, match="choose a new path"):
        write(path, 2.0)
    assert get_file_mtimes(path.parent) == mtimes_before


def test_overwrites_output_of_interrupted_write(spark, write, tmp_path):
    out = tmp_path / "out"
    write(out, 1.0)
    (out / "_SUCCESS").unlink(missing_ok=True)
    (out / "_temporary" / "0").mkdir(parents=True)
    write(out, 2.0)
    assert column(spark.read.parquet(str(out)), "weight") == [2.0]


def test_overwrite_moves_previous_output_to_backup_dir(write, tmp_path):
    write(tmp_path / "out", 1.0)
    original_files = read_data_files(tmp_path)
    write(tmp_path / "out", 2.0)
    assert original_files and read_data_files(tmp_path / BACKUP_DIR) == original_files
    assert sorted(path.name for path in tmp_path.iterdir()) == [BACKUP_DIR, "out"]


@pytest.mark.parametrize("way", WRITERS)
def test_failed_overwrite_leaves_table_unchanged(spark, way, tmp_path):
    df = holdings(spark, {0: 1.0})
    WRITERS[way](df, f"{tmp_path}/out")
    mtimes_before = get_file_mtimes(tmp_path)
    failing_col = when(rand() < 2, raise_error("no weight")).otherwise(0.0)
    with pytest.raises(Exception, match="no weight"):
        WRITERS[way](
            df.repartition(1).withColumn("weight", failing_col), f"{tmp_path}/out"
        )
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_save_can_overwrite_its_source_table(spark, tmp_path):
    saved_df = save(holdings(spark, {0: 1.0}), f"{tmp_path}/out")
    doubled_df = save(
        saved_df.withColumn("weight", 2 * col("weight")), f"{tmp_path}/out"
    )
    assert column(doubled_df, "weight") == [2.0]


def test_commit_year_backs_up_existing_partition_contents(spark, tmp_path):
    (tmp_path / "year=2018").mkdir()
    (tmp_path / "year=2018" / "notes.txt").write_text("keep")
    commit_year(holdings(spark, {0: 1.0}), Folder(spark, str(tmp_path)), 2018)
    assert [
        path.read_text() for path in tmp_path.glob(f"{BACKUP_DIR}/*/year=2018/*")
    ] == ["keep"]
    commit_year(holdings(spark, {0: 2.0}), Folder(spark, str(tmp_path)), 2018)
    assert column(read_weights(spark, str(tmp_path)), "weight") == [2.0]
    assert column(spark.read.parquet(str(tmp_path)), "weight") == [2.0]


def test_replace_backs_up_only_files_from_previous_runs(spark, tmp_path):
    path = f"{tmp_path}/out"
    DatedTable(spark, path, WEIGHTS.schema()).append(holdings(spark, {0: 1.0, 1: 1.0}))
    original = read_data_files(tmp_path)
    table = DatedTable(spark, path, WEIGHTS.schema())
    for weight in (2.0, 3.0, 4.0):
        df = holdings(spark, {1: weight})
        table.replace(df.select("date"), df)
    assert column(table.read(), "weight") == [1.0, 4.0]
    assert read_data_files(tmp_path) == original | read_data_files(tmp_path / "out")
    table.replace(holdings(spark, {0: 0.0, 1: 0.0}).select("date"), holdings(spark, {}))
    assert table.read().isEmpty()
    assert read_data_files(tmp_path) == original | read_data_files(
        tmp_path / "out" / f"month={day(0)}"
    )


def test_rejects_output_dir_containing_user_file(write, tmp_path):
    write(tmp_path / "out", 1.0)
    next(tmp_path.rglob("part-*")).with_name("notes.txt").write_text("keep")
    assert_write_rejected(write, tmp_path / "out")


def test_rejects_overwriting_unrelated_tables_files_and_hidden_dirs(
    spark, write, tmp_path
):
    spark.range(1, numPartitions=1).write.parquet(f"{tmp_path}/table")
    (tmp_path / "file").write_text("keep")
    (tmp_path / "project" / ".git").mkdir(parents=True)
    for name in ("table", "file", "project"):
        assert_write_rejected(write, tmp_path / name)


def test_require_replaceable_handles_glob_characters_in_path(spark, tmp_path):
    folder = tmp_path / "run [1] {a,b}"
    folder.mkdir()
    require_replaceable(Folder(spark, str(folder)))
    (folder / "notes.txt").write_text("keep")
    with pytest.raises(SettingError):
        require_replaceable(Folder(spark, str(folder)))


def test_cli_rejects_input_dir_as_output_path(spark, tmp_path, capsys):
    assets_path = write_table(
        tmp_path, ASSETS, [(day(0), "A", "A", 9.0, 1.0, 20.0, 1.0, True)]
    )
    assert main(["create-signal", assets_path, str(tmp_path)]) != 0
    assert "choose a new path" in capsys.readouterr().err
    assert Path(assets_path).exists()


@pytest.mark.parametrize("n_moves", range(5))
def test_recover_commits_staged_files_after_crash_at_any_move(
    spark, tmp_path, monkeypatch, n_moves
):
    path = f"{tmp_path}/out"
    original_move = Folder.move_to
    moves_left = iter(range(n_moves))
    DatedTable(spark, path, WEIGHTS.schema()).append(
        holdings(spark, {0: 1.0, 40: 1.0, 70: 1.0})
    )

    def move_or_fail(source: Folder, target: Folder) -> None:
        if next(moves_left, None) is None:
            raise OSError("the writer died")
        original_move(source, target)

    dates = holdings(spark, {0: 0.0, 40: 0.0, 70: 0.0}).select("date")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="died"):
        patch.setattr(Folder, "move_to", move_or_fail)
        DatedTable(spark, path, WEIGHTS.schema()).replace(
            dates, holdings(spark, {0: 2.0, 70: 3.0})
        )
    files_at_crash = read_data_files(tmp_path)
    table = DatedTable(spark, path, WEIGHTS.schema())
    table.recover()
    assert column(table.read(), "weight") == [2.0, 3.0]
    for month in ("2018-01-01", "2018-03-01"):
        assert (
            read_data_files(tmp_path / "out" / f"month={month}").keys()
            <= files_at_crash.keys()
        )
