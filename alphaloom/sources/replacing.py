"""Overwrite tables while keeping backups of the output of earlier runs.

New files are staged next to the table and then swapped in by renaming, so a job that fails during
computation leaves the table unchanged. Replaced files move to `_REPLACED/<time>-<id>/` next to the
table. These backups are hidden from readers and are retained until manually deleted.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from alphaloom.conventions import Columns
from alphaloom.errors import SettingError
from alphaloom.sources.folders import DATA_FILE_PREFIX, Folder, build_table_writer

BACKUP_DIR = "_REPLACED"

# Non-data files created by a write: markers such as _SUCCESS, temporary files and checksums.
_AUXILIARY_FILE_PATTERNS = "_[A-Z]*,_temporary,.spark-staging-*,.*.crc"


def generate_run_prefix() -> str:
    """Generate a unique file name prefix that identifies the files written by one run."""
    return f"{DATA_FILE_PREFIX}-{uuid.uuid4().hex}"


def replace_table(
    df: DataFrame,
    folder: Folder,
    partition_columns: Columns = (),
    keep_others: bool = False,
    run: str | None = None,
) -> None:
    """Overwrite the table with `df`, or only the partitions in `df` if `keep_others` is set.

    Concurrent writers are not supported. A writer that overwrites a table repeatedly, such as a
    stream, passes its prefix from `generate_run_prefix` as `run` so that its own earlier versions
    are deleted instead of backed up.
    """
    writer = build_table_writer(df, partition_columns, run or DATA_FILE_PREFIX)
    if not folder.names():
        writer.mode("append").parquet(folder.path)
        return
    backup_dir = new_backup_path(folder)
    with incoming_folder(folder) as staging_dir:
        writer.parquet(staging_dir.path)
        for partition in _list_partitions(
            staging_dir, partition_columns if keep_others else ()
        ):
            move_to_backup(folder / partition, backup_dir / partition, run)
            (staging_dir / partition).move_to(folder / partition)


@contextmanager
def incoming_folder(folder: Folder) -> Iterator[Folder]:
    """Yield a staging directory next to the table, and delete any remaining contents on exit."""
    staging_dir = folder.parent() / f"_INCOMING-{uuid.uuid4().hex}"
    try:
        yield staging_dir
    finally:
        staging_dir.file_system.delete(staging_dir.hadoop_path, True)


def new_backup_path(folder: Folder) -> Folder:
    """Return a unique backup path for the files replaced by one write to the table."""
    backup_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    return folder.parent() / f"{BACKUP_DIR}/{backup_id}/{folder.name()}"


def move_to_backup(source: Folder, backup_dir: Folder, run: str | None = None) -> None:
    """Move `source` to `backup_dir`, or delete it if `run` wrote all of its data files."""
    if run and source.data_names() and _contains_only_table_files(source, run):
        source.file_system.delete(source.hadoop_path, True)
    elif source.exists():
        source.move_to(backup_dir)


def require_replaceable(folder: Folder, partition_columns: Columns = ()) -> None:
    """Raise if `folder` contains anything but `build_table_writer` output with this partitioning.

    An overwrite moves everything at the path to a backup, so a mistyped path would otherwise move
    unrelated user data.
    """
    if folder.exists() and not _contains_only_table_files(
        folder, DATA_FILE_PREFIX, partition_columns
    ):
        raise SettingError(
            f"{folder.path} holds other files than this output; choose a new path"
        )


def _list_partitions(folder: Folder, partition_columns: Columns) -> list[str]:
    """List relative partition paths, or just the table root if there are no partition columns."""
    paths = [""]
    for _ in partition_columns:
        paths = [
            f"{path}{name}/" for path in paths for name in (folder / path).data_names()
        ]
    return paths


def _contains_only_table_files(
    folder: Folder, prefix: str, partition_columns: Columns = ()
) -> bool:
    if folder.file_system.isFile(folder.hadoop_path):
        return False
    parent_glob = ""
    for pattern in [*(f"{name}=*" for name in partition_columns), f"{prefix}-*"]:
        if folder.count(f"{parent_glob}*") > folder.count(
            f"{parent_glob}{{{pattern},{_AUXILIARY_FILE_PATTERNS}}}"
        ):
            return False
        parent_glob += f"{pattern}/"
    return True
