"""Intermediate tables between operator stages, which truncate lineage and survive executor loss."""

from pyspark.sql import DataFrame

from alphaloom.plans.workspace import scratch_path, temporary_path
from alphaloom.session import configured
from alphaloom.sources.folders import Folder

# Upstream shuffle files are never read again once a table is written, so delete them immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialise `df` to shared storage and return a DataFrame that lazily reads it back.

    The table is kept until the caller's `temporary_tables` context exits, or indefinitely if there
    is no such context.
    """
    return _write_and_reload(df, temporary_path(df.sparkSession, label))


class Scratch:
    """Context manager for intermediate tables that are deleted on exit."""

    def __init__(self):
        self._folders: list[Folder] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        for folder in self._folders:
            folder.file_system.delete(folder.hadoop_path, True)

    def store(
        self, df: DataFrame, label: str, options: dict | None = None
    ) -> DataFrame:
        folder = Folder(df.sparkSession, scratch_path(df.sparkSession, label))
        self._folders.append(folder)
        return _write_and_reload(df, folder.path, options)


def _write_and_reload(
    df: DataFrame, path: str, options: dict | None = None
) -> DataFrame:
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
