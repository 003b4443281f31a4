"""Helpers for Parquet directories on any file system Spark supports (local, HDFS, S3, ...)."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_replace,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from alphaloom.conventions import Columns
from alphaloom.errors import SettingError

# Identifies this library's data files. Unlike a marker file, it cannot be missing after a crash.
DATA_FILE_PREFIX = "part-alphaloom"


class Folder:
    """A Hadoop path wrapper with file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def name(self) -> str:
        return self.file_system.makeQualified(self.hadoop_path).getName()

    def parent(self) -> Folder:
        parent_path = self.file_system.makeQualified(self.hadoop_path).getParent()
        return Folder(self.spark, f"{parent_path.toString().rstrip('/')}/.")

    def uri(self) -> str:
        """Return the fully qualified URI. Catalogs resolve relative paths against the warehouse."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def as_pattern(self) -> str:
        """Return a streaming source path, using a glob for a single file as Spark requires."""
        if not self.file_system.isFile(self.hadoop_path):
            return self.path
        return f"{self.path[:-1]}[{self.path[-1]}]"

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def data_names(self) -> list[str]:
        """Return the entry names, excluding the marker and temporary files that Spark ignores."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def count(self, pattern: str) -> int:
        """Count the entries matching a relative glob pattern."""
        glob_path = Folder(self.spark, f"{escape_glob(self.path)}/{pattern}")
        return len(self.file_system.globStatus(glob_path.hadoop_path))

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values of the `column=value` subdirectories."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def rename(self, old_name: str, new_name: str) -> None:
        if not self.file_system.rename(
            (self / old_name).hadoop_path, (self / new_name).hadoop_path
        ):
            raise OSError(f"could not rename {old_name} to {new_name} in {self.path}")

    def move_to(self, target: Folder) -> None:
        """Move this path to `target`, which must not already exist."""
        self.file_system.mkdirs(target.parent().hadoop_path)
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_text(self, name: str, text: str = "") -> None:
        stream = self.file_system.create((self / name).hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Return the file's contents, or an empty string if it does not exist."""
        file = self / name
        if not file.exists():
            return ""
        stream = self.file_system.open(file.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def require_empty_folder(spark: SparkSession, path: str) -> Folder:
    """Return the output directory at `path`. Raises if it is not empty, to prevent overwrites."""
    folder = Folder(spark, path)
    if folder.names():
        raise SettingError(f"{path} is not empty; choose a new folder")
    return folder


def safe_folder_name(column: Column | str) -> Column:
    """Build a short, readable directory name that is unique per value on any file system.

    Signal names may be empty, very long or non-ASCII, contain slashes, or differ only in case.
    """
    slug = substring(regexp_replace(column, "[^A-Za-z0-9]+", "-"), 1, 40)
    return concat(slug, lit("-x"), lower(F.hex(xxhash64(column))))


def build_table_writer(
    df: DataFrame,
    partition_columns: Columns = (),
    prefix: str = DATA_FILE_PREFIX,
    gathered: bool = False,
) -> DataFrameWriter:
    """Build a writer whose output files are identifiable by their file name `prefix`.

    Partitioned writes are rebalanced to coalesce small partitions into few files and split large
    ones across tasks. Set `gathered` to skip that shuffle if the rows are already clustered by
    the partition columns.
    """
    writer = df.write
    if partition_columns:
        clustered_df = df if gathered else df.hint("rebalance", *partition_columns)
        writer = clustered_df.write.partitionBy(*partition_columns)
    return writer.option("mapreduce.output.basename", prefix)


def read_partitions(folder: Folder, paths: list[str], schema: StructType) -> DataFrame:
    """Read the given partitions without listing the rest of the table. `paths` may be empty."""
    reader = folder.spark.read.schema(schema)
    if paths:
        reader = reader.option("basePath", folder.path)
    return reader.parquet(*paths).select(*schema.names)
