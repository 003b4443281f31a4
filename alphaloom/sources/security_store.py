"""Panel tables bucketed by security, so per-security joins and windows avoid a shuffle.

Each table is bucketed by barrid, with one file per bucket sorted by barrid and date. The bucket
count is saved in the store directory, so later sessions can register the tables in their catalog.
"""

import hashlib
from contextlib import AbstractContextManager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from alphaloom.errors import MissingInputError, SettingError
from alphaloom.session import configured
from alphaloom.sources.folders import Folder, require_empty_folder
from alphaloom.sources.tables import read_stored_schema

_BUCKET_METADATA = "_BUCKETS"

_BUCKETED_SCAN_CONFIG = {
    # Co-partitioning by barrid is enough to join on (barrid, date), and files are already sorted.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


class SecurityStore:
    """A directory of tables that are all bucketed by security with the same bucket count."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        if not (bucket_metadata := self._folder.read_text(_BUCKET_METADATA)):
            raise MissingInputError(
                f"no tables by security at {path}; store them first"
            )
        self._n_buckets = int(bucket_metadata)

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, n_buckets: int | None = None
    ) -> Self:
        """Create an empty store in a new directory, by default one bucket per shuffle partition."""
        if n_buckets is None:
            n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        if n_buckets < 1:
            raise SettingError("n_buckets must be positive")
        require_empty_folder(spark, path).write_text(_BUCKET_METADATA, str(n_buckets))
        return cls(spark, path)

    def write(self, name: str, panel_df: DataFrame) -> None:
        """Write a new bucketed table. This is the only time its rows are shuffled by security."""
        table_dir = require_empty_folder(self._folder.spark, (self._folder / name).path)
        writer = panel_df.repartition(self._n_buckets, "barrid").write.option(
            "path", table_dir.uri()
        )
        writer = writer.bucketBy(self._n_buckets, "barrid").sortBy("barrid", "date")
        writer.saveAsTable(self._catalog_name(table_dir), "parquet")

    def read(self, name: str) -> DataFrame:
        """Read a table through the catalog so that Spark can use its bucketing metadata."""
        spark = self._folder.spark
        table_dir = self._folder / name
        table_name = self._catalog_name(table_dir)
        if not spark.catalog.tableExists(table_name):
            schema_ddl = read_stored_schema(spark, table_dir.path, name).toDDL()
            spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet CLUSTERED BY (barrid) "
                f"SORTED BY (barrid, date) INTO {self._n_buckets} BUCKETS LOCATION :location",
                {"location": table_dir.uri()},
            )
        return spark.table(table_name)

    def layout_in_use(self) -> AbstractContextManager[None]:
        """Return a context in which joins on (barrid, date), in order, need no shuffle or sort."""
        return configured(self._folder.spark, _BUCKETED_SCAN_CONFIG)

    def _catalog_name(self, table_dir: Folder) -> str:
        """Return a catalog table name that is unique even if the store is recreated in place."""
        metadata_status = table_dir.file_system.getFileStatus(
            (self._folder / _BUCKET_METADATA).hadoop_path
        )
        table_id = f"{table_dir.uri()} {metadata_status.getModificationTime()}"
        return f"alphaloom_{hashlib.sha256(table_id.encode()).hexdigest()[:32]}"
