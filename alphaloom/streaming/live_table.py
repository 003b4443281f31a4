"""Base classes for streams, handling the file source, checkpointing and query lifecycle."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from alphaloom.conventions import CROSS_SECTION_KEY, Columns
from alphaloom.plans.groups import deduplicate
from alphaloom.plans.workspace import materialize, temporary_tables
from alphaloom.session import configured
from alphaloom.sources.dated_table import DatedTable
from alphaloom.sources.folders import Folder
from alphaloom.sources.tables import (
    Table,
    require_columns,
    read_stored_schema,
    nullify_non_finite,
)

# Spark skips files that are this much older than the newest one; its default is a week.
_MAX_FILE_AGE = "36500d"


class LiveTable(ABC):
    """A result stored in `folder` and updated incrementally from a Parquet file stream.

    Spark's checkpoint, kept in the same folder, records which files belong to each micro-batch. An
    unfinished batch is replayed on restart, so `update` must be idempotent.
    """

    source: Table
    columns: Columns | None = None
    settings: ClassVar[dict[str, str]] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the stored result."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current stored result."""

    def start(
        self,
        source_path: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every `interval`, such as '1 minute'.

        Without an interval, the query processes the available files and stops. The source folder
        may be empty, but any existing files must have the declared columns.
        """
        schema = self.source.schema(self.columns)
        source_dir = Folder(self.spark, source_path)
        if not source_dir.exists() or source_dir.data_names():
            stored_schema = read_stored_schema(
                self.spark, source_path, self.source.name
            )
            require_columns(
                stored_schema, schema, f"{self.source.name} at {source_path}"
            )
        reader = self.spark.readStream.schema(schema).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream_df = nullify_non_finite(reader.parquet(source_dir.as_pattern()))
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with configured(self.spark, self.settings):
            return (
                writer.foreachBatch(temporary_tables()(self.update))
                .trigger(**trigger)
                .start()
            )

    def catch_up(
        self, source_path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process the files that have arrived since the last run, and return the result."""
        self.start(source_path, files_per_batch).awaitTermination()
        return self.read()

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return the stream writer that feeds `update`. By default, rows pass through unchanged."""
        return stream_df.writeStream

    def table(self, name: str, schema: StructType | str) -> DatedTable:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return DatedTable(self.spark, f"{self.folder}/{name}", schema)


class CrossSectionStream(LiveTable):
    """A stream whose results need all rows for a signal and date, regardless of arrival time.

    Incoming rows are appended to a table partitioned by period. A replayed batch only adds
    duplicates to that table, and duplicates are removed on read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._arrivals = self.table("arrivals", self.source.schema(self.columns))

    @abstractmethod
    def restate(self, signal_dates: DataFrame, df: DataFrame) -> None:
        """Recompute the results for the given (signal_name, date) keys from all their rows so far."""

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._arrivals.append(batch_df)
        signal_dates = materialize(
            batch_df.select(*CROSS_SECTION_KEY).distinct(), "dates"
        )
        self.restate(
            signal_dates,
            deduplicate(self._arrivals.matching(signal_dates), CROSS_SECTION_KEY),
        )
