"""A Parquet table partitioned by calendar period, with upserts for applying corrections."""

import json
import uuid
from bisect import bisect_left, bisect_right
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc
from pyspark.sql.types import StructType

from alphaloom.errors import SettingError
from alphaloom.sources.folders import Folder, read_partitions, build_table_writer
from alphaloom.sources.replacing import (
    new_backup_path,
    replace_table,
    require_replaceable,
    generate_run_prefix,
    move_to_backup,
)

PERIOD_SETTING = "spark.alphaloom.storePeriod"
PERIODS = ("day", "week", "month", "quarter", "year")

_UNPUBLISHED = "_UNPUBLISHED"
_CLEARED = "_CLEARED"


class DatedTable:
    """A single-writer table partitioned by the calendar period of its `date` column.

    Pure inserts, such as rows for a new date, are appended without touching existing files.
    Partitions are rewritten only when existing rows are updated or deleted. The new contents are
    written to a staging directory and then moved into the table. A crash between these steps loses
    no data: the next writer calls `recover` before reading the table. A writer deletes only the
    partition versions it wrote itself; those from earlier runs are backed up (see `replacing`).
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)
        self._staging = self.beside("staging")
        self._run = generate_run_prefix()
        self._period = self._stored_period() or spark.conf.get(PERIOD_SETTING, "month")
        if self._period not in PERIODS:
            raise SettingError(f"{PERIOD_SETTING} must be one of {', '.join(PERIODS)}")

    def read(self, since: date | None = None, before: date | None = None) -> DataFrame:
        """Read rows with `since` <= date < `before`. Both bounds are optional."""
        periods = self._folder.partition_values(self._period)
        date_filter = lit(True)
        if since:
            periods = periods[max(bisect_right(periods, since.isoformat()) - 1, 0) :]
            date_filter &= col("date") >= since
        if before:
            periods = periods[: bisect_left(periods, before.isoformat())]
            date_filter &= col("date") < before
        return self._read(self._folder, periods).filter(date_filter)

    def beside(self, suffix: str) -> Folder:
        """Return a sibling directory for auxiliary data that must not be read with the table."""
        return Folder(self.spark, f"{self._folder.path}_{suffix}")

    def first_period(self) -> date | None:
        periods = self._folder.partition_values(self._period)
        return date.fromisoformat(periods[0]) if periods else None

    def years(self) -> list[int]:
        """Return the calendar years that overlap the stored partitions."""
        start_dates = [
            date.fromisoformat(day)
            for day in self._folder.partition_values(self._period)
        ]
        end_offset = timedelta(days=6 if self._period == "week" else 0)
        return sorted(
            {day.year for start in start_dates for day in (start, start + end_offset)}
        )

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return stored rows that match `keys_df`, which must include a `date` column."""
        return self._matching(keys_df, *self._extent(keys_df))

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").parquet(self._folder.path)

    def overwrite(self, df: DataFrame) -> None:
        require_replaceable(self._folder, [self._period])
        self.recover()
        replace_table(self._placed(df), self._folder, [self._period])

    def replace(self, keys_df: DataFrame, updates_df: DataFrame) -> None:
        """Delete rows matching `keys_df` and insert `updates_df`, whose rows must also match."""
        self.recover()
        periods, in_range = self._extent(keys_df)
        if not periods:
            return
        if self._matching(keys_df, periods, in_range).isEmpty():
            self.append(updates_df)
            return
        unchanged_df = self._read(self._folder, periods).join(
            keys_df, keys_df.columns, "left_anti"
        )
        merged_df = unchanged_df.unionByName(updates_df.select(*self.schema.names))
        staging_dir = self._staging / uuid.uuid4().hex
        self._writer(merged_df).parquet(staging_dir.path)
        self._staging.write_text(
            _UNPUBLISHED, json.dumps([staging_dir.name(), periods])
        )
        self.recover()
        if not self._staging.read_text(_UNPUBLISHED):
            staging_dir.file_system.delete(staging_dir.hadoop_path, True)

    def recover(self) -> None:
        """Publish any pending staged partitions to the table."""
        if not (manifest := self._staging.read_text(_UNPUBLISHED)):
            return
        staging_name, periods = json.loads(manifest)
        staging_dir = self._staging / staging_name
        backup_dir = new_backup_path(self._folder)
        for start in periods:
            self._publish(staging_dir, f"{self._period}={start}", backup_dir)
        self._staging.write_text(_UNPUBLISHED, "")

    def _publish(self, staging_dir: Folder, partition: str, backup_dir: Folder) -> None:
        """Move a staged partition into the table.

        A marker records that the old files were cleared, so a retry does not remove the new ones.
        """
        source = staging_dir / partition
        target = self._folder / partition
        marker = f"{_CLEARED}-{partition}"
        staged_files = source.data_names()
        if not (staging_dir / marker).exists():
            if staged_files:
                move_to_backup(target, backup_dir / partition, self._run)
            else:
                replace_table(self._read(staging_dir, []), target, run=self._run)
            staging_dir.write_text(marker)
        for name in sorted(set(staged_files) - set(target.names())):
            (source / name).move_to(target / name)

    def _stored_period(self) -> str | None:
        partition_columns = {name.partition("=")[0] for name in self._folder.names()}
        return next((period for period in PERIODS if period in partition_columns), None)

    def _period_start(self) -> Column:
        return col("date") if self._period == "day" else trunc("date", self._period)

    def _extent(self, df: DataFrame) -> tuple[list[str], Column]:
        """Return the periods covered by `df` and a predicate for its date range.

        Collecting is safe because there is at most one row per calendar period.
        """
        date_ranges = (
            df.groupBy(self._period_start()).agg(F.min("date"), F.max("date")).collect()
        )
        if not date_ranges:
            return [], lit(False)
        start_dates, min_dates, max_dates = zip(*sorted(date_ranges))
        return list(map(date.isoformat, start_dates)), col("date").between(
            min_dates[0], max_dates[-1]
        )

    def _matching(
        self, keys_df: DataFrame, periods: list[str], in_range: Column
    ) -> DataFrame:
        """Semi-join `periods` to the keys. `in_range` enables data skipping via file statistics."""
        candidates_df = self._read(self._folder, periods).filter(in_range)
        return candidates_df.join(keys_df, keys_df.columns, "left_semi").select(
            *self.schema.names
        )

    def _read(self, folder: Folder, periods: list[str]) -> DataFrame:
        existing_periods = set(folder.partition_values(self._period))
        paths = [
            f"{folder.path}/{self._period}={start}"
            for start in periods
            if start in existing_periods
        ]
        return read_partitions(folder, paths, self.schema)

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names, self._period_start().alias(self._period))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return build_table_writer(self._placed(df), [self._period], self._run)
