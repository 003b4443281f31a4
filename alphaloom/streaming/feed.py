"""Streams that consume the market-data vendor's feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from alphaloom.conventions import PANEL_KEY
from alphaloom.operators.updates import (
    UPSERT,
    feed_health,
    invalid_updates,
    winning_updates,
)
from alphaloom.plans.workspace import materialize, save
from alphaloom.session import ROCKSDB_STATE_STORE_CONFIG
from alphaloom.sources.folders import Folder, read_partitions
from alphaloom.sources.tables import ASSET_UPDATES, ASSETS, MERGED_ASSETS
from alphaloom.streaming.live_table import LiveTable


class LiveAssets(LiveTable):
    """Maintain the latest version of every security-day seen in the feed.

    The latest update per key is stored. Deletes are kept as tombstones, so an older upsert that
    arrives after a newer delete cannot restore the row.
    """

    source = ASSET_UPDATES

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = ASSET_UPDATES.schema(["received_at", "kind", *ASSETS.types])
        self._winners = self.table("winners", schema)
        self._quarantine = Folder(spark, folder) / "quarantine"

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._winners.recover()
        save(invalid_updates(batch_df), f"{self._quarantine.path}/batch={batch_id}")
        updates = winning_updates(batch_df.select(*self._winners.schema.names))
        updates = materialize(updates, "arrived")
        updated_keys = updates.select(*PANEL_KEY)
        candidates = updates.unionByName(self._winners.matching(updated_keys))
        self._winners.replace(updated_keys, winning_updates(candidates))

    def read(self) -> DataFrame:
        return (
            self._winners.read()
            .filter(col("kind") == UPSERT)
            .select(*MERGED_ASSETS.types)
        )

    def quarantine(self) -> DataFrame:
        """Return the distinct invalid updates received so far, with their `reason`."""
        paths = [self._quarantine.path] if self._quarantine.exists() else []
        schema = ASSET_UPDATES.schema().add("reason", "string")
        return read_partitions(self._quarantine, paths, schema).distinct()


class LiveFeedHealth(LiveTable):
    """Maintain hourly `feed_health` metrics.

    Spark's state store holds the hourly counts and the IDs seen so far, and each micro-batch emits
    the hours that changed. The IDs never expire, so the state is kept on disk in RocksDB regardless
    of the session config.
    """

    source = ASSET_UPDATES
    columns = ("received_at", "kind", *PANEL_KEY)
    settings = ROCKSDB_STATE_STORE_CONFIG

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._hours = self.table(
            "hours",
            "date date, received_hour int, n_updates long, n_invalid long, n_deletes long, "
            "n_late long, max_delay_days int",
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return feed_health(stream_df).writeStream.outputMode("update")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        hourly_metrics = materialize(
            batch_df.withColumnRenamed("received_date", "date"), "changed-hours"
        )
        self._hours.replace(
            hourly_metrics.select("date", "received_hour"), hourly_metrics
        )

    def read(self) -> DataFrame:
        return self._hours.read().withColumnRenamed("date", "received_date")
