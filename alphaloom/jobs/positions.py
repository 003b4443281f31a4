"""Jobs that bucket the asset panel and weights by security and derive position histories."""

from pyspark.sql import DataFrame, SparkSession

from alphaloom.conventions import SIGNAL_KEY
from alphaloom.operators.panel import percent_to_decimal
from alphaloom.operators.positions import position_histories
from alphaloom.plans.workspace import run_concurrently, save, temporary_tables
from alphaloom.sources.folders import require_empty_folder
from alphaloom.sources.security_store import SecurityStore
from alphaloom.sources.tables import ASSETS, WEIGHTS
from alphaloom.sources.weight_store import read_weights


def store_by_security(
    spark: SparkSession,
    assets_path: str,
    weights_path: str,
    store_dir: str,
    n_buckets: int | None = None,
) -> dict[str, DataFrame]:
    """Write the asset panel and weights to a new folder, bucketed by security.

    Rows are deduplicated and sorted by security and date. Downstream jobs can open the folder as a
    `SecurityStore` and join or lag its `assets` and `weights` tables without a shuffle.
    """
    tables = {
        ASSETS.name: ASSETS.read(spark, assets_path),
        WEIGHTS.name: read_weights(spark, weights_path).select(*WEIGHTS.types),
    }
    store = SecurityStore.create(spark, store_dir, n_buckets)
    run_concurrently(spark, lambda name: store.write(name, tables[name]), tables)
    return {name: store.read(name) for name in tables}


@temporary_tables()
def run_position_histories(
    spark: SparkSession, store_dir: str, out_path: str
) -> DataFrame:
    """Write each position's history from entry to exit, including its P&L, to a new table.

    Reads the bucketed tables written by `store_by_security`, so neither input is shuffled.
    """
    store = SecurityStore(spark, store_dir)
    out_folder = require_empty_folder(spark, out_path)
    returns = percent_to_decimal(store.read(ASSETS.name)).hint("merge")
    with store.layout_in_use():
        return save(
            position_histories(store.read(WEIGHTS.name), returns, SIGNAL_KEY),
            out_folder.path,
        )
