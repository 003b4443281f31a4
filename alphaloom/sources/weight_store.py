"""Readers and writers for portfolio weights.

The native layout is partitioned as `year=YYYY/portfolio=<name>/`, so one year of one portfolio can
be overwritten without touching other files. External optimisers write one `YYYY.parquet` per year
to a folder that often also contains unrelated files; that layout can be read too.
"""

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    replace,
    url_decode,
    when,
)

from alphaloom.conventions import PANEL_KEY, Columns
from alphaloom.errors import MissingInputError, SettingError
from alphaloom.functions.calendar import year_label
from alphaloom.sources.folders import (
    Folder,
    safe_folder_name,
    read_partitions,
    build_table_writer,
)
from alphaloom.sources.replacing import (
    incoming_folder,
    new_backup_path,
    replace_table,
    require_replaceable,
    move_to_backup,
)
from alphaloom.sources.tables import (
    WEIGHTS,
    Table,
    filter_or_assign_signal_name,
    read_stored_schema,
    nullify_non_finite,
)

# A resumable backtest logs its runs in this subfolder and writes a marker for each finished year.
RUN_LOG = "_runs"
FINISHED_MARKER = "_FINISHED"

_PARTITION_COLUMNS = ("year", "portfolio")
_YEAR_FILE_PATTERN = re.compile(r"[0-9]{4}\.parquet")
_PORTABLE_FILE_NAME_PATTERN = r"^[A-Za-z0-9][A-Za-z0-9 ._()-]{0,99}\z"
_UNNAMED_WEIGHTS = Table("weights", PANEL_KEY, WEIGHTS.types)


def write_partitions(
    df: DataFrame, folder: str, partition_columns: Columns, keep_others: bool = False
) -> DataFrame:
    """Write `df` with `replace_table` and return the table read back from `folder`."""
    target = Folder(df.sparkSession, folder)
    require_replaceable(target, partition_columns)
    replace_table(df, target, partition_columns, keep_others)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_weights(
    weights: DataFrame, folder: str, keep_others: bool = True
) -> DataFrame:
    """Write weights partitioned by year and portfolio, and return the full stored table.

    Each (year, portfolio) partition present in `weights` is overwritten in full. With
    `keep_others`, all other partitions are left untouched.
    """
    output_df = _placed(weights, folder)
    return write_partitions(output_df, folder, _PARTITION_COLUMNS, keep_others).drop(
        "portfolio"
    )


def write_converged_weights(
    search_results: DataFrame,
    folder: str,
    report_fn: Callable[[DataFrame], DataFrame],
    gathered: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite all stored weights with the `converged` rows and call `report_fn` on the rest.

    Returns the stored weights and the report. A single write partitioned by `converged` splits the
    rows, so the search is neither computed nor stored twice. Unconverged rows are deleted
    afterwards, so `report_fn` must persist whatever it needs. See `build_table_writer` for
    `gathered`.
    """
    spark = search_results.sparkSession
    output_df = _placed(search_results, folder)
    target = Folder(spark, folder)
    schema = output_df.drop("converged").schema
    require_replaceable(target, _PARTITION_COLUMNS)
    with incoming_folder(target) as staging_dir:
        build_table_writer(
            output_df, ["converged", *_PARTITION_COLUMNS], gathered=gathered
        ).parquet(staging_dir.path)
        converged_dir = staging_dir / "converged=true"
        failed_dir = staging_dir / "converged=false"
        failed_df = read_partitions(
            failed_dir, [failed_dir.path] if failed_dir.exists() else [], schema
        )
        report_df = report_fn(failed_df.withColumn("converged", lit(False)))
        converged_dir.write_text("_SUCCESS")
        move_to_backup(target, new_backup_path(target))
        converged_dir.move_to(target)
    return spark.read.schema(schema).parquet(folder).drop("portfolio"), report_df


def _placed(weights: DataFrame, folder: str) -> DataFrame:
    if (Folder(weights.sparkSession, folder) / RUN_LOG).exists():
        raise SettingError(
            f"{folder} belongs to a resumable backtest; choose another folder"
        )
    partition_exprs = F.year("date"), safe_folder_name("signal_name")
    return filter_or_assign_signal_name(weights).withColumns(
        dict(zip(_PARTITION_COLUMNS, partition_exprs))
    )


def commit_year(weights: DataFrame, folder: Folder, year: int) -> None:
    """Overwrite one year for all portfolios, and mark it finished only after the write succeeds."""
    target = folder / f"year={year}"
    output_df = weights.withColumn("portfolio", safe_folder_name("signal_name"))
    replace_table(output_df, target, ["portfolio"])
    target.write_text(FINISHED_MARKER)


def scan_weights(
    spark: SparkSession, path: str, signal_name: str | None = None
) -> DataFrame:
    """Read the stored weights without deduplicating them.

    `path` is a folder in either layout, or a single table whose name ends in `.parquet`. The result
    always has a `signal_name` column (see `filter_or_assign_signal_name`). For the native layout it
    also has the partition column `year`.
    """
    folder = Folder(spark, path)
    if list_stored_years(folder):
        return filter_or_assign_signal_name(scan_years(folder), signal_name)
    if year_files := list_year_files(folder):
        path = f"{folder.path}/{{{','.join(year_files)}}}"
    elif not folder.path.endswith(".parquet"):
        raise MissingInputError(
            f"no finished year of weights at {path}; run the backtest first"
        )
    stored_schema = read_stored_schema(spark, path, "weights")
    table = WEIGHTS if "signal_name" in stored_schema.names else _UNNAMED_WEIGHTS
    return filter_or_assign_signal_name(
        table.scan(spark, path, ["weight"], stored_schema), signal_name
    )


def read_weights(
    spark: SparkSession, path: str, signal_name: str | None = None
) -> DataFrame:
    """Return `scan_weights` deduplicated to one row per portfolio, date and security."""
    return scan_weights(spark, path, signal_name).distinct()


def scan_years(folder: Folder, **extra_columns: str) -> DataFrame:
    """Read the weights for `list_stored_years`, with `year` and any extra columns (name=type)."""
    schema = WEIGHTS.schema().add("year", "integer")
    for name, dtype in extra_columns.items():
        schema.add(name, dtype)
    paths = [f"{folder.path}/year={year}" for year in list_stored_years(folder)]
    return nullify_non_finite(read_partitions(folder, paths, schema))


def list_stored_years(folder: Folder) -> list[int]:
    """List the readable year partitions. For a resumable backtest, list only finished years."""
    if (folder / RUN_LOG).exists():
        return list_finished_years(folder)
    return sorted(map(int, folder.partition_values("year")))


def list_finished_years(folder: Folder) -> list[int]:
    years = sorted(map(int, folder.partition_values("year")))
    return [
        year for year in years if (folder / f"year={year}" / FINISHED_MARKER).exists()
    ]


def list_year_files(folder: Folder) -> list[str]:
    """List the file names that match `YYYY.parquet` exactly."""
    if folder.path.endswith(".parquet"):
        return []
    return [name for name in folder.names() if _YEAR_FILE_PATTERN.fullmatch(name)]


def date_matches_year_file() -> Column:
    """Return a predicate that checks `file_name` is the `YYYY.parquet` for the row's date."""
    return col("file_name") == concat(year_label(), lit(".parquet"))


def write_weight_files(weights: DataFrame, root: str) -> None:
    """Write weights to a new `root`: a folder per portfolio, a Parquet table per `file_name`."""
    name_col = col("file_name")
    output_df = weights.withColumns(
        {
            "portfolio": safe_folder_name("signal_name"),
            "file_name": when(
                name_col.rlike(_PORTABLE_FILE_NAME_PATTERN), name_col
            ).otherwise(safe_folder_name(name_col)),
        }
    )
    build_table_writer(output_df, ["portfolio", "file_name"]).parquet(root)

    root_dir = Folder(weights.sparkSession, root)
    for portfolio in root_dir.partition_values("portfolio"):
        root_dir.rename(f"portfolio={portfolio}", portfolio)
        folder = root_dir / portfolio
        for file_name in folder.partition_values("file_name"):
            folder.rename(f"file_name={file_name}", unquote(file_name))


def read_weight_files(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """Read the year files of all portfolio folders in `root`, ignoring all other files.

    Returns the weights, with `file_year` parsed from the file name, and the folders that have no
    year file. A missing signal_name defaults to the folder name.
    """
    root_dir = Folder(spark, root)
    if not root_dir.exists():
        raise MissingInputError(f"no weight folders found at {root}")
    folders = root_dir.data_names()
    year_files = {name: list_year_files(root_dir / name) for name in folders}
    paths = [
        f"{root_dir.path}/{name}/{file}"
        for name in folders
        for file in year_files[name]
    ]

    path_pattern = r"/([^/]+)/([0-9]{4})\.parquet(/part-[^/]+)?$"
    file_path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    df = spark.read.schema(WEIGHTS.schema()).parquet(*paths)
    df = df.select(
        coalesce("signal_name", regexp_extract(file_path, path_pattern, 1)).alias(
            "signal_name"
        ),
        regexp_extract(file_path, path_pattern, 2).cast("int").alias("file_year"),
        *PANEL_KEY,
        "weight",
    )
    return nullify_non_finite(df).distinct(), [
        name for name in folders if not year_files[name]
    ]
