"""Table definitions (schemas and keys) and their readers.

Reads give operators two guarantees: NaN and infinite values are replaced with null, and duplicate
rows are removed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from alphaloom.conventions import (
    SIGNAL_KEY,
    DEFAULT_SIGNAL_NAME,
    FIVE_FACTORS,
    PANEL_KEY,
    Columns,
)
from alphaloom.errors import EmptyInputError, MissingInputError, SchemaError
from alphaloom.functions.numeric import finite_or_null
from alphaloom.plans.groups import deduplicate

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()

# A column stored as timestamp can be read as timestamp_ntz, giving its UTC wall-clock time.
_ALSO_READABLE = {"timestamp_ntz": "timestamp"}
_NO_TABLE_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


@dataclass(frozen=True)
class Table:
    """A table definition. Rows with the same `key` are exact duplicates."""

    name: str
    key: Columns
    types: dict[str, DataType]
    has_copies: bool = True

    def path_in(self, folder: str) -> str:
        return f"{folder}/{self.name}.parquet"

    def schema(self, columns: Columns | None = None) -> StructType:
        """Return the schema of the key columns plus `columns`, or of all columns by default."""
        names = list(
            self.types if columns is None else dict.fromkeys([*self.key, *columns])
        )
        if unknown := [name for name in names if name not in self.types]:
            raise SchemaError(f"{self.name} has no column {', '.join(unknown)}")
        return StructType([StructField(name, self.types[name]) for name in names])

    def extended(self, extra_schema: StructType) -> Table:
        """Return a copy with extra columns. Columns that are already declared keep their types."""
        extra_types = {
            field.name: field.dataType
            for field in extra_schema
            if field.name not in self.types
        }
        return replace(self, types=self.types | extra_types)

    def scan(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns | None = None,
        stored: StructType | None = None,
    ) -> DataFrame:
        """Validate the stored schema and read the rows without deduplicating them.

        `columns` may include undeclared columns present in the files; they keep their stored types.
        """
        stored = stored or read_stored_schema(spark, path, self.name)
        schema = self.extended(stored).schema(
            list(self.types) if columns is None else columns
        )
        require_columns(stored, schema, f"{self.name} at {path}")
        return nullify_non_finite(spark.read.schema(schema).parquet(path))

    def read(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns | None = None,
        cluster_by: Columns = (),
    ) -> DataFrame:
        """Read one row per key. `cluster_by` can avoid a downstream shuffle; see `deduplicate`."""
        df = self.scan(spark, path, columns)
        return deduplicate(df, cluster_by) if self.has_copies else df

    def load(
        self, spark: SparkSession, folder: str, *columns: str, cluster_by: Columns = ()
    ) -> DataFrame:
        """Call `read` on `<folder>/<name>.parquet`."""
        return self.read(spark, self.path_in(folder), columns or None, cluster_by)


def read_stored_schema(spark: SparkSession, path: str, what: str) -> StructType:
    """Return the schema of the files at `path`. Raise MissingInputError if there are none."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() in _NO_TABLE_ERRORS:
            raise MissingInputError(f"no {what} table found at {path}") from None
        raise


def require_columns(actual: StructType, required: StructType, what: str) -> None:
    """Raise a SchemaError listing every column that is missing or has the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = []
    for field in required:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] not in (
            expected_type,
            _ALSO_READABLE.get(expected_type),
        ):
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{what}: {'; '.join(errors)}")


def require_non_empty(df: DataFrame, what: str) -> DataFrame:
    """Return `df`, or raise EmptyInputError if it is empty. On a plain scan this reads one row."""
    if df.isEmpty():
        raise EmptyInputError(f"{what} is empty")
    return df


def filter_or_assign_signal_name(
    df: DataFrame, signal_name: str | None = None
) -> DataFrame:
    """Filter signals or portfolios to `signal_name`, or add that column if it is missing."""
    if "signal_name" not in df.columns:
        name = DEFAULT_SIGNAL_NAME if signal_name is None else signal_name
        return df.select(lit(name).alias("signal_name"), "*")
    return df if signal_name is None else df.filter(col("signal_name") == signal_name)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def double_types(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, DOUBLE)


_PANEL = {"date": DATE, "barrid": STRING}
_NAMED_PANEL = {"signal_name": STRING, **_PANEL}
_MARKET_DATA = {
    "ticker": STRING,
    **double_types("price", "return", "specific_risk", "predicted_beta"),
}

# return and specific_risk are percentages in the asset panel and its feed, and decimals elsewhere.
ASSETS = Table("assets", PANEL_KEY, {**_PANEL, **_MARKET_DATA, "in_universe": BOOLEAN})

MERGED_ASSETS = Table("assets", PANEL_KEY, {**ASSETS.types, "update_id": LONG})

# Additional panel columns from another vendor. Market cap and book equity are in millions.
ASSET_DETAILS = Table(
    "asset_details",
    PANEL_KEY,
    {**_PANEL, "market_cap": DOUBLE, "volume": LONG, "book_equity": DOUBLE},
)

ASSET_UPDATES = Table(
    "asset_updates",
    ("update_id",),
    {
        "update_id": LONG,
        "received_at": TimestampNTZType(),
        "kind": STRING,
        **ASSETS.types,
        "note": STRING,
    },
)

# A single signal, as written by signal creation.
SIGNAL = Table(
    "signal",
    PANEL_KEY,
    {**_PANEL, **_MARKET_DATA, **double_types("signal", "score", "alpha")},
)

# Multiple signals in long format, identified by signal_name.
SIGNALS = Table(
    "signals",
    (*SIGNAL_KEY, *PANEL_KEY),
    {
        **_NAMED_PANEL,
        **double_types("return", "specific_risk", "predicted_beta", "signal", "alpha"),
    },
)

WEIGHTS = Table(
    "weights", (*SIGNAL_KEY, *PANEL_KEY), {**_NAMED_PANEL, "weight": DOUBLE}
)

WEIGHT_RERUNS = Table(
    "weight_reruns",
    (*SIGNAL_KEY, "file_name", *PANEL_KEY),
    {**WEIGHTS.types, "file_name": STRING},
)

EXPOSURES = Table(
    "exposures",
    (*PANEL_KEY, "factor"),
    {**_PANEL, "factor": STRING, "exposure": DOUBLE},
)

FACTOR_COV = Table(
    "factor_cov",
    ("date", "factor_1", "factor_2"),
    {"date": DATE, "factor_1": STRING, "factor_2": STRING, "covariance": DOUBLE},
    has_copies=False,
)

FACTORS = Table(
    "factors",
    ("date",),
    {"date": DATE, **double_types(*FIVE_FACTORS, "rf")},
    has_copies=False,
)

INDEX_RETURNS = Table(
    "index_returns", ("date",), {"date": DATE, "bmk_return": DOUBLE}, has_copies=False
)

BACKTEST_CONFIGS = Table(
    "backtest_configs",
    ("config_id",),
    {
        "config_id": LONG,
        "signal_name": STRING,
        "gamma": STRING,
        "constraints_json": STRING,
    },
    has_copies=False,
)
