"""Helpers for building small test inputs and comparing results."""

import importlib
from collections.abc import Callable
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alphaloom.sources.tables import Table

QUERY_MODULES = (
    "panel",
    "signals",
    "inspection",
    "quantiles",
    "information",
    "backtests",
    "portfolios",
    "models",
    "streams",
)


def discover_queries_with_sql() -> dict[str, tuple[Callable, str]]:
    """Return each public query that has a matching statement in its sibling `_sql` module."""
    queries = {}
    for module_name in QUERY_MODULES:
        query_module = importlib.import_module(f"alphaloom.queries.{module_name}")
        sql_module = importlib.import_module(f"alphaloom.queries.{module_name}_sql")
        for name, query in vars(query_module).items():
            is_defined_in_module = (
                getattr(query, "__module__", None) == query_module.__name__
            )
            if (
                is_defined_in_module
                and not name.startswith("_")
                and hasattr(sql_module, name.upper())
            ):
                queries[name] = query, getattr(sql_module, name.upper())
    return queries


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal schemas and rows, ignoring row order. Doubles may differ by `tolerance`."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    double_cols = [field.name for field in actual.schema if field.type == pa.float64()]
    exact_cols = [name for name in actual.column_names if name not in double_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + double_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        assert actual[name].equals(expected[name]), f"column {name} differs"
    for name in double_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls of {name} differ"
        np.testing.assert_allclose(
            actual[name].fill_null(0),
            expected[name].fill_null(0),
            rtol=1e-12,
            atol=tolerance,
            equal_nan=False,
            err_msg=name,
        )


def day(offset: int) -> date:
    """Return the date `offset` days after the sample cutoff."""
    return date(2018, 1, 1) + timedelta(days=int(offset))


def make_arrow_table(schema: StructType, rows: list[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: str | StructType, rows: list[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_table(data_dir: Path, table: Table, rows: list[tuple]) -> str:
    """Write rows as Parquet to the path where queries expect the table, and return that path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table.schema(), rows), table.path_in(data_dir))
    return table.path_in(data_dir)


def read_clean_table(data_dir: str, table: Table) -> pd.DataFrame:
    """Read a table into pandas, deduplicate by key and replace non-finite floats with NaN."""
    pdf = pd.read_parquet(table.path_in(data_dir)).drop_duplicates(list(table.key))
    float_pdf = pdf.select_dtypes(float)
    return pdf.assign(**float_pdf.where(np.isfinite(float_pdf)))


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect a column's values, sorted by `order_by` (date by default)."""
    return [row[name] for row in df.orderBy(*(order_by or ["date"])).collect()]


def get_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Map the relative path of each file under `directory` to its modification time."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in files}
