"""Helpers for passing input columns through an operator without column name collisions."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, lit, struct, xxhash64

_DOCUMENT_COLUMNS = ("doc_id", "text")


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def row_key() -> Column:
    """Build a document key that tolerates null or non-unique `doc_id`s. Duplicate rows share a key."""
    return struct(col("doc_id").alias("id"), xxhash64(text_bytes()).alias("text_hash"))


def constant(values: list, data_type: str) -> Column:
    """Encode a short list as a single literal, which does not require Python on the executors."""
    return from_json(lit(json.dumps(values)), data_type)


def wrap_row(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct and add the operator's working columns."""
    return df.select(struct("*").alias("row"), *alias_columns(working_columns))


def unwrap_row(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the `row` struct and append the result columns, replacing any with the same name."""
    passthrough_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *alias_columns({name: col("row")[name] for name in passthrough_names}),
        *alias_columns(result_columns),
    )


def stash_extra_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except `doc_id` and `text` in an `aside` struct to avoid name collisions."""
    extra_columns = [
        f"`{name.replace('`', '``')}`"
        for name in docs.columns
        if name not in _DOCUMENT_COLUMNS
    ]
    # Parquet cannot store an empty struct, so always include `doc_id` as a field.
    return docs.select(
        *_DOCUMENT_COLUMNS, struct("doc_id", *extra_columns).alias("aside")
    )


def restore_extra_columns(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Restore the columns nested by `stash_extra_columns`, keeping the current `text`."""
    column_exprs = {
        name: col(name) if name in _DOCUMENT_COLUMNS else col("aside")[name]
        for name in columns
    }
    return docs.select(*alias_columns(column_exprs))


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
