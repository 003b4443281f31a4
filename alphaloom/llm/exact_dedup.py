"""Streaming exact deduplication of incoming Parquet files, with state that never expires.

Each file is read and hashed once, into a ledger table of row digests, ids and locations (file and
row index). The ledger is streamed into RocksDB, which keeps one entry per digest: the row count,
the row to keep, and the first row seen (the `witness`). No text is stored in the state.

Rows that share a digest are candidate duplicates (`hits`). Each is compared once, byte for byte,
with the witness's text to detect hash collisions. Their locations are broadcast to the file scan,
so no other text is shuffled and no other file is reopened.

Hot keys are aggregated map-side, and their rows only meet in joins of materialized tables, where
adaptive query execution handles the skew. No Python code runs on the executors.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from alphaloom.llm.lots import MAX_BATCH_ROWS, rows_at, exclude_rows_at
from alphaloom.llm.rows import alias_columns, text_bytes, unwrap_row
from alphaloom.llm.scratch import Scratch, store
from alphaloom.plans.workspace import temporary_path
from alphaloom.session import ROCKSDB_STATE_STORE_CONFIG, configured
from alphaloom.sources.folders import Folder, read_partitions

DIGEST_BYTES = 32

_PLACE = ["file", "row"]

# By default, Spark skips files whose timestamp is over a week older than that of the newest file.
_ANY_FILE_AGE = "36500d"

# A single-batch stream does not reuse its state stores, so unload them to free memory for later jobs.
_CLOSE_STORES = "spark.sql.streaming.stateStore.unloadOnCommit"


def find_exact_duplicates(
    spark: SparkSession,
    source_path: str,
    state_dir: str,
    files_per_batch: int | None = None,
    digest_bytes: int = DIGEST_BYTES,
    lot_rows: int = MAX_BATCH_ROWS,
) -> DataFrame:
    """Update the state in `state_dir` with the files at `source_path`, and flag duplicate rows.

    Returns, for every row: `doc_id`, its `file` and `row`, `keep_id` (the largest `doc_id` among
    rows with the same `text`), `group_size` (the number of such rows), `kept` and `text_sha256`.

    Later calls read only new files and the existing rows whose digests they match. A call after a
    failure resumes from the checkpoint. Source files must not be modified once written.

    Null text is treated as empty, and texts may be of any length. Null ids rank lowest. Among rows
    with the same id and text, the last in file order is `kept`, so each text is kept exactly once.
    Lowering `digest_bytes` shrinks the state but causes more hash collisions, and `lot_rows` limits
    the number of row locations per broadcast. Neither affects the result.
    """
    state_folder = Folder(spark, state_dir)
    schema = spark.read.parquet(source_path).schema
    collisions_dir = state_folder / "strays"
    run_id = len(collisions_dir.data_names())

    source_stream = _arrivals(Folder(spark, source_path), schema, files_per_batch)
    sha256 = unhex(sha2(text_bytes(), 256))
    entries = _select_with_row_location(
        source_stream, id=col("doc_id"), sha256=sha256, call=lit(run_id)
    )
    ledger_dir = state_folder / "ledger"
    _run(
        entries.writeStream.option("path", ledger_dir.path),
        state_folder / "ledger-checkpoint",
    )

    digest_column = {"digest": substring("sha256", 1, digest_bytes)}
    with configured(
        spark, ROCKSDB_STATE_STORE_CONFIG | {_CLOSE_STORES: not files_per_batch}
    ):
        candidate_groups = _update_dedup_state(
            _arrivals(ledger_dir, entries.schema, files_per_batch).withColumns(
                digest_column
            ),
            state_folder,
        )
    entries = (
        spark.read.schema(entries.schema)
        .parquet(ledger_dir.path)
        .withColumns(digest_column)
    )
    # List the source files only after the stream finishes, to include every file it processed.
    texts = _select_with_row_location(
        spark.read.schema(schema).parquet(source_path), bytes=text_bytes()
    )
    with Scratch() as scratch:
        entries = store(
            entries.join(scratch.store(candidate_groups, "hits"), "digest", "left"),
            "entries",
        )
        unverified = entries.filter(
            (col("call") == run_id) & col("witness").isNotNull()
        )
        collisions = _false_hits(texts, unverified, lot_rows, scratch)
        # The rename commits this run. If it fails earlier, the next run takes over its id and rows.
        staging_name = f"_{uuid.uuid4().hex}"
        collisions.write.parquet((collisions_dir / staging_name).path)
        collisions_dir.rename(staging_name, f"call-{run_id}")

    collision_paths = [
        (collisions_dir / name).path for name in collisions_dir.data_names()
    ]
    resolved = _resolve_hash_collisions(
        entries, spark.read.schema(collisions.schema).parquet(*collision_paths)
    )
    canonical_row = coalesce("group.keeper", _row_identity())
    return resolved.select(
        col("id").alias("doc_id"),
        *_PLACE,
        canonical_row["id"].alias("keep_id"),
        coalesce("group.n_rows", lit(1)).alias("group_size"),
        (canonical_row == _row_identity()).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
    )


def mark_duplicates_in_files(
    spark: SparkSession,
    source_path: str,
    state_dir: str,
    files_per_batch: int | None = None,
    digest_bytes: int = DIGEST_BYTES,
    lot_rows: int = MAX_BATCH_ROWS,
) -> DataFrame:
    """Return the source rows with `keep_id`, `group_size`, `kept` and `text_sha256` added.

    See `find_exact_duplicates` for the meaning of these columns.
    """
    rows = _select_with_row_location(
        spark.read.parquet(source_path), columns=struct("*")
    )
    dedup_results = find_exact_duplicates(
        spark, source_path, state_dir, files_per_batch, digest_bytes, lot_rows
    )
    duplicates = dedup_results.filter(col("group_size") > 1).drop(
        "doc_id", "text_sha256"
    )
    marked = store(
        rows_at(rows, duplicates, lot_rows).join(duplicates, _PLACE, "left"), "copies"
    )
    marked = marked.unionByName(
        exclude_rows_at(rows, duplicates, lot_rows), allowMissingColumns=True
    )
    return unwrap_row(
        marked.drop(*_PLACE).withColumnRenamed("columns", "row"),
        keep_id=coalesce("keep_id", "row.doc_id"),
        group_size=coalesce("group_size", lit(1)),
        kept=coalesce("kept", lit(True)),
        text_sha256=sha2(text_bytes("row.text"), 256),
    )


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """Run `mark_duplicates_in_files` on a DataFrame, writing it first to give its rows locations."""
    temp_dir = temporary_path(docs.sparkSession, "exact-dedup")
    docs.write.parquet(f"{temp_dir}/arrivals")
    return mark_duplicates_in_files(
        docs.sparkSession, f"{temp_dir}/arrivals", f"{temp_dir}/state"
    )


def _arrivals(
    source: Folder, schema: StructType, files_per_batch: int | None
) -> DataFrame:
    reader = source.spark.readStream.schema(schema).option("maxFileAge", _ANY_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source.as_pattern())


def _run(writer: DataStreamWriter, checkpoint: Folder) -> None:
    """Run a streaming query until it has processed all available files."""
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint.path
    ).awaitTermination()


def _select_with_row_location(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select `columns` from a direct file scan, along with each row's file and row index."""
    metadata = docs.metadataColumn("_metadata")
    # Strip the URI scheme, which streaming and batch reads format differently for the same path.
    file = regexp_replace(metadata["file_path"], "^[^/]*/+", "")
    return docs.select(
        file.alias("file"), metadata["row_index"].alias("row"), *alias_columns(columns)
    )


def _row_identity() -> Column:
    """Return a struct of the row's id and location, which also serves as its sort key."""
    return struct("id", *_PLACE)


def _duplicate_group_agg() -> Column:
    return struct(count("*").alias("n_rows"), F.max(_row_identity()).alias("keeper"))


def _update_dedup_state(entries: DataFrame, state_folder: Folder) -> DataFrame:
    """Merge new entries into the state; return `digest`, `group` and `witness` per repeated digest.

    Each micro-batch logs the groups it updated. Groups only grow, so replays are idempotent.
    """
    first_seen = F.min(struct("call", *_PLACE)).alias("witness")
    digest_groups = entries.groupBy("digest").agg(
        _duplicate_group_agg().alias("group"), first_seen
    )
    log_dir = state_folder / "hits"

    def append_to_log(batch_df: DataFrame, _: int) -> None:
        batch_df.filter(col("group.n_rows") > 1).write.mode("append").parquet(
            log_dir.path
        )

    _run(
        digest_groups.writeStream.outputMode("update").foreachBatch(append_to_log),
        state_folder / "checkpoint",
    )
    logged_groups = read_partitions(
        log_dir, [log_dir.path] if log_dir.exists() else [], digest_groups.schema
    )
    return logged_groups.groupBy("digest").agg(
        F.max("group").alias("group"), F.min("witness").alias("witness")
    )


def _false_hits(
    texts: DataFrame, candidates: DataFrame, lot_rows: int, scratch: Scratch
) -> DataFrame:
    """Return hash collisions: candidates with the same digest as their witness but other `bytes`."""
    witness_location = [col("witness")[name].alias(name) for name in _PLACE]
    non_witnesses = candidates.filter(struct(*witness_location) != struct(*_PLACE))
    locations = non_witnesses.select(_PLACE).union(
        non_witnesses.select(witness_location).distinct()
    )
    texts = scratch.store(
        rows_at(texts, scratch.store(locations, "places"), lot_rows), "hit-texts"
    )
    pairs = non_witnesses.select(
        "digest", *_PLACE, struct(*witness_location).alias("original")
    )
    witness_texts = texts.select(struct(*_PLACE), "bytes").toDF(
        "original", "original_bytes"
    )
    text_pairs = pairs.join(texts, _PLACE).join(witness_texts, "original")
    return text_pairs.filter("bytes != original_bytes").select(
        "digest", *_PLACE, "bytes"
    )


def _resolve_hash_collisions(entries: DataFrame, collisions: DataFrame) -> DataFrame:
    """Return the entries with the `group` of each colliding digest split by text bytes."""
    if collisions.isEmpty():
        return entries
    with Scratch() as scratch:
        # Rows matching the witness have null bytes here, and nulls compare equal inside a struct.
        affected = entries.join(collisions, "digest", "left_semi").drop("group")
        affected = affected.join(collisions.drop("digest"), _PLACE, "left")
        affected = scratch.store(
            affected.withColumn("text", struct("digest", "bytes")), "mixed-hits"
        )
        groups = scratch.store(
            affected.groupBy("text").agg(_duplicate_group_agg().alias("own")),
            "stray-groups",
        )
        regrouped = store(
            affected.join(groups, "text").select(*_PLACE, "own"), "divided-hits"
        )
    return entries.join(regrouped, _PLACE, "left").withColumn(
        "group", coalesce("own", "group")
    )
