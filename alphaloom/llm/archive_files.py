"""Read and write web archive files on any file system that Spark supports."""

import gzip
import io
import zlib
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, substring

from alphaloom.sources.folders import Folder

COMPRESSION_LEVEL = 1

# Exceptions raised when reading truncated or corrupt compressed data.
DECOMPRESSION_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_CHUNK_BYTES = 1 << 24


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file with its `path` and `content`. Tasks load whole, compressed files.

    Filters on `path` are pushed down, so Spark does not open non-matching files.
    """
    files = spark.read.format("binaryFile").load(path)
    return files.select(col("_metadata.file_path").alias("path"), "content")


def open_stream(content: bytes) -> io.BufferedIOBase:
    """Open a file's bytes as a stream, decompressing on the fly if they are gzipped."""
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content.startswith(_GZIP_MAGIC) else stream


def read_block(stream: io.BufferedIOBase, declared_length: int) -> bytes:
    """Read up to `declared_length` bytes, stopping early at EOF or on a decompression error.

    Reads in chunks so that a corrupt length cannot cause a huge allocation.
    """
    chunks = []
    with suppress(*DECOMPRESSION_ERRORS):
        while declared_length and (
            chunk := stream.read1(min(declared_length, _READ_CHUNK_BYTES))
        ):
            chunks.append(chunk)
            declared_length -= len(chunk)
    return b"".join(chunks)


def compress_gzip_member(record: bytes) -> bytes:
    """Compress a record as its own gzip member, so that it can be indexed by offset.

    The result always ends in a zero byte. A member ends with the most significant byte of the
    uncompressed length; if that is nonzero, an empty member is appended, which readers skip.
    """
    member = zlib.compress(record, COMPRESSION_LEVEL, _GZIP_WBITS)
    return member + compress_gzip_member(b"") if member[-1] else member


def write_members(lots: list[DataFrame], out_dir: str, suffix: str) -> None:
    """Write the gzip members in the `member` column to a new folder, one file per partition.

    Members must come from `compress_gzip_member`. The batches in `lots` are written sequentially
    with Spark's text writer, so failed or retried tasks leave no partial output. That writer
    requires a line separator, so each member's trailing zero byte is stripped and used as one.
    """
    line = substring("member", 1, length("member") - 1).cast("string")
    for batch_index, members in enumerate(lots):
        writer = members.select(line).write.mode("append" if batch_index else "error")
        writer.text(out_dir, compression="none", lineSep="\0")
    folder = Folder(lots[0].sparkSession, out_dir)
    for name in folder.data_names():
        folder.rename(name, name.removesuffix(".txt") + suffix)
