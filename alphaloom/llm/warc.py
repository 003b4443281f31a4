"""Serialize and parse WARC 1.1 records."""

import base64
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha1, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alphaloom.errors import InputError
from alphaloom.llm.archive_files import open_stream, read_block
from alphaloom.llm.arrays import BATCH_BYTES
from alphaloom.llm.scratch import store

# Content type of a record block that contains an HTTP response.
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"

_RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "warc_headers string, http_headers binary, payload binary"
)
_BLANK_LINE = re.compile(rb"\n\r?\n")
_ROWS_PER_BATCH = 4_096


def serialize_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a record, adding its block length and digest. Headers set to None are omitted."""
    headers = headers | {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def labelled_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its headers (including the trailing blank line) and payload."""
    separator = _BLANK_LINE.search(block)
    payload_start = separator.end() if separator else len(block)
    return block[:payload_start], block[payload_start:]


def read_records(files: DataFrame) -> DataFrame:
    """Parse the plain or compressed WARC files in `content` into one row per record.

    Null files are skipped. `payload` is the data after `http_headers`, or the entire block for
    non-HTTP records. A malformed record or a SHA-1 block digest mismatch fails the job.
    """
    return parse_files(files.select("content"), _parse_warc, _RECORD_SCHEMA)


def captures(records: DataFrame) -> DataFrame:
    """Return response and revisit records with their resolved `payload_bytes` and `payload_sha1`.

    A revisit gets these columns and `original_http_headers` from the response it refers to. They
    are null if that response is missing from `records`.
    """
    metadata = records.where(col("record_type").isin("response", "revisit")).select(
        *(
            "record_id",
            "record_type",
            "target_uri",
            "date",
            "refers_to",
            "http_headers",
        ),
        struct(
            F.length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_sha1"),
        ).alias("own"),
    )
    metadata = store(metadata, "captures")
    is_response = col("record_type") == "response"
    originals = (
        metadata.where(is_response)
        .select("record_id", "own", "http_headers")
        .distinct()
    )
    originals = store(
        originals.toDF("refers_to", "original", "original_http_headers"), "originals"
    )
    revisits = metadata.where(~is_response).join(originals, "refers_to", "left")
    resolved = metadata.where(is_response).unionByName(
        revisits.withColumn("own", col("original")).drop("original"),
        allowMissingColumns=True,
    )
    return resolved.select("*", "own.*").drop("own")


def parse_files(
    files: DataFrame, parser: Callable[..., Iterable], ddl: str
) -> DataFrame:
    """Call `parser` with each file's column values and emit its rows in size-limited batches."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for batch in batches:
            for file_row in zip(*batch.columns):
                for row in parser(*(value.as_py() for value in file_row)):
                    rows.append(row)
                    n_bytes += sum(
                        len(value) for value in row if isinstance(value, bytes)
                    )
                    if n_bytes > BATCH_BYTES or len(rows) == _ROWS_PER_BATCH:
                        yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)
                        rows, n_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return files.dropna(subset="content").mapInArrow(parse_partition, schema)


def _parse_warc(content: bytes) -> Iterator[tuple]:
    stream = open_stream(content)
    for version_line in filter(bytes.strip, stream):
        header_lines = []
        while (line := stream.readline()).strip():
            header_lines.append(line)
        header_text = re.sub(
            r"\r?\n[ \t]+", " ", b"".join(header_lines).decode(errors="replace")
        )
        fields = (field.partition(":") for field in header_text.split("\n"))
        headers = {name.lower(): value.strip() for name, _, value in fields}
        length = headers.get("content-length", "")
        if not version_line.startswith(b"WARC/") or not length.isdecimal():
            raise InputError(f"not a WARC record: {version_line[:80]!r}")
        block = read_block(stream, int(length))
        digest = headers.get("warc-block-digest", "")
        has_sha1_digest = re.fullmatch("sha1:[A-Z2-7]{32}", digest)
        if (
            len(block) < int(length)
            or has_sha1_digest
            and digest != labelled_digest(block)
        ):
            raise InputError(
                f"the WARC record {headers.get('warc-record-id')} is damaged"
            )
        is_http = headers.get("content-type", "").startswith("application/http")
        names = (
            "warc-record-id",
            "warc-type",
            "warc-target-uri",
            "warc-date",
            "warc-refers-to",
        )
        yield *map(headers.get, names), header_text, *(
            split_http(block) if is_http else (None, block)
        )
