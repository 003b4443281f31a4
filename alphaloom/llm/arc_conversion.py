"""Convert legacy ARC archives to WARC, deduplicating large payloads.

The files are read twice. The first pass computes each capture's payload digest, which Spark uses to
identify duplicates. The second pass rewrites each file, replacing duplicates with revisit records.
The revisit lists are broadcast in size-bounded batches, so archive contents are never shuffled.
"""

import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    length,
    sha2,
    struct,
    to_json,
    unix_seconds,
)

from alphaloom.llm.arc import ArcRecord, iter_arc_records
from alphaloom.llm.archive_files import compress_gzip_member, read_files, write_members
from alphaloom.llm.lots import plan_file_batches
from alphaloom.llm.scratch import Scratch
from alphaloom.llm.warc import (
    HTTP_RESPONSE_CONTENT_TYPE,
    labelled_digest,
    parse_files,
    serialize_record,
    split_http,
)

MIN_REVISIT_BYTES = 1_000
LOT_BYTES = 64 << 20

# Standard WARC profile URI for a revisit whose payload digest matches an earlier record's.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_UNKNOWN_TIME = datetime(1970, 1, 1)
_CAPTURES = (
    "file string, file_id string, record_id string, target_uri string, date string, "
    "http_headers binary, payload_bytes long, payload_sha256 binary"
)


def convert_to_warc(
    arc_files: DataFrame,
    out_dir: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    lot_bytes: int = LOT_BYTES,
) -> DataFrame:
    """Convert the ARC files in `content` to .warc.gz files in a new folder and return those files.

    A version block becomes a `warcinfo` record, an HTTP capture a `response` and any other capture
    a `resource`. Unparsed bytes are preserved as `metadata`, incomplete blocks are marked as
    truncated, and invalid dates default to 1970-01-01. Record IDs are derived from the file's
    content hash and the record's offset, so the conversion is deterministic.

    Complete responses with identical payloads of at least `min_revisit_bytes` are deduplicated: the
    one with the highest `precedence` is kept, and the rest become `revisit` records that refer to
    it. `precedence` is an expression over `date`, `target_uri` and `http_headers`; by default the
    earliest capture is kept. Ties are broken by the largest record ID.

    Null and empty files produce no records, and payloads may be empty or of any length. A file that
    appears twice is converted twice, with identical output. If the input has the `path` column from
    `read_files`, each batch opens only its own files. Other columns are ignored.
    """
    if precedence is None:
        precedence = -unix_seconds(col("date").cast("timestamp"))
    file_id = sha2("content", 256)
    file_name = (
        concat_ws("", "path") if ("path", "string") in arc_files.dtypes else file_id
    )
    files = arc_files.select(
        file_name.alias("file"), file_id.alias("file_id"), "content"
    )
    captures = parse_files(files, _list_captures, _CAPTURES)
    capture = struct(precedence.alias("precedence"), "record_id", "target_uri", "date")
    captures = captures.filter(col("payload_bytes") >= min_revisit_bytes)

    with Scratch() as scratch:
        captures = captures.select(
            "file", "file_id", "payload_sha256", capture.alias("capture")
        )
        captures = scratch.store(captures, "captures")
        originals = (
            captures.groupBy("payload_sha256")
            .agg(F.max("capture").alias("original"), count("*").alias("n_captures"))
            .filter(col("n_captures") > 1)
        )
        record_id = col("capture.record_id")
        revisit = array(
            record_id, "original.record_id", "original.target_uri", "original.date"
        )
        revisits = (
            captures.join(scratch.store(originals, "originals"), "payload_sha256")
            .filter(record_id != col("original.record_id"))
            .groupBy("file", "file_id")
            .agg(collect_set(revisit).alias("revisits"))
        )
        revisits = scratch.store(revisits, "revisits")
        sizes = revisits.groupBy("file").agg(
            F.sum(length(to_json("revisits"))).alias("size")
        )
        batches = [
            files.filter(batch_filter).join(
                broadcast(revisits.filter(batch_filter)), ["file", "file_id"], "left"
            )
            for batch_filter, _ in plan_file_batches(sizes, lot_bytes)
        ]
        members = [
            parse_files(batch.drop("file"), _convert_records, "member binary")
            for batch in batches
        ]
        write_members(members, out_dir, ".warc.gz")
    return read_files(arc_files.sparkSession, out_dir)


def _list_captures(file: str, file_id: str, content: bytes) -> Iterator[tuple]:
    for record in iter_arc_records(content):
        headers = _build_warc_headers(record, file_id)
        if headers["WARC-Type"] == "response" and not record.is_truncated:
            http_headers, payload = split_http(record.block)
            header_values = (
                headers[name]
                for name in ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date")
            )
            # SHA-1 has known collisions, so compare payloads by SHA-256.
            digest = hashlib.sha256(payload).digest()
            yield file, file_id, *header_values, http_headers, len(payload), digest


def _convert_records(
    file_id: str, content: bytes, revisits: list[list[str]] | None
) -> Iterator[tuple]:
    originals = {record_id: original for record_id, *original in revisits or ()}
    for record in iter_arc_records(content):
        headers = _build_warc_headers(record, file_id)
        block = record.block
        if headers["WARC-Type"] == "resource":
            headers["WARC-Payload-Digest"] = labelled_digest(block)
        elif headers["WARC-Type"] == "response":
            http_headers, payload = split_http(block)
            headers["WARC-Payload-Digest"] = labelled_digest(payload)
            if original := originals.get(headers["WARC-Record-ID"]):
                header_names = (
                    "WARC-Refers-To",
                    "WARC-Refers-To-Target-URI",
                    "WARC-Refers-To-Date",
                )
                headers |= {"WARC-Type": "revisit", "WARC-Profile": IDENTICAL_PAYLOAD}
                headers |= zip(header_names, original)
                block = http_headers
        yield (compress_gzip_member(serialize_record(headers, block)),)


def _build_warc_headers(record: ArcRecord, file_id: str) -> dict[str, str | None]:
    is_capture = record.fields and not record.is_version_block
    url, ip = (record.fields[name] if is_capture else None for name in ("url", "ip"))
    if not record.fields:
        record_type, content_type = "metadata", ""
    elif record.is_version_block:
        record_type = "warcinfo"
        content_type = "text/plain"
    elif record.block.startswith(b"HTTP/"):
        # Ignore the URL scheme: crawlers also fetched other protocols through HTTP proxies.
        record_type = "response"
        content_type = HTTP_RESPONSE_CONTENT_TYPE
    else:
        record_type = "resource"
        content_type = quote(record.fields["content_type"], string.punctuation + " ")
    record_key = f"{file_id}#{record.position}"
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>",
        "WARC-Date": f"{(record.time or _UNKNOWN_TIME).isoformat()}Z",
        "WARC-Target-URI": url and quote(url, string.punctuation),
        "WARC-IP-Address": (
            None if ip in (None, b"-", b"0", b"0.0.0.0") else ip.decode()
        ),
        "WARC-Truncated": "unspecified" if record.is_truncated else None,
        "Content-Type": (
            content_type if "/" in content_type else "application/octet-stream"
        ),
    }
