"""Tests for ARC and WARC handling. All archives are synthetic; some are deliberately corrupt."""

import base64
import gzip
import hashlib
import random
import zlib
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, concat_ws, lit

from alphaloom.llm import arc_conversion, warc
from alphaloom.llm.arc import iter_arc_records
from alphaloom.llm.arc_conversion import convert_to_warc
from alphaloom.llm.archive_files import read_files
from alphaloom.llm.lots import plan_file_batches
from tests.llm import corpus
from tests.support import make_df

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def make_arc_record(
    url: str, block: bytes, version=1, date="19961104142103", kind="text/html"
) -> bytes:
    v2_fields = " 200 0123456789abcdef - 209 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {kind}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def opening(version: int = 1) -> bytes:
    block = f"{version} 0 Example\nURL IP-address Archive-date Content-type Archive-length\n"
    return make_arc_record(
        "filedesc://old.arc", block.encode(), version, kind="text/plain"
    )


def page(name: str, payload: bytes, **kwargs) -> bytes:
    return make_arc_record(
        f"http://example.org/{name}", HTTP_HEADERS + payload, **kwargs
    )


def files(spark, contents: list):
    return corpus.with_clashing_columns(
        make_df(spark, "content binary", [(c,) for c in contents])
    )


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reads_blocks_by_declared_length(version, pack):
    embedded_record = b"\n" + make_arc_record("http://inner.example/", b"x", version)
    records = [
        opening(version),
        make_arc_record(
            "http://example.org/a b 1.html",
            embedded_record,
            version,
            kind="text/html; x=1",
        ),
        make_arc_record("dns:example.org", b"", version, date="19970102"),
    ]
    first, second, third = iter_arc_records(b"".join(map(pack, records)))
    assert first.is_version_block and second.position == len(records[0])
    assert second.fields["url"] == b"http://example.org/a b 1.html"
    assert second.fields["content_type"] == b"text/html; x=1"
    assert second.fields.get("result_code") == (b"200" if version == 2 else None)
    assert (second.block, second.time) == (
        embedded_record,
        datetime(1996, 11, 4, 14, 21, 3),
    )
    assert (third.block, third.time) == (b"", datetime(1997, 1, 2))


def test_version_block_sets_header_format_for_subsequent_records():
    content = opening(2) + page("a", b"", version=2) + opening(1) + page("b", b"")
    has_checksum = ["checksum" in record.fields for record in iter_arc_records(content)]
    assert has_checksum == [True, True, False, False]


def test_reports_corruption_without_dropping_valid_records():
    content = (
        opening()
        + b"no header\n\xff\n"
        + page("a", b"one")
        + page("b", b"cut short")[:-4]
    )
    _, malformed, valid, truncated = iter_arc_records(content)
    assert (malformed.fields, malformed.block) == ({}, b"no header\n\xff\n")
    assert (
        not valid.is_truncated
        and truncated.is_truncated
        and truncated.block.endswith(b"cut sh")
    )
    truncated_gzip = (
        gzip.compress(opening()) + gzip.compress(page("a", b"one" * 50))[:-30]
    )
    assert [record.is_truncated for record in iter_arc_records(truncated_gzip)] == [
        False,
        True,
    ]


def test_conversion_sets_types_timestamps_digests_and_deterministic_ids(
    spark, tmp_path
):
    # The huge payload's length overflows the three low bytes of the gzip trailer's size field.
    payloads = {
        "empty": b"",
        "bytes": bytes(range(256)) + b"\r\n\r\nWARC/",
        "huge": b"x" * 2**24,
    }
    valid_arc = opening() + b"".join(
        page(name, payload) for name, payload in payloads.items()
    )
    malformed_arc = (
        opening(2)
        + b"junk\n"
        + make_arc_record("ftp://example.org/é f", b"file", 2, date="19969999")
    )
    input_df = files(spark, [valid_arc, gzip.compress(malformed_arc), None, b""])
    rows = warc.read_records(convert_to_warc(input_df, f"{tmp_path}/a")).collect()

    type_counts = Counter(row.record_type for row in rows)
    assert type_counts == {"warcinfo": 2, "response": 3, "resource": 1, "metadata": 1}
    rows_by_uri = {row.target_uri: row for row in rows}
    for name, payload in payloads.items():
        row = rows_by_uri[f"http://example.org/{name}"]
        assert (row.date, row.http_headers) == ("1996-11-04T14:21:03Z", HTTP_HEADERS)
        assert row.payload == payload
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert f"WARC-Payload-Digest: sha1:{digest}\r\n" in row.warc_headers
        assert "WARC-IP-Address: 192.0.2.7\r\n" in row.warc_headers
    assert rows_by_uri["ftp://example.org/%C3%A9%20f"].date == "1970-01-01T00:00:00Z"

    rerun_df = warc.read_records(convert_to_warc(input_df.coalesce(1), f"{tmp_path}/b"))
    rerun_ids = sorted(row.record_id for row in rerun_df.select("record_id").collect())
    assert rerun_ids == sorted({row.record_id for row in rows})


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    convert_to_warc(
        files(spark, [opening() + page("a", b"one")]).coalesce(1), f"{tmp_path}/out"
    )
    (path,) = (tmp_path / "out").glob("part-*.warc.gz")
    remaining, members = path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert len(members) == 2 and all(
        member.startswith(b"WARC/1.1\r\n") for member in members
    )
    block = HTTP_HEADERS + b"one"
    assert members[1].endswith(
        b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (len(block), block)
    )


@pytest.mark.parametrize(("by_name", "original"), [(False, "b"), (True, "c")])
def test_deduplicates_large_payloads_as_revisit_records(
    scattered, tmp_path, by_name, original
):
    large_payload = b"L" * 1_000
    small_payload = b"s" * 999
    first_arc = (
        opening()
        + page("a", large_payload)
        + page("d", small_payload)
        + page("e", small_payload)
    )
    second_arc = (
        opening()
        + page("b", large_payload, date="19950101000000")
        + page("c", large_payload)
    )
    precedence = col("target_uri") if by_name else None
    input_df = files(scattered, [first_arc, second_arc, second_arc])
    records_df = warc.read_records(
        convert_to_warc(input_df, f"{tmp_path}/out", precedence)
    )
    assert {
        row.payload for row in records_df.filter("record_type = 'revisit'").collect()
    } == {b""}

    rows = warc.captures(records_df).collect()
    assert sorted(row.target_uri[-1] for row in rows) == list("abbccde")
    (original_id,) = {row.record_id for row in rows if row.target_uri[-1] == original}
    for row in rows:
        name = row.target_uri[-1]
        payload = large_payload if name in "abc" else small_payload
        assert row.payload_bytes == len(payload)
        assert row.payload_sha1 == hashlib.sha1(payload).hexdigest()
        is_revisit = name in "abc" and name != original
        expected = ("revisit", original_id) if is_revisit else ("response", None)
        assert (row.record_type, row.refers_to) == expected


def test_preserves_capture_with_very_long_header_line(spark, tmp_path):
    name = "x y" * 700_000
    warc_df = convert_to_warc(
        files(spark, [opening() + page(name, b"one")]), f"{tmp_path}/out"
    )
    (row,) = warc.captures(warc.read_records(warc_df)).collect()
    assert row.target_uri == f"http://example.org/{name.replace(' ', '%20')}"


def test_batched_conversion_avoids_shuffle_and_breaks_ties_by_id(
    scattered, tmp_path, monkeypatch
):
    (tmp_path / "old").mkdir()
    for n in range(6):
        content = (
            opening()
            + page(f"{n}", b"L" * 1_000 if n != 2 else b"")
            + page(f"{n}s", b"s")
        )
        (tmp_path / "old" / f"crawl {n}.arc").write_bytes(content)
    plans = []
    original_write_members = arc_conversion.write_members

    def write_members_spy(batches: list, *args) -> None:
        plans.extend(
            batch_df._jdf.queryExecution().executedPlan().toString()
            for batch_df in batches
        )
        original_write_members(batches, *args)

    monkeypatch.setattr(arc_conversion, "write_members", write_members_spy)
    arc_df = read_files(scattered, f"{tmp_path}/old")
    warc_df = convert_to_warc(arc_df, f"{tmp_path}/new", lot_bytes=350)
    rows = warc.captures(warc.read_records(warc_df)).collect()
    assert len(plans) == 2 and not any("partitioning" in plan for plan in plans)
    assert len(rows) == 12
    *revisits, original = sorted(row for row in rows if row.payload_bytes == 1_000)
    assert [row.refers_to for row in (*revisits, original)] == [
        original.record_id
    ] * 4 + [None]


def test_batch_filter_prunes_files_from_other_batches(spark, tmp_path):
    for name in "abc":
        (tmp_path / name).write_bytes(name.encode())
    files_df = read_files(spark, str(tmp_path)).withColumn(
        "file", concat_ws("", "path")
    )
    predicates = [
        predicate
        for predicate, _ in plan_file_batches(
            files_df.select("file", lit(5).alias("size")), 10
        )
    ]
    (tmp_path / "a").unlink()
    assert len(predicates) == 2
    assert [row.content for row in files_df.filter(predicates[1]).collect()] == [b"c"]


def test_read_raises_on_block_digest_mismatch(spark):
    corrupt_record = warc.serialize_record({"WARC-Type": "resource"}, b"right").replace(
        b"right", b"wrong"
    )
    with pytest.raises(PythonException, match="is damaged"):
        warc.read_records(files(spark, [corrupt_record])).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    warc_df = convert_to_warc(files(spark, []), f"{tmp_path}/out")
    assert warc.captures(warc.read_records(warc_df)).collect() == []


def test_truncated_gzip_preserves_header_and_partial_block():
    block = random.Random(0).randbytes(100_000)
    header = b"http://example.org/ 192.0.2.1 20080430204825 image/png %d\n" % len(block)
    (capture,) = iter_arc_records(gzip.compress(header + block)[:60_000])
    assert capture.fields.get("url") == b"http://example.org/" and capture.is_truncated
    assert len(capture.block) > 59_000 and block.startswith(capture.block)
