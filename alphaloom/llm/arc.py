"""Parser for ARC files, the predecessor of the WARC format."""

import re
from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

from alphaloom.llm.archive_files import DECOMPRESSION_ERRORS, open_stream, read_block

# Record header patterns for each format version. Old crawlers left spaces in URLs and content
# types, so a header line is identified by its IP address, date and trailing numeric fields.
_COMMON_FIELDS_PATTERN = (
    rb"(?P<url>\S.*?) (?P<ip>[-\d.:a-fA-F]+) (?P<date>\d{8,17}) (?P<content_type>.*?)"
)
_V2_FIELDS_PATTERN = (
    rb" (?P<result_code>-|-?\d+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>-|\d+)"
    rb" (?P<filename>\S+)"
)
_LENGTH_FIELD_PATTERN = rb" (?P<length>\d{1,18})\r?\n"
HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS_PATTERN + _LENGTH_FIELD_PATTERN),
    2: re.compile(_COMMON_FIELDS_PATTERN + _V2_FIELDS_PATTERN + _LENGTH_FIELD_PATTERN),
}

VERSION_BLOCK_SCHEME = b"filedesc://"

_MAX_UNPARSED_BYTES_PER_RECORD = 1 << 20


class ArcRecord(NamedTuple):
    """A record's header `fields`, content `block` and byte `position` in the uncompressed file.

    Unparsed bytes between records are represented as a record with no fields.
    """

    position: int
    fields: dict[str, bytes]
    block: bytes
    is_truncated: bool = False

    @property
    def is_version_block(self) -> bool:
        return self.fields.get("url", b"").startswith(VERSION_BLOCK_SCHEME)

    @property
    def time(self) -> datetime | None:
        """The capture time in UTC, or None if invalid. Missing trailing digits default to zero."""
        digits = self.fields.get("date", b"").decode().ljust(14, "0")
        try:
            return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}")
        except ValueError:
            return None


def iter_arc_records(content: bytes) -> Iterator[ArcRecord]:
    """Yield the records of an uncompressed or gzipped ARC file.

    Each version block sets the header format for the records that follow. Header lines may be of
    any length, and blocks are read by their declared length regardless of content. After an invalid
    header line, parsing resumes at the next valid one. A decompression error stops parsing: the
    partially read block is yielded and marked as truncated.
    """
    stream, position = open_stream(content), 0
    active_patterns = all_patterns = [HEADER_PATTERNS[2], HEADER_PATTERNS[1]]
    unparsed = bytearray()
    try:
        while line := stream.readline():
            candidates = (
                all_patterns
                if line.startswith(VERSION_BLOCK_SCHEME)
                else active_patterns
            )
            header = next(
                filter(None, (pattern.fullmatch(line) for pattern in candidates)), None
            )
            if unparsed and (header or len(unparsed) > _MAX_UNPARSED_BYTES_PER_RECORD):
                yield ArcRecord(position - len(unparsed), {}, bytes(unparsed))
                unparsed.clear()
            if header:
                length = int(header["length"])
                block = read_block(stream, length)
                record = ArcRecord(
                    position, header.groupdict(), block, len(block) < length
                )
                if record.is_version_block:
                    patterns_by_version = {
                        b"1 ": [HEADER_PATTERNS[1]],
                        b"2 ": [HEADER_PATTERNS[2]],
                    }
                    active_patterns = patterns_by_version.get(block[:2], all_patterns)
                yield record
                if record.is_truncated:
                    return
                position += len(block)
            elif unparsed or line.strip():
                unparsed += line
            position += len(line)
    except DECOMPRESSION_ERRORS:
        yield ArcRecord(
            position - len(unparsed), {}, bytes(unparsed), is_truncated=True
        )
    else:
        if unparsed:
            yield ArcRecord(position - len(unparsed), {}, bytes(unparsed))
