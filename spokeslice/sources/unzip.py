"""Unpack ZIP bytes into lines in the executors' Python workers.

Parsing the lines is left to Spark. This module is pickled by value and shipped with the tasks.
"""

import codecs
import io
import lzma
import struct
import zipfile
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from fnmatch import fnmatchcase
from itertools import islice
from typing import IO

import pyarrow as pa

from spokeslice.sources.records import parse_header, merge_multiline_records

UNPACKED_FIELDS = pa.schema(
    [
        ("member_name", pa.string()),
        ("status", pa.string()),
        ("size_bytes", pa.int64()),
        ("positions", pa.list_(pa.int32())),
        (
            "lines",
            pa.list_(
                pa.struct(
                    {
                        "place": pa.int64(),
                        "line_number": pa.int64(),
                        "line": pa.string(),
                    }
                )
            ),
        ),
    ]
)

_BYTES_PER_BLOCK = 1 << 18
_BLOCKS_PER_BATCH = 128
_KEPT_BYTES_PER_ARCHIVE = 1 << 26
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def _verify_member(stream: IO[bytes]) -> bool:
    """Read a member in full to verify its checksum, and return whether it is valid UTF-8."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    with stream:
        try:
            while chunk := stream.read(_BYTES_PER_BLOCK):
                decoder.decode(chunk)
            decoder.decode(b"", final=True)
        except UnicodeDecodeError:
            while stream.read(_BYTES_PER_BLOCK):
                pass
            return False
    return True


def _get_column_positions(header: str, columns: Sequence[str]) -> list[int] | None:
    """Return each expected column's index in the header, or ``None`` unless it has exactly those columns."""
    names = parse_header(header)
    return (
        [names.index(name) for name in columns]
        if sorted(names) == sorted(columns)
        else None
    )


def _read_csv_blocks(
    stream: IO[bytes], columns: Sequence[str], multi_line: bool, place: int
) -> Iterator[dict]:
    with io.TextIOWrapper(stream, encoding="utf-8-sig", newline="") as text:
        positions = _get_column_positions(text.readline(), columns)
        if positions is None:
            yield {"status": "wrong_header"}
            return
        numbered_lines, block, block_size = enumerate(text, 2), [], 0
        for line_number, line in (
            merge_multiline_records(numbered_lines) if multi_line else numbered_lines
        ):
            if stripped_line := line.rstrip("\r\n"):
                if block_size >= _BYTES_PER_BLOCK:
                    yield {"status": "data", "positions": positions, "lines": block}
                    block, block_size = [], 0
                block.append((place, line_number, stripped_line))
                place, block_size = place + 1, block_size + len(line)
        yield {"status": "data", "positions": positions, "lines": block}


def _read_archive_blocks(
    content: bytes, columns: Sequence[str], member_glob: str, multi_line: bool
) -> Iterator[dict]:
    """Yield an archive's blocks only after verifying the integrity of all its members.

    Members are cached during verification, up to a memory limit. Only uncached members are decompressed a second time.
    """
    cache, bytes_left = {}, _KEPT_BYTES_PER_ARCHIVE

    def open_member(member: zipfile.ZipInfo) -> IO[bytes]:
        return io.BytesIO(cache[member]) if member in cache else archive.open(member)

    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = []
        for member in (member for member in archive.infolist() if not member.is_dir()):
            if member.file_size <= bytes_left:
                cache[member], bytes_left = (
                    archive.read(member),
                    bytes_left - member.file_size,
                )
            members.append((member, _verify_member(open_member(member))))
    except _CORRUPT_ARCHIVE_ERRORS:
        yield {"status": "unreadable"}
        return
    if not members:
        yield {"status": "empty"}
    line_counts = Counter()
    for member, is_utf8 in members:
        if not fnmatchcase(member.filename.lower(), member_glob.lower()):
            blocks = [{"status": "not_csv"}]
        elif is_utf8:
            blocks = _read_csv_blocks(
                open_member(member), columns, multi_line, line_counts[member.filename]
            )
        else:
            blocks = [{"status": "wrong_header"}]
        for block in blocks:
            line_counts[member.filename] += len(block.get("lines", ()))
            yield {
                "member_name": member.filename,
                "size_bytes": member.file_size,
                **block,
            }


def unpack(
    archives: Iterable[dict],
    schema: pa.Schema,
    columns: Sequence[str],
    member_glob: str,
    multi_line: bool,
) -> Iterator[pa.RecordBatch]:
    """Replace each archive's ``content`` with ``UNPACKED_FIELDS``, repeating its other fields for every block."""
    blocks = (
        {**archive, **block}
        for archive in archives
        for block in _read_archive_blocks(
            archive.pop("content"), columns, member_glob, multi_line
        )
    )
    while chunk := list(islice(blocks, _BLOCKS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
