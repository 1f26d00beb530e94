"""Detect CSV record boundaries in a single pass with bounded memory, even when quoting is malformed."""

import csv
import io
import re
import sys
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle

from spokeslice.sources.files import resolve_file_system

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A quoted field that is still open after this many characters is treated as unterminated.
LONGEST_QUOTED_TEXT = 1 << 24

_RECORDS_PER_BATCH = 4096
_OPEN_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:{_OPEN_FIELD_PATTERN}"|[^",][^,]*+|)'
_UNCLOSED_QUOTE_RE = re.compile(rf"(?:{_FIELD_PATTERN},)*+{_OPEN_FIELD_PATTERN}")
_WELL_FORMED_RECORD_RE = re.compile(rf"(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}[\r\n]*")


def parse_header(line: str) -> list[str]:
    """Return the column names in a header line, or an empty list if it cannot be parsed."""
    try:
        return next(csv.reader([line]), [])
    except csv.Error:
        return []


def merge_multiline_records(
    lines: Iterator[tuple[int, str]],
) -> Iterator[tuple[int, str]]:
    """Merge numbered lines spanned by a quoted field. A line whose quote is not properly closed is yielded as is."""
    pushback: deque[tuple[int, str]] = deque()

    def read_line() -> tuple[int, str] | None:
        return pushback.popleft() if pushback else next(lines, None)

    while first_line := read_line():
        tail, lookahead, chars_left = first_line[1], [], LONGEST_QUOTED_TEXT
        while (
            '"' in tail
            and chars_left > 0
            and _UNCLOSED_QUOTE_RE.fullmatch(tail)
            and (next_line := read_line())
        ):
            lookahead.append(next_line)
            tail = f'"{next_line[1]}'
            chars_left = chars_left - len(next_line[1])
        if lookahead and _WELL_FORMED_RECORD_RE.fullmatch(tail):
            yield first_line[0], "".join(text for _, text in [first_line, *lookahead])
        else:
            pushback.extendleft(reversed(lookahead))
            yield first_line


def records_of_files(
    files: Iterable[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of non-empty records from the given file URIs. Each header must match ``names``, ignoring case."""
    for uri in (uri for batch in files for uri in batch[0].to_pylist()):
        fs, path = resolve_file_system(uri)
        with io.TextIOWrapper(
            fs.open_input_stream(path), "utf-8-sig", "replace", newline=""
        ) as text:
            records = filter(
                None,
                (
                    record.rstrip("\r\n")
                    for _, record in merge_multiline_records(enumerate(text))
                ),
            )
            if (header := next(records, None)) and parse_header(header.lower()) != [
                name.lower() for name in names
            ]:
                raise ValueError(
                    f"the header does not conform to {','.join(names)} in {uri}"
                )
            while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                yield pa.record_batch({"record": chunk})
