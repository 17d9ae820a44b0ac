"""The executor-side step of archive reading: ZIP bytes to the text lines of their CSV members.

This module is shipped to the executors by value, so workers need only the standard library and pyarrow,
not an installed copy of the package.
"""

from __future__ import annotations

import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

UNREADABLE_ARCHIVE = "unreadable_archive"
# A truncated or damaged archive, damaged compressed bytes, an encrypted member, an unknown compression.
UNREADABLE = (zipfile.BadZipFile, OSError, ValueError, EOFError, zlib.error, lzma.LZMAError, RuntimeError)

LINES_SCHEMA = "archive_id bigint, member string, line_no bigint, line string, error string"
_ARROW_SCHEMA = pa.schema(
    [
        ("archive_id", pa.int64()),
        ("member", pa.string()),
        ("line_no", pa.int64()),
        ("line", pa.string()),
        ("error", pa.string()),
    ]
)
_LINES_PER_BATCH = 8192


def _batch(archive_id: int, member, numbers, lines, error=None) -> pa.RecordBatch:
    n = len(lines)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([archive_id] * n, pa.int64()),
            pa.array([member] * n, pa.string()),
            pa.array(numbers, pa.int64()),
            pa.array(lines, pa.string()),
            pa.array([error] * n, pa.string()),
        ],
        schema=_ARROW_SCHEMA,
    )


def _member_lines(zf: zipfile.ZipFile, name: str) -> Iterator[tuple[list[int], list[str]]]:
    """Lines of one member, decoded as Latin-1 and split at LF (a CR before it is dropped), in chunks."""
    numbers: list[int] = []
    lines: list[str] = []
    with zf.open(name) as raw:
        text = io.TextIOWrapper(raw, encoding="latin-1", newline="\n")
        for line_no, line in enumerate(text, start=1):
            if line.endswith("\n"):
                line = line[:-1]
                if line.endswith("\r"):
                    line = line[:-1]
            numbers.append(line_no)
            lines.append(line)
            if len(lines) >= _LINES_PER_BATCH:
                yield numbers, lines
                numbers, lines = [], []
    if lines:
        yield numbers, lines


def unpack_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: (archive_id, content) rows to lines of their .csv members (any case).

    An archive that cannot be opened gives one row with ``error`` set and no member; other members are skipped.
    """
    for batch in batches:
        ids = batch.column("archive_id").to_pylist()
        contents = batch.column("content")
        for i, archive_id in enumerate(ids):
            content = contents[i].as_py()
            try:
                zf = zipfile.ZipFile(io.BytesIO(content))
                names = [n for n in zf.namelist() if n.lower().endswith(".csv")]
            except UNREADABLE:
                yield _batch(archive_id, None, [None], [None], UNREADABLE_ARCHIVE)
                continue
            try:
                for name in names:
                    for numbers, lines in _member_lines(zf, name):
                        yield _batch(archive_id, name, numbers, lines)
            except UNREADABLE:
                yield _batch(archive_id, None, [None], [None], UNREADABLE_ARCHIVE)
            finally:
                zf.close()


cloudpickle.register_pickle_by_value(sys.modules[__name__])
