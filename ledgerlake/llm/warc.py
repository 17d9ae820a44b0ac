"""WARC archives: a writer with revisit records for repeated payloads, and a splittable reader.

Archives are sequences of gzip members, one per record, in one file per partition. The reader deals byte ranges of
the files to its tasks. A task looks for the gzip magic in its range, accepts a candidate only when it inflates to
a WARC header, and reads every record that starts inside its range, running past the end of the range where the
last one needs it. So each record is read once, whatever the ranges, and a large archive is read by many tasks.

Files are opened with pyarrow's file systems, so the folder may be on a shared disk or in an object store. A file is
written under a temporary name and then renamed, so a task that is repeated replaces its file with an equal one.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
MAX_TASKS = 20_000
RANGE_BYTES = 64 << 20
_CHUNK = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "file string, position long, record_id string, record_type string, target_uri string, payload_digest string, "
    "refers_to string, payload_bytes long, payload binary"
)


def mark_revisits(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """``pages`` (page_id, url, payload) with ``digest``, and ``refers_to`` where an equal payload is kept elsewhere.

    Of the rows with equal payloads of at least ``min_bytes``, that with the smallest page_id keeps the payload (of
    repeated rows, one of them); all others refer to its page_id. Shorter payloads are all kept.
    """
    rows = pages.withColumn("digest", F.sha2("payload", 256)).withColumn("row", F.monotonically_increasing_id())
    long_ = rows.filter(F.length("payload") >= min_bytes)
    # page_id orders before the row number, and NULL ids come last.
    first = F.min(F.struct(F.col("page_id").isNull().alias("last"), "page_id", "row")).alias("first")
    kept = long_.groupBy("digest").agg(first, F.count(F.lit(1)).alias("n")).filter("n > 1").select("digest", "first")
    is_copy = F.col("first").isNotNull() & (F.col("row") != F.col("first.row"))
    return rows.join(kept, "digest", "left").select(
        "page_id", "url", "payload", "digest", is_copy.alias("revisit"), F.when(is_copy, F.col("first.page_id")).alias("refers_to")
    )


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, revisit: bool, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = "".join((url or "").split())
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        headers += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{'' if refers_to is None else refers_to}>"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_warc(pages: DataFrame, folder: str, min_bytes: int = 100) -> int:
    """Writes one record per row of ``pages`` (page_id, url, payload) to ``folder``, and returns their number.

    A NULL payload is empty, a NULL page_id or url leaves its header empty; other columns are not written. An empty
    table gives no record.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        name, written = f"{root}/part-{TaskContext.get().partitionId():05d}.warc.gz", 0
        draft = f"{name}.{uuid.uuid4().hex}.open"
        system.create_dir(root, recursive=True)
        with system.open_output_stream(draft, compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    out.write(_record(**row))
                written += batch.num_rows
        system.move(draft, name)
        yield pa.RecordBatch.from_pydict({"n": [written]})

    payload = F.coalesce(F.col("payload"), F.lit(b""))
    rows = mark_revisits(pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")), min_bytes)
    return rows.mapInArrow(run, "n long").agg(F.sum("n")).first()[0] or 0


def _parse(record: bytes) -> dict | None:
    """The fields of an inflated record."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in x)
    http, _, payload = block[: int(fields.get("Content-Length", 0))].partition(b"\r\n\r\n")
    length = [x[15:] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    is_revisit = fields.get("WARC-Type") == "revisit"
    return {
        "record_id": fields.get("WARC-Record-ID"),
        "record_type": fields.get("WARC-Type"),
        "target_uri": fields.get("WARC-Target-URI") or None,
        "payload_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha256:") if is_revisit else hashlib.sha256(payload).hexdigest(),
        "refers_to": fields.get("WARC-Refers-To"),
        "payload_bytes": int(length[0]) if is_revisit and length else len(payload),
        "payload": None if is_revisit else payload,
    }


class _Window:
    """Bytes of a file from a moving position on, read in chunks."""

    def __init__(self, source: pa.NativeFile, start: int):
        source.seek(start)
        self.source, self.start, self.data = source, start, b""

    def grow(self) -> bool:
        more = self.source.read(_CHUNK)
        self.data += more
        return bool(more)

    def drop(self, n: int) -> None:
        self.data, self.start = self.data[n:], self.start + n


def _member(window: _Window) -> tuple[bytes, int] | None:
    """The inflated gzip member at the window's start and its length, or None where no WARC record starts there."""
    unpack, out, fed = zlib.decompressobj(31), [], 0
    try:
        while not unpack.eof:
            if fed == len(window.data) and not window.grow():
                return None
            piece = unpack.decompress(window.data[fed:])
            fed = len(window.data)
            if piece:
                out.append(piece)
                if not b"".join(out[:2])[:5].startswith(b"WARC/"[: len(out[0])]):
                    return None
    except zlib.error:
        return None
    return b"".join(out), fed - len(unpack.unused_data)


def records_in_range(source: pa.NativeFile, start: int, stop: int) -> Iterator[tuple[int, dict]]:
    """(position, fields) of every record that starts at or after ``start`` and before ``stop``."""
    window = _Window(source, start)
    while window.start < stop:
        at = window.data.find(MAGIC)
        if at < 0:
            window.drop(max(0, len(window.data) - len(MAGIC) + 1))
            if not window.grow():
                return
            continue
        window.drop(at)
        if window.start >= stop:
            return
        found = _member(window)
        if found:
            yield window.start, _parse(found[0])
        window.drop(found[1] if found else 1)


def read_warc(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record of the ``.warc.gz`` files of a folder.

    ``payload`` is NULL for revisits; their ``payload_bytes`` and ``payload_digest`` describe the payload they refer
    to. Bytes between records that are no valid member are skipped. An empty folder gives an empty result.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes)))
    ranges = files.select("path", starts.alias("start"))
    # The list is short, but there is much to read behind each row; with a stated number of parts they are not merged.
    ranges = ranges.repartition(min(max(ranges.count(), 1), MAX_TASKS), "path", "start")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in batches:
            for row in batch.to_pylist():
                system, path = fs.FileSystem.from_uri(row["path"])
                held, size = [], 0
                with system.open_input_file(path) as source:
                    for position, fields in records_in_range(source, row["start"], row["start"] + range_bytes):
                        held.append({"file": row["path"], "position": position} | fields)
                        size += fields["payload_bytes"]
                        if size > 8 * _CHUNK:
                            schema = schema or _schema()
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema or _schema())

    return ranges.mapInArrow(run, RECORDS)


def _schema() -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(n, kinds[k]) for n, k in (c.split() for c in RECORDS.split(", "))])
