"""Training-order materialisation of token sequences into fixed-stride binary shards.

Documents are tokenized, joined end to end within an input split and cut into sequences of one length. A keyed
Feistel network permutes the sequence numbers: it maps the smallest even-bit range that holds them all onto itself,
and a number that lands beyond the last sequence is mapped again until it lands inside (cycle-walking). So every
sequence has its own global slot in a pseudo-random order that is fixed by the key, without sorting random numbers or
keeping a table of the order.

Slots are dealt to shards by range, and a shard stores its sequences in slot order at a fixed stride. Training reads
the shards front to back and can resume at any slot by seeking.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.arrow_text import slices
from ledgerlake.llm.tokens import WordTokenizer
from ledgerlake.session import run_folder

ROUNDS = 4
MAX_TASKS = 20_000


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 to size - 1, applied to some of these numbers."""
    half = np.uint64(max(1, -(-max(size - 1, 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 2**63, ROUNDS, dtype=np.uint64)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(33) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def cut_sequences(docs: DataFrame, tokenizer_path: str, end_id: int, length: int, text_col: str = "text") -> DataFrame:
    """(ids): token sequences of exactly ``length`` 16-bit ids. Each document is followed by ``end_id``, which also
    fills up the last sequence of a split. NULL and empty texts are a lone ``end_id``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end, rest = WordTokenizer(tokenizer_path), np.array([end_id], "<u2"), np.empty(0, "<u2")
        for batch in batches:
            for part in slices(batch, "text", 1 << 21):
                texts = tokenizer.encode(part.column("text"))
                joined = np.concatenate([rest, *(x for ids in texts for x in (ids.astype("<u2"), end))])
                whole = len(joined) // length
                rest = joined[whole * length :]
                if whole:
                    yield pa.RecordBatch.from_pydict({"ids": [r.tobytes() for r in joined[: whole * length].reshape(whole, length)]})
        if len(rest):
            yield pa.RecordBatch.from_pydict({"ids": [np.pad(rest, (0, length - len(rest)), constant_values=end_id).tobytes()]})

    return docs.select(F.col(text_col).alias("text")).mapInArrow(run, "ids binary")


def write_shards(sequences: DataFrame, folder: str, key: int, shard_rows: int) -> int:
    """Writes ``sequences`` (ids, all of one size) to ``folder`` in the order fixed by ``key``; returns their number.

    Shard k holds the slots from k * shard_rows on. A shard is written under a temporary name and then renamed, so a
    repeated task replaces it with an equal one. An empty table leaves an empty folder.
    """
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    spark = sequences.sparkSession
    path = run_folder(spark, "sequences")
    # The row number has the split in its upper bits and counts the rows of the split in its lower 33.
    sequences.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    split = F.shiftright("row", 33).alias("split")
    per_split = stored.groupBy(split).count().checkpoint()  # one row for each input split
    total = per_split.agg(F.sum("count")).first()[0] or 0
    before = F.sum("count").over(Window.orderBy("split")) - F.col("count")
    firsts = F.broadcast(per_split.select("split", before.alias("first")))

    def slots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for numbers in batches:
            yield pa.array(permute(numbers.to_numpy(zero_copy_only=False), total, key))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        now, out, draft, n = None, None, "", 0
        for batch in batches:
            for slot, ids in zip(batch.column("slot").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if slot // shard_rows != now:
                    if out:
                        out.close()
                        system.move(draft, f"{root}/shard-{now:08d}.bin")
                    now, draft = slot // shard_rows, f"{root}/{uuid.uuid4().hex}.open"
                    out = system.open_output_stream(draft, compression=None)
                out.write(ids)
                n += 1
        if out:
            out.close()
            system.move(draft, f"{root}/shard-{now:08d}.bin")
        yield pa.RecordBatch.from_pydict({"n": [n]})

    number = F.col("first") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    slot = F.arrow_udf(slots, "long")(number)
    placed = stored.withColumn("split", split).join(firsts, "split").select(slot.alias("slot"), "ids")
    dealt = placed.repartitionByRange(F.floor(F.col("slot") / shard_rows)).sortWithinPartitions("slot")
    return dealt.mapInArrow(write, "n long").agg(F.sum("n")).first()[0] or 0


def read_from(folder: str, slot: int, stride: int, shard_rows: int) -> Iterator[np.ndarray]:
    """The sequences from a slot on, in training order, as a training process reads them. ``stride`` is in bytes."""
    system, root = fs.FileSystem.from_uri(folder)
    while system.get_file_info(name := f"{root}/shard-{slot // shard_rows:08d}.bin").type == fs.FileType.File:
        with system.open_input_file(name) as source:
            source.seek(slot % shard_rows * stride)
            while data := source.read(stride):
                yield np.frombuffer(data, "<u2")
                slot += 1
        if slot % shard_rows:  # the last shard may hold fewer
            return


def list_slots(spark: SparkSession, folder: str, stride: int, shard_rows: int) -> DataFrame:
    """One row per stored sequence, read back from the shards: ``slot``, ``shard``, ``position`` in bytes, and the
    CRC-32 of its ids."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "shard-*.bin").load(folder).select("path")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("path").to_pylist():
                system, path = fs.FileSystem.from_uri(uri)
                shard = int(path[-12:-4])
                with system.open_input_stream(path, compression=None) as source:
                    crcs = [zlib.crc32(data) for data in iter(lambda: source.read(stride), b"")]
                at = np.arange(len(crcs))
                columns = {"slot": shard * shard_rows + at, "shard": np.full(len(at), shard), "position": at * stride}
                yield pa.RecordBatch.from_pydict(columns | {"ids_crc32": pa.array(crcs, pa.int64())})

    # With a stated number of parts, the few rows are not merged into one task that reads all shards.
    files = files.repartition(min(max(files.count(), 1), MAX_TASKS), "path")
    return files.mapInArrow(run, "slot long, shard long, position long, ids_crc32 long")
