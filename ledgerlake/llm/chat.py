"""Chat formatting with loss masks that are aligned to the text by offsets.

A conversation is rendered as a whole and encoded once. The byte spans of its turns' texts and the byte spans of
its tokens are both sorted, so the tokens that carry loss (those of the assistant's texts) are found by binary
search of each turn's ends among the token offsets.

The template's markers are single tokens, so no token reaches across the edge of a text. Where a role or text itself
holds a marker's characters, a backslash after the first of them tells it apart; reading back removes it again.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the public byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FORMATTED = "conv_id long, part long, text string, ids binary, loss_from binary, loss_to binary"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_PART_CHARS = 1 << 20


class Template(NamedTuple):
    """A turn is ``turn`` role ``text`` text ``end``. No marker may begin as another one ends."""

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"

    def escape(self, text: str) -> str:
        return re.sub("|".join(rf"({re.escape(m[0])}\\*)(?={re.escape(m[1:])})" for m in self), lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return re.sub("|".join(rf"{re.escape(m[0])}\\+(?={re.escape(m[1:])})" for m in self), lambda m: m[0][:-1], text)

    def turns(self, formatted: str) -> list[tuple[str, str]]:
        """(role, text) of every turn of a formatted text."""
        pieces = (p.removeprefix(self.turn).split(self.text, 1) for p in formatted.split(self.end)[:-1])
        return [(self.unescape(role), self.unescape(text)) for role, text in pieces]


class Codec:
    """A byte-level vocabulary (a rank file) with the template's markers added behind its last id."""

    def __init__(self, rank_file: str, template: Template):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        first = max(ranks.values()) + 1
        markers = {m: first + i for i, m in enumerate(template)}
        self.encoding = tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=markers)
        self.lengths = np.zeros(first + len(markers), np.int64)
        for token, rank in [*ranks.items(), *((m.encode(), i) for m, i in markers.items())]:
            self.lengths[rank] = len(token)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text and the byte offset at which each ends."""
        ids = np.array(self.encoding.encode(text, allowed_special="all"), "<u4")
        return ids, np.cumsum(self.lengths[ids])


def _render(turns: list[tuple[str, str]], template: Template, codec: Codec, loss_role: str) -> dict:
    """The formatted text of some turns, its ids, and the token ranges that carry loss."""
    pieces, spans, at = [], [], 0
    for role, text in turns:
        head = f"{template.turn}{template.escape(role)}{template.text}"
        body = template.escape(text)
        begin = at + len(head.encode())
        stop = begin + len(body.encode())
        if role == loss_role:
            spans.append((begin, stop))
        pieces += [head, body, template.end]
        at = stop + len(template.end.encode())
    text = "".join(pieces)
    ids, ends = codec.encode(text)
    begins, stops = np.array(spans, np.int64).reshape(-1, 2).T
    first = np.searchsorted(ends, begins, "right")
    last = np.searchsorted(ends - codec.lengths[ids], stops, "left")
    return {"text": text, "ids": ids.tobytes(), "loss_from": first.astype("<i4").tobytes(), "loss_to": last.astype("<i4").tobytes()}


def format_conversations(
    turns: DataFrame, rank_file: str, template: Template | None = None, loss_role: str = "assistant"
) -> DataFrame:
    """Formats ``turns`` (conv_id, turn, role, text) into one row per conversation: the formatted ``text``, its
    ``ids`` (32-bit little-endian) and the token ranges ``loss_from`` to ``loss_to`` that carry loss.

    Turns follow their number, and equal numbers role and text. A NULL role or text is empty; rows without conv_id
    form one conversation. Repeated rows are turns of their own, other columns are ignored, and an empty table gives
    an empty result. A conversation of more than a million characters continues in further rows (``part``), cut
    between turns, so memory is bounded however many turns one conversation has.
    """
    template = template or Template()
    markers = tuple(template)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        form = Template(*markers)
        codec, rows, held, size, now, part = Codec(rank_file, form), [], [], 0, None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if held and (row["conv_id"] != now or size >= _PART_CHARS):
                    rows.append({"conv_id": now, "part": part} | _render(held, form, codec, loss_role))
                    part = part + 1 if row["conv_id"] == now else 0
                    held, size = [], 0
                now = row["conv_id"]
                held.append((row["role"], row["text"]))
                size += len(row["text"])
            if rows:
                yield _batch(rows)
                rows = []
        if held:
            yield _batch([{"conv_id": now, "part": part} | _render(held, form, codec, loss_role)])

    text = F.coalesce("text", F.lit("")).alias("text")
    rows = turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), text)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, FORMATTED)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.RecordBatch.from_pylist(rows, pa.schema([(n, kinds[k]) for n, k in (c.split() for c in FORMATTED.split(", "))]))


def conversation_digests(formatted: DataFrame, rank_file: str, template: Template | None = None) -> DataFrame:
    """One row per formatted conversation, read back from its ids: the number of turns, a SHA-256 of each role and
    text followed by line feeds, the length and SHA-256 of the text under the loss mask, and the formatted length.

    ``formatted`` comes straight from ``format_conversations``, with the parts of a conversation in order.
    """
    markers = tuple(template or Template())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        form = Template(*markers)
        codec, done, now = Codec(rank_file, form), [], None
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] == 0:
                    now = {"conv_id": row["conv_id"], "n": 0, "turns": hashlib.sha256(), "chars": 0, "loss": hashlib.sha256(), "all": 0}
                    done.append(now)
                ids = np.frombuffer(row["ids"], "<u4").tolist()
                text = codec.encoding.decode(ids)
                now["all"] += len(text)
                for role, said in form.turns(text):
                    now["n"] += 1
                    now["turns"].update(f"{role}\n{said}\n".encode())
                for low, high in zip(np.frombuffer(row["loss_from"], "<i4"), np.frombuffer(row["loss_to"], "<i4"), strict=True):
                    said = form.unescape(codec.encoding.decode(ids[low:high]))
                    now["chars"] += len(said)
                    now["loss"].update(said.encode())
            if len(done) > 1:
                yield _digests(done[:-1])
                done = done[-1:]
        if done:
            yield _digests(done)

    return formatted.mapInArrow(run, DIGESTS)


def _digests(rows: list[dict]) -> pa.RecordBatch:
    columns = zip(*((r["conv_id"], r["n"], r["turns"].hexdigest(), r["chars"], r["loss"].hexdigest(), r["all"]) for r in rows), strict=True)
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = [c.split()[0] for c in DIGESTS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
