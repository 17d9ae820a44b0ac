"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per failed rule; a policy
is a named, versioned set of rules, applied to the ledger as a bit mask. Changing a policy, comparing versions or
asking what a single rule removes (an ablation) works on the stored bits and never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.arrow_text import WordHasher, byte_set, slices, text_buffer

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
SYMBOLS = b"#*$%&|<>"

# Rule name to the condition of failure, in bit order. New rules go to the end, so stored bits keep their meaning.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "short_words": "2 * n_words > word_chars",
    "long_words": "word_chars > 15 * n_words",
    "symbols": "n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}
POLICIES: dict[str, list[str]] = {
    "base": ["few_words", "repeated_windows"],
    "2024-1": ["few_words", "repeated_windows", "short_words", "long_words", "symbols"],
    "2024-2": list(RULES),
}


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set within each of the runs that start at bounds."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _measure(column: pa.Array, hasher: WordHasher, symbols: np.ndarray) -> list[np.ndarray]:
    data, bounds = text_buffer(column)
    words = hasher(data, bounds)
    n_words = np.diff(words.bounds)
    # A window of three words is known by its hash and its text's number.
    text_no = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)
    repeated = np.zeros(len(text_no), bool)
    if len(text_no) > 2:
        h, k = words.hashes, np.uint64(0x9E3779B97F4A7C15)
        windows = ((h[:-2] * k + h[1:-1]) * k + h[2:]) * k + text_no[:-2]
        at = np.flatnonzero(text_no[:-2] == text_no[2:])
        order = at[np.argsort(windows[at], kind="stable")]
        same = windows[order[1:]] == windows[order[:-1]]
        twice = np.concatenate([order[1:][same], order[:-1][same]])
        for i in range(3):
            repeated[twice + i] = True
    lines, doubles = np.zeros(len(column), np.int64), np.zeros(len(column), np.int64)
    raw = data.tobytes()
    for i, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        filled = [x for x in raw[low:high].split(b"\n") if x.strip()]
        lines[i], doubles[i] = len(filled), len(filled) - len(set(filled))
    chars = hasher.in_word[data] & ((data & 0xC0) != 0x80)
    return [n_words, _per_text(chars, bounds), _per_text(symbols[data], bounds), doubles, _per_text(repeated, words.bounds), lines]


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, measurements): counts over every row's whole text.

    Words are runs without ASCII white space. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_lines`` the lines with a word, ``n_dup_lines`` those equal to an earlier line, and
    ``n_repeat_words`` the words that lie in a window of three words found twice or more in the text. NULL and
    empty texts count zero everywhere. Repeated rows are counted each; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(~byte_set((0x09, 0x0D), (0x20, 0x20)))
        symbols = byte_set(*((c, c) for c in SYMBOLS))
        for batch in batches:
            for part in slices(batch, "text"):
                counts = _measure(part.column("text"), hasher, symbols)
                names = ["id", *(m.split()[0] for m in MEASURES.split(", "))]
                yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, counts)], names)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id long, {MEASURES}").withColumnRenamed("id", id_col)


def policy_mask(rules: list[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements of every row and ``failed``, the bits of the rules it fails."""
    bits = [F.when(F.expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(RULES.values())]
    return measure(docs, id_col, text_col).withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def fails(version: str) -> Column:
    """Whether a ledger row fails a rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(POLICIES[version]))) != 0


def ablations(rows: DataFrame, version: str) -> DataFrame:
    """What each rule of a policy removes: ``failed_by_rule`` documents fail it, and ``only_by_rule`` fail no other
    rule of the policy, so they would return if the rule were dropped. One pass over the ledger's bits."""
    mask = policy_mask(POLICIES[version])
    held = F.col("failed").bitwiseAND(F.lit(mask))
    names = POLICIES[version]
    counts = [F.count_if(held.bitwiseAND(F.lit(policy_mask([r]))) != 0).alias(f"any_{r}") for r in names]
    counts += [F.count_if(held == policy_mask([r])).alias(f"only_{r}") for r in names]
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"any_{r}").alias("failed_by_rule"), F.col(f"only_{r}").alias("only_by_rule")) for r in names])
    return rows.agg(*counts).select(F.lit(version).alias("policy"), F.inline(rules))
