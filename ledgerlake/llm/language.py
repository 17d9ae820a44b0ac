"""Language identification with one character language model per language.

Each model is an interpolated Kneser-Ney n-gram model over lower-case letters and word boundaries. The n-grams of
all languages are kept in sorted hash arrays, one per order, next to their interpolated log-probability in every
language; a character is scored by binary search for the longest known n-gram that ends there. A text gets the
language whose model gives the lowest cross-entropy per character over the whole text.

A text is rejected when even that cross-entropy is too high for the language. The limit is calibrated on texts held
back from the counts: it allows for the spread between texts and for the wider spread of short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import free_name, quoted, sampled

ORDER = 5
TEXTS_PER_LANGUAGE = 400
MAX_SAMPLE_CHARS = 20_000
UNKNOWN = "und"
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Longer texts are cut; shorter ones are scored together until they have as many characters as the second number, of
# which each takes some hundred bytes while it is scored.
_CHARS_AT_ONCE = 1 << 20
_CHARS_TOGETHER = 1 << 17


class Model(NamedTuple):
    """``hashes[n]``: the sorted hashes of the known (n + 1)-grams; ``logs[n]`` their log2-probabilities and
    ``backoff[n]`` their weights as a context, a column for each language. ``mean``, ``spread`` and ``noise``
    calibrate the rejection, by language."""

    languages: list[str]
    hashes: list[np.ndarray]
    logs: list[np.ndarray]
    backoff: list[np.ndarray]
    unseen: float
    mean: np.ndarray
    spread: np.ndarray
    noise: np.ndarray


def letter_table() -> np.ndarray:
    """The code of each character below 65,536: its own code point for letters, 32 (a boundary) for others."""
    return np.fromiter((i if chr(i).isalpha() else 32 for i in range(1 << 16)), np.uint64, 1 << 16)


def characters(text: str, table: np.ndarray) -> np.ndarray:
    """Lower-case letters of a text, with one boundary between words, at the start and at the end."""
    points = np.frombuffer(f" {text} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = table[np.where(points < 1 << 16, points, 32)]
    return codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]


def _grams(codes: np.ndarray, order: int) -> list[np.ndarray]:
    """For n from 1 to order, the hash of the n-gram that ends at each character."""
    out = [codes * _MIX]
    for _ in range(order - 1):
        longer = np.concatenate([[np.uint64(0)], out[-1][:-1]]) * np.uint64(0xBF58476D1CE4E5B9) + codes
        out.append((longer ^ (longer >> np.uint64(29))) * _MIX)
    return out


def _find(table: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted hash in a sorted array, -1 where it is absent."""
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return np.where(table[at] == wanted, at, -1)


def _logs(model: Model, grams: list[np.ndarray], at: np.ndarray, n: int) -> np.ndarray:
    """log2-probability of the characters at the given places, by language, from n-grams of at most n + 1 letters."""
    if n < 0:
        return np.full((len(at), len(model.languages)), model.unseen)
    found = _find(model.hashes[n], grams[n][at])
    out = model.logs[n][found]
    lost = np.flatnonzero(found < 0)
    if len(lost):
        rest = at[lost]
        out[lost] = _logs(model, grams, rest, n - 1)
        if n:
            context = _find(model.hashes[n - 1], grams[n - 1][rest - 1])
            out[lost] += np.where((context < 0)[:, None], 0, model.backoff[n - 1][context])
    return out


def _count(texts: dict[str, list[np.ndarray]], order: int) -> Model:
    """Interpolated Kneser-Ney estimates of every language over the n-grams known in any."""
    languages = sorted(texts)
    # Boundaries part the texts, so n-grams do not run from one text into the next.
    gap = np.full(order, 32, np.uint64)
    grams = [_grams(np.concatenate([x for t in texts[lang] for x in (gap, t)]), order) for lang in languages]
    hashes, logs, backoff, lower = [], [], [], None
    unseen = -np.log2(1 << 12)
    for n in range(order):
        known, first = np.unique(np.concatenate([g[n] for g in grams]), return_index=True)
        suffix = np.concatenate([g[max(n - 1, 0)] for g in grams])[first]
        prefix = np.concatenate([np.concatenate([g[max(n - 1, 0)][:1], g[max(n - 1, 0)][:-1]]) for g in grams])[first]
        below = np.zeros(len(known), np.int64) if n == 0 else np.searchsorted(hashes[n - 1], suffix)
        context = np.zeros(len(known), np.int64) if n == 0 else np.searchsorted(hashes[n - 1], prefix)
        n_contexts = 1 if n == 0 else len(hashes[n - 1])
        own, weights = np.empty((len(known), len(languages)), np.float32), np.zeros((n_contexts, len(languages)), np.float32)
        for k, g in enumerate(grams):
            if n == order - 1:
                seen, counts = np.unique(g[n], return_counts=True)
            else:  # how many different letters stand before the n-gram
                pairs = np.unique(g[n + 1], return_index=True)[1]
                seen, counts = np.unique(g[n][pairs], return_counts=True)
            count = np.zeros(len(known))
            count[np.searchsorted(known, seen)] = counts
            once, twice = (count == 1).sum(), (count == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            total = np.bincount(context, count, n_contexts)
            kinds = np.bincount(context, count > 0, n_contexts)
            share = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            base = 2.0**unseen if n == 0 else 2.0 ** lower[below, k]
            p = np.maximum(count - discount, 0) / np.maximum(total, 1)[context] + share[context] * base
            own[:, k], weights[:, k] = np.log2(p), np.log2(share)
        if n:
            backoff.append(weights)
        else:
            unseen += float(weights.mean())
        hashes.append(known)
        logs.append(own)
        lower = own
    flat = np.zeros(len(languages))
    return Model(languages, hashes, logs, backoff, unseen, flat, flat, flat)


def entropies(model: Model, texts: list[str | None], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bits per character by language, number of characters) of each whole text."""
    sums, sizes = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts), np.int64)
    held, size = [], 0

    # As in training, boundaries part the texts, so that a text's score does not depend on the one before it.
    gap = np.full(len(model.hashes), 32, np.uint64)

    def score() -> None:
        grams = _grams(np.concatenate([x for _, c in held for x in (gap, c)]), len(model.hashes))
        ends = np.cumsum([len(gap) + len(c) for _, c in held])
        logs = _logs(model, grams, np.arange(ends[-1]), len(model.hashes) - 1)
        total = np.concatenate([np.zeros((1, logs.shape[1])), np.cumsum(logs, axis=0, dtype=np.float64)])
        begins = ends - [len(c) for _, c in held]
        for (i, c), own in zip(held, total[ends] - total[begins], strict=True):
            sums[i] -= own
            sizes[i] += len(c)

    for i, text in enumerate(texts):
        for at in range(0, len(text or ""), _CHARS_AT_ONCE):
            held.append((i, characters(text[at : at + _CHARS_AT_ONCE], table)))
            size += len(held[-1][1])
            if size >= _CHARS_TOGETHER:
                score()
                held, size = [], 0
    if held:
        score()
    return sums / np.maximum(sizes, 1)[:, None], sizes


def train(samples: list[tuple[str, str]], order: int = ORDER) -> Model:
    """Fits the models to (language, text) pairs; every fifth text of a language calibrates the rejection. Without pairs
    the model knows no language."""
    table, texts, held = letter_table(), {}, {}
    for language, text in samples:
        own = texts.setdefault(language, [])
        spare = held.setdefault(language, [])
        (spare if len(own) >= 4 * (len(spare) + 1) else own).append(text)
    if not texts:
        return Model([], [], [], [], 0.0, *[np.zeros(0)] * 3)
    model = _count({k: [characters(t, table) for t in v] for k, v in texts.items()}, order)
    mean, spread, noise = np.full(len(texts), 4.0), np.full(len(texts), 0.3), np.full(len(texts), 4.0)
    for k, language in enumerate(model.languages):
        bits, sizes = entropies(model, held[language] or texts[language], table)
        own, sizes = bits[sizes > 0, k], sizes[sizes > 0]
        if len(own):
            mean[k] = np.median(own)
            off = np.abs(own - mean[k])
            spread[k] = max(0.3, np.quantile(off[sizes >= np.median(sizes)], 0.9))
            noise[k] = max(1.0, np.quantile(off * np.sqrt(sizes), 0.9))
    return model._replace(mean=mean, spread=spread, noise=noise)


def sample_texts(labelled: DataFrame, texts: int = TEXTS_PER_LANGUAGE, max_chars: int = MAX_SAMPLE_CHARS) -> list[tuple[str, str]]:
    """A bounded sample of (lang, text) for training: about ``texts`` texts per language, spread evenly over the
    rows, none longer than ``max_chars``. ``labelled`` has ``doc_id``, ``lang`` and ``text``."""
    usable = labelled.filter("lang is not null and text is not null").filter(F.length("text") <= max_chars)
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, texts / n)).otherwise(share)
    # Rows without an id are told apart by their text.
    chosen = usable.filter(sampled(share, "doc_id", "text"))
    return sorted((r["lang"], r["text"]) for r in chosen.select("lang", "text").collect())


def identify(docs: DataFrame, model: Model, text: Column | str = "text", strictness: float = 6.0) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``.

    ``lang_pred`` is a learned language, or 'und' where the text is NULL or has no letter. ``score`` (0 to 1) is the
    language's share of the probability given the text's characters, at most 50 of them counted in full.
    ``rejected`` marks 'und' and texts whose cross-entropy lies more than ``strictness`` calibrated deviations above
    what the language's own texts have. A model without languages rejects every text. Every row keeps all its columns;
    columns of those three names are replaced. Repeated rows get equal results; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, table = Model(*shared.value), letter_table()
        for column in batches:
            texts = column.to_pylist()
            if not model.languages:
                same = [pa.array([x] * len(texts), t) for x, t in ((UNKNOWN, pa.string()), (0.0, pa.float64()), (True, pa.bool_()))]
                yield pa.StructArray.from_arrays(same, ["lang_pred", "score", "rejected"])
                continue
            bits, sizes = entropies(model, texts, table)
            best = bits.argmin(axis=1)
            rows = np.arange(len(best))
            ratio = np.exp2((bits[rows, best][:, None] - bits) * np.minimum(sizes, 50)[:, None])
            limit = model.mean[best] + strictness * np.hypot(model.spread[best], model.noise[best] / np.sqrt(np.maximum(sizes, 1)))
            known = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
            lang = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            yield pa.StructArray.from_arrays(
                [
                    pa.array(lang, pa.string()),
                    pa.array(np.where(known, 1 / ratio.sum(axis=1), 0.0)),
                    pa.array(~known | (bits[rows, best] > limit)),
                ],
                ["lang_pred", "score", "rejected"],
            )

    predict = F.arrow_udf(run, "lang_pred string, score double, rejected boolean")
    column = F.col(text) if isinstance(text, str) else text
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "rejected")]
    kept, found = [quoted(c) for c in kept], free_name(docs, "language_found")
    return docs.select(*kept, predict(column).alias(found)).select(*kept, f"{found}.*")
