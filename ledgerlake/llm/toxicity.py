"""Toxicity scores from a small recurrent network over overlapping windows of a text.

A word enters the network as the sum of a word embedding and the mean embedding of its character trigrams (both
hashed), so that unseen spellings of known words still count. A gated recurrent unit reads each window of words in
either direction, attention pools its states, and a logistic unit gives the window's score. The score of a text is
that of its worst window, so one insult in a long text is enough, wherever it stands.

The network is trained in numpy on a bounded sample of labelled texts. Labels hold for whole texts, so each text
takes part with its currently worst window; the first round picks it by the words' log-odds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.arrow_text import WordHasher, ascii_lower, byte_set, text_buffer
from ledgerlake.llm.tables import sampled

WINDOW = 32
STRIDE = 24
STATE = 8
WIDTH = 12
WORD_BUCKETS = 1 << 15
TRIGRAM_BUCKETS = 1 << 13
TEXTS_PER_LABEL = 3000
MIN_TEXTS = 3
MAX_SAMPLE_CHARS = 20_000
_SLICE_BYTES = 1 << 20


class Text(NamedTuple):
    """Distinct words (hashes, trigram buckets, where each word's trigrams begin) and texts as word numbers: text i
    has ``words[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    trigrams: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    bounds: np.ndarray


def toxicity_hasher() -> WordHasher:
    return WordHasher(byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)), ascii_lower())


def read_text(column: pa.Array, hasher: WordHasher) -> Text:
    data, bounds = text_buffer(column)
    found = hasher(data, bounds)
    hashes, first, words = np.unique(found.hashes, return_index=True, return_inverse=True)
    letters = np.where(hasher.in_word[data], ascii_lower()[data], 0).astype(np.uint32)
    size = found.end[first] - found.begin[first]
    starts = np.cumsum(size) - size
    at = np.arange(size.sum()) + np.repeat(found.begin[first] - starts, size)
    edge = np.concatenate([letters, np.zeros(2, np.uint32)])
    # The letters before and after; beyond a word's ends stands 0.
    before = np.where(at == np.repeat(found.begin[first], size), 0, edge[at - 1])
    after = np.where(at == np.repeat(found.end[first], size) - 1, 0, edge[at + 1])
    mixed = (before << 16 | edge[at] << 8 | after) * np.uint32(0x9E3779B1)
    return Text(hashes, (mixed >> np.uint32(32 - TRIGRAM_BUCKETS.bit_length() + 1)).astype(np.int64), starts, words, found.bounds)


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, number of words) of all windows; each text has one at least, and together they hold every
    word."""
    n = np.diff(bounds)
    each = 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(n)), each)
    first = bounds[text] + (np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)) * STRIDE
    return text, first, np.minimum(WINDOW, bounds[text + 1] - first)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_weights(seed: int = 3) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    shapes = {
        "word": (WORD_BUCKETS, WIDTH), "trigram": (TRIGRAM_BUCKETS, WIDTH), "input": (WIDTH, 6 * STATE), "bias": (6 * STATE,),
        "gates": (2, STATE, 2 * STATE), "candidate": (2, STATE, STATE), "attention": (2 * STATE,), "output": (2 * STATE,), "offset": (1,),
    }
    # Words start without a vector and trigrams with a short one: what training never met says little.
    spread = {"word": 0, "bias": 0, "offset": 0, "trigram": 0.05}
    return {k: rng.normal(0, spread.get(k, 0.3), s).astype(np.float32) for k, s in shapes.items()}


def embed(p: dict[str, np.ndarray], text: Text) -> np.ndarray:
    """The input vector of each distinct word."""
    if not len(text.hashes):
        return np.zeros((0, WIDTH), np.float32)
    size = np.diff(np.append(text.starts, len(text.trigrams)))[:, None]
    parts = np.add.reduceat(p["trigram"][text.trigrams], text.starts, axis=0) / size
    return p["word"][(text.hashes % WORD_BUCKETS).astype(np.int64)] + parts


def forward(p: dict[str, np.ndarray], inputs: np.ndarray, used: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Scores of windows. ``inputs`` (step, window, 6 * STATE) are the projected words, ``used`` (step, window, 1)
    marks the steps that hold a word. ``keep`` collects what training needs."""
    steps, n, _ = inputs.shape
    states = np.zeros((steps, n, 2 * STATE), np.float32)
    for way in (0, 1):
        gates, candidate = p["gates"][way], p["candidate"][way]
        h = np.zeros((n, STATE), np.float32)
        for t in range(steps) if way == 0 else reversed(range(steps)):
            x = inputs[t, :, 3 * STATE * way : 3 * STATE * (way + 1)]
            g = _sigmoid(x[:, : 2 * STATE] + h @ gates)
            z, r = g[:, :STATE] * used[t], g[:, STATE:]
            c = np.tanh(x[:, 2 * STATE :] + (r * h) @ candidate)
            if keep is not None:
                keep.append((way, t, h, z, r, c))
            h = h + z * (c - h)
            states[t, :, STATE * way : STATE * (way + 1)] = h
    heat = np.where(used[:, :, 0] > 0, states @ p["attention"], -1e9)
    share = np.exp(heat - heat.max(axis=0)) * used[:, :, 0]
    share /= np.maximum(share.sum(axis=0), 1e-9)
    pooled = (share[:, :, None] * states).sum(axis=0)
    if keep is not None:
        keep.append((states, share, pooled))
    return _sigmoid(pooled @ p["output"] + p["offset"])


def backward(p: dict[str, np.ndarray], inputs: np.ndarray, used: np.ndarray, truth: np.ndarray) -> tuple[dict, np.ndarray]:
    """Gradients of the mean logistic loss for the weights behind the inputs, and for the inputs themselves."""
    keep: list = []
    score = forward(p, inputs, used, keep)
    states, share, pooled = keep.pop()
    error = ((score - truth) / len(truth)).astype(np.float32)
    d = {k: np.zeros_like(p[k]) for k in ("gates", "candidate")}
    d["output"], d["offset"] = pooled.T @ error, error.sum(keepdims=True)
    d_pooled = error[:, None] * p["output"]
    d_share = (states * d_pooled).sum(axis=2)
    d_heat = share * (d_share - (share * d_share).sum(axis=0))
    d["attention"] = np.einsum("tn,tnk->k", d_heat, states)
    d_states = share[:, :, None] * d_pooled + d_heat[:, :, None] * p["attention"]
    d_inputs = np.zeros_like(inputs)
    flow = np.zeros((len(truth), STATE), np.float32)
    last_way = None
    for way, t, h, z, r, c in reversed(keep):
        if way != last_way:
            flow, last_way = np.zeros_like(flow), way
        flow = flow + d_states[t, :, STATE * way : STATE * (way + 1)]
        to_c = flow * z * (1 - c * c)
        to_rh = to_c @ p["candidate"][way].T
        to_gates = np.concatenate([flow * (c - h) * z * (1 - z), to_rh * h * r * (1 - r)], axis=1) * used[t]
        d["candidate"][way] += (r * h).T @ to_c
        d["gates"][way] += h.T @ to_gates
        d_inputs[t, :, 3 * STATE * way : 3 * STATE * (way + 1)] = np.concatenate([to_gates, to_c], axis=1)
        flow = flow * (1 - z) + to_rh * r + to_gates @ p["gates"][way].T
    return d, d_inputs


def _laid_out(text: Text, first: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word numbers, used) of windows, step by step; unused steps repeat word 0."""
    steps = np.arange(int(n.max(initial=1)) or 1)[:, None]
    used = steps < n
    words = text.words if len(text.words) else np.zeros(1, np.int64)
    return np.where(used, words[np.minimum(first + steps, len(words) - 1)], 0), used[:, :, None].astype(np.float32)


def score_windows(p: dict[str, np.ndarray], text: Text, first: np.ndarray, n: np.ndarray, at_once: int = 4096) -> np.ndarray:
    projected = embed(p, text) @ p["input"] + p["bias"]
    if not len(projected):
        return np.zeros(len(first))
    out = np.zeros(len(first))
    order = np.argsort(n, kind="stable")  # windows of like length share their steps
    for at in range(0, len(order), at_once):
        some = order[at : at + at_once]
        words, used = _laid_out(text, first[some], n[some])
        out[some] = forward(p, projected[words], used)
    return np.where(n > 0, out, 0.0)


def score_texts(p: dict[str, np.ndarray], text: Text) -> np.ndarray:
    """The score of each text: its worst window's. A text without words scores 0."""
    owner, first, n = windows(text.bounds)
    out = np.zeros(len(text.bounds) - 1)
    np.maximum.at(out, owner, score_windows(p, text, first, n))
    return out


def _summed(rows: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows that go to each place."""
    order = np.argsort(at, kind="stable")
    starts = np.flatnonzero(np.diff(at[order], prepend=-1))
    out = np.zeros((size, rows.shape[1]), np.float32)
    out[at[order[starts]]] = np.add.reduceat(rows[order], starts, axis=0)
    return out


def _worst(owner: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The number of each text's window with the highest score."""
    order = np.lexsort((scores, owner))
    return order[np.append(np.flatnonzero(np.diff(owner[order])), len(order) - 1)]


def train(samples: list[tuple[str, int]], steps: int = 300, batch: int = 128, rate: float = 0.01) -> dict[str, np.ndarray]:
    """Fits the network to (text, label) pairs, label 1 for toxic, in at least ``steps`` batches."""
    p, rng = new_weights(), np.random.default_rng(5)
    if not samples:
        return p | {"offset": np.full(1, -5, np.float32)}
    text = read_text(pa.array([t for t, _ in samples], pa.string()), toxicity_hasher())
    truth = np.array([y for _, y in samples], np.float32)
    owner, first, n = windows(text.bounds)
    # In how many toxic and clean texts each word stands.
    pairs = np.unique(np.repeat(np.arange(len(truth)), np.diff(text.bounds)) * len(text.hashes) + text.words)
    held = np.bincount(pairs % len(text.hashes), truth[pairs // len(text.hashes)], len(text.hashes))
    every = np.bincount(pairs % len(text.hashes), minlength=len(text.hashes))
    odds = np.where(every < 3, 0, np.log((held + 0.5) / (truth.sum() + 1)) - np.log((every - held + 0.5) / (len(truth) - truth.sum() + 1)))
    words, used = _laid_out(text, first, n)
    scores = np.where(used[:, :, 0] > 0, odds[words], -9).max(axis=0)
    # Only words of several texts get a vector; others would let the network learn single texts by heart.
    common = np.zeros((WORD_BUCKETS, 1), np.float32)
    common[(text.hashes[every >= MIN_TEXTS] % WORD_BUCKETS).astype(np.int64)] = 1
    memory = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
    step = 0
    while step < steps:
        if step:
            scores = score_windows(p, text, first, n)
        # The worst window of each text, and another of each clean one.
        other = _worst(owner, rng.random(len(owner)))
        chosen = np.concatenate([_worst(owner, scores), other[truth[owner[other]] == 0]])
        chosen = rng.permutation(chosen[n[chosen] > 0])
        if not len(chosen):
            break
        for at in range(0, len(chosen), batch):
            some = chosen[at : at + batch]
            words, used = _laid_out(text, first[some], n[some])
            distinct, place = np.unique(words, return_inverse=True)
            place = place.reshape(words.shape)
            sizes = np.diff(np.append(text.starts, len(text.trigrams)))[distinct]
            begin = np.cumsum(sizes) - sizes
            grams = text.trigrams[np.arange(sizes.sum()) + np.repeat(text.starts[distinct] - begin, sizes)]
            part = Text(text.hashes[distinct], grams, begin, place, text.bounds)
            vectors = embed(p, part)
            grads, d_inputs = backward(p, (vectors @ p["input"] + p["bias"])[place], used, truth[owner[some]])
            d_projected = _summed(d_inputs.reshape(-1, 6 * STATE), place.ravel(), len(distinct))
            d_vectors = d_projected @ p["input"].T
            grads |= {"input": vectors.T @ d_projected, "bias": d_projected.sum(axis=0)}
            grads["word"] = _summed(d_vectors, (part.hashes % WORD_BUCKETS).astype(np.int64), WORD_BUCKETS) * common
            grads["trigram"] = _summed(np.repeat(d_vectors / sizes[:, None], sizes, axis=0), grams, TRIGRAM_BUCKETS)
            step += 1
            for k, g in grads.items():
                m, v = memory[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return p


def sample_texts(docs: DataFrame, labels: DataFrame, texts: int = TEXTS_PER_LABEL, max_chars: int = MAX_SAMPLE_CHARS) -> list[tuple[str, int]]:
    """A bounded sample of (text, label) for training: about ``texts`` texts per label, spread evenly over the labels; of
    these, texts longer than ``max_chars`` are left out. ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``; other labels than 0 and 1 are left out. The ids are drawn first, so that only their texts are moved."""
    usable = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, min(1.0, texts / counts.get(1, 1))).otherwise(min(1.0, texts / counts.get(0, 1)))
    chosen = docs.select("doc_id", "text").join(F.broadcast(usable.filter(sampled(share, "doc_id"))), "doc_id")
    rows = chosen.filter(F.length("text") <= max_chars).select("text", "toxic").collect()
    return sorted((r["text"], int(r["toxic"])) for r in rows)


def score(docs: DataFrame, weights: dict[str, np.ndarray], text: Column | str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher where the text is likelier toxic), from every row's whole text.

    NULL and empty texts, and texts without a letter or digit, score 0. Every row keeps its columns, but for an
    earlier ``score``. Repeated rows get equal scores; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher, p = toxicity_hasher(), shared.value
        for column in batches:
            found, bounds, at = [np.empty(0)], text_buffer(column)[1], 0
            while at < len(column):
                stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _SLICE_BYTES, "right")) - 1)
                found.append(score_texts(p, read_text(column.slice(at, stop - at), hasher)))
                at = min(stop, len(column))
            yield pa.array(np.concatenate(found), pa.float64())

    column = F.col(text) if isinstance(text, str) else text
    return docs.withColumn("score", F.arrow_udf(run, "double")(column))
