"""The corpus jobs over whole tables with nulls, repeated rows and repeated keys, against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from compare import assert_same_rows
from ledgerlake.llm import decontaminate, jobs


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables")
    return folder


@pytest.fixture(scope="module")
def texts(spark, odd):
    return [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def contamination_by_windows(texts: list[tuple], items: list[tuple]) -> list[tuple]:
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for i in range(max(len(own) - 10, 0) + 1 if own else 0):
            windows[tuple(own[i : i + 10])].add("" if item is None else str(item))
    lengths, rows = {len(w) for w in windows}, []
    for doc, text in texts:
        own, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(own) - n + 1):
                if (w := tuple(own[i : i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[w]
        rows.append((doc, len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return rows


@pytest.mark.parametrize("block", [1 << 18, 300])
def test_contamination(spark, odd, texts, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "WINDOWS_PER_BLOCK", block)
    items = [tuple(r) for r in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect()]
    got = jobs.find_contamination(spark, odd).drop("near_items").collect()
    assert_same_rows(got, contamination_by_windows(texts, items))


def test_long_item_spreads_over_pieces(spark):
    text = " ".join(f"w{i}" for i in range(decontaminate.WINDOWS_PER_PIECE + 500))
    items = spark.createDataFrame([("short", "w1 w2"), ("long", text), ("none", None)], "item_id string, text string").coalesce(1)
    assert decontaminate.cut_windows(items).count() == 2
    docs = spark.createDataFrame([(1, text), (2, text[-80:]), (3, "w2 w1")], "doc_id long, text string")
    found = decontaminate.contamination(docs, items).select("doc_id", "n_words", "n_hit", "items").collect()
    n, tail = len(text.split()), len(text[-80:].split())
    assert n - 1 <= found[0].n_words <= n
    want = {1: (n, ["long", "short"]), 3: (0, [])}
    assert {r.doc_id: (r.n_hit, r["items"]) for r in found if r.doc_id != 2} == want
    assert next(r.n_hit for r in found if r.doc_id == 2) in (tail, tail - 1)  # the first word may be cut


def test_quality_counts(spark, odd, texts):
    want = []
    for doc, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(triples)
        repeated = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
        lines = Counter(line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        base = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        counts = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or ""))
        want.append((doc, *counts, sum(n - 1 for n in lines.values()), len(repeated), base))
    rows = jobs.judge_quality(spark, odd)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert_same_rows(rows.select(*columns).collect(), want)
    assert rows.filter("base_failed and kept").count() == 0


def test_fingerprints(spark, odd, texts):
    want = []
    for doc, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want.append((doc, f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"))
    assert_same_rows(jobs.find_near_duplicates(spark, odd).select("doc_id", "fingerprint").collect(), want)


def test_archived_pages(spark, odd):
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{odd}/pages.parquet").collect()]
    first = {}
    for page, payload in pages:
        if len(payload) >= 100 and page is not None:
            first[payload] = min(page, first.get(payload, page))
    got = jobs.archive_pages(spark, odd).collect()
    assert_same_rows([r[:3] for r in got], [(p, len(c), hashlib.sha256(c).hexdigest()) for p, c in pages])
    by_digest = {hashlib.sha256(c).hexdigest(): p for c, p in first.items()}
    for r in got:
        assert r.refers_to == (by_digest[r.payload_digest] if r.record_type == "revisit" else None)
        assert r.record_type == "revisit" or r.payload_bytes < 100 or r.page_id == by_digest.get(r.payload_digest, r.page_id)


def test_packed_pieces(spark, odd, texts):
    tokenizer = Tokenizer.from_file(jobs.word_tokenizer())
    streams = [(d, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4")) for d, t in texts]
    pieces = jobs.pack_documents(spark, odd).collect()
    assert sum(p.length for p in pieces) == sum(len(ids) for _, ids in streams)
    known = defaultdict(list)
    for doc, ids in streams:
        known[doc, len(ids)].append(ids)
    filled = defaultdict(list)
    for p in pieces:
        parts = [ids[p.start : p.start + p.length] for ids in known[p.doc_id, p.doc_tokens]]
        assert p.ids_crc32 in {zlib.crc32(part.tobytes()) for part in parts}
        filled[p.sequence_id].append((p.offset, p.length))
    for own in filled.values():
        own.sort()
        assert [at for at, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 4096


def test_folds_and_thresholds(spark, odd, texts):
    """Held-out rows follow the CRC-32 of the id, and verdicts follow the scores."""
    held = lambda folds, fold: sorted((d is not None and zlib.crc32(str(d).encode()) % folds or 0) == fold for d, _ in texts)
    toxic = jobs.score_toxicity(spark, odd).collect()
    assert sorted(r.held_out for r in toxic) == held(3, 1)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in toxic)
    found = jobs.predict_languages(spark, odd).collect()
    assert sorted(r.held_out for r in found) == held(5, 0)
    letters = Counter((d, not any(map(str.isalpha, t or ""))) for d, t in texts)
    assert all(0 <= r.score <= 1 for r in found)
    assert sum(r.lang_pred == "und" for r in found) >= sum(n for (_, none), n in letters.items() if none)
