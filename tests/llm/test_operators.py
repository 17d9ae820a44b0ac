"""The corpus steps on small made-up rows, odd ones included, against brute force, round trips and held-out texts."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from ledgerlake.llm import chat, decontaminate, language, line_dedup, packing, quality_rules, simhash, token_shards, toxicity, warc
from ledgerlake.llm.tokens import WordTokenizer
from ledgerlake.session import run_folder

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
DOCS = "doc_id long, text string, score string, `key` string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and very long texts, repeated rows, and columns that clash with names used inside."""
    rows = [(1, prose(1)), (2, prose(1)), (3, None), (4, ""), (None, prose(2)), (5, prose(3, 40_000)), (5, prose(3, 40_000)), (6, "a" * 300_000)]
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)


def test_fingerprint_groups_match_brute_force(spark, docs):
    rng, base = random.Random(2), prose(9, 200).split()
    near = []
    for i in range(10, 120):
        words = list(base)
        for _ in range(rng.randrange(6)):
            words[rng.randrange(200)] = "other"
        near.append((i, " ".join(words), "x", "y"))
    all_docs = docs.union(spark.createDataFrame(near, DOCS))
    rows = simhash.near_duplicates(all_docs).collect()
    assert len(rows) == all_docs.count()
    prints = {int(r.fingerprint, 16) for r in rows}
    group = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (a ^ b).bit_count() <= 3)
    least = {}
    for r in rows:
        if r.doc_id is not None:
            least[group[int(r.fingerprint, 16)]] = min(r.doc_id, least.get(group[int(r.fingerprint, 16)], r.doc_id))
    assert all(r.component_id == least.get(group[int(r.fingerprint, 16)]) for r in rows)


def test_forest_of_two_blocks_links_across_only():
    # 0 and 7 << 40 are three bits apart but stand in one block; 7 << 40 is more than three bits from the other block.
    a, b = simhash._forest(np.array([0, 7 << 40], np.int64), np.array([1, 3], np.int64), 3)
    assert {frozenset(p) for p in zip(a, b, strict=True)} == {frozenset((0, 1)), frozenset((0, 3))}


def test_fingerprints_and_links_run_without_python_workers(spark, docs):
    # Made up for the test: white space and capitals inside and outside ASCII.
    odd = ["\v One\ttwo\r\nTHREE  four ", "\x00 a\x1cb c\u00a0d e", "\u00c9t\u00c9 \u0130 \u212a A", "two Words", " \f ", "x " * 70_000]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd, 100)), "doc_id long, text string"))
    prints = simhash.fingerprints(rows)
    for df in (prints, simhash.links(prints.select("fp").distinct())):
        assert not re.search("Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString())
    as_long = lambda bits: bits - (1 << 64) if bits >> 63 else bits
    want = [(r.doc_id, as_long(simhash.fingerprint(r.text))) for r in rows.collect()]
    assert sorted(map(str, map(tuple, prints.collect()))) == sorted(map(str, want))


def test_a_dense_group_gives_few_links_but_stays_whole(spark):
    rng = random.Random(5)
    cube = [sum((i >> b & 1) << 7 * b for b in range(9)) for i in range(512)]
    far = [1 << 63 | rng.getrandbits(62) for _ in range(40)]
    chain = [(0xFF << 55 | (1 << 3 * i) - 1) for i in range(15)]
    values = [v - (1 << 64) if v >> 63 else v for v in {*cube, *far, *chain}]
    found = simhash.links(spark.createDataFrame([(v,) for v in values], "fp long"), block=16).collect()
    assert len(found) <= 2 * len(values)
    group = {v: v for v in values}

    def top(v: int) -> int:
        while group[v] != v:
            v = group[v]
        return v

    def parts(pairs) -> set[frozenset]:
        group.update({v: v for v in values})
        for a, b in pairs:
            group[top(a)] = top(b)
        return {frozenset(v for v in values if top(v) == t) for t in {top(v) for v in values}}

    near = [(a, b) for i, a in enumerate(values) for b in values[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    assert len(near) > 20 * len(values) and parts(near) == parts((r.a, r.b) for r in found)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("edits", [0, 1, 2, 4])
def test_bit_parallel_edit_distance(spark, edits):
    rng = random.Random(edits)
    texts = ["".join(rng.choices("aé😀", k=rng.randint(1, 9))) for _ in range(400)]
    pairs = spark.createDataFrame(list(zip(texts[::2], texts[1::2], strict=True)), "a string, b string")
    near = line_dedup.within_edits(F.col("a"), F.col("b"), edits)
    assert all(r.near == (distance(r.a, r.b) <= edits) for r in pairs.select("a", "b", near.alias("near")).collect())


def test_similar_lines_match_brute_force(spark):
    rng, lines = random.Random(1), set()
    base = ["".join(rng.choices("abcd é", k=rng.randint(10, 16))) for _ in range(15)]
    for _ in range(120):
        line = rng.choice(base)
        for _ in range(rng.randrange(5)):
            k = rng.randrange(len(line))
            line = line[:k] + rng.choice(["", "z", "zz"]) + line[k + rng.randrange(2) :]
        lines.add(line)
    df = spark.createDataFrame(list(enumerate(sorted(lines))), "doc_id long, text string")
    text = {r.line_hash: r.line for r in line_dedup.corpus_lines(df, 9).collect()}
    found = {frozenset((text[r.a], text[r.b])) for r in line_dedup.similar_lines(df, 2, 9).collect()}
    used = sorted(text.values())
    assert found == {frozenset((a, b)) for i, a in enumerate(used) for b in used[:i] if distance(a, b) <= 2}


def test_similar_lines_with_letters_that_grow_in_lower_case(spark):
    line = "ISTANBUL is named in this made up line, which is long enough"
    df = spark.createDataFrame([(1, line), (2, line.replace("I", "İ", 1))], "doc_id long, text string")
    assert line_dedup.similar_lines(df).count() == 1


def test_repeated_lines_stay_once(spark, docs):
    line = "this made up line is long enough to be compared with others"
    rows = [(1, f"{line}\nshort\nown"), (2, f"short\n{line}.\nshort"), (3, line), (4, None), (None, line), (5, "")]
    out = line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in out} == {
        1: (rows[0][1], 0), 2: ("", 3), 3: ("", 1), 4: (None, 0), None: (line, 0), 5: ("", 0),
    }
    assert line_dedup.dedup_lines(docs).columns == [*docs.columns, "lines_removed"]
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


def test_archives_round_trip_over_any_ranges(spark):
    big = random.Random(3).randbytes(30_000)
    rows = [(3, "http://a", big), (1, None, big), (1, None, big), (None, "b", b"\x1f\x8b\x08" * 50), (4, "c", None), (5, "d", b"x"), (6, "d", b"x")]
    folder = run_folder(spark, "test-archives")
    assert warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, payload binary"), folder) == len(rows)
    for size in (997, 1 << 26):
        read = warc.read_warc(spark, folder, size).collect()
        assert len(read) == len(rows)
        assert sorted(r.payload_bytes for r in read) == [0, 1, 1, 150, 30_000, 30_000, 30_000]
        assert [r.record_id for r in read if r.payload and r.payload_bytes == 30_000] == ["<urn:page:1>"]
        assert {r.refers_to for r in read if r.record_type == "revisit"} == {"<urn:page:1>"}


@pytest.mark.parametrize("text", ["<|end|>", "<\\|end|>", "<\\\\|turn|>x<", "[INST]", "<|<|text|>|>", ""])
def test_control_strings_are_escaped_reversibly(text):
    template = chat.Template()
    assert template.unescape(template.escape(text)) == text
    assert not any(m in template.escape(text) for m in template)


def test_conversations_read_back(spark):
    # Made-up turns, one of them with the template's markers.
    rows = [(1, 1, "assistant", "<|end|> ok"), (1, 0, "user", "hi"), (2, 0, None, None), (2, 0, None, None), (None, 0, "assistant", "é\n")]
    ranks = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    out = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(turns, ranks), ranks).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in out.items()} == {1: (2, 10), 2: (2, 0), None: (1, 2)}


def test_quality_measures_and_ablations(spark, docs):
    rows = {r.doc_id: r for r in quality_rules.ledger(docs).collect()}
    assert rows[3].n_words == rows[4].n_words == 0 and rows[6].word_chars == 300_000
    text = "a b c a b c\n# x\n# x\n\n"
    row = quality_rules.measure(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.n_lines) == (10, 2, 1, 6, 3)
    failed = spark.createDataFrame([(1,), (3,), (2,), (0,)], "failed long")
    assert [tuple(r)[1:] for r in quality_rules.ablations(failed, "base").collect()] == [("few_words", 2, 1), ("repeated_windows", 2, 1)]


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_training_order_is_a_permutation(size):
    assert sorted(token_shards.permute(np.arange(size), size, 7)) == list(range(size))


def test_shards_resume_at_any_slot(spark, docs):
    folder, path = run_folder(spark, "test-shards"), os.path.join(TOKENIZERS, "word_bpe_49k.json")
    sequences = token_shards.cut_sequences(docs, path, 2, 64)
    n = token_shards.write_shards(sequences, folder, 5, 100)
    assert n == token_shards.list_slots(spark, folder, 128, 100).count()
    every = [s.tobytes() for s in token_shards.read_from(folder, 0, 128, 100)]
    assert len(every) == n and every[150:] == [s.tobytes() for s in token_shards.read_from(folder, 150, 128, 100)]


def test_word_memo_equals_the_tokenizer():
    tokenizer = WordTokenizer(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    texts = ["I'LL go.. it's. <|endoftext|> <|ENDOFTEXT|>.", "\x1c\xa0é é, É. 12.5 ΑΣ, İx ﬁ. ½ ǅ 한", "", None, prose(4)]
    plain = [tokenizer.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in tokenizer.encode(pa.array(texts))] == plain


def test_packed_sequences_are_full_and_whole(docs):
    rows = packing.pack(docs, os.path.join(TOKENIZERS, "word_bpe_49k.json"), 2).collect()
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        used[r.sequence_id] = r.offset + r.length
    assert all(n == 4096 or n & (n - 1) == 0 for n in used.values())
    assert sum(r.length for r in rows if r.doc_id in (3, 4)) == 2


def test_contamination_by_exact_and_near_phrases(spark, docs):
    item = prose(77, 14)
    words = item.split()
    rows = [(10, f"x {item.upper()}! y"), (11, " ".join(words[:5] + ["new"] + words[5:])), (12, "short item here"), (13, " ".join(words[:9])), (14, None)]
    tests = spark.createDataFrame([(1, item), (None, "Short item"), (3, None), (4, "")], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.contamination(spark.createDataFrame(rows, "doc_id long, text string"), tests).collect()}
    assert {k: (r.n_hit, r["items"], r.near_items) for k, r in found.items()} == {
        10: (14, ["1"], []), 11: (0, [], ["1"]), 12: (2, [""], []), 13: (0, [], []), 14: (0, [], []),
    }
    assert decontaminate.contamination(docs, tests.limit(0)).count() == docs.count()


def test_languages_of_held_out_texts(spark, docs):
    rng = random.Random(6)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "er", "ein"]}
    text = lambda lang, n=30: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    model = language.train([(lang, text(lang)) for lang in parts for _ in range(40)])
    rows = [("aa", text("aa")), ("bb", text("bb", 3)), ("und", "12 !"), ("und", None), ("und", "")]
    out = language.identify(spark.createDataFrame(rows, "lang string, text string"), model).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 and r.rejected == (r.lang == "und") for r in out)
    noise = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(200))
    assert language.identify(docs.select("doc_id", F.lit(noise).alias("text")), model).filter("rejected").count() == docs.count()


def test_toxicity_gradients_and_held_out_texts(spark, docs):
    weights = {k: v.astype(float) for k, v in toxicity.new_weights().items()}
    rng = np.random.default_rng(0)
    x, used, truth = rng.normal(size=(4, 3, 6 * toxicity.STATE)), np.ones((4, 3, 1)), np.array([0.0, 1.0, 1.0])
    used[2:, 1] = 0
    loss = lambda: -np.mean(np.log(np.abs(toxicity.forward(weights, x, used) - 1 + truth)))
    grads, _ = toxicity.backward(weights, x, used, truth)
    for name in ("gates", "candidate", "attention", "output"):
        at = tuple(0 for _ in weights[name].shape)
        weights[name][at] += 1e-4
        up = loss()
        weights[name][at] -= 2e-4
        assert (up - loss()) / 2e-4 == pytest.approx(grads[name][at], abs=1e-4)
        weights[name][at] += 1e-4
    # A made-up insult somewhere in half of the texts.
    made = [(prose(i) + (" zzgrumpf " if i % 2 else " ") + prose(i + 500), i % 2) for i in range(300)]
    trained = toxicity.train(made, steps=60)
    fresh = [(i, prose(i + 9000, 100 * (i % 9)) + (" Zzgrumpf! " if i % 2 else "") + prose(i + 7000)) for i in range(60)]
    scores = toxicity.score(spark.createDataFrame(fresh, "doc_id long, text string"), trained).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 2 == 1) for r in scores)
    odd = toxicity.score(docs, trained)
    assert odd.count() == docs.count() and {r.score for r in odd.filter("doc_id in (3, 4)").collect()} == {0.0}
