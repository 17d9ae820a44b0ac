"""Manifests, ranked search and the embedding join on small made-up rows, odd ones included, against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import embedding_join, lexical_search, manifest

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


def hexed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[bool, str | None]]]]:
    """(root, steps of each leaf), built level by level."""
    steps: list[list] = [[] for _ in leaves]
    nodes = [([i], d) for i, d in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        for run in runs:
            for k, (own, _) in enumerate(run):
                for i in own:
                    steps[i].append((k == 1, run[1 - k][1] if len(run) == 2 else None))
        nodes = [([i for own, _ in run for i in own], hexed("".join(d for _, d in run))) for run in runs]
    return nodes[0][1], steps


@pytest.mark.parametrize("n", [1, 2, 5, 1025, 2500])
def test_proofs_match_a_tree_built_level_by_level(spark, n):
    # Groups of one, a few and more rows than an interval; "" and NULL are groups of their own; a clashing column name.
    rows = [(i, [None, "", "b", "ba"][min(i % 7, 3)], hexed(f"row {i}"), "x") for i in range(n)]
    got = manifest.prove(spark.createDataFrame(rows, "id long, g string, leaf string, rank string"), "g", "id")
    got = got.withColumn("folded", manifest.folded("leaf")).collect()
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, g or ""))
    trees = {g: plain_tree([r[2] for r in groups[g]]) for g in names}
    root, tops = plain_tree([trees[g][0] for g in names])
    want = {r[0]: trees[g][1][i] + tops[k] for k, g in enumerate(names) for i, r in enumerate(groups[g])}
    assert len(got) == n
    for r in got:
        assert (r.subroot, r.root, r.folded) == (trees[r.g][0], root, root)
        assert [tuple(s) for s in r.proof] == want[r.id]


def test_manifest_of_odd_rows(spark):
    schema = "id long, text string"
    assert manifest.prove(spark.createDataFrame([], schema).withColumn("leaf", manifest.leaf("id", "text")), "text", "id").collect() == []
    rows = spark.createDataFrame([(None, None), (None, None), (1, "é" * 100_000), (1, "")], schema)
    got = manifest.prove(rows.withColumn("leaf", manifest.leaf("id", "text")), "text", "id").collect()
    assert sorted(r.leaf for r in got) == sorted([hexed("--")] * 2 + [hexed("1:1200000:" + "é" * 100_000), hexed("1:10:")])


def test_changed_row_does_not_lead_to_the_root(spark):
    rows = spark.range(100).select("id", F.lit("g").alias("g"), manifest.leaf("id").alias("leaf"))
    got = manifest.prove(rows, "g", "id").withColumn("now", F.when(F.col("id") % 7 == 0, manifest.leaf(F.col("id") + 1)).otherwise(F.col("leaf")))
    assert all((r.folded == r.root) == (r.id % 7 != 0) for r in got.withColumn("folded", manifest.folded("now")).collect())


TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_by_hand(docs: list[tuple], items: list[tuple], top: int) -> dict:
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df, wanted = Counter(t for _, c in counts for t in c), defaultdict(set)
    for i, t in items:
        wanted[i] |= set(terms_of(t))
    out = {}
    for item, terms in wanted.items():
        found = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            found += [(-score, i is None, i or 0, i)] * (score > 0)
        out[item] = [(rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(found)[:top], 1)]
    return {k: v for k, v in out.items() if v}


@pytest.mark.parametrize("tree_terms", [5, lexical_search.TREE_TERMS])
def test_search_matches_scores_of_all_documents(spark, monkeypatch, tree_terms):
    monkeypatch.setattr(lexical_search, "TREE_TERMS", tree_terms)
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(WORDS) + str(int(rng.expovariate(0.2))) for _ in range(n))
    # Copies for ties, a very long text, NULL, empty and term-free texts, a missing id, upper case and accents.
    docs = [(i, text(rng.randrange(1, 60))) for i in range(700)] + [(i, "alpha0 Beta1 ÉTÉ") for i in range(900, 700, -1)]
    docs += [(1000, text(50_000)), (1001, None), (1002, ""), (1003, "--- ..."), (None, "alpha0 beta1 ÉTÉ"), (1, "alpha0")]
    items = [(i, text(12)) for i in range(15)] + [(20, "ALPHA0, ÉTÉ été"), (21, None), (22, "nowhere"), (20, "beta1"), (None, "mu3")]
    got = lexical_search.search_documents(
        spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, score string"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    found = defaultdict(list)
    for r in sorted(got, key=lambda r: r["rank"]):
        found[r.item_id].append((r["rank"], r.doc_id, r.score))
    assert found == ranked_by_hand(docs, items, 10)


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search_documents(docs, items).collect() == []
    assert lexical_search.search_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).collect() == []


def linked_by_hand(rows: list[tuple], limit: float) -> set:
    good = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    size = max((len(v) for _, v in good), default=1)
    unit = [np.pad(v / np.abs(v).max(), (0, size - len(v))) for _, v in good]
    unit = [v / np.linalg.norm(v) for v in unit]
    near = np.array(unit) @ np.array(unit).T >= limit
    group, n = {i: i for i, _ in rows}, {i: 0 for i, _ in rows}
    for a, (i, _) in enumerate(good):
        n[i] = int(near[a].sum()) - 1
    for _ in good:
        for a, (i, _) in enumerate(good):
            group[i] = min(group[good[b][0]] for b in np.flatnonzero(near[a]))
    return {(i, n[i], group[i], group[i] == i) for i, _ in rows}


@pytest.mark.parametrize("block, tile", [(16, 4), (4096, 512)])
def test_vector_links_match_all_pairs(spark, monkeypatch, block, tile):
    monkeypatch.setattr(embedding_join, "BLOCK", block)
    monkeypatch.setattr(embedding_join, "TILE", tile)
    rng = np.random.default_rng(5)
    # Random vectors, chains of neighbours, a tight group, copies and multiples of one vector, and unusable vectors.
    vectors = [rng.normal(size=12).tolist() for _ in range(120)]
    vectors += [[math.cos(k / 4), math.sin(k / 4), *[0.0] * 10] for k in range(9)]
    centre = rng.normal(size=12)
    vectors += [(centre + rng.normal(size=12) * 0.02).tolist() for _ in range(60)]
    vectors += [vectors[0]] * 20 + [[x * 1e200 for x in vectors[1]]]
    vectors += [None, [], [0.0] * 12, [None, 1.0], [float("nan")] * 12, [float("inf"), 1.0], [3.0], [1.0, 0.0]]
    rows = list(enumerate(vectors))
    rng.shuffle(rows)
    df = spark.createDataFrame([(int(i), v, "x") for i, v in rows], "vec_id long, embedding array<double>, key string")
    got = {tuple(r) for r in embedding_join.near_duplicate_vectors(df).collect()}
    assert got == linked_by_hand(rows, 0.9)


def test_vectors_without_id_and_empty_table(spark):
    df = spark.createDataFrame([(None, [1.0, 0.0]), (4, [1.0, 0.1]), (None, [0.0, 1.0])], "vec_id long, embedding array<float>")
    got = {tuple(r) for r in embedding_join.near_duplicate_vectors(df).collect()}
    assert got == {(None, 1, 4, False), (4, 1, 4, True), (None, 0, None, True)}
    assert embedding_join.near_duplicate_vectors(df.limit(0)).collect() == []
