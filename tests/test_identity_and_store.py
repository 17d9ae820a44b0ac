"""Operator identity groups against a brute-force union-find; stored tables, upserts and CSV round trips."""

from __future__ import annotations

import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest

from compare import assert_same_rows
from ledgerlake.functions.taxid import ZERO_TAX_ID
from ledgerlake.operators import identity
from ledgerlake.plans import jobs
from ledgerlake.plans.model import Model


def union_find_groups(keys, pairs):
    parent = {k: k for k in keys}

    def find(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    by_tax = defaultdict(list)
    for k, t in pairs:
        by_tax[t].append(k)
    for members in by_tax.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for k in keys:
        groups[find(k)].append(k)
    return {k: (min(g), len(g)) for g in groups.values() for k in g}


def test_identity_on_made_up_chain(spark):
    # A chain 5-t1-3-t2-9, a lone key 7, and a key 4 whose only tax ids do not link.
    keys = spark.createDataFrame([(k,) for k in (3, 4, 5, 7, 9)], "RegistroANS int")
    pairs = spark.createDataFrame([(5, "t1"), (3, "t1"), (3, "t2"), (9, "t2")], "RegistroANS int, tax_id string")
    got = {r.RegistroANS: (r.group_id, r.group_size) for r in identity.identity_groups(keys, pairs).collect()}
    assert got == {3: (3, 3), 5: (3, 3), 9: (3, 3), 4: (4, 1), 7: (7, 1)}


def test_linking_tax_ids(spark):
    df = spark.createDataFrame([("11222333000181",), ("11222333000182",), (ZERO_TAX_ID,), (None,)], "c string")
    assert [r[0] for r in df.select(identity.linking_tax_id(df.c)).collect()] == ["11222333000181", None, None, None]


def test_identity_job_equals_union_find(spark, sf01):
    m = Model.from_folder(spark, sf01)
    keys, pairs = identity.key_tax_id_pairs(m.clean_lines.withColumnRenamed("CNPJ", "tax_id"), m.raw_registry)
    want = union_find_groups([r[0] for r in keys.collect()], [(r[0], r[1]) for r in pairs.collect()])
    got = jobs.operator_identity_groups(spark, sf01).collect()
    assert_same_rows(got, [(k, g, n) for k, (g, n) in want.items()])


def test_facts_csv_round_trip_keeps_odd_text(spark):
    # Made-up facts rows with a comma, a quote, a line break, blanks, an empty name and NULLs.
    rows = [
        ("00000000000191", 1, 'A, "B"\nC', "1T", "2025", Decimal("1.50"), Decimal("2")),
        (None, 2, "  padded  ", "N/A", "N/A", Decimal("0"), Decimal("0")),
        ("123", 3, "", "2T", "2024", Decimal("12345678901234.99"), Decimal("6")),
        (None, 4, None, "3T", "2023", Decimal("7"), Decimal("8")),
    ]
    schema = (
        "CNPJ string, RegistroANS int, RazaoSocial string, Trimestre string, Ano string, "
        "ValorDespesas decimal(18,2), VL_SALDO_INICIAL decimal(18,2)"
    )
    from ledgerlake.sources import exports

    df = spark.createDataFrame(rows, schema)
    path = tempfile.mkdtemp(prefix="csv-") + "/facts"
    exports.write_csv(df, path)
    assert_same_rows(exports.read_csv(spark, path, df.schema).collect(), df.collect())


def test_company_facts_keep_the_totals(spark, sf01):
    facts = jobs.ingest_ledger(spark, sf01).collect()
    group = {r.RegistroANS: r.group_id for r in jobs.operator_identity_groups(spark, sf01).collect()}
    want: dict = {}
    for r in facts:
        own = want.setdefault((group.get(r.RegistroANS, r.RegistroANS), r.Trimestre, r.Ano), [0, 0, 0])
        want[group.get(r.RegistroANS, r.RegistroANS), r.Trimestre, r.Ano] = [own[0] + 1, own[1] + r.ValorDespesas, own[2] + r.VL_SALDO_INICIAL]
    assert_same_rows(jobs.company_facts(spark, sf01).collect(), [(*k, *v) for k, v in want.items()])
