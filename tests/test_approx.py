"""Approximate aggregates stay within their stated error of the exact values."""

from __future__ import annotations

import math
from collections import defaultdict

from ledgerlake.plans import jobs
from ledgerlake.plans.model import Model


def test_distinct_operators_within_five_percent(spark, sf01):
    m = Model.from_folder(spark, sf01)
    exact = defaultdict(set)
    lines = defaultdict(int)
    for r in m.clean_lines.select("Trimestre", "Ano", "RegistroANS").collect():
        lines[(r.Trimestre, r.Ano)] += 1
        if r.RegistroANS != 0:
            exact[(r.Trimestre, r.Ano)].add(r.RegistroANS)
    got = jobs.approx_distinct_operators(spark, sf01).collect()
    assert {(r.Trimestre, r.Ano) for r in got} == set(lines)
    for r in got:
        n = len(exact[(r.Trimestre, r.Ano)])
        assert abs(r.operators_estimate - n) <= 0.05 * max(n, 1)
        assert r.kept_lines == lines[(r.Trimestre, r.Ano)]


def test_expense_quantiles_rank_error(spark, sf01):
    stats = Model.from_folder(spark, sf01).stats.collect()
    by_state = defaultdict(list)
    for r in stats:
        by_state[r.UF].append(r.TotalDespesas)
    for r in jobs.approx_expense_quantiles(spark, sf01).collect():
        values = sorted(by_state[r.UF])
        n = len(values)
        assert r.n_operators == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = max(1, math.ceil(q * n))
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
