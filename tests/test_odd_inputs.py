"""Inputs that once broke a job: damaged archives, long quoted fields, odd links, stray percent signs, late requests."""

from __future__ import annotations

import datetime as dt
import io
import random
import tempfile
import zipfile

from pyspark.sql import functions as F

from ledgerlake.operators import model, requests
from ledgerlake.operators.components import connected_components
from ledgerlake.plans.stream_jobs import run_request_counts


def _archive(text: bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("a.csv", text)
    return out.getvalue()


def test_stray_percent_keeps_the_rest_decoded(spark):
    now = dt.datetime(2025, 10, 1)
    row = (1, now, "GET", "/api/operadoras", "q=sa%C3%BAde+100%")
    log = spark.createDataFrame([row], "request_id long, requested_at timestamp, method string, path string, query string")
    assert requests.parse_requests(log).first().q == "saúde 100%"


def test_late_requests_count(spark):
    start, data = dt.datetime(2025, 10, 1, 12), tempfile.mkdtemp(prefix="requests-")
    schema = "request_id long, requested_at timestamp, method string, path string, query string"
    for i, hours in enumerate([9, 10, 0]):
        row = (i, start + dt.timedelta(hours=hours), "GET", "/api/operadoras", None)
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{data}/api_requests.parquet")
    counts = run_request_counts(spark, data, tempfile.mkdtemp(prefix="counts-"), max_files_per_trigger=1)
    assert counts.agg(F.sum("requests")).first()[0] == 3


def test_result_of_a_key_with_two_names(spark):
    registry = spark.createDataFrame(
        [(7, "1", "A", "m", "SP"), (7, "1", "B", "m", None)], "RegistroANS int, CNPJ string, RazaoSocial string, Modalidade string, UF string"
    )
    facts = spark.createDataFrame([(7, "1T", "2024", 5.0)], "RegistroANS int, Trimestre string, Ano string, ValorDespesas double")
    stats = registry.select("RegistroANS", "RazaoSocial", "UF", *[F.lit(1.0).alias(c) for c in ("TotalDespesas", "MediaTrimestral", "DesvioPadrao")])
    rows = model.build_result(registry, facts, stats).collect()
    assert len(rows) == 2 and all(r.TotalDespesas == 1.0 for r in rows)


def test_components_of_random_graphs(spark):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(100, 160)]
    edges = chain + [(rng.randrange(90), rng.randrange(90)) for _ in range(60)] + [(5, None), (95, 95)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b").collect()}
    least = {n: n for e in edges if None not in e for n in e}
    for _ in least:
        for a, b in edges:
            if b is not None:
                least[a] = least[b] = min(least[a], least[b])
    assert got == least
    assert connected_components(spark.createDataFrame([], "a int, b int"), "a", "b").count() == 0
