"""The request-log jobs against a brute-force reading of the log in plain Python over the served rows."""

from __future__ import annotations

import hashlib
import json
import math
import re
from urllib.parse import unquote_plus

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import requests as api
from ledgerlake.operators import serving
from ledgerlake.sources.tables import EXPORT, REQUESTS, read_table
from ledgerlake.streaming.requests import list_answers_batch_writer

INT = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def parse_query(query):
    params = {}
    for pair in (query or "").split("&"):
        if pair == "":
            continue
        name, _, value = pair.partition("=")
        params[unquote_plus(name)] = unquote_plus(value)
    return params


def page_param(params, name, default):
    if name not in params:
        return default
    value = params[name]
    return int(value.strip()) if INT.match(value) and int(value.strip()) >= 1 else None


@pytest.fixture(scope="module")
def log_and_served(spark, sf01):
    log = read_table(spark, sf01, REQUESTS)
    served = serving.load_serving_table(read_table(spark, sf01, EXPORT))
    return log, served, log.collect(), sorted(served.collect(), key=lambda r: r.line_no)


def expected_list_answers(log_rows, served_rows):
    out = {}
    for r in log_rows:
        if r.path != "/api/operadoras":
            continue
        params = parse_query(r.query)
        page, limit = page_param(params, "page", 1), page_param(params, "limit", 50)
        if page is None or limit is None:
            continue
        term = (params.get("q") or "").lower()

        def hit(row):
            return (
                term == ""
                or term in (row.razaosocial or "").lower()
                or term in str(row.registroans)
                or term in (row.cnpj or "")
            )

        matches = [row for row in served_rows if hit(row)]
        page_rows = matches[(page - 1) * limit : page * limit]
        data = [
            (m.registroans, m.razaosocial, m.cnpj, m.uf, m.ano, m.trimestre, m.valordespesas, m.totaldespesas)
            for m in page_rows
        ]
        out[r.request_id] = (page, limit, len(matches), data)
    return out


def test_list_answers(log_and_served):
    log, served, log_rows, served_rows = log_and_served
    got = {r.request_id: (r.page, r.limit, r.total, [tuple(d) for d in r.data]) for r in api.answer_list_requests(log, served).collect()}
    assert got == expected_list_answers(log_rows, served_rows)


def test_invalid_list_requests_are_reported_apart(log_and_served):
    log, _, log_rows, _ = log_and_served
    invalid = {r.request_id for r in api.invalid_list_requests(log).collect()}
    expected = {
        r.request_id
        for r in log_rows
        if r.path == "/api/operadoras"
        and (page_param(parse_query(r.query), "page", 1) is None or page_param(parse_query(r.query), "limit", 50) is None)
    }
    assert invalid == expected


def test_detail_and_history_answers(log_and_served):
    log, served, log_rows, served_rows = log_and_served
    by_key = {}
    for row in served_rows:
        by_key.setdefault(str(row.registroans), []).append(row)
    details = {r.request_id: r for r in api.answer_detail_requests(log, served).collect()}
    histories = {r.request_id: r for r in api.answer_history_requests(log, served).collect()}
    for r in log_rows:
        m = re.match(r"^/api/operadoras/([^/]+)(/despesas)?$", r.path)
        if not m:
            continue
        rows = by_key.get(m.group(1), [])
        if m.group(2):
            want = [(x.ano, x.trimestre, x.valordespesas, x.mediatrimestral, x.desviopadrao) for x in rows]
            assert [tuple(h) for h in histories[r.request_id].history] == want
        else:
            d = details[r.request_id]
            assert d.found == bool(rows)
            if rows:
                assert (d.RazaoSocial, d.UF, d.TotalDespesas) == (rows[0].razaosocial, rows[0].uf, sum(x.valordespesas for x in rows))


def _close(a, b):
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def test_stats_answers_hold_the_analyses(log_and_served):
    log, served, _, _ = log_and_served
    expected = {
        "growth": serving.top_growth_serving(served).collect(),
        "by_state": serving.region_distribution_serving(served).collect(),
        "above_average": serving.above_average_serving(served).collect(),
    }
    answers = api.answer_stats_requests(log, served).collect()
    assert answers
    for a in answers:
        parsed = json.loads(a.answer)
        want = expected[a.route]
        assert len(parsed) == len(want)
        for obj, row in zip(parsed, want):
            for key, value in row.asDict().items():
                value = float(value) if hasattr(value, "as_tuple") else value
                assert _close(obj[key], value), (a.route, key, obj[key], value)


def test_list_page_json_envelope(log_and_served):
    _, served, _, _ = log_and_served
    rows = serving.list_entities(served, "ltda", 2, 10).collect()
    envelope = json.loads(serving.list_page_json(served, "ltda", 2, 10).collect()[0].json)
    assert (envelope["page"], envelope["limit"]) == (2, 10)
    assert envelope["total"] == (rows[0].total if rows else envelope["total"])
    assert len(envelope["data"]) == len(rows)
    for obj, row in zip(envelope["data"], rows):
        assert obj["RegistroANS"] == row.RegistroANS and obj["Ano"] == row.Ano
        assert obj["RazaoSocial"] == row.RazaoSocial and obj.get("UF") == row.UF
        assert _close(obj["ValorDespesas"], float(row.ValorDespesas))


def test_parse_requests(log_and_served):
    log, _, log_rows, _ = log_and_served
    got = {r.request_id: r for r in api.parse_requests(log).collect()}
    routes = [
        ("list", r"^/api/operadoras$"),
        ("detail", r"^/api/operadoras/[^/]+$"),
        ("history", r"^/api/operadoras/[^/]+/despesas$"),
        ("growth", r"^/api/estatisticas/crescimento$"),
        ("by_state", r"^/api/estatisticas/despesas_uf$"),
        ("above_average", r"^/api/estatisticas/acima_media$"),
    ]
    assert set(got) == {r.request_id for r in log_rows}
    for r in log_rows:
        route = next((name for name, pattern in routes if re.search(pattern, r.path)), "other")
        params = parse_query(r.query)
        g = got[r.request_id]
        assert g.route == route
        assert g.key_text == (r.path.split("/")[3] if route in ("detail", "history") else None)
        assert g.q == params.get("q")
        if route == "list":
            page, limit = page_param(params, "page", 1), page_param(params, "limit", 50)
            assert g.valid == (page is not None and limit is not None)
            if page is not None:
                assert g.page == page
            if limit is not None:
                assert g.limit == limit
        else:
            assert (g.page, g.limit, g.valid) == (None, None, True)


@pytest.fixture
def searched(spark):
    """A request for one made-up name among 20,000 served rows, while tables of over 48 MB may not be sent to all tasks."""
    served = spark.range(20_000).select(
        F.col("id").alias("line_no"), F.col("id").cast("int").alias("registroans"), F.lit("1").alias("cnpj"), F.sha2(F.col("id").cast("string"), 256).alias("razaosocial"),
        F.lit("SP").alias("uf"), F.lit("1T").alias("trimestre"), F.lit(2024).alias("ano"), *[F.lit(1).cast("decimal(18,2)").alias(c) for c in ("valordespesas", "totaldespesas")],
    )
    name = hashlib.sha256(b"77").hexdigest()
    log = spark.createDataFrame([(1, None, "/api/operadoras", f"q={name[5:40]}")], "request_id long, requested_at timestamp, path string, query string")
    limit = spark.conf.get("spark.sql.maxBroadcastTableSize")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "48m")
    yield log, served, name
    spark.conf.set("spark.sql.maxBroadcastTableSize", limit)


def test_the_index_of_served_names_is_not_sent_to_all_tasks(searched):
    log, served, name = searched
    answer, = api.answer_list_requests(log, served).collect()
    assert (answer.total, [(r.RegistroANS, r.RazaoSocial) for r in answer.data]) == (1, [(77, name)])


def test_streamed_answers_send_no_index_to_all_tasks(searched, tmp_path):
    log, served, name = searched
    list_answers_batch_writer(served, str(tmp_path))(log, 0)
    answer, = log.sparkSession.read.parquet(f"{tmp_path}/answers").collect()
    assert (answer.total, [(r.RegistroANS, r.RazaoSocial) for r in answer.data]) == (1, [(77, name)])
