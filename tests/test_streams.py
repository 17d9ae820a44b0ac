"""Streaming jobs end in the same state as their batch counterparts, in several micro-batches and across a restart."""

from __future__ import annotations

import os
import re
import tempfile

import pandas as pd

from compare import assert_same_rows
from ledgerlake.plans import jobs, stream_jobs
from ledgerlake.plans.archive_jobs import ArchiveIngest
from ledgerlake.sources.tables import ARCHIVES, LEDGER, REQUESTS, read_table
from ledgerlake.streaming import ingest


def _split_copy(spark, source_dir: str, name: str, target_dir: str, parts: int, half: int) -> None:
    """Writes half 0 or 1 of a table (by the parity of its id) as ``parts`` files into ``target_dir/<name>.parquet``.

    Halves cut through ledger members, so a member's lines arrive in several micro-batches."""
    df = read_table(spark, source_dir, name)
    column = "line_id" if "line_id" in df.columns else "archive_id"
    half_rows = df.filter(df[column] % 2 == half)
    half_rows.repartition(parts).write.mode("append").parquet(f"{target_dir}/{name}.parquet")


def test_ledger_stream_in_batches_with_restart(spark, sf001):
    data = tempfile.mkdtemp(prefix="ledger-src-")
    root = tempfile.mkdtemp(prefix="ledger-stream-")
    _split_copy(spark, sf001, LEDGER, data, 3, 0)
    stream_jobs.run_ledger_stream(spark, data, root, max_files_per_trigger=1)
    _split_copy(spark, sf001, LEDGER, data, 3, 1)
    # Forget the last committed batch, as if the stream stopped before committing it; it is replayed.
    last = max(int(n) for n in os.listdir(f"{root}/progress/commits") if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{root}/progress/commits/{name}"):
            os.remove(f"{root}/progress/commits/{name}")
    facts = stream_jobs.run_ledger_stream(spark, data, root, max_files_per_trigger=2)
    assert_same_rows(facts.collect(), jobs.ingest_ledger(spark, sf001).collect())


def test_archive_stream_matches_batch(spark, sf001):
    data = tempfile.mkdtemp(prefix="archive-src-")
    root = tempfile.mkdtemp(prefix="archive-stream-")
    for half in (0, 1):
        _split_copy(spark, sf001, ARCHIVES, data, 2, half)
    facts = stream_jobs.run_archive_stream(spark, data, root, max_files_per_trigger=1)
    batch = ArchiveIngest(read_table(spark, sf001, ARCHIVES))
    assert_same_rows(facts.collect(), batch.facts.collect())
    assert_same_rows(ingest.read_quarantine(spark, root).select(*batch.quarantine.columns).collect(), batch.quarantine.collect())


ROUTES = [
    ("list", r"^/api/operadoras$"),
    ("detail", r"^/api/operadoras/[^/]+$"),
    ("history", r"^/api/operadoras/[^/]+/despesas$"),
    ("growth", r"^/api/estatisticas/crescimento$"),
    ("by_state", r"^/api/estatisticas/despesas_uf$"),
    ("above_average", r"^/api/estatisticas/acima_media$"),
]


def _route(path: str) -> str:
    return next((name for name, pattern in ROUTES if re.search(pattern, path)), "other")


def test_request_counts_equal_brute_force(spark, sf01):
    got = stream_jobs.stream_request_counts(spark, sf01).collect()
    log = read_table(spark, sf01, REQUESTS).select("requested_at", "path").toPandas()
    log["window_start"] = pd.to_datetime(log["requested_at"]).dt.floor("h")
    log["route"] = log["path"].map(_route)
    expected = log.groupby(["window_start", "route"]).size().reset_index(name="requests")
    want = [(r.window_start.to_pydatetime(), r.route, int(r.requests)) for r in expected.itertuples()]
    assert_same_rows(got, want)


def test_list_answers_stream_equals_batch(spark, sf001):
    streamed = stream_jobs.stream_answer_list_requests(spark, sf001)
    batch = jobs.answer_list_requests(spark, sf001)
    assert_same_rows(streamed.collect(), batch.collect())
