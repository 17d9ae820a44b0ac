"""Report text and the latest-quarters ingest against plain Python restatements."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from compare import assert_same_rows
from ledgerlake.plans import archive_jobs, jobs
from ledgerlake.plans.archive_jobs import ArchiveIngest
from ledgerlake.plans.model import Model
from ledgerlake.sources.tables import ARCHIVES, read_table


def brl(value):
    if value is None:
        return None
    cents = Decimal(value).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    whole, frac = f"{abs(cents):.2f}".split(".")
    grouped = f"{int(whole):,}".replace(",", ".")
    return f"{'-' if cents < 0 else ''}R$ {grouped},{frac}"


def test_formatted_result_export(spark, sf01):
    result = Model.from_folder(spark, sf01).result.collect()
    want = [
        (r.RegistroANS, r.Trimestre, r.Ano, brl(r.ValorDespesas), brl(r.TotalDespesas), f"{r.Ano}/{r.Trimestre}º")
        for r in result
    ]
    assert_same_rows(jobs.formatted_result_export(spark, sf01).collect(), want)


def test_latest_quarters_read_the_chosen_archives(spark, sf01):
    chosen = {r.archive_url for r in archive_jobs.latest_archives(spark, sf01).collect()}
    archives = read_table(spark, sf01, ARCHIVES)
    ids = [r.archive_id for r in archives.select("archive_id", "url").collect() if r.url in chosen]
    expected = ArchiveIngest(archives.filter(archives.archive_id.isin(ids))).facts.collect()
    assert_same_rows(archive_jobs.ingest_latest_quarters(spark, sf01).collect(), expected)
