"""Properties of the model and plan checks: totals are kept, placeholders close every orphan, cleaning is
idempotent, results do not depend on partitioning, pages tile the matches, and Python runs only to unzip."""

from __future__ import annotations

import contextlib
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from ledgerlake.functions import clean_tax_id
from ledgerlake.operators import analytics, model, serving
from ledgerlake.plans import jobs
from ledgerlake.plans.model import Model
from ledgerlake.sources.tables import EXPORT, read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_facts_keep_the_total_of_the_clean_lines(spark, sf01):
    m = Model.from_folder(spark, sf01)
    lines_total = m.clean_ledger.agg(F.sum("ValorDespesas")).collect()[0][0]
    facts_total = m.facts.agg(F.sum("ValorDespesas")).collect()[0][0]
    assert lines_total == facts_total


def test_placeholders_leave_no_orphans(spark, sf01):
    m = Model.from_folder(spark, sf01)
    assert model.orphan_keys(m.facts, m.registry_with_placeholders).count() == 0


def test_tax_id_cleaning_is_idempotent(spark, sf01):
    audit = jobs.tax_id_audit(spark, sf01)
    again = audit.select("cleaned", clean_tax_id(F.col("cleaned")).alias("twice"))
    assert again.filter(~F.col("cleaned").eqNullSafe(F.col("twice"))).count() == 0


@pytest.mark.parametrize("partitions", [1, 37])
def test_facts_do_not_depend_on_partitioning(spark, sf01, partitions):
    base = jobs.ingest_ledger(spark, sf01).collect()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        ledger = read_table(spark, sf01, "ledger_entries").repartition(partitions)
        facts = Model(ledger, read_table(spark, sf01, "operator_registry")).facts.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(facts, base)


def test_pages_tile_the_matches(spark, sf01):
    served = serving.load_serving_table(read_table(spark, sf01, EXPORT))
    matches = [r.line_no for r in serving.term_matches(served, "a").orderBy("line_no").select("line_no").collect()]
    total = len(matches)
    limit = 7
    seen = []
    for page in range(1, total // limit + 2):
        rows = serving.list_entities(served, "a", page, limit).collect()
        assert all(r.total == total for r in rows)
        assert [r.position for r in rows] == list(range(1, len(rows) + 1))
        seen.extend(rows)
    assert len(seen) == total
    keys = {r.line_no: r.registroans for r in served.select("line_no", "registroans").collect()}
    assert [r.RegistroANS for r in seen] == [keys[n] for n in matches]


def test_python_runs_only_to_unzip(spark, sf001):
    for name in ["clean_ledger", "top_growth", "above_average_ranking", "answer_list_requests", "list_entities"]:
        text = plan_text(getattr(jobs, name)(spark, sf001))
        assert "EvalPython" not in text and "MapInArrow" not in text and "PythonUDF" not in text, name


def test_growth_needs_no_join(spark):
    rows = [(1, "A", "1T", 2024, Decimal("10.00")), (1, "A", "2T", 2024, Decimal("15.00"))]
    result = spark.createDataFrame(rows, "RegistroANS int, RazaoSocial string, Trimestre string, Ano int, ValorDespesas decimal(18,2)")
    text = plan_text(analytics.growth_per_entity(result))
    assert "Join" not in text
    got = analytics.growth_per_entity(result).collect()[0]
    assert (got.primeiro_periodo, got.ultimo_periodo, got.Crescimento_Percentual) == ("2024-1T", "2024-2T", Decimal("50.00"))


def test_competition_rank_across_partitions(spark):
    # Made-up rows with many ties, spread over several range partitions.
    rows = [(i, i % 13, (i * 7) % 5) for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, a int, b int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        got = {r.id: r.r for r in analytics.competition_rank(df, [F.desc("a"), F.desc("b")], "r").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    keys = sorted(((a, b) for _, a, b in rows), reverse=True)
    first = {}
    for position, key in enumerate(keys, start=1):
        first.setdefault(key, position)
    assert got == {i: first[(a, b)] for i, a, b in rows}


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(jobs.unparsable_keys(spark, sf001))
    assert "ReadSchema: struct<REG_ANS:string>" in text
    text = plan_text(jobs.registry_date_audit(spark, sf001))
    assert "PushedFilters" in text and "RAZAO_SOCIAL" not in text.split("ReadSchema:")[1].split("\n")[0]
