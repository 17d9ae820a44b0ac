"""SQL statements that state, independently of the Spark plans, what several jobs return.

Each statement runs on DuckDB over the landed tables registered as views under their table names. The model
is built up as a chain of named views (``clean_lines`` -> ``facts`` -> ... -> ``result``); a job's statement is
its final SELECT preceded by the views it needs. The tests compare every job listed here with its statement.
"""

from __future__ import annotations

import re

from ledgerlake.operators import accounts, analytics, changes, cleaning, model, recovery, registry, serving
from ledgerlake.plans import jobs

# The model's views in dependency order: each may read the landed tables and the views before it.
VIEWS = [
    ("clean_lines", cleaning.CLEAN_LINES_SQL),
    ("facts", model.FACTS_SQL),
    ("registry_clean", registry.CLEAN_REGISTRY_SQL),
    ("stats", model.STATS_SQL),
    ("orphans", model.ORPHAN_KEYS_SQL),
    ("registry_ph", model.REGISTRY_WITH_PLACEHOLDERS_SQL),
    ("result", model.RESULT_SQL),
    ("growth", analytics.GROWTH_PER_ENTITY_SQL),
    ("region_totals", analytics.REGION_TOTALS_SQL),
    ("served", serving.SERVED_SQL),
]

_TYPED_COUNTS_SQL = """
SELECT 'facts' AS table_name, count(*) AS row_count FROM facts
WHERE regexp_full_match(coalesce(Ano, ''), '[0-9]{4}') AND coalesce(length(Trimestre) <= 5, true)
  AND coalesce(length(CNPJ) <= 20, true)
UNION ALL SELECT 'registry', count(*) FROM registry_ph
WHERE coalesce(length(CNPJ) <= 20, true) AND (UF IS NULL OR length(UF) = 2)
UNION ALL SELECT 'stats', count(*) FROM stats
UNION ALL SELECT 'result', count(*) FROM result
"""

_MODEL_COUNTS_SQL = """
SELECT 'facts' AS table_name, count(*) AS row_count FROM facts
UNION ALL SELECT 'registry', count(*) FROM registry_ph
UNION ALL SELECT 'stats', count(*) FROM stats
UNION ALL SELECT 'result', count(*) FROM result
"""

_BUNDLE_COUNTS_SQL = """
SELECT 'consolidado_despesas' AS name, count(*) AS rows FROM facts
UNION ALL SELECT 'tabela_cadastro_operadoras_limpo', count(*) FROM registry_clean
UNION ALL SELECT 'despesas_agregadas', count(*) FROM stats
"""

_FACTS = "SELECT CNPJ, RegistroANS, RazaoSocial, Trimestre, Ano, ValorDespesas, VL_SALDO_INICIAL FROM facts"

# Job name -> (final statement, a view it reads or None when it reads only landed tables). The views a
# statement needs are found by name in its text.
STATEMENTS: dict[str, tuple[str, str | None]] = {
    "clean_ledger": (cleaning.CLEAN_LEDGER_SQL, "clean_lines"),
    "facts_by_member": (model.FACTS_BY_MEMBER_SQL, "clean_lines"),
    "rename_aliases": (cleaning.RENAME_ALIASES_SQL, None),
    "name_conflicts": (cleaning.NAME_CONFLICTS_SQL, None),
    "name_repairs": (cleaning.NAME_REPAIRS_SQL, None),
    "ingest_ledger": (_FACTS, "facts"),
    "stream_ingest_ledger": (_FACTS, "facts"),
    "clean_registry": ("SELECT * FROM registry_clean", "registry_clean"),
    "aggregate_expenses": ("SELECT * FROM stats", "stats"),
    "orphan_keys": ("SELECT * FROM orphans", "orphans"),
    "registry_with_placeholders": ("SELECT * FROM registry_ph", "registry_ph"),
    "build_result": ("SELECT * FROM result ORDER BY RegistroANS, Ano, Trimestre", "result"),
    "enrich_facts": (model.ENRICH_FACTS_SQL, "registry_ph"),
    "enrich_stats": (model.ENRICH_STATS_SQL, "stats"),
    "growth_per_entity": ("SELECT * FROM growth", "growth"),
    "top_growth": (analytics.TOP_GROWTH_SQL, "growth"),
    "filing_gaps": (analytics.FILING_GAPS_SQL, "facts"),
    "quarter_over_quarter": (analytics.QUARTER_OVER_QUARTER_SQL, "result"),
    "state_quarter_totals": (analytics.STATE_QUARTER_TOTALS_SQL, "result"),
    "unregistered_expense_share": (analytics.UNREGISTERED_EXPENSE_SHARE_SQL, "facts"),
    "region_totals": ("SELECT * FROM region_totals", "region_totals"),
    "region_distribution": (analytics.REGION_DISTRIBUTION_SQL, "region_totals"),
    "flag_above_mean": (analytics.FLAG_ABOVE_MEAN_SQL, "result"),
    "above_average_ranking": (analytics.ABOVE_AVERAGE_RANKING_SQL, "result"),
    "superseded_registrations": (registry.SUPERSEDED_REGISTRATIONS_SQL, None),
    "expenses_by_account": (analytics.EXPENSES_BY_ACCOUNT_SQL, "clean_lines"),
    "facts_without_subtotals": (accounts.FACTS_WITHOUT_SUBTOTALS_SQL, "clean_lines"),
    "balance_breaks": (accounts.BALANCE_BREAKS_SQL, "clean_lines"),
    "repaired_facts": (recovery.REPAIRED_FACTS_SQL, "clean_lines"),
    "identify_orphans": (recovery.IDENTIFY_ORPHANS_SQL, "orphans"),
    "export_changes": (changes.EXPORT_CHANGES_SQL, None),
    "registry_history": (registry.REGISTRY_HISTORY_SQL, None),
    "registry_date_audit": (registry.REGISTRY_DATE_AUDIT_SQL, None),
    "registry_quality_report": (registry.REGISTRY_QUALITY_REPORT_SQL, None),
    "pick_export_file": (serving.PICK_EXPORT_FILE_SQL, None),
    "load_serving_table": ("SELECT * FROM served", "served"),
    "list_entities": (serving.list_entities_sql(jobs.LIST_TERM, jobs.LIST_PAGE, jobs.LIST_LIMIT), "served"),
    "search_page_count": (serving.search_page_count_sql(jobs.LIST_TERM, jobs.LIST_LIMIT), "served"),
    "page_totals": (serving.page_totals_sql(jobs.LIST_TERM, 1, jobs.CHART_LIMIT), "served"),
    "entity_detail": (serving.FIRST_ENTITY_DETAIL_SQL, "served"),
    "entity_history": (serving.FIRST_ENTITY_HISTORY_SQL, "served"),
    "top_growth_serving": (serving.TOP_GROWTH_SERVING_SQL, "served"),
    "leaderboard_positions": (serving.LEADERBOARD_POSITIONS_SQL, "served"),
    "region_distribution_serving": (serving.REGION_DISTRIBUTION_SERVING_SQL, "served"),
    "above_average_serving": (serving.ABOVE_AVERAGE_SERVING_SQL, "served"),
}


def statement(name: str) -> str:
    """The full statement of a job: the views it needs as a WITH clause, then its final SELECT."""
    final, last_view = STATEMENTS[name]
    if last_view is not None and final.strip().upper().startswith("WITH"):
        final = f"SELECT * FROM (\n{final.strip()}\n)"
    if last_view is None:
        return final.strip()
    needed = _views_read_by(final)
    views = ",\n".join(f"{view} AS (\n{sql.strip()}\n)" for view, sql in needed)
    return f"WITH {views}\n{final.strip()}"


def _views_read_by(sql: str) -> list[tuple[str, str]]:
    """The views ``sql`` reads, directly or through other views, in dependency order."""
    wanted: set[str] = set()
    pending = [sql]
    while pending:
        text = pending.pop()
        for view, body in VIEWS:
            if view not in wanted and re.search(rf"\b{view}\b", text):
                wanted.add(view)
                pending.append(body)
    return [(view, body) for view, body in VIEWS if view in wanted]


def oracle_statements() -> dict[str, str]:
    return {name: statement(name) for name in STATEMENTS}
