"""Named jobs over a data folder: each takes ``(spark, data_dir)`` and returns the job's DataFrame.

These bind the operators to the landed tables and to the default parameters of each report. Jobs whose
purpose is to maintain a stored table write it under the shared work folder (``session.work_root``) and
return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import parse_date
from ledgerlake.functions.taxid import clean_tax_id
from ledgerlake.operators import accounts, analytics, changes, cleaning, identity, model, quality, recovery, registry, reporting, requests, serving
from ledgerlake.plans.model import Model
from ledgerlake.plans.store import FACTS_PARTITIONS, store_table
from ledgerlake.session import work_root, written
from ledgerlake.sources.tables import ARCHIVES, EXPORT, LEDGER, REGISTRY, REQUESTS, read_table

# The list's defaults: the first page of all rows, as an empty term matches every row.
LIST_TERM = ""
LIST_PAGE = 1
LIST_LIMIT = 50
CHART_LIMIT = 15


def _model(spark: SparkSession, data_dir: str) -> Model:
    return Model.from_folder(spark, data_dir)


def _served(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.load_serving_table(read_table(spark, data_dir, EXPORT))


# --- cleaning and the model -------------------------------------------------------------------------------


def rename_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.rename_aliases(read_table(spark, data_dir, LEDGER))


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).clean_ledger


def ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the facts table, stores it (replacing an earlier copy) and returns the stored rows."""
    return store_table(spark, _model(spark, data_dir).facts_plan, "facts", FACTS_PARTITIONS)


def facts_by_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every facts row broken down by the ledger files behind it, to trace a fact back to its source."""
    return model.facts_by_member(cleaning.balance_lines(read_table(spark, data_dir, LEDGER)))


def clean_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_table(spark, _model(spark, data_dir).registry, "registry_clean")


def aggregate_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_table(spark, _model(spark, data_dir).stats, "stats")


def registry_with_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).registry_with_placeholders


def build_result(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    store_table(spark, m.registry_with_placeholders, "registry")
    return store_table(spark, m.result, "result").orderBy("RegistroANS", "Ano", "Trimestre")


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return model.orphan_keys(m.expenses, m.registry)


def enrich_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return model.enrich_facts(m.expenses, m.registry_with_placeholders)


def enrich_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return model.enrich_stats(m.stats, m.registry)


def name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.name_conflicts(read_table(spark, data_dir, LEDGER))


def name_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.name_repairs(read_table(spark, data_dir, LEDGER))


# --- analyses of the result table -------------------------------------------------------------------------


def top_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_growth(_model(spark, data_dir).result)


def growth_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.growth_per_entity(_model(spark, data_dir).result)


def region_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return analytics.region_distribution(m.expenses, m.registry_with_placeholders)


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return analytics.region_totals(m.expenses, m.registry_with_placeholders)


def above_average_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.above_average_ranking(_model(spark, data_dir).result)


def flag_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.flag_above_mean(_model(spark, data_dir).result)


def approx_distinct_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_operators(_model(spark, data_dir).balance_lines)


def approx_expense_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_expense_quantiles(_model(spark, data_dir).stats)


def formatted_result_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.formatted_result_export(_model(spark, data_dir).result)


# --- audits -----------------------------------------------------------------------------------------------


def superseded_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.superseded_registrations(read_table(spark, data_dir, REGISTRY))


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registration key of each tax id, with the days from and until which it was current."""
    return registry.registry_history(read_table(spark, data_dir, REGISTRY))


def repeated_line_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each fact comes from ledger lines that repeat an earlier one."""
    return quality.repeated_line_impact(read_table(spark, data_dir, LEDGER))


def registry_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.registry_date_audit(read_table(spark, data_dir, REGISTRY))


def registry_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.registry_quality_report(read_table(spark, data_dir, REGISTRY))


def tax_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.tax_id_audit(read_table(spark, data_dir, LEDGER), read_table(spark, data_dir, REGISTRY))


def unparsable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unparsable_keys(read_table(spark, data_dir, LEDGER))


def amount_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.amount_parse_rejects(read_table(spark, data_dir, LEDGER))


def ledger_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ledger_quality_report(read_table(spark, data_dir, LEDGER))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return quality.ingest_reconciliation(m.balance_lines, m.expenses)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.key_violations(read_table(spark, data_dir, REGISTRY), _model(spark, data_dir).facts)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return quality.conform_schema(m.facts, m.registry)


def period_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.period_from_filename(read_table(spark, data_dir, LEDGER), read_table(spark, data_dir, ARCHIVES))


# --- serving ----------------------------------------------------------------------------------------------


def pick_export_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.pick_export_file(read_table(spark, data_dir, EXPORT))


def load_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _served(spark, data_dir)


def top_growth_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.top_growth_serving(_served(spark, data_dir))


def region_distribution_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.region_distribution_serving(_served(spark, data_dir))


def above_average_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.above_average_serving(_served(spark, data_dir))


def leaderboard_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.leaderboard_positions(_served(spark, data_dir))


def list_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.list_entities(_served(spark, data_dir), LIST_TERM, LIST_PAGE, LIST_LIMIT)


def search_page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.search_page_count(_served(spark, data_dir), LIST_TERM, LIST_LIMIT)


def page_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.page_totals(_served(spark, data_dir), LIST_TERM, 1, CHART_LIMIT)


def list_page_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.list_page_json(_served(spark, data_dir), LIST_TERM, LIST_PAGE, LIST_LIMIT)


def _first_served_key(served: DataFrame):
    # The operator on the first served line: the page's default selection.
    return served.agg(F.min_by("registroans", "line_no").cast("string")).scalar()


def entity_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    served = _served(spark, data_dir)
    return serving.entity_detail(served, _first_served_key(served))


def entity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    served = _served(spark, data_dir)
    return serving.entity_history(served, _first_served_key(served))


# --- the request log --------------------------------------------------------------------------------------


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.parse_requests(read_table(spark, data_dir, REQUESTS))


def answer_list_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.answer_list_requests(read_table(spark, data_dir, REQUESTS), _served(spark, data_dir))


def answer_detail_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.answer_detail_requests(read_table(spark, data_dir, REQUESTS), _served(spark, data_dir))


def answer_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.answer_history_requests(read_table(spark, data_dir, REQUESTS), _served(spark, data_dir))


def answer_stats_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.answer_stats_requests(read_table(spark, data_dir, REQUESTS), _served(spark, data_dir))


# --- operator identity ------------------------------------------------------------------------------------


def operator_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    work_root(spark)  # the rounds checkpoint to the shared folder
    m = _model(spark, data_dir)
    keys, pairs = identity.key_tax_id_pairs(cleaning.balance_lines(m.ledger, tax_id=clean_tax_id(F.col("CNPJ_OPERADORA"))), m.raw_registry)
    return identity.identity_groups(keys, pairs)


def company_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expenses per company and quarter, so that an operator's series goes on when it gets a new key."""
    m = _model(spark, data_dir)
    lines = written(cleaning.balance_lines(m.ledger, tax_id=clean_tax_id(F.col("CNPJ_OPERADORA"))), "company-lines")
    groups = identity.connected_keys(*identity.key_tax_id_pairs(lines, m.raw_registry))
    return identity.company_facts(lines, groups)


def expenses_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ledger accounts make up each quarter's expenses."""
    return analytics.expenses_by_account(cleaning.balance_lines(read_table(spark, data_dir, LEDGER), account=F.col("CD_CONTA_CONTABIL")))


def facts_without_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts from the most detailed accounts, so that amounts repeated in subtotal accounts count once."""
    ledger = read_table(spark, data_dir, LEDGER)
    return accounts.facts_without_subtotals(cleaning.balance_lines(ledger, account=F.col("CD_CONTA_CONTABIL")), accounts.parts_for(ledger))


def balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose opening balance differs from the closing balance of the quarter before."""
    ledger = read_table(spark, data_dir, LEDGER)
    return accounts.balance_breaks(cleaning.balance_lines(ledger, account=F.col("CD_CONTA_CONTABIL")), accounts.parts_for(ledger))


def repaired_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts with lost keys and periods recovered from the lines' tax ids and entry dates."""
    m = _model(spark, data_dir)
    lines = cleaning.balance_lines(m.ledger, tax_id=clean_tax_id(F.col("CNPJ_OPERADORA")), date=parse_date(F.col("DT_REGISTRO")))
    return recovery.repaired_facts(lines, recovery.registered_keys(m.raw_registry))


def identify_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who the operators missing from the registry are, and the key under which they are registered."""
    m = _model(spark, data_dir)
    return recovery.identify_orphans(m.clean_lines, m.registry, recovery.registered_keys(m.raw_registry))


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which operator quarters each exported file adds, removes or changes against the one before."""
    return changes.export_changes(read_table(spark, data_dir, EXPORT))


def export_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is wrong with each exported result file, counted by check, before it is served."""
    return quality.export_quality_report(read_table(spark, data_dir, EXPORT))


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarters missing between each operator's first and last filing."""
    return analytics.filing_gaps(_model(spark, data_dir).expenses)


def quarter_over_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each operator's change in expense from one filed quarter to the next."""
    return analytics.quarter_over_quarter(_model(spark, data_dir).result)


def state_quarter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expense and operator count per state and quarter."""
    return analytics.state_quarter_totals(_model(spark, data_dir).result)


def unregistered_expense_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter, how much of the expense is filed under operator keys the registry lacks."""
    m = _model(spark, data_dir)
    return analytics.unregistered_expense_share(m.expenses, m.registry)
