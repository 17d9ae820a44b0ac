"""The operator registry: deduplication by tax id and the audits of what the deduplication discards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import coerce_key, coerce_key_sql, parse_date, parse_date_sql
from ledgerlake.operators.model import REGISTRY_COLUMNS
from ledgerlake.operators.ranking import ranked

RAW_COLUMNS = [
    "REGISTRO_OPERADORA",
    "CNPJ",
    "RAZAO_SOCIAL",
    "NOME_FANTASIA",
    "MODALIDADE",
    "CIDADE",
    "UF",
    "DATA_REGISTRO_ANS",
]


def _latest_per_tax_id(raw: DataFrame) -> DataFrame:
    """The kept row of each CNPJ text (NULLs form one group): latest date, undated last, lowest line_no.

    Written as a min over an ordering struct, so the choice combines map-side: a tax id (or the NULL group)
    holding a large share of the rows does not land whole in one task.
    """
    date = parse_date(F.col("DATA_REGISTRO_ANS"))
    order = F.struct(
        date.isNull().alias("undated"),
        (-F.unix_date(date)).alias("neg_day"),
        F.col("line_no").alias("line_no"),
        F.struct(*[F.col(c) for c in ["REGISTRO_OPERADORA", "RAZAO_SOCIAL", "MODALIDADE", "UF"]]).alias("row"),
    )
    return raw.groupBy("CNPJ").agg(F.min(order).alias("kept"))


def clean_registry(raw: DataFrame) -> DataFrame:
    """One row per distinct CNPJ text with five canonical columns; texts are kept exactly as written."""
    kept = _latest_per_tax_id(raw)
    return kept.select(
        coerce_key(F.col("kept.row.REGISTRO_OPERADORA"), default=None).alias("RegistroANS"),
        "CNPJ",
        F.col("kept.row.RAZAO_SOCIAL").alias("RazaoSocial"),
        F.col("kept.row.MODALIDADE").alias("Modalidade"),
        F.col("kept.row.UF").alias("UF"),
    ).select(*REGISTRY_COLUMNS)


def superseded_registrations(raw: DataFrame) -> DataFrame:
    """Raw rows that the deduplication drops, with the key of the row kept for the same CNPJ text."""
    kept = _latest_per_tax_id(raw).select(
        F.col("CNPJ").alias("_cnpj"),
        F.col("kept.line_no").alias("kept_line_no"),
        F.col("kept.row.REGISTRO_OPERADORA").alias("kept_key"),
    )
    joined = raw.join(kept, raw["CNPJ"].eqNullSafe(kept["_cnpj"]))
    return joined.filter(F.col("line_no") != F.col("kept_line_no")).select(
        "line_no",
        "REGISTRO_OPERADORA",
        "CNPJ",
        "kept_key",
        F.col("REGISTRO_OPERADORA").eqNullSafe(F.col("kept_key")).alias("same_key"),
    )


def registry_history(raw: DataFrame) -> DataFrame:
    """Every registration key of each tax id in date order, with the days from and until which it was current.

    A key counts from its latest valid registration date. Undated keys come first; of keys with equal dates, or without,
    the one whose lowest line stands further down comes first. So the last key is the one that ``clean_registry`` keeps.
    A key is current until the next one begins, that day excluded.
    """
    date = parse_date(F.col("DATA_REGISTRO_ANS"))
    latest = F.min(F.struct(date.isNull().alias("undated"), (-F.unix_date(date)).alias("neg_day"), "line_no"))
    keys = raw.groupBy("CNPJ", "REGISTRO_OPERADORA").agg(latest.alias("latest")).select(
        "CNPJ",
        "REGISTRO_OPERADORA",
        F.date_from_unix_date(-F.col("latest.neg_day")).alias("current_from"),
        (-F.col("latest.line_no")).alias("further_down"),
    )
    # The tax id NULL can have very many keys, so neither the order nor the next date comes from a window over a tax id.
    placed = ranked(keys, "CNPJ", ["current_from", "further_down"])
    following = placed.filter("rank > 0").select(
        F.col("CNPJ").alias("next_tax_id"), (F.col("rank") - 1).alias("next_rank"), F.col("current_from").alias("current_until")
    )
    same = F.col("CNPJ").eqNullSafe(F.col("next_tax_id")) & (F.col("rank") == F.col("next_rank"))
    return placed.join(following, same, "left").select(
        "CNPJ",
        "REGISTRO_OPERADORA",
        (F.col("rank") + 1).cast("int").alias("position"),
        "current_from",
        "current_until",
        (F.col("rank") == F.col("group_rows") - 1).alias("is_current"),
    )


def registry_date_audit(raw: DataFrame) -> DataFrame:
    """Registry rows whose registration date is missing ('missing') or not a real date ('invalid')."""
    text = F.col("DATA_REGISTRO_ANS")
    return raw.filter(parse_date(text).isNull()).select(
        "line_no",
        "REGISTRO_OPERADORA",
        "DATA_REGISTRO_ANS",
        F.when(text.isNull() | (text == ""), F.lit("missing")).otherwise(F.lit("invalid")).alias("problem"),
    )


def registry_quality_report(raw: DataFrame) -> DataFrame:
    """One row per check of the raw registry with its count; all six checks are always present."""
    uf = F.col("UF")
    name = F.col("RAZAO_SOCIAL")
    line_checks = raw.agg(
        F.count_if(F.col("CNPJ").isNull()).alias("missing_tax_id"),
        F.count_if(parse_date(F.col("DATA_REGISTRO_ANS")).isNull()).alias("undated"),
        F.count_if(uf.isNull() | ~uf.rlike(r"^[A-Z]{2}$")).alias("bad_uf"),
        F.count_if(name.isNull() | (name == "")).alias("missing_name"),
    ).unpivot([], ["missing_tax_id", "undated", "bad_uf", "missing_name"], "check", "n")
    repeated = (
        raw.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("n"))
        .select(F.lit("repeated_rows").alias("check"), "n")
    )
    shared = (
        raw.filter(F.col("CNPJ").isNotNull())
        .groupBy("CNPJ")
        .agg(F.count_distinct("REGISTRO_OPERADORA").alias("keys"))
        .agg(F.count_if(F.col("keys") > 1).alias("n"))
        .select(F.lit("shared_tax_id").alias("check"), "n")
    )
    return repeated.unionByName(shared).unionByName(line_checks.select("check", F.col("n").cast("bigint")))


# --- the same results stated in SQL over the landed table ``operator_registry`` ----------------------------

_RANKED_REGISTRY_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY CNPJ ORDER BY {parse_date_sql("DATA_REGISTRO_ANS")} DESC NULLS LAST, line_no)
       AS rn
FROM operator_registry
"""

CLEAN_REGISTRY_SQL = f"""
SELECT {coerce_key_sql("REGISTRO_OPERADORA", None)} AS RegistroANS, CNPJ, RAZAO_SOCIAL AS RazaoSocial,
       MODALIDADE AS Modalidade, UF
FROM ({_RANKED_REGISTRY_SQL}) WHERE rn = 1
"""

SUPERSEDED_REGISTRATIONS_SQL = f"""
WITH ranked AS ({_RANKED_REGISTRY_SQL})
SELECT d.line_no, d.REGISTRO_OPERADORA, d.CNPJ, k.REGISTRO_OPERADORA AS kept_key,
       d.REGISTRO_OPERADORA IS NOT DISTINCT FROM k.REGISTRO_OPERADORA AS same_key
FROM ranked d JOIN ranked k ON d.CNPJ IS NOT DISTINCT FROM k.CNPJ AND k.rn = 1
WHERE d.rn > 1
"""

REGISTRY_HISTORY_SQL = f"""
WITH dated AS (
  SELECT CNPJ, REGISTRO_OPERADORA, line_no, {parse_date_sql("DATA_REGISTRO_ANS")} AS d FROM operator_registry
),
keys AS (
  SELECT CNPJ, REGISTRO_OPERADORA, max(d) AS current_from, min(line_no) AS any_line FROM dated GROUP BY ALL
),
placed AS (
  SELECT k.*, coalesce((SELECT min(x.line_no) FROM dated x WHERE x.CNPJ IS NOT DISTINCT FROM k.CNPJ
    AND x.REGISTRO_OPERADORA IS NOT DISTINCT FROM k.REGISTRO_OPERADORA AND x.d = k.current_from), any_line) AS line
  FROM keys k
)
SELECT CNPJ, REGISTRO_OPERADORA, CAST(row_number() OVER w AS INTEGER) AS position, current_from,
       lead(current_from) OVER w AS current_until, row_number() OVER w = count(*) OVER (PARTITION BY CNPJ) AS is_current
FROM placed WINDOW w AS (PARTITION BY CNPJ ORDER BY current_from NULLS FIRST, line DESC)
"""

REGISTRY_DATE_AUDIT_SQL = f"""
SELECT line_no, REGISTRO_OPERADORA, DATA_REGISTRO_ANS,
       CASE WHEN DATA_REGISTRO_ANS IS NULL OR DATA_REGISTRO_ANS = '' THEN 'missing' ELSE 'invalid' END AS problem
FROM operator_registry WHERE {parse_date_sql("DATA_REGISTRO_ANS")} IS NULL
"""

REGISTRY_QUALITY_REPORT_SQL = f"""
SELECT 'repeated_rows' AS "check", CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS n FROM (
  SELECT count(*) AS c FROM operator_registry GROUP BY ALL_COLUMNS_BUT_LINE_NO
)
UNION ALL
SELECT 'shared_tax_id', count(*) FROM (
  SELECT CNPJ FROM operator_registry WHERE CNPJ IS NOT NULL GROUP BY CNPJ HAVING count(DISTINCT REGISTRO_OPERADORA) > 1
)
UNION ALL SELECT 'missing_tax_id', count(*) FILTER (WHERE CNPJ IS NULL) FROM operator_registry
UNION ALL SELECT 'undated', count(*) FILTER (WHERE {parse_date_sql("DATA_REGISTRO_ANS")} IS NULL) FROM operator_registry
UNION ALL SELECT 'bad_uf', count(*) FILTER (WHERE UF IS NULL OR NOT regexp_full_match(UF, '[A-Z]{{2}}')) FROM operator_registry
UNION ALL SELECT 'missing_name', count(*) FILTER (WHERE RAZAO_SOCIAL IS NULL OR RAZAO_SOCIAL = '') FROM operator_registry
""".replace("ALL_COLUMNS_BUT_LINE_NO", ", ".join(RAW_COLUMNS))
