"""The modelled tables: facts, cleaned registry, operator statistics, placeholders and the result table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import MONEY
from ledgerlake.functions.taxid import ZERO_TAX_ID

FACT_KEY = ["RegistroANS", "Trimestre", "Ano"]
FACT_COLUMNS = ["CNPJ", "RegistroANS", "RazaoSocial", "Trimestre", "Ano", "ValorDespesas", "VL_SALDO_INICIAL"]
REGISTRY_COLUMNS = ["RegistroANS", "CNPJ", "RazaoSocial", "Modalidade", "UF"]
# The facts columns with their types, for reading stored facts whose period columns are partition folders.
FACTS_SCHEMA = (
    "CNPJ string, RegistroANS int, RazaoSocial string, Trimestre string, Ano string, "
    "ValorDespesas decimal(18,2), VL_SALDO_INICIAL decimal(18,2)"
)
STATS_COLUMNS = ["RegistroANS", "RazaoSocial", "UF", "TotalDespesas", "MediaTrimestral", "DesvioPadrao"]
RESULT_COLUMNS = [
    "RegistroANS",
    "CNPJ",
    "RazaoSocial",
    "Modalidade",
    "UF",
    "Trimestre",
    "Ano",
    "ValorDespesas",
    "TotalDespesas",
    "MediaTrimestral",
    "DesvioPadrao",
]

# Values of a placeholder operator: a facts key that the registry lacks.
PLACEHOLDER_CATEGORY = "Desconhecida"
PLACEHOLDER_STATE = "XX"
PLACEHOLDER_NAME_PREFIX = "Operadora "


def consolidate_periods(clean_lines: DataFrame, order: str = "ord") -> DataFrame:
    """Facts: one row per (RegistroANS, Trimestre, Ano) with both balances summed exactly.

    CNPJ and RazaoSocial are the first non-NULL values in line order. Repeated lines are summed, never removed.
    The aggregate combines map-side, so a key holding a large share of the lines costs no skewed task.
    """
    ord_col = F.col(order)
    return (
        clean_lines.groupBy(*FACT_KEY)
        .agg(
            F.min_by("CNPJ", F.when(F.col("CNPJ").isNotNull(), ord_col)).alias("CNPJ"),
            F.min_by("RazaoSocial", F.when(F.col("RazaoSocial").isNotNull(), ord_col)).alias("RazaoSocial"),
            F.sum("ValorDespesas").cast(MONEY).alias("ValorDespesas"),
            F.sum("VL_SALDO_INICIAL").cast(MONEY).alias("VL_SALDO_INICIAL"),
        )
        .select(*FACT_COLUMNS)
    )


def partial_facts(clean_lines: DataFrame, by: list[str]) -> DataFrame:
    """What the lines of each group ``by`` add to each fact: their sums, and their first tax id and name with its place."""
    first = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct("ord", F.col(c).alias("value")))).alias(c)
    sums = [F.sum(c).cast(MONEY).alias(c) for c in ("ValorDespesas", "VL_SALDO_INICIAL")]
    return clean_lines.groupBy(*by, *FACT_KEY).agg(first("CNPJ"), first("RazaoSocial"), *sums)


def merge_partial_facts(partial: DataFrame) -> DataFrame:
    """The facts that all groups of lines make together; equal to ``consolidate_periods`` of the lines."""
    first = [F.min(c)["value"].alias(c) for c in ("CNPJ", "RazaoSocial")]
    sums = [F.sum(c).cast(MONEY).alias(c) for c in ("ValorDespesas", "VL_SALDO_INICIAL")]
    return partial.groupBy(*FACT_KEY).agg(*first, *sums).select(*FACT_COLUMNS)


def period_expenses(balance_lines: DataFrame) -> DataFrame:
    """The facts without tax id, name and opening balance: one row per (RegistroANS, Trimestre, Ano)."""
    return balance_lines.groupBy(*FACT_KEY).agg(F.sum("ValorDespesas").cast(MONEY).alias("ValorDespesas"))


def facts_by_member(balance_lines: DataFrame) -> DataFrame:
    """What each ledger file adds to each facts row: its number of lines and their sums, repeated lines included."""
    return balance_lines.groupBy(*FACT_KEY, "archive", "member").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("ValorDespesas").cast(MONEY).alias("ValorDespesas"),
        F.sum("VL_SALDO_INICIAL").cast(MONEY).alias("VL_SALDO_INICIAL"),
    )


FACTS_BY_MEMBER_SQL = """
SELECT RegistroANS, Trimestre, Ano, archive, member, count(*) AS n_lines,
       CAST(sum(ValorDespesas) AS DECIMAL(18, 2)) AS ValorDespesas,
       CAST(sum(VL_SALDO_INICIAL) AS DECIMAL(18, 2)) AS VL_SALDO_INICIAL
FROM clean_lines GROUP BY ALL
"""


def aggregate_expenses(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Per-operator total, quarterly mean (rounded half up to cents) and sample standard deviation.

    Every registry row is matched to the facts of its key with the registry side preserved; groups with a
    NULL name or state are dropped; operators whose three values are all 0 (no spending) are dropped.
    """
    joined = registry.select("RegistroANS", "RazaoSocial", "UF").join(
        facts.select("RegistroANS", "ValorDespesas"), "RegistroANS", "left"
    )
    value = F.col("ValorDespesas")
    stats = (
        joined.filter(F.col("RazaoSocial").isNotNull() & F.col("UF").isNotNull())
        .groupBy("RegistroANS", "RazaoSocial", "UF")
        .agg(
            F.coalesce(F.sum(value), F.lit(0)).cast(MONEY).alias("TotalDespesas"),
            F.coalesce(F.round(F.try_divide(F.sum(value), F.count(value)), 2), F.lit(0)).cast(MONEY).alias(
                "MediaTrimestral"
            ),
            F.coalesce(F.stddev_samp(value.cast("double")), F.lit(0.0)).alias("DesvioPadrao"),
        )
    )
    nonzero = (F.col("TotalDespesas") != 0) | (F.col("MediaTrimestral") != 0) | (F.col("DesvioPadrao") != 0)
    return stats.filter(nonzero).select(*STATS_COLUMNS)


def orphan_keys(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Facts keys with no registry row (key 0 included), with their number of facts rows."""
    keys = registry.select("RegistroANS").filter(F.col("RegistroANS").isNotNull()).distinct()
    return (
        facts.filter(F.col("RegistroANS").isNotNull())
        .groupBy("RegistroANS")
        .agg(F.count(F.lit(1)).alias("facts_rows"))
        .join(keys, "RegistroANS", "left_anti")
    )


def placeholders(orphans: DataFrame) -> DataFrame:
    """One placeholder registry row per orphan key."""
    return orphans.select(
        "RegistroANS",
        F.lit(ZERO_TAX_ID).alias("CNPJ"),
        F.concat(F.lit(PLACEHOLDER_NAME_PREFIX), F.col("RegistroANS").cast("string")).alias("RazaoSocial"),
        F.lit(PLACEHOLDER_CATEGORY).alias("Modalidade"),
        F.lit(PLACEHOLDER_STATE).alias("UF"),
    )


def registry_with_placeholders(registry: DataFrame, facts: DataFrame) -> DataFrame:
    """The stored registry: cleaned rows plus one placeholder per facts key missing from it.

    Placeholders are appended after the registry's deduplication, so they never collapse with each other.
    """
    return registry.select(*REGISTRY_COLUMNS).unionByName(placeholders(orphan_keys(facts, registry)))


def build_result(registry_ph: DataFrame, facts: DataFrame, stats: DataFrame) -> DataFrame:
    """Registry (with placeholders) inner-joined to facts with a four-digit year, left-joined to the stats.

    Ordered by RegistroANS, Ano, Trimestre.
    """
    dated = facts.filter(F.col("Ano").rlike(r"^[0-9]{4}$")).select(
        "RegistroANS", "Trimestre", F.col("Ano").cast("int").alias("Ano"), "ValorDespesas"
    )
    # Stats are kept per key, name and state, so a key with two registry names has two rows of them.
    own = stats.select(
        *[F.col(c).alias(f"stats_{c}") for c in ("RegistroANS", "RazaoSocial", "UF")], "TotalDespesas", "MediaTrimestral", "DesvioPadrao"
    )
    same = [F.col(c).eqNullSafe(F.col(f"stats_{c}")) for c in ("RazaoSocial", "UF")]
    return (
        registry_ph.select(*REGISTRY_COLUMNS)
        .join(dated, "RegistroANS")
        .join(own, [F.col("RegistroANS") == F.col("stats_RegistroANS"), *same], "left")
        .select(*RESULT_COLUMNS)
        .orderBy("RegistroANS", "Ano", "Trimestre")
    )


def enrich_facts(facts: DataFrame, registry_ph: DataFrame) -> DataFrame:
    """Facts rows with tax id, name, category and state of the registry (inner join on the key)."""
    return (
        facts.select("RegistroANS", "Trimestre", "Ano", "ValorDespesas")
        .join(registry_ph.select("RegistroANS", "CNPJ", "RazaoSocial", "Modalidade", "UF"), "RegistroANS")
        .orderBy("RegistroANS", "Ano", "Trimestre")
    )


def enrich_stats(stats: DataFrame, registry: DataFrame) -> DataFrame:
    """Operator statistics with the registry's tax id and category (inner join on the key)."""
    return (
        stats.select(*STATS_COLUMNS)
        .join(registry.select("RegistroANS", "CNPJ", "Modalidade"), "RegistroANS")
        .orderBy("RegistroANS")
    )


# --- the same results stated in SQL; each statement reads the views named before it ------------------------

# facts over clean_lines
FACTS_SQL = """
SELECT arg_min(CNPJ, line_id) FILTER (WHERE CNPJ IS NOT NULL) AS CNPJ, RegistroANS,
       arg_min(RazaoSocial, line_id) FILTER (WHERE RazaoSocial IS NOT NULL) AS RazaoSocial,
       Trimestre, Ano,
       CAST(sum(ValorDespesas) AS DECIMAL(18,2)) AS ValorDespesas,
       CAST(sum(VL_SALDO_INICIAL) AS DECIMAL(18,2)) AS VL_SALDO_INICIAL
FROM clean_lines GROUP BY RegistroANS, Trimestre, Ano
"""

# stats over facts and registry_clean; the mean is rounded half up in whole cents
STATS_SQL = """
WITH g AS (
  SELECT r.RegistroANS, r.RazaoSocial, r.UF,
         sum(f.ValorDespesas) AS s, count(f.ValorDespesas) AS n,
         stddev_samp(CAST(f.ValorDespesas AS DOUBLE)) AS sd
  FROM registry_clean r LEFT JOIN facts f ON r.RegistroANS = f.RegistroANS
  WHERE r.RazaoSocial IS NOT NULL AND r.UF IS NOT NULL
  GROUP BY r.RegistroANS, r.RazaoSocial, r.UF
),
v AS (
  SELECT RegistroANS, RazaoSocial, UF,
         CAST(coalesce(s, 0) AS DECIMAL(18,2)) AS TotalDespesas,
         CASE WHEN n = 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE CAST(
           CAST((2 * CAST(s * 100 AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))
         AS DECIMAL(18,2)) END AS MediaTrimestral,
         coalesce(sd, 0.0) AS DesvioPadrao
  FROM g
)
SELECT * FROM v WHERE NOT (TotalDespesas = 0 AND MediaTrimestral = 0 AND DesvioPadrao = 0)
"""

# orphans over facts and registry_clean
ORPHAN_KEYS_SQL = """
SELECT RegistroANS, count(*) AS facts_rows FROM facts
WHERE RegistroANS IS NOT NULL
  AND RegistroANS NOT IN (SELECT RegistroANS FROM registry_clean WHERE RegistroANS IS NOT NULL)
GROUP BY RegistroANS
"""

# registry_ph over registry_clean and orphans
REGISTRY_WITH_PLACEHOLDERS_SQL = f"""
SELECT RegistroANS, CNPJ, RazaoSocial, Modalidade, UF FROM registry_clean
UNION ALL
SELECT RegistroANS, '{ZERO_TAX_ID}', '{PLACEHOLDER_NAME_PREFIX}' || CAST(RegistroANS AS VARCHAR),
       '{PLACEHOLDER_CATEGORY}', '{PLACEHOLDER_STATE}'
FROM orphans
"""

# result over registry_ph, facts and stats
RESULT_SQL = """
SELECT r.RegistroANS, r.CNPJ, r.RazaoSocial, r.Modalidade, r.UF, f.Trimestre, CAST(f.Ano AS INTEGER) AS Ano,
       f.ValorDespesas, s.TotalDespesas, s.MediaTrimestral, s.DesvioPadrao
FROM registry_ph r
JOIN facts f ON r.RegistroANS = f.RegistroANS AND regexp_full_match(f.Ano, '[0-9]{4}')
LEFT JOIN stats s ON r.RegistroANS = s.RegistroANS
"""

ENRICH_FACTS_SQL = """
SELECT f.RegistroANS, f.Trimestre, f.Ano, f.ValorDespesas, r.CNPJ, r.RazaoSocial, r.Modalidade, r.UF
FROM facts f JOIN registry_ph r ON f.RegistroANS = r.RegistroANS
"""

ENRICH_STATS_SQL = """
SELECT s.RegistroANS, s.RazaoSocial, s.UF, s.TotalDespesas, s.MediaTrimestral, s.DesvioPadrao, r.CNPJ, r.Modalidade
FROM stats s JOIN registry_clean r ON s.RegistroANS = r.RegistroANS
"""
