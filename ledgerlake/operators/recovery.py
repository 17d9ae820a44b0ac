"""Recovery of what filings lost: operator keys through tax ids, quarters through entry dates.

The link from tax id to key is the latest registration of each tax id, punctuated or not. It is written as a table of its
own, so that Spark sees whether it is small enough to go to all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import MONEY, coerce_key, coerce_key_sql, parse_date, parse_date_sql
from ledgerlake.functions.periods import MISSING_PERIOD
from ledgerlake.functions.taxid import VALID_LABEL, ZERO_TAX_ID, clean_tax_id, clean_tax_id_sql, valid_tax_id_sql
from ledgerlake.functions.text import MISSING_NAME
from ledgerlake.operators.identity import linking_tax_id
from ledgerlake.operators.model import FACT_KEY
from ledgerlake.session import written


def _newest_first(date: F.Column, line: F.Column) -> list[F.Column]:
    # As fields of a struct whose minimum is the newest line: undated lines last, earlier lines first on equal dates.
    return [date.isNull().alias("undated"), (-F.unix_date(date)).alias("neg_day"), line.alias("line")]


def registered_keys(raw_registry: DataFrame) -> DataFrame:
    """(tax_id, registered_key): the key of the latest registration of each valid tax id, other than fourteen zeros."""
    order = _newest_first(parse_date(F.col("DATA_REGISTRO_ANS")), F.col("line_no"))
    rows = raw_registry.select(linking_tax_id(clean_tax_id(F.col("CNPJ"))).alias("tax_id"), F.struct(*order, "REGISTRO_OPERADORA").alias("row"))
    latest = rows.filter("tax_id is not null").groupBy("tax_id").agg(F.min("row")["REGISTRO_OPERADORA"].alias("key"))
    return written(latest.select("tax_id", coerce_key(F.col("key"), default=None).alias("registered_key")), "registered-keys")


def repaired_facts(lines: DataFrame, registered: DataFrame) -> DataFrame:
    """The facts after unreadable keys (0) are looked up by tax id and missing periods are taken from the entry date.

    ``lines`` are kept lines with their cleaned ``tax_id`` and entry ``date``. They are summed per period and tax id before
    the lookup, so the join sees no single lines. ``n_repaired`` counts the lines that moved.
    """
    missing = (F.col("Trimestre") == MISSING_PERIOD) | (F.col("Ano") == MISSING_PERIOD)
    rows = lines.withColumn("dated", missing & F.col("date").isNotNull()).select(
        "RegistroANS",
        F.when(F.col("dated"), F.concat(F.quarter("date").cast("string"), F.lit("T"))).otherwise(F.col("Trimestre")).alias("Trimestre"),
        F.when(F.col("dated"), F.year("date").cast("string")).otherwise(F.col("Ano")).alias("Ano"),
        # Lines that need no lookup carry their key instead of a tax id: it matches none, and spreads them over the tasks.
        F.coalesce(F.when(F.col("RegistroANS") == 0, linking_tax_id(F.col("tax_id"))), F.col("RegistroANS").cast("string")).alias("tax_id"),
        "dated",
        "ValorDespesas",
        "VL_SALDO_INICIAL",
    )
    balances = ["ValorDespesas", "VL_SALDO_INICIAL"]
    sums = rows.groupBy(*FACT_KEY, "tax_id", "dated").agg(*[F.sum(c).alias(c) for c in balances], F.count(F.lit(1)).alias("n"))
    key = F.coalesce("registered_key", "RegistroANS")
    moved = F.col("dated") | (key != F.col("RegistroANS"))
    found = sums.join(registered, "tax_id", "left").select(
        key.alias("RegistroANS"), "Trimestre", "Ano", *balances, F.when(moved, F.col("n")).otherwise(0).alias("n")
    )
    return found.groupBy(*FACT_KEY).agg(*[F.sum(c).cast(MONEY).alias(c) for c in balances], F.sum("n").alias("n_repaired"))


def identify_orphans(clean_lines: DataFrame, registry: DataFrame, registered: DataFrame) -> DataFrame:
    """What the ledger tells of each operator key that the cleaned registry lacks: its newest valid tax id and newest name,
    the key under which that tax id is registered, and its expenses. Key 0 stands for no operator and is left out."""
    known = written(registry.select("RegistroANS").filter("RegistroANS is not null").distinct(), "known-keys")
    lines = clean_lines.filter("RegistroANS <> 0").join(known, "RegistroANS", "left_anti")
    order = _newest_first(F.col("date"), F.col("ord"))
    newest = lambda column, usable: F.min(F.when(usable, F.struct(*order, column)))[column].alias(column)
    found = lines.groupBy("RegistroANS").agg(
        newest("CNPJ", (F.col("CNPJ_STATUS") == VALID_LABEL) & (F.col("CNPJ") != ZERO_TAX_ID)),
        newest("RazaoSocial", F.col("RazaoSocial") != MISSING_NAME),
        F.sum("ValorDespesas").cast(MONEY).alias("TotalDespesas"),
    )
    return found.join(registered, F.col("CNPJ") == F.col("tax_id"), "left").select(
        "RegistroANS", "CNPJ", "RazaoSocial", "registered_key", "TotalDespesas"
    )


# --- the same results stated in SQL over the views ``clean_lines`` and ``orphans`` and the landed tables ----

_REGISTERED_SQL = f"""
SELECT tax_id, {coerce_key_sql("REGISTRO_OPERADORA", None)} AS registered_key FROM (
  SELECT *, row_number() OVER (PARTITION BY tax_id ORDER BY {parse_date_sql("DATA_REGISTRO_ANS")} DESC NULLS LAST, line_no) AS rn
  FROM (SELECT *, {clean_tax_id_sql("CNPJ")} AS tax_id FROM operator_registry WHERE CNPJ IS NOT NULL)
) WHERE rn = 1 AND tax_id <> '{ZERO_TAX_ID}' AND {valid_tax_id_sql("tax_id")}
"""

_DATED_LINES_SQL = f"SELECT c.*, {parse_date_sql('l.DT_REGISTRO')} AS d FROM clean_lines c JOIN ledger_entries l USING (line_id)"

REPAIRED_FACTS_SQL = f"""
WITH registered AS ({_REGISTERED_SQL}),
own AS (
  SELECT *, (Trimestre = 'N/A' OR Ano = 'N/A') AND d IS NOT NULL AS dated FROM ({_DATED_LINES_SQL})
),
repaired AS (
  SELECT CASE WHEN o.RegistroANS = 0 THEN coalesce(r.registered_key, 0) ELSE o.RegistroANS END AS new_key, o.RegistroANS AS old_key,
         CASE WHEN dated THEN quarter(d) || 'T' ELSE Trimestre END AS Trimestre,
         CASE WHEN dated THEN CAST(year(d) AS VARCHAR) ELSE Ano END AS Ano, dated, ValorDespesas, VL_SALDO_INICIAL
  FROM own o LEFT JOIN registered r ON o.CNPJ = r.tax_id
)
SELECT new_key AS RegistroANS, Trimestre, Ano, CAST(sum(ValorDespesas) AS DECIMAL(18, 2)) AS ValorDespesas,
       CAST(sum(VL_SALDO_INICIAL) AS DECIMAL(18, 2)) AS VL_SALDO_INICIAL,
       count(*) FILTER (WHERE dated OR new_key <> old_key) AS n_repaired
FROM repaired GROUP BY ALL
"""

IDENTIFY_ORPHANS_SQL = f"""
WITH registered AS ({_REGISTERED_SQL}),
own AS (SELECT * FROM ({_DATED_LINES_SQL}) WHERE RegistroANS <> 0 AND RegistroANS IN (SELECT RegistroANS FROM orphans)),
ids AS (
  SELECT RegistroANS, CNPJ, row_number() OVER (PARTITION BY RegistroANS ORDER BY d DESC NULLS LAST, line_id) AS rn
  FROM own WHERE CNPJ_STATUS = '{VALID_LABEL}' AND CNPJ <> '{ZERO_TAX_ID}'
),
names AS (
  SELECT RegistroANS, RazaoSocial, row_number() OVER (PARTITION BY RegistroANS ORDER BY d DESC NULLS LAST, line_id) AS rn
  FROM own WHERE RazaoSocial <> '{MISSING_NAME}'
),
totals AS (SELECT RegistroANS, CAST(sum(ValorDespesas) AS DECIMAL(18, 2)) AS TotalDespesas FROM own GROUP BY ALL)
SELECT t.RegistroANS, i.CNPJ, n.RazaoSocial, r.registered_key, t.TotalDespesas
FROM totals t LEFT JOIN ids i ON i.RegistroANS = t.RegistroANS AND i.rn = 1
LEFT JOIN names n ON n.RegistroANS = t.RegistroANS AND n.rn = 1 LEFT JOIN registered r ON r.tax_id = i.CNPJ
"""
