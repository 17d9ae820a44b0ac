"""Checks of the ledger's accounts: amounts that subtotal accounts repeat, and balances that do not carry over.

Lines are summed per operator, period and account first, dealt by operator and account over as many parts as the size of
the ledger asks for. What is left for one operator and period is at most one row for each account of the chart. Key 0
mixes operators and is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import MONEY
from ledgerlake.operators.model import FACT_KEY


# Lines whose sums a task holds at a time, some hundred bytes for each.
TASK_LINES = 500_000


def parts_for(ledger: DataFrame) -> int:
    """The number of parts in which the lines of a ledger are summed, so that a task's memory does not grow with it."""
    return ledger.count() // TASK_LINES + 1


def dealt(rows: DataFrame, parts: int | None, *key: str) -> DataFrame:
    """``rows`` in ``parts`` parts by their key; without a number, Spark chooses it."""
    return rows.repartition(parts, *key) if parts else rows.repartition(*key)


def account_balances(lines: DataFrame, parts: int | None = None) -> DataFrame:
    """Opening and closing balance per operator, period and account. ``lines`` are kept lines with their ``account``."""
    balances = [F.sum("VL_SALDO_INICIAL").alias("opening"), F.sum("ValorDespesas").alias("closing")]
    return dealt(lines.filter("RegistroANS <> 0"), parts, "RegistroANS", "account").groupBy(*FACT_KEY, "account").agg(*balances)


def facts_without_subtotals(lines: DataFrame, parts: int | None = None) -> DataFrame:
    """Expenses per operator and period from the most detailed accounts, beside what their subtotal accounts repeat.

    An account is a subtotal if a longer code of the same operator and period starts with it. In text order such codes
    follow right behind it, so a look at the next code is enough. A line without a code counts as detailed.
    """
    in_order = Window.partitionBy(*FACT_KEY).orderBy(F.asc_nulls_last("account"))
    next_code = F.lead("account").over(in_order)
    balances = dealt(account_balances(lines, parts), parts, *FACT_KEY)
    marked = balances.withColumn("subtotal", F.coalesce(F.startswith(next_code, F.col("account")), F.lit(False)))
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("closing"))), F.lit(0)).cast(MONEY)
    return marked.groupBy(*FACT_KEY).agg(
        total(~F.col("subtotal")).alias("ValorDespesas"),
        total(F.col("subtotal")).alias("subtotal_despesas"),
        F.count_if("subtotal").alias("n_subtotals"),
    )


def balance_breaks(lines: DataFrame, parts: int | None = None) -> DataFrame:
    """Accounts whose opening balance is not the closing balance of the calendar quarter before.

    Only operators that filed in both quarters are compared; an account that has lines in one of them has balance 0 in
    the other. Every sum is sent to its own quarter as opening and to the next as closing balance, so both meet in one
    aggregate without a join.
    """
    dated = lines.filter(F.col("Trimestre").rlike("^[1-4]T$") & F.col("Ano").rlike("^[0-9]{4}$"))
    quarter = F.col("Ano").cast("int") * 4 + F.substring("Trimestre", 1, 1).cast("int") - 1
    none = F.lit(0)
    own = F.struct(quarter.alias("quarter"), F.col("opening"), none.cast("decimal(28,2)").alias("closing"), F.lit(True).alias("own"))
    later = F.struct((quarter + 1).alias("quarter"), none.cast("decimal(28,2)").alias("opening"), F.col("closing"), F.lit(False).alias("own"))
    sides = account_balances(dated, parts).select("RegistroANS", "account", F.inline(F.array(own, later)))
    met = sides.groupBy("RegistroANS", "quarter", "account").agg(
        F.sum("closing").cast(MONEY).alias("previous_closing"),
        F.sum("opening").cast(MONEY).alias("opening_balance"),
        F.max("own").alias("now"),
        F.min("own").alias("only_now"),
    )
    filing = Window.partitionBy("RegistroANS", "quarter")
    compared = dealt(met, parts, "RegistroANS", "quarter").withColumn("both", F.max("now").over(filing) & ~F.min("only_now").over(filing))
    return compared.filter("both and opening_balance <> previous_closing").select(
        "RegistroANS",
        F.concat((F.col("quarter") % 4 + 1).cast("string"), F.lit("T")).alias("Trimestre"),
        F.floor(F.col("quarter") / 4).cast("string").alias("Ano"),
        F.col("account").alias("CD_CONTA_CONTABIL"),
        "previous_closing",
        "opening_balance",
        (F.col("opening_balance") - F.col("previous_closing")).cast(MONEY).alias("difference"),
    )


# --- the same results stated in SQL over the view ``clean_lines`` and the landed ledger ---------------------

_LINES_SQL = """
SELECT c.*, l.CD_CONTA_CONTABIL AS code FROM clean_lines c JOIN ledger_entries l USING (line_id) WHERE RegistroANS <> 0
"""

FACTS_WITHOUT_SUBTOTALS_SQL = f"""
WITH own AS ({_LINES_SQL}),
codes AS (SELECT DISTINCT RegistroANS, Trimestre, Ano, code FROM own),
subtotals AS (
  SELECT DISTINCT a.RegistroANS, a.Trimestre, a.Ano, a.code FROM codes a JOIN codes b USING (RegistroANS, Trimestre, Ano)
  WHERE length(b.code) > length(a.code) AND starts_with(b.code, a.code)
)
SELECT o.RegistroANS, o.Trimestre, o.Ano,
       CAST(coalesce(sum(o.ValorDespesas) FILTER (WHERE s.code IS NULL), 0) AS DECIMAL(18, 2)) AS ValorDespesas,
       CAST(coalesce(sum(o.ValorDespesas) FILTER (WHERE s.code IS NOT NULL), 0) AS DECIMAL(18, 2)) AS subtotal_despesas,
       count(DISTINCT s.code) AS n_subtotals
FROM own o LEFT JOIN subtotals s USING (RegistroANS, Trimestre, Ano, code) GROUP BY ALL
"""

BALANCE_BREAKS_SQL = f"""
WITH own AS (
  SELECT *, CAST(Ano AS INTEGER) * 4 + CAST(Trimestre[1] AS INTEGER) - 1 AS q FROM ({_LINES_SQL})
  WHERE Trimestre IN ('1T', '2T', '3T', '4T') AND Ano <> 'N/A'
),
filed AS (SELECT DISTINCT RegistroANS, q FROM own),
sums AS (SELECT RegistroANS, q, code, sum(VL_SALDO_INICIAL) AS opening, sum(ValorDespesas) AS closing FROM own GROUP BY ALL),
pairs AS (
  SELECT DISTINCT f.RegistroANS, f.q, s.code FROM filed f JOIN filed b ON b.RegistroANS = f.RegistroANS AND b.q = f.q - 1
  JOIN sums s ON s.RegistroANS = f.RegistroANS AND s.q IN (f.q, f.q - 1)
),
compared AS (
  SELECT p.*, CAST(coalesce(b.closing, 0) AS DECIMAL(18, 2)) AS previous_closing,
         CAST(coalesce(n.opening, 0) AS DECIMAL(18, 2)) AS opening_balance
  FROM pairs p
  LEFT JOIN sums n ON n.RegistroANS = p.RegistroANS AND n.q = p.q AND n.code IS NOT DISTINCT FROM p.code
  LEFT JOIN sums b ON b.RegistroANS = p.RegistroANS AND b.q = p.q - 1 AND b.code IS NOT DISTINCT FROM p.code
)
SELECT RegistroANS, (q % 4 + 1) || 'T' AS Trimestre, CAST(q // 4 AS VARCHAR) AS Ano, code AS CD_CONTA_CONTABIL,
       previous_closing, opening_balance, opening_balance - previous_closing AS difference
FROM compared WHERE opening_balance <> previous_closing
"""
