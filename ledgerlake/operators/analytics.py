"""Analyses of the result table: growth, spending by state and the above-average ranking.

Global values (the mean over all rows) are scalar subqueries: Spark computes them once and inlines the value,
so no row is paired with a broadcast copy of an aggregate. Comparisons with the mean are exact: a value v is
above the mean of n values summing to s exactly when v * n > s.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.periods import period_key

GROWTH = "decimal(38,2)"
WIDE = "decimal(38,2)"


def exact_growth(first: Column, last: Column) -> Column:
    """(last - first) / first * 100, rounded half up to 2 places; NULL when first is 0.

    Multiplying before dividing keeps 15 decimal places in Spark's decimal division before the rounding.
    """
    ratio = F.try_divide((last - first) * F.lit(100).cast("decimal(3,0)"), first)
    return F.when(first != 0, F.round(ratio, 2).cast(GROWTH))


def growth_per_entity(result: DataFrame) -> DataFrame:
    """Per (RegistroANS, RazaoSocial): first and last period keys in text order, their values and the growth.

    One aggregate with min_by / max_by replaces the self-joins on key and period: one scan, no join.
    """
    pk = period_key(F.col("Ano"), F.col("Trimestre"))
    per = result.groupBy("RegistroANS", "RazaoSocial").agg(
        F.min(pk).alias("primeiro_periodo"),
        F.max(pk).alias("ultimo_periodo"),
        F.min_by("ValorDespesas", pk).alias("ValorInicial"),
        F.max_by("ValorDespesas", pk).alias("ValorFinal"),
    )
    return per.select(
        "RegistroANS",
        "RazaoSocial",
        "primeiro_periodo",
        "ultimo_periodo",
        "ValorInicial",
        "ValorFinal",
        exact_growth(F.col("ValorInicial"), F.col("ValorFinal")).alias("Crescimento_Percentual"),
    )


def top_growth(result: DataFrame, k: int = 5) -> DataFrame:
    """The k operators with the largest growth; zero first values excluded; ties by the smaller key."""
    return (
        growth_per_entity(result)
        .filter(F.col("Crescimento_Percentual").isNotNull())
        .orderBy(F.desc("Crescimento_Percentual"), "RegistroANS", "RazaoSocial")
        .limit(k)
        .select("RegistroANS", "RazaoSocial", "ValorInicial", "ValorFinal", "Crescimento_Percentual")
    )


def region_totals(facts: DataFrame, registry_ph: DataFrame) -> DataFrame:
    """Per state (raw text, NULL its own group): the sum and mean of per-operator totals, and operator count.

    Each operator is counted once: totals are first summed per (UF, RegistroANS), then per UF.
    """
    per_operator = (
        facts.select("RegistroANS", "ValorDespesas")
        .join(registry_ph.select("RegistroANS", "UF"), "RegistroANS")
        .groupBy("UF", "RegistroANS")
        .agg(F.sum("ValorDespesas").alias("total"))
    )
    return per_operator.groupBy("UF").agg(
        F.sum("total").cast(WIDE).alias("total_despesas_uf"),
        F.avg("total").cast("double").alias("media_despesas_por_operadora"),
        F.count("RegistroANS").alias("operadoras"),
    )


def region_distribution(facts: DataFrame, registry_ph: DataFrame, k: int = 5) -> DataFrame:
    """The k states with the largest total; ties by state ascending, NULL last."""
    return (
        region_totals(facts, registry_ph)
        .orderBy(F.desc("total_despesas_uf"), F.asc_nulls_last("UF"))
        .limit(k)
        .select("UF", "total_despesas_uf", "media_despesas_por_operadora")
    )


def above_mean_flag(df: DataFrame, value: str) -> Column:
    """True where ``value`` is strictly above the exact mean of ``value`` over all rows of ``df``."""
    # One scalar subquery for both figures; its two uses are the same expression, computed once.
    totals = df.agg(F.struct(F.sum(value).alias("s"), F.count(value).alias("n"))).scalar()
    return (F.col(value) * totals["n"]) > totals["s"]


def flag_above_mean(result: DataFrame) -> DataFrame:
    """Every result row with ``acima_media``: strictly above the mean quarterly expense of all rows."""
    return result.select(
        "RegistroANS", "Trimestre", "Ano", "ValorDespesas", above_mean_flag(result, "ValorDespesas").alias("acima_media")
    )


def count_above_mean(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key: rows strictly above the global mean, and the total over all rows; only counts of 2 or more."""
    flagged = df.withColumn("_above", above_mean_flag(df, value))
    return (
        flagged.groupBy(*keys)
        .agg(
            F.count_if(F.col("_above")).alias("trimestres_acima_media"),
            F.sum(value).cast(WIDE).alias("total_despesas_acima_media"),
        )
        .filter(F.col("trimestres_acima_media") >= 2)
    )


def competition_rank(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Adds the standard competition rank of every row by ``order`` (ties share a rank, the next rank skips).

    A global window would move every row to one task. Instead the rows are range-partitioned by the order
    (equal keys always land in the same partition, so no tie spans two) and checkpointed, so that the
    partition boundaries stay fixed; each row is ranked within its partition and shifted by the number of rows
    in the partitions before it. Only the per-partition counts -- one row per partition -- are broadcast.
    """
    placed = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order)
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.rank().over(within) + F.col("_offset")).cast("int"))
        .drop("_part", "_offset")
    )


def above_average_ranking(result: DataFrame) -> DataFrame:
    """Operators with at least two quarters above the global mean, ranked by that count, then by total.

    The rank is a competition rank over the qualifying operators only (one row each), computed per range
    partition (``competition_rank``), so no task holds all operators.
    """
    per = count_above_mean(result, ["RegistroANS", "RazaoSocial"], "ValorDespesas")
    ranked = competition_rank(
        per, [F.desc("trimestres_acima_media"), F.desc("total_despesas_acima_media")], "ranking"
    )
    return ranked.orderBy("ranking", "RegistroANS", "RazaoSocial").select(
        "RegistroANS", "RazaoSocial", "trimestres_acima_media", "total_despesas_acima_media", "ranking"
    )


def approx_distinct_operators(clean_lines: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per period: an estimate of the distinct nonzero operators that filed, and the exact kept line count.

    HyperLogLog++ sketches merge map-side, so the estimate costs one pass and bounded memory per period.
    """
    key = F.when(F.col("RegistroANS") != 0, F.col("RegistroANS"))
    return clean_lines.groupBy("Trimestre", "Ano").agg(
        F.approx_count_distinct(key, relative_error).cast("double").alias("operators_estimate"),
        F.count(F.lit(1)).alias("kept_lines"),
    )


def approx_expense_quantiles(stats: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per state: operator count and the approximate median and 90th percentile of operator totals.

    ``percentile_approx`` keeps a mergeable sketch per state; each returned value is one of the group's values
    with rank error at most 1/accuracy of the group size.
    """
    pct = F.percentile_approx("TotalDespesas", [0.5, 0.9], accuracy)
    return (
        stats.groupBy("UF")
        .agg(F.count(F.lit(1)).alias("n_operators"), pct.alias("_p"))
        .select(
            "UF",
            "n_operators",
            F.col("_p")[0].cast("decimal(18,2)").alias("p50"),
            F.col("_p")[1].cast("decimal(18,2)").alias("p90"),
        )
    )


# --- the same results stated in SQL over the views ``result``, ``facts`` and ``registry_ph`` ---------------

# Growth in whole hundredths of a percent, rounded half up (away from zero), from values in whole cents.
GROWTH_PER_ENTITY_SQL = """
WITH per AS (
  SELECT RegistroANS, RazaoSocial,
         min(CAST(Ano AS VARCHAR) || '-' || Trimestre) AS primeiro_periodo,
         max(CAST(Ano AS VARCHAR) || '-' || Trimestre) AS ultimo_periodo,
         arg_min(ValorDespesas, CAST(Ano AS VARCHAR) || '-' || Trimestre) AS ValorInicial,
         arg_max(ValorDespesas, CAST(Ano AS VARCHAR) || '-' || Trimestre) AS ValorFinal
  FROM result GROUP BY RegistroANS, RazaoSocial
),
cents AS (
  SELECT *, CAST(ValorInicial * 100 AS HUGEINT) AS f, (CAST(ValorFinal * 100 AS HUGEINT) - CAST(ValorInicial * 100 AS HUGEINT)) * 10000 AS num
  FROM per
)
SELECT RegistroANS, RazaoSocial, primeiro_periodo, ultimo_periodo, ValorInicial, ValorFinal,
       CASE WHEN f = 0 THEN NULL ELSE
         CAST(CAST(sign(num) * ((2 * abs(num) + f) // (2 * f)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2))
       END AS Crescimento_Percentual
FROM cents
"""

TOP_GROWTH_SQL = """
SELECT RegistroANS, RazaoSocial, ValorInicial, ValorFinal, Crescimento_Percentual
FROM growth WHERE Crescimento_Percentual IS NOT NULL
ORDER BY Crescimento_Percentual DESC, RegistroANS, RazaoSocial LIMIT 5
"""

REGION_TOTALS_SQL = """
WITH per AS (
  SELECT r.UF, f.RegistroANS, sum(f.ValorDespesas) AS total
  FROM facts f JOIN registry_ph r ON f.RegistroANS = r.RegistroANS
  GROUP BY r.UF, f.RegistroANS
)
SELECT UF, CAST(sum(total) AS DECIMAL(38,2)) AS total_despesas_uf, CAST(avg(total) AS DOUBLE) AS media_despesas_por_operadora,
       count(RegistroANS) AS operadoras
FROM per GROUP BY UF
"""

REGION_DISTRIBUTION_SQL = """
SELECT UF, total_despesas_uf, media_despesas_por_operadora FROM region_totals
ORDER BY total_despesas_uf DESC, UF ASC NULLS LAST LIMIT 5
"""

FLAG_ABOVE_MEAN_SQL = """
SELECT RegistroANS, Trimestre, Ano, ValorDespesas,
       ValorDespesas * (SELECT count(ValorDespesas) FROM result) > (SELECT sum(ValorDespesas) FROM result) AS acima_media
FROM result
"""

ABOVE_AVERAGE_RANKING_SQL = """
WITH per AS (
  SELECT RegistroANS, RazaoSocial,
         count(*) FILTER (WHERE ValorDespesas * (SELECT count(ValorDespesas) FROM result)
                                > (SELECT sum(ValorDespesas) FROM result)) AS trimestres_acima_media,
         CAST(sum(ValorDespesas) AS DECIMAL(38,2)) AS total_despesas_acima_media
  FROM result GROUP BY RegistroANS, RazaoSocial
)
SELECT RegistroANS, RazaoSocial, trimestres_acima_media, total_despesas_acima_media,
       CAST(rank() OVER (ORDER BY trimestres_acima_media DESC, total_despesas_acima_media DESC) AS INTEGER) AS ranking
FROM per WHERE trimestres_acima_media >= 2
"""


def filing_gaps(facts: DataFrame) -> DataFrame:
    """Per operator: the quarters between its first and last filed quarter that have no facts row.

    Only facts with a four-digit year and a quarter '1T'..'4T' count. Each operator's span is expanded into its
    quarters (a bounded sequence per operator: the quarters of the years it filed) and the filed quarters are
    removed with an anti join, so the work grows with operators times quarters, never with filing lines.
    """
    dated = facts.filter(F.col("Ano").rlike(r"^[0-9]{4}$") & F.col("Trimestre").rlike(r"^[1-4]T$")).select(
        "RegistroANS",
        (F.col("Ano").cast("int") * 4 + F.substring("Trimestre", 1, 1).cast("int") - 1).alias("q"),
    )
    spans = dated.groupBy("RegistroANS").agg(F.min("q").alias("first_q"), F.max("q").alias("last_q"))
    every = spans.select("RegistroANS", F.explode(F.sequence("first_q", "last_q")).alias("q"))
    missing = every.join(dated.distinct(), ["RegistroANS", "q"], "left_anti")
    return missing.select(
        "RegistroANS",
        F.floor(F.col("q") / 4).cast("int").alias("Ano"),
        F.concat((F.col("q") % 4 + 1).cast("string"), F.lit("T")).alias("Trimestre"),
    )


FILING_GAPS_SQL = """
WITH dated AS (
  SELECT DISTINCT RegistroANS, CAST(Ano AS INTEGER) * 4 + CAST(substr(Trimestre, 1, 1) AS INTEGER) - 1 AS q
  FROM facts WHERE regexp_full_match(Ano, '[0-9]{4}') AND regexp_full_match(Trimestre, '[1-4]T')
),
spans AS (SELECT RegistroANS, min(q) AS first_q, max(q) AS last_q FROM dated GROUP BY RegistroANS),
every AS (SELECT RegistroANS, unnest(range(first_q, last_q + 1)) AS q FROM spans)
SELECT e.RegistroANS, CAST(e.q // 4 AS INTEGER) AS Ano, CAST(e.q % 4 + 1 AS VARCHAR) || 'T' AS Trimestre
FROM every e WHERE NOT EXISTS (SELECT 1 FROM dated d WHERE d.RegistroANS = e.RegistroANS AND d.q = e.q)
"""


def quarter_over_quarter(result: DataFrame) -> DataFrame:
    """Per operator and filed quarter: the previous filed quarter's expense and the change from it.

    The window is partitioned by operator (key and name) and ordered by period key; an operator files at most
    one row per quarter, so every window partition is small however many operators there are. The change is
    exact and rounded half up to 2 places; NULL for the first quarter or a zero previous value.
    """
    pk = period_key(F.col("Ano"), F.col("Trimestre"))
    by_operator = Window.partitionBy("RegistroANS", "RazaoSocial").orderBy(pk)
    with_prev = result.select(
        "RegistroANS",
        "RazaoSocial",
        "Ano",
        "Trimestre",
        "ValorDespesas",
        F.lag("ValorDespesas").over(by_operator).alias("ValorAnterior"),
    )
    return with_prev.withColumn(
        "Variacao_Percentual", exact_growth(F.col("ValorAnterior"), F.col("ValorDespesas"))
    )


QUARTER_OVER_QUARTER_SQL = """
WITH w AS (
  SELECT RegistroANS, RazaoSocial, Ano, Trimestre, ValorDespesas,
         lag(ValorDespesas) OVER (PARTITION BY RegistroANS, RazaoSocial ORDER BY CAST(Ano AS VARCHAR) || '-' || Trimestre)
           AS ValorAnterior
  FROM result
),
c AS (
  SELECT *, CAST(ValorAnterior * 100 AS HUGEINT) AS f,
         (CAST(ValorDespesas * 100 AS HUGEINT) - CAST(ValorAnterior * 100 AS HUGEINT)) * 10000 AS num
  FROM w
)
SELECT RegistroANS, RazaoSocial, Ano, Trimestre, ValorDespesas, ValorAnterior,
       CASE WHEN f IS NULL OR f = 0 THEN NULL ELSE
         CAST(CAST(sign(num) * ((2 * abs(num) + f) // (2 * f)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2))
       END AS Variacao_Percentual
FROM c
"""


def state_quarter_totals(result: DataFrame) -> DataFrame:
    """Per state and quarter of the result table: total expense and the number of distinct operators."""
    return result.groupBy("UF", "Ano", "Trimestre").agg(
        F.sum("ValorDespesas").cast(WIDE).alias("total_despesas"),
        F.count_distinct("RegistroANS").alias("operadoras"),
    )


STATE_QUARTER_TOTALS_SQL = """
SELECT UF, Ano, Trimestre, CAST(sum(ValorDespesas) AS DECIMAL(38,2)) AS total_despesas,
       count(DISTINCT RegistroANS) AS operadoras
FROM result GROUP BY UF, Ano, Trimestre
"""


def unregistered_expense_share(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Per quarter of the facts: total expense, the part filed under keys the registry lacks, and that part as
    a percentage of the total (exact, rounded half up to 2 places; NULL for a zero total)."""
    known = registry.select("RegistroANS").filter(F.col("RegistroANS").isNotNull()).distinct()
    marked = facts.join(known.withColumn("_known", F.lit(True)), "RegistroANS", "left")
    per = marked.groupBy("Trimestre", "Ano").agg(
        F.sum("ValorDespesas").cast(WIDE).alias("total_despesas"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("ValorDespesas"))), F.lit(0)).cast(WIDE).alias(
            "despesas_sem_cadastro"
        ),
    )
    share = F.try_divide(F.col("despesas_sem_cadastro") * F.lit(100).cast("decimal(3,0)"), F.col("total_despesas"))
    return per.withColumn(
        "percentual_sem_cadastro", F.when(F.col("total_despesas") != 0, F.round(share, 2).cast(GROWTH))
    )


# Shares in whole hundredths of a percent, rounded half up, from amounts in whole cents (all non-negative).
UNREGISTERED_EXPENSE_SHARE_SQL = """
WITH marked AS (
  SELECT f.Trimestre, f.Ano, f.ValorDespesas,
         f.RegistroANS IN (SELECT RegistroANS FROM registry_clean WHERE RegistroANS IS NOT NULL) AS known
  FROM facts f
),
per AS (
  SELECT Trimestre, Ano, CAST(sum(ValorDespesas) AS DECIMAL(38,2)) AS total_despesas,
         CAST(coalesce(sum(ValorDespesas) FILTER (WHERE NOT coalesce(known, false)), 0) AS DECIMAL(38,2))
           AS despesas_sem_cadastro
  FROM marked GROUP BY Trimestre, Ano
)
SELECT Trimestre, Ano, total_despesas, despesas_sem_cadastro,
       CASE WHEN total_despesas = 0 THEN NULL ELSE CAST(
         CAST((2 * CAST(despesas_sem_cadastro * 100 AS HUGEINT) * 10000 + CAST(total_despesas * 100 AS HUGEINT))
              // (2 * CAST(total_despesas * 100 AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))
       AS DECIMAL(38,2)) END AS percentual_sem_cadastro
FROM per
"""


def expenses_by_account(lines: DataFrame) -> DataFrame:
    """Per period and account: the operators that use it, its total and its share of the period's expenses.

    ``lines`` are kept ledger lines with their ``account``. Lines are summed per operator first, so a hot operator or
    account is combined before it is shuffled; the periods' totals come from these sums.
    """
    own = lines.groupBy("Trimestre", "Ano", "account", "RegistroANS").agg(F.sum("ValorDespesas").alias("total"))
    accounts = own.groupBy("Trimestre", "Ano", "account").agg(F.count(F.lit(1)).alias("n_operators"), F.sum("total").cast("decimal(38,2)").alias("total_despesas"))
    whole = F.sum("total_despesas").over(Window.partitionBy("Trimestre", "Ano")).cast("double")
    return accounts.select(
        "Trimestre", "Ano", F.col("account").alias("CD_CONTA_CONTABIL"), "n_operators", "total_despesas",
        F.try_divide(F.col("total_despesas").cast("double"), whole).alias("share"),
    )


EXPENSES_BY_ACCOUNT_SQL = """
WITH own AS (SELECT c.*, l.CD_CONTA_CONTABIL FROM clean_lines c JOIN ledger_entries l USING (line_id))
SELECT Trimestre, Ano, CD_CONTA_CONTABIL, count(DISTINCT RegistroANS) AS n_operators,
       CAST(sum(ValorDespesas) AS DECIMAL(38, 2)) AS total_despesas,
       CAST(sum(ValorDespesas) AS DOUBLE) / nullif(CAST(sum(sum(ValorDespesas)) OVER (PARTITION BY Trimestre, Ano) AS DOUBLE), 0) AS share
FROM own GROUP BY Trimestre, Ano, CD_CONTA_CONTABIL
"""
