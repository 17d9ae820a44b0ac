"""The serving layer: the exported result table loaded for reads, its searches, pages, lookups and analyses.

These are the read paths of the web API restated as DataFrame functions. The caller triggers the action; a
page is a top-k with offset (``TakeOrderedAndProject``), so no full sort of the served table is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import parse_grouped_decimal, parse_grouped_int
from ledgerlake.operators.analytics import WIDE, count_above_mean

SERVED_COLUMNS = [
    "line_no",
    "registroans",
    "cnpj",
    "razaosocial",
    "modalidade",
    "uf",
    "trimestre",
    "ano",
    "valordespesas",
    "totaldespesas",
    "mediatrimestral",
    "desviopadrao",
]

# Line numbers in a bucket of the page index.
PAGE_BUCKET = 65_536

LIST_FIELDS = [
    ("RegistroANS", "registroans"),
    ("RazaoSocial", "razaosocial"),
    ("CNPJ", "cnpj"),
    ("UF", "uf"),
    ("Ano", "ano"),
    ("Trimestre", "trimestre"),
    ("ValorDespesas", "valordespesas"),
    ("TotalDespesas", "totaldespesas"),
]

# Name shown on the growth leaderboard when an operator has none.
UNKNOWN_OPERATOR = "Operadora desconhecida"


class InvalidPage(ValueError):
    """A page or limit below 1."""


def pick_export_file(export: DataFrame) -> DataFrame:
    """The export file the serving layer reads (the first by name) and its number of rows."""
    first = export.agg(F.min("export_file")).scalar()
    return export.filter(F.col("export_file") == first).groupBy("export_file").agg(F.count(F.lit(1)).alias("lines"))


def load_serving_table(export: DataFrame) -> DataFrame:
    """Rows of the first export file, numbers parsed from pt-BR grouped text, rows without a name dropped."""
    first = export.agg(F.min("export_file")).scalar()
    return parse_export(export.filter(F.col("export_file") == first))


def parse_export(export: DataFrame, *more: str) -> DataFrame:
    """Exported rows as they are served, with the columns ``more`` in front; rows without a name are dropped."""
    return export.filter(F.col("razaosocial").isNotNull()).select(
        *more,
        "line_no",
        parse_grouped_int(F.col("registroans")).alias("registroans"),
        "cnpj",
        "razaosocial",
        "modalidade",
        "uf",
        "trimestre",
        parse_grouped_int(F.col("ano")).alias("ano"),
        *[parse_grouped_decimal(F.col(c)).alias(c) for c in ("valordespesas", "totaldespesas", "mediatrimestral", "desviopadrao")],
    )


def key_text(col: str = "registroans") -> F.Column:
    """The decimal text of the served key, as the API compares it."""
    return F.col(col).cast("string")


def term_matches(served: DataFrame, q: str | None) -> DataFrame:
    """Rows whose lower-cased name, key text or tax id contains the lower-cased term; no term matches all."""
    if not q:
        return served
    term = q.lower()
    return served.filter(
        F.lower(F.col("razaosocial")).contains(term) | key_text().contains(term) | F.col("cnpj").contains(term)
    )


def _check_page(page: int, limit: int) -> None:
    if page < 1 or limit < 1:
        raise InvalidPage(f"page and limit must be at least 1 (page={page}, limit={limit})")


def page_rows(matches: DataFrame, page: int, limit: int) -> tuple[DataFrame, int]:
    """(the rows of a page in line order, the number of all matches).

    An index of the matches, their number in each bucket of ``line_no``, tells which buckets the page lies in. Only these
    are read and sorted, so the last page costs as little as the first. Every served row has a line number.
    """
    skipped = (page - 1) * limit
    bucket = F.floor(F.col("line_no") / PAGE_BUCKET)
    index = matches.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    index = index.withColumn("upto", F.sum("n").over(Window.orderBy("bucket")))
    holds = (F.col("upto") > skipped) & (F.col("upto") - F.col("n") < skipped + limit)
    first, last, before, total = index.agg(
        F.min(F.when(holds, F.col("bucket"))), F.max(F.when(holds, F.col("bucket"))), F.min(F.when(holds, F.col("upto") - F.col("n"))), F.sum("n")
    ).first()
    if first is None:
        return matches.limit(0), total or 0
    near = matches.filter(F.col("line_no").between(first * PAGE_BUCKET, (last + 1) * PAGE_BUCKET - 1))
    return near.orderBy("line_no").offset(skipped - before).limit(limit), total


def list_entities(served: DataFrame, q: str | None = None, page: int = 1, limit: int = 50) -> DataFrame:
    """One page of matching rows in line order, with the 1-based position on the page and the total matches."""
    _check_page(page, limit)
    rows, total = page_rows(term_matches(served, q), page, limit)
    position = F.row_number().over(Window.orderBy("line_no"))
    return rows.select(
        position.cast("int").alias("position"),
        F.lit(total).cast("bigint").alias("total"),
        *[F.col(src).alias(dst) for dst, src in LIST_FIELDS],
    )


def search_page_count(served: DataFrame, q: str | None = None, limit: int = 50) -> DataFrame:
    """The number of rows matching a term and the number of pages of ``limit`` rows they fill."""
    _check_page(1, limit)
    counted = term_matches(served, q).agg(F.count(F.lit(1)).alias("total"))
    return counted.select("total", F.ceil(F.col("total") / F.lit(limit)).cast("bigint").alias("pages"))


def page_totals(served: DataFrame, q: str | None = None, page: int = 1, limit: int = 15) -> DataFrame:
    """The web page's chart data: expenses summed per name over the rows of the current page only."""
    rows = list_entities(served, q, page, limit)
    return rows.groupBy("RazaoSocial").agg(F.sum("ValorDespesas").cast(WIDE).alias("total"))


def list_page_json(served: DataFrame, q: str | None = None, page: int = 1, limit: int = 50) -> DataFrame:
    """One row holding the page as the API's JSON envelope {page, limit, total, data}."""
    rows = list_entities(served, q, page, limit)
    total = term_matches(served, q).agg(F.count(F.lit(1))).scalar()
    record = F.struct(*[F.col(dst) for dst, _ in LIST_FIELDS])
    data = F.transform(
        F.array_sort(F.collect_list(F.struct(F.col("position"), record.alias("r")))), lambda x: x["r"]
    )
    envelope = rows.agg(data.alias("data")).select(
        F.to_json(
            F.struct(F.lit(page).alias("page"), F.lit(limit).alias("limit"), total.alias("total"), "data"), {"ignoreNullFields": "false"}
        ).alias(
            "json"
        )
    )
    return envelope


def entity_detail(served: DataFrame, key: str) -> DataFrame:
    """One operator's name and state from its first served row, with its total summed afresh."""
    rows = served.filter(key_text() == F.lit(key))
    first = F.min_by(F.struct("razaosocial", "uf"), F.col("line_no"))
    return (
        rows.groupBy("registroans")
        .agg(first.alias("f"), F.sum("valordespesas").cast(WIDE).alias("TotalDespesas"))
        .select(
            F.col("registroans").alias("RegistroANS"),
            F.col("f.razaosocial").alias("RazaoSocial"),
            F.col("f.uf").alias("UF"),
            "TotalDespesas",
        )
    )


def entity_history(served: DataFrame, key: str) -> DataFrame:
    """One operator's served quarters in line order, with the stored mean and deviation."""
    return (
        served.filter(key_text() == F.lit(key))
        .select(
            "line_no",
            F.col("ano").alias("Ano"),
            F.col("trimestre").alias("Trimestre"),
            F.col("valordespesas").alias("ValorDespesas"),
            F.col("mediatrimestral").alias("MediaTrimestral"),
            F.col("desviopadrao").alias("DesvioPadrao"),
        )
        .orderBy("line_no")
    )


def growth_serving_all(served: DataFrame) -> DataFrame:
    """Per (registroans, razaosocial): both period keys, their values and the unrounded growth (0 on a zero base)."""
    pk = F.concat(F.col("ano").cast("string"), F.lit("-"), F.col("trimestre"))
    per = served.groupBy("registroans", "razaosocial").agg(
        F.min(pk).alias("primeiro_periodo"),
        F.max(pk).alias("ultimo_periodo"),
        F.min_by("valordespesas", pk).alias("valordespesas_inicial"),
        F.max_by("valordespesas", pk).alias("valordespesas_final"),
    )
    first, last = F.col("valordespesas_inicial"), F.col("valordespesas_final")
    growth = F.when(first == 0, F.lit(0.0)).otherwise((last - first).cast("double") / first.cast("double") * 100.0)
    return per.withColumn("crescimento_percentual", growth)


def top_growth_serving(served: DataFrame, k: int = 5) -> DataFrame:
    """The k largest unrounded growths; zero bases stay with growth 0; ties by key, then name."""
    return (
        growth_serving_all(served)
        .orderBy(F.desc("crescimento_percentual"), "registroans", "razaosocial")
        .limit(k)
        .select(
            "registroans",
            "razaosocial",
            "primeiro_periodo",
            "ultimo_periodo",
            "valordespesas_inicial",
            "valordespesas_final",
            "crescimento_percentual",
        )
    )


def region_distribution_serving(served: DataFrame, k: int = 5) -> DataFrame:
    """States by the sum of the per-operator total repeated on each served row (so counted once per quarter)."""
    return (
        served.filter(F.col("uf").isNotNull())
        .groupBy("uf")
        .agg(
            F.sum("totaldespesas").cast(WIDE).alias("total_despesas_uf"),
            F.avg("totaldespesas").cast("double").alias("media_despesas_por_operadora"),
        )
        .orderBy(F.desc("total_despesas_uf"), "uf")
        .limit(k)
    )


def above_average_serving(served: DataFrame) -> DataFrame:
    """Operators with two or more served rows above the global mean; ranking holds count * 1000 + total."""
    per = count_above_mean(served, ["registroans", "razaosocial"], "valordespesas")
    score = F.col("trimestres_acima_media").cast("double") * 1000.0 + F.col("total_despesas_acima_media").cast("double")
    return per.select(
        "registroans",
        "razaosocial",
        "trimestres_acima_media",
        "total_despesas_acima_media",
        score.alias("ranking"),
    ).orderBy(F.desc("trimestres_acima_media"), F.desc("total_despesas_acima_media"), "registroans", "razaosocial")


def leaderboard_positions(served: DataFrame) -> DataFrame:
    """The serving growth leaders numbered from 1, with blank names and missing growth replaced."""
    leaders = top_growth_serving(served)
    name = F.col("razaosocial")
    order = Window.orderBy(F.desc("crescimento_percentual"), "registroans", "razaosocial")
    return leaders.select(
        F.row_number().over(order).cast("int").alias("position"),
        F.when(name.isNull() | (name == ""), F.lit(UNKNOWN_OPERATOR)).otherwise(name).alias("razaosocial"),
        F.coalesce(F.col("crescimento_percentual"), F.lit(0.0)).alias("crescimento_percentual"),
    )



# --- the same results stated in SQL over the landed table ``result_export`` --------------------------------


def _grouped_decimal_sql(text: str) -> str:
    return f"coalesce(TRY_CAST(trim(replace(replace({text}, '.', ''), ',', '.')) AS DECIMAL(18,2)), 0)"


def _grouped_int_sql(text: str) -> str:
    number = f"TRY_CAST(trim(replace(replace({text}, '.', ''), ',', '.')) AS DECIMAL(38,18))"
    return f"coalesce(TRY_CAST(trunc({number}) AS INTEGER), 0)"


# The parsed columns of an exported row, in the order of SERVED_COLUMNS.
EXPORT_COLUMNS_SQL = f"""line_no, {_grouped_int_sql("registroans")} AS registroans, cnpj, razaosocial, modalidade, uf, trimestre,
       {_grouped_int_sql("ano")} AS ano,
       {_grouped_decimal_sql("valordespesas")} AS valordespesas,
       {_grouped_decimal_sql("totaldespesas")} AS totaldespesas,
       {_grouped_decimal_sql("mediatrimestral")} AS mediatrimestral,
       {_grouped_decimal_sql("desviopadrao")} AS desviopadrao"""

SERVED_SQL = f"""
SELECT {EXPORT_COLUMNS_SQL}
FROM result_export
WHERE export_file = (SELECT min(export_file) FROM result_export) AND razaosocial IS NOT NULL
"""

PICK_EXPORT_FILE_SQL = """
SELECT export_file, count(*) AS lines FROM result_export
WHERE export_file = (SELECT min(export_file) FROM result_export) GROUP BY export_file
"""


def term_matches_sql(term: str) -> str:
    """Served rows matching a literal, already lower-cased term (quotes doubled)."""
    t = term.replace("'", "''")
    return (
        f"SELECT * FROM served WHERE contains(lower(razaosocial), '{t}') "
        f"OR contains(CAST(registroans AS VARCHAR), '{t}') OR contains(cnpj, '{t}')"
    )


def list_entities_sql(term: str, page: int, limit: int) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS position,
       (SELECT count(*) FROM ({term_matches_sql(term)})) AS total,
       registroans AS RegistroANS, razaosocial AS RazaoSocial, cnpj AS CNPJ, uf AS UF, ano AS Ano,
       trimestre AS Trimestre, valordespesas AS ValorDespesas, totaldespesas AS TotalDespesas
FROM ({term_matches_sql(term)} ORDER BY line_no LIMIT {limit} OFFSET {(page - 1) * limit})
"""


def search_page_count_sql(term: str, limit: int) -> str:
    return f"SELECT count(*) AS total, CAST(ceil(count(*) / {limit}) AS BIGINT) AS pages FROM ({term_matches_sql(term)})"


def page_totals_sql(term: str, page: int, limit: int) -> str:
    return f"""
SELECT RazaoSocial, CAST(sum(ValorDespesas) AS DECIMAL(38,2)) AS total
FROM ({list_entities_sql(term, page, limit)}) GROUP BY RazaoSocial
"""


# The operator of the first served line, the default selection of the detail and history pages.
_FIRST_KEY_SQL = "(SELECT CAST(arg_min(registroans, line_no) AS VARCHAR) FROM served)"

FIRST_ENTITY_DETAIL_SQL = f"""
SELECT registroans AS RegistroANS, arg_min(razaosocial, line_no) AS RazaoSocial, arg_min(uf, line_no) AS UF,
       CAST(sum(valordespesas) AS DECIMAL(38,2)) AS TotalDespesas
FROM served WHERE CAST(registroans AS VARCHAR) = {_FIRST_KEY_SQL} GROUP BY registroans
"""

FIRST_ENTITY_HISTORY_SQL = f"""
SELECT line_no, ano AS Ano, trimestre AS Trimestre, valordespesas AS ValorDespesas,
       mediatrimestral AS MediaTrimestral, desviopadrao AS DesvioPadrao
FROM served WHERE CAST(registroans AS VARCHAR) = {_FIRST_KEY_SQL} ORDER BY line_no
"""

GROWTH_SERVING_SQL = """
SELECT registroans, razaosocial, primeiro_periodo, ultimo_periodo, valordespesas_inicial, valordespesas_final,
       CASE WHEN valordespesas_inicial = 0 THEN 0.0
            ELSE CAST(valordespesas_final - valordespesas_inicial AS DOUBLE) / CAST(valordespesas_inicial AS DOUBLE) * 100.0
       END AS crescimento_percentual
FROM (
  SELECT registroans, razaosocial,
         min(CAST(ano AS VARCHAR) || '-' || trimestre) AS primeiro_periodo,
         max(CAST(ano AS VARCHAR) || '-' || trimestre) AS ultimo_periodo,
         arg_min(valordespesas, CAST(ano AS VARCHAR) || '-' || trimestre) AS valordespesas_inicial,
         arg_max(valordespesas, CAST(ano AS VARCHAR) || '-' || trimestre) AS valordespesas_final
  FROM served GROUP BY registroans, razaosocial
)
"""

TOP_GROWTH_SERVING_SQL = f"""
SELECT * FROM ({GROWTH_SERVING_SQL}) ORDER BY crescimento_percentual DESC, registroans, razaosocial LIMIT 5
"""

LEADERBOARD_POSITIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY crescimento_percentual DESC, registroans, razaosocial) AS INTEGER) AS position,
       CASE WHEN razaosocial IS NULL OR razaosocial = '' THEN '{UNKNOWN_OPERATOR}' ELSE razaosocial END AS razaosocial,
       coalesce(crescimento_percentual, 0.0) AS crescimento_percentual
FROM ({TOP_GROWTH_SERVING_SQL})
"""

REGION_DISTRIBUTION_SERVING_SQL = """
SELECT uf, CAST(sum(totaldespesas) AS DECIMAL(38,2)) AS total_despesas_uf,
       CAST(avg(totaldespesas) AS DOUBLE) AS media_despesas_por_operadora
FROM served WHERE uf IS NOT NULL GROUP BY uf ORDER BY total_despesas_uf DESC, uf LIMIT 5
"""

ABOVE_AVERAGE_SERVING_SQL = """
SELECT registroans, razaosocial, trimestres_acima_media, total_despesas_acima_media,
       CAST(trimestres_acima_media AS DOUBLE) * 1000.0 + CAST(total_despesas_acima_media AS DOUBLE) AS ranking
FROM (
  SELECT registroans, razaosocial,
         count(*) FILTER (WHERE valordespesas * (SELECT count(valordespesas) FROM served)
                                > (SELECT sum(valordespesas) FROM served)) AS trimestres_acima_media,
         CAST(sum(valordespesas) AS DECIMAL(38,2)) AS total_despesas_acima_media
  FROM served GROUP BY registroans, razaosocial
) WHERE trimestres_acima_media >= 2
"""
