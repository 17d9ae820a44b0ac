"""Cleaning of landed ledger lines: canonical columns, parsing, the zero filter and the per-member name repair.

The same cleaning serves two inputs: the landed ``ledger_entries`` table, where a member "carries" tax ids or
names when any of its lines has one, and lines parsed from ZIP archives, where the member's header decides. Both
are first brought to the *canonical line* shape:

    archive, member, ord, RegistroANS, ValorDespesas, VL_SALDO_INICIAL, CNPJ, RazaoSocial, Data,
    carries_tax_id, carries_name

with raw text values and ``ord`` a sortable line order (a number or a struct).

Member-level facts are computed with aggregates and joined back rather than with windows over whole members,
because one member (or one tax id inside it) can hold a large share of all lines; aggregates combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import (
    clamp_negative,
    coerce_key,
    coerce_key_sql,
    parse_amount_sql,
    parse_date,
    parse_date_sql,
    parse_decimal_comma,
)
from ledgerlake.functions.periods import quarter_from_name, quarter_sql, year_from_name, year_sql
from ledgerlake.functions.taxid import (
    INVALID_LABEL,
    VALID_LABEL,
    clean_tax_id,
    clean_tax_id_sql,
    tax_id_status,
    valid_tax_id_sql,
)
from ledgerlake.functions.text import MISSING_NAME, fill_blank_name
from ledgerlake.session import written

MEMBER = ["archive", "member"]

CLEAN_COLUMNS = [
    "line_id",
    "RegistroANS",
    "CNPJ",
    "CNPJ_STATUS",
    "RazaoSocial",
    "ValorDespesas",
    "VL_SALDO_INICIAL",
    "Trimestre",
    "Ano",
]


def rename_aliases(ledger: DataFrame, *more: Column | str) -> DataFrame:
    """Maps the ledger's source headers to canonical names; every value stays raw text. Adds the columns ``more``.

    REG_ANS -> RegistroANS; VL_SALDO_FINAL, else VALOR -> ValorDespesas; CNPJ_OPERADORA -> CNPJ;
    RAZAO_SOCIAL, else NM_RAZAO_SOCIAL -> RazaoSocial; DT_REGISTRO -> Data.
    """
    return ledger.select(
        "line_id",
        "archive",
        "member",
        "line_no",
        F.col("REG_ANS").alias("RegistroANS"),
        F.coalesce("VL_SALDO_FINAL", "VALOR").alias("ValorDespesas"),
        "VL_SALDO_INICIAL",
        F.col("CNPJ_OPERADORA").alias("CNPJ"),
        F.coalesce("RAZAO_SOCIAL", "NM_RAZAO_SOCIAL").alias("RazaoSocial"),
        F.col("DT_REGISTRO").alias("Data"),
        *more,
    )


def ledger_canonical_lines(ledger: DataFrame) -> DataFrame:
    """Canonical lines of the landed ledger; a member carries tax ids (names) when any of its lines has one."""
    renamed = rename_aliases(ledger)
    flags = renamed.groupBy(*MEMBER).agg(
        F.max(F.col("CNPJ").isNotNull()).alias("carries_tax_id"),
        F.max(F.col("RazaoSocial").isNotNull()).alias("carries_name"),
    )
    # One row for each member: written first, so that its size shows and the lines need not be shuffled by member.
    return renamed.withColumn("ord", F.col("line_id")).join(written(flags, "member-flags"), MEMBER)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Row-local parsing of canonical lines: key, clamped balances, cleaned tax id, date, raw name, period."""
    cnpj = F.when(F.col("carries_tax_id"), clean_tax_id(F.coalesce(F.col("CNPJ"), F.lit(""))))
    return lines.select(
        *[c for c in lines.columns if c not in ("RegistroANS", "ValorDespesas", "VL_SALDO_INICIAL", "CNPJ", "Data")],
        coerce_key(F.col("RegistroANS")).alias("RegistroANS"),
        clamp_negative(parse_decimal_comma(F.col("ValorDespesas"))).alias("ValorDespesas"),
        clamp_negative(parse_decimal_comma(F.col("VL_SALDO_INICIAL"))).alias("VL_SALDO_INICIAL"),
        cnpj.alias("CNPJ"),
        parse_date(F.col("Data")).alias("date"),
        F.col("RazaoSocial").alias("raw_name"),
    )


def is_zero_line(v: Column, i: Column) -> Column:
    return (v == 0) & (i == 0)


def drop_zero_lines(parsed: DataFrame) -> DataFrame:
    """Drops lines whose two balances are both 0 after parsing and clamping."""
    return parsed.filter(~is_zero_line(F.col("ValorDespesas"), F.col("VL_SALDO_INICIAL")))


def _newest_dated(name: Column, date: Column, ord_col: Column) -> Column:
    # Smallest (-day, ord) = newest date, earliest line on ties; undated lines take no part.
    return F.min(
        F.when(
            date.isNotNull(),
            F.struct((-F.unix_date(date)).alias("neg_day"), ord_col.alias("ord"), name.alias("name")),
        )
    )


def name_repairs_of(kept: DataFrame) -> DataFrame:
    """Per (archive, member, CNPJ) in conflict with at least one dated line: the chosen name and its date.

    A conflict is a cleaned tax id seen with more than one distinct raw name in a member, NULL counting as a
    name. Distinct names are found with two hash aggregates (per name, then per tax id), which combine
    map-side, so one tax id holding a large share of the lines costs no skewed task. Only the lines of
    conflicting tax ids then take part in choosing the newest dated name.
    """
    carrying = kept.filter(F.col("carries_tax_id"))
    conflicts = (
        carrying.groupBy(*MEMBER, "CNPJ", "raw_name")
        .agg(F.count(F.lit(1)).alias("_lines"))
        .groupBy(*MEMBER, "CNPJ")
        .agg(F.count(F.lit(1)).alias("_names"))
        .filter(F.col("_names") > 1)
        .select(*MEMBER, "CNPJ")
    )
    newest = (
        carrying.join(conflicts, [*MEMBER, "CNPJ"], "left_semi")
        .groupBy(*MEMBER, "CNPJ")
        .agg(_newest_dated(F.col("raw_name"), F.col("date"), F.col("ord")).alias("_newest"))
    )
    return newest.filter(F.col("_newest").isNotNull()).select(
        *MEMBER,
        "CNPJ",
        F.col("_newest.name").alias("chosen_name"),
        F.date_from_unix_date(-F.col("_newest.neg_day")).alias("newest_date"),
    )


def clean_canonical_lines(lines: DataFrame) -> DataFrame:
    """The full cleaning of canonical lines; keeps ``archive``, ``member``, ``ord`` and the entry ``date`` for later steps.

    Order of rules: tax id, key, balances, clamp, zero filter, name repair, blank names, period from the
    archive name.
    """
    # The kept lines feed three plans (the lines themselves, the conflict counts and the newest dated names).
    # Written to the shared folder, the input is scanned and parsed once instead of once per plan, and each plan reads only
    # the columns it uses. A checkpoint would write and read every row as an object of its own.
    kept = written(drop_zero_lines(parse_lines(lines)), "kept-lines")
    repairs = name_repairs_of(kept).select(*MEMBER, "CNPJ", "chosen_name", F.lit(True).alias("_repaired"))
    joined = kept.join(repairs, [*MEMBER, "CNPJ"], "left")
    name = F.when(F.col("_repaired"), F.col("chosen_name")).otherwise(F.col("raw_name"))
    name = F.when(F.col("carries_name"), fill_blank_name(name)).otherwise(name)
    return joined.select(
        *[c for c in ("line_id", "archive_id", "line_no") if c in lines.columns],
        *MEMBER,
        "ord",
        "date",
        "RegistroANS",
        "CNPJ",
        tax_id_status(F.col("CNPJ")).alias("CNPJ_STATUS"),
        name.alias("RazaoSocial"),
        "ValorDespesas",
        "VL_SALDO_INICIAL",
        quarter_from_name(F.col("period_name") if "period_name" in lines.columns else F.col("archive")).alias(
            "Trimestre"
        ),
        year_from_name(F.col("period_name") if "period_name" in lines.columns else F.col("archive")).alias("Ano"),
    )


def balance_lines(ledger: DataFrame, **more: Column) -> DataFrame:
    """File, key, period and balances of every kept ledger line, for callers that need neither tax id nor name.

    Reads only the columns behind these and needs no look at the rest of a line's member. Adds ``more``, columns by name.
    """
    lines = rename_aliases(ledger, *[column.alias(name) for name, column in more.items()]).select(
        *more,
        *MEMBER,
        coerce_key(F.col("RegistroANS")).alias("RegistroANS"),
        quarter_from_name(F.col("archive")).alias("Trimestre"),
        year_from_name(F.col("archive")).alias("Ano"),
        clamp_negative(parse_decimal_comma(F.col("ValorDespesas"))).alias("ValorDespesas"),
        clamp_negative(parse_decimal_comma(F.col("VL_SALDO_INICIAL"))).alias("VL_SALDO_INICIAL"),
    )
    return drop_zero_lines(lines)


def name_conflicts(ledger: DataFrame) -> DataFrame:
    """Per (archive, member, CNPJ): tax ids of kept lines seen with more than one raw name (NULL is a name)."""
    kept = drop_zero_lines(parse_lines(ledger_canonical_lines(ledger))).filter(F.col("carries_tax_id"))
    name = F.col("raw_name")
    return (
        kept.groupBy(*MEMBER, "CNPJ")
        .agg(
            (F.count_distinct(name) + F.max(name.isNull()).cast("bigint")).alias("n_names"),
            F.count(F.lit(1)).alias("n_lines"),
        )
        .filter(F.col("n_names") > 1)
    )


def name_repairs(ledger: DataFrame) -> DataFrame:
    """Per conflict with a dated line: the name the repair chose, its date and how many lines it changed."""
    kept = drop_zero_lines(parse_lines(ledger_canonical_lines(ledger)))
    repairs = name_repairs_of(kept)
    changed = (
        kept.join(repairs, [*MEMBER, "CNPJ"])
        .groupBy(*MEMBER, "CNPJ", "chosen_name", "newest_date")
        .agg(F.count_if(~F.col("raw_name").eqNullSafe(F.col("chosen_name"))).alias("lines_changed"))
    )
    return changed.select(*MEMBER, "CNPJ", "chosen_name", "newest_date", "lines_changed")


# --- the same results stated in SQL over the landed table ``ledger_entries`` -------------------------------

_TAX_ID_SQL = clean_tax_id_sql("coalesce(cnpj_raw, '')")

# Every ledger line parsed, with member flags; zero lines not yet dropped.
PARSED_LINES_SQL = f"""
SELECT line_id, archive, member, name_raw, carries_tax_id, carries_name,
       {coerce_key_sql("key_raw")} AS RegistroANS,
       {parse_amount_sql("v_raw")} AS ValorDespesas,
       {parse_amount_sql("i_raw")} AS VL_SALDO_INICIAL,
       CASE WHEN carries_tax_id THEN {_TAX_ID_SQL} END AS CNPJ,
       {parse_date_sql("d_raw")} AS d
FROM (
  SELECT line_id, archive, member, REG_ANS AS key_raw, coalesce(VL_SALDO_FINAL, VALOR) AS v_raw,
         VL_SALDO_INICIAL AS i_raw, CNPJ_OPERADORA AS cnpj_raw,
         coalesce(RAZAO_SOCIAL, NM_RAZAO_SOCIAL) AS name_raw, DT_REGISTRO AS d_raw,
         bool_or(CNPJ_OPERADORA IS NOT NULL) OVER (PARTITION BY archive, member) AS carries_tax_id,
         bool_or(coalesce(RAZAO_SOCIAL, NM_RAZAO_SOCIAL) IS NOT NULL) OVER (PARTITION BY archive, member) AS carries_name
  FROM ledger_entries
)
"""

# Kept lines, and per conflicting (archive, member, CNPJ) with a dated line: the newest dated line's name.
_REPAIRS_CTES_SQL = f"""
kept AS (
  SELECT * FROM ({PARSED_LINES_SQL}) WHERE NOT (ValorDespesas = 0 AND VL_SALDO_INICIAL = 0)
),
conflicts AS (
  SELECT archive, member, CNPJ FROM kept WHERE carries_tax_id
  GROUP BY archive, member, CNPJ
  HAVING count(DISTINCT name_raw) + max(CASE WHEN name_raw IS NULL THEN 1 ELSE 0 END) > 1
),
newest AS (
  SELECT archive, member, CNPJ, name_raw AS chosen_name, d AS newest_date,
         row_number() OVER (PARTITION BY archive, member, CNPJ ORDER BY d DESC, line_id) AS rn
  FROM kept WHERE carries_tax_id AND d IS NOT NULL
),
repairs AS (
  SELECT n.archive, n.member, n.CNPJ, n.chosen_name, n.newest_date FROM newest n
  JOIN conflicts c ON n.archive = c.archive AND n.member = c.member AND n.CNPJ = c.CNPJ
  WHERE n.rn = 1
)"""

# Kept lines with the repaired and filled name, the tax-id status and the period.
CLEAN_LINES_SQL = f"""
WITH {_REPAIRS_CTES_SQL},
named AS (
  SELECT k.*, CASE WHEN r.CNPJ IS NOT NULL THEN r.chosen_name ELSE k.name_raw END AS name_repaired
  FROM kept k LEFT JOIN repairs r ON k.archive = r.archive AND k.member = r.member AND k.CNPJ = r.CNPJ
)
SELECT line_id, archive, member, RegistroANS, CNPJ,
       CASE WHEN CNPJ IS NULL THEN NULL WHEN {valid_tax_id_sql("CNPJ")} THEN '{VALID_LABEL}' ELSE '{INVALID_LABEL}' END
         AS CNPJ_STATUS,
       CASE WHEN carries_name AND (name_repaired IS NULL OR name_repaired = '') THEN '{MISSING_NAME}'
            ELSE name_repaired END AS RazaoSocial,
       ValorDespesas, VL_SALDO_INICIAL, {quarter_sql("archive")} AS Trimestre, {year_sql("archive")} AS Ano
FROM named
"""

NAME_REPAIRS_SQL = f"""
WITH {_REPAIRS_CTES_SQL}
SELECT r.archive, r.member, r.CNPJ, r.chosen_name, r.newest_date,
       count(*) FILTER (WHERE k.name_raw IS DISTINCT FROM r.chosen_name) AS lines_changed
FROM repairs r JOIN kept k ON k.archive = r.archive AND k.member = r.member AND k.CNPJ = r.CNPJ
GROUP BY r.archive, r.member, r.CNPJ, r.chosen_name, r.newest_date
"""

CLEAN_LEDGER_SQL = """
SELECT line_id, RegistroANS, CNPJ, CNPJ_STATUS, RazaoSocial, ValorDespesas, VL_SALDO_INICIAL, Trimestre, Ano
FROM clean_lines
"""

RENAME_ALIASES_SQL = """
SELECT line_id, archive, member, line_no, REG_ANS AS RegistroANS, coalesce(VL_SALDO_FINAL, VALOR) AS ValorDespesas,
       VL_SALDO_INICIAL, CNPJ_OPERADORA AS CNPJ, coalesce(RAZAO_SOCIAL, NM_RAZAO_SOCIAL) AS RazaoSocial,
       DT_REGISTRO AS Data
FROM ledger_entries
"""

NAME_CONFLICTS_SQL = f"""
SELECT archive, member, CNPJ,
       count(DISTINCT name_raw) + max(CASE WHEN name_raw IS NULL THEN 1 ELSE 0 END) AS n_names,
       count(*) AS n_lines
FROM ({PARSED_LINES_SQL})
WHERE NOT (ValorDespesas = 0 AND VL_SALDO_INICIAL = 0) AND carries_tax_id
GROUP BY archive, member, CNPJ
HAVING count(DISTINCT name_raw) + max(CASE WHEN name_raw IS NULL THEN 1 ELSE 0 END) > 1
"""
