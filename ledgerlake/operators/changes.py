"""What changes from one exported result file to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.serving import EXPORT_COLUMNS_SQL, SERVED_COLUMNS, parse_export
from ledgerlake.session import written

EXPORT_KEY = ["registroans", "ano", "trimestre"]
COMPARED = sorted(c for c in SERVED_COLUMNS if c not in [*EXPORT_KEY, "line_no"])


def export_changes(export: DataFrame) -> DataFrame:
    """Every operator quarter that an exported file adds, removes or changes against the file before it, by name order.

    Each row is sent to its own file's comparison as the new state and to the next file's as the old one. Both meet in one
    aggregation, which also keeps the first line of a repeated key, so no file is joined with another. NULL equals NULL.
    """
    names = export.select("export_file").filter("export_file is not null").distinct()
    # One row for each exported file, so a single task can put them in order.
    by_name = Window.orderBy("export_file")
    files = names.select("export_file", F.lag("export_file").over(by_name).alias("before"), F.lead("export_file").over(by_name).alias("after"))
    row = F.struct("line_no", "export_row_id", *COMPARED)
    rows = parse_export(export, "export_file", "export_row_id").join(written(files, "export-files"), "export_file")
    as_new = F.struct(F.when(F.col("before").isNotNull(), F.col("export_file")).alias("file"), F.lit(True).alias("is_new"))
    as_old = F.struct(F.col("after").alias("file"), F.lit(False).alias("is_new"))
    sides = rows.select(*EXPORT_KEY, row.alias("row"), F.inline(F.array(as_new, as_old))).filter("file is not null")
    met = sides.groupBy("file", *EXPORT_KEY).agg(
        F.min(F.when(F.col("is_new"), F.col("row"))).alias("new"), F.min(F.when(~F.col("is_new"), F.col("row"))).alias("old")
    )
    differs = [F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in COMPARED]
    change = F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed")).otherwise(F.lit("changed"))
    changed = F.when(change == "changed", F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    return met.select(
        F.col("file").alias("export_file"),
        *EXPORT_KEY,
        change.alias("change"),
        changed.alias("changed_columns"),
        F.col("old.valordespesas").alias("valor_anterior"),
        F.col("new.valordespesas").alias("valor_novo"),
    ).filter((F.col("change") != "changed") | (F.size("changed_columns") > 0))


# --- the same result stated in SQL over the landed table ``result_export`` ----------------------------------

_DIFFERS_SQL = ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in COMPARED)

EXPORT_CHANGES_SQL = f"""
WITH files AS (SELECT export_file, lag(export_file) OVER (ORDER BY export_file) AS before FROM (SELECT DISTINCT export_file FROM result_export WHERE export_file IS NOT NULL)),
parsed AS (SELECT export_file, export_row_id, {EXPORT_COLUMNS_SQL} FROM result_export WHERE razaosocial IS NOT NULL),
firsts AS (
  SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY export_file, registroans, ano, trimestre ORDER BY line_no, export_row_id) = 1
),
new_rows AS (SELECT f.export_file AS file, r.* FROM files f JOIN firsts r ON r.export_file = f.export_file WHERE f.before IS NOT NULL),
old_rows AS (SELECT f.export_file AS file, r.* FROM files f JOIN firsts r ON r.export_file = f.before),
compared AS (
  SELECT coalesce(n.file, o.file) AS export_file, coalesce(n.registroans, o.registroans) AS registroans, coalesce(n.ano, o.ano) AS ano,
         coalesce(n.trimestre, o.trimestre) AS trimestre,
         CASE WHEN o.file IS NULL THEN 'added' WHEN n.file IS NULL THEN 'removed' ELSE 'changed' END AS change,
         list_filter([{_DIFFERS_SQL}], lambda c: c IS NOT NULL) AS differing, o.valordespesas AS valor_anterior, n.valordespesas AS valor_novo
  FROM new_rows n FULL JOIN old_rows o
    ON n.file = o.file AND n.registroans = o.registroans AND n.ano = o.ano AND n.trimestre IS NOT DISTINCT FROM o.trimestre
)
SELECT export_file, registroans, ano, trimestre, change, CASE WHEN change = 'changed' THEN differing ELSE [] END AS changed_columns,
       valor_anterior, valor_novo
FROM compared WHERE change <> 'changed' OR len(differing) > 0
"""
