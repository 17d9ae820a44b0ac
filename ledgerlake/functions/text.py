"""Text helpers: name filling and report formatting in the Brazilian style."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name written where a filing gives none.
MISSING_NAME = "Razão Social Não Informada"
# Currency prefix: 'R$' followed by a no-break space (U+00A0).
CURRENCY_PREFIX = "R$ "


def fill_blank_name(col: Column) -> Column:
    """NULL or empty names become 'Razão Social Não Informada'; a name of blanks stays as it is."""
    return F.when(col.isNull() | (col == ""), F.lit(MISSING_NAME)).otherwise(col)


def format_brl(amount: Column) -> Column:
    """'R$ 1.234.567,13': rounded half up to cents, '.' between thousands, ',' before cents; '-R$ 0,50' if negative."""
    rounded = F.round(amount.cast("decimal(38,4)"), 2)
    digits = F.translate(F.format_number(F.abs(rounded), 2), ",.", ".,")
    sign = F.when(rounded < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(amount.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(sign, F.lit(CURRENCY_PREFIX), digits)
    )


def period_label(year: Column, quarter: Column) -> Column:
    """Period as the web page shows it: '2025/1Tº'."""
    return F.concat(year.cast("string"), F.lit("/"), quarter, F.lit("º"))
