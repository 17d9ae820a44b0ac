"""Parsing of the text fields of landed files: operator keys, amounts and dates.

Every parser is total: a value that does not parse gives the documented default instead of an error, so the
expressions behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _try_cast(col: Column, type_name: str) -> Column:
    return col.try_cast(type_name)


def coerce_key(col: Column, default: int | None = 0) -> Column:
    """Operator key from text: the numeric value truncated toward zero; unparsable, blank or NULL give ``default``.

    The text goes through a wide decimal first, so that '12.999' gives 12 and '310042.0' gives 310042.
    """
    value = _try_cast(_try_cast(col, "decimal(38,18)"), "int")
    return value if default is None else F.coalesce(value, F.lit(default))


def parse_decimal_comma(col: Column) -> Column:
    """Amount written with a decimal comma: ',' becomes '.', then a decimal; failures give 0.

    A grouped value such as '1.234,56' therefore fails and gives 0.
    """
    return F.coalesce(_try_cast(F.replace(col, F.lit(","), F.lit(".")), MONEY), F.lit(0).cast(MONEY))


def clamp_negative(col: Column) -> Column:
    """Negative amounts become 0."""
    return F.when(col < 0, F.lit(0).cast(MONEY)).otherwise(col)


def _ungroup(col: Column) -> Column:
    return F.trim(F.replace(F.replace(col, F.lit("."), F.lit("")), F.lit(","), F.lit(".")))


def parse_grouped_decimal(col: Column, type_name: str = MONEY) -> Column:
    """pt-BR grouped number ('1.234.567,89'): every '.' removed, ',' to '.', trimmed, parsed; failures give 0.

    A dot-decimal value such as '1234567.89' therefore reads as 123456789.
    """
    return F.coalesce(_try_cast(_ungroup(col), type_name), F.lit(0).cast(type_name))


def parse_grouped_int(col: Column) -> Column:
    """Integer written in pt-BR grouping ('2.025', '310.042'); failures give 0."""
    return F.coalesce(_try_cast(_try_cast(_ungroup(col), "decimal(38,18)"), "int"), F.lit(0))


def parse_date(col: Column) -> Column:
    """A real calendar date written as yyyy-mm-dd or dd/mm/yyyy; anything else gives NULL."""
    iso = F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(col, "yyyy-MM-dd"))
    br = F.when(col.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(col, "dd/MM/yyyy"))
    return F.coalesce(iso, br)


# The parsers above in SQL, for statements that state the same results over the landed tables.


def coerce_key_sql(text: str, default: str | None = "0") -> str:
    value = f"TRY_CAST(trunc(TRY_CAST({text} AS DECIMAL(38,18))) AS INTEGER)"
    return value if default is None else f"coalesce({value}, {default})"


def parse_amount_sql(text: str) -> str:
    """Decimal-comma amount, failures 0, negatives 0."""
    return f"greatest(coalesce(TRY_CAST(replace({text}, ',', '.') AS DECIMAL(18,2)), 0), 0)"


def parse_date_sql(text: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({text}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({text}, '%d/%m/%Y') AS DATE) END)"
    )
