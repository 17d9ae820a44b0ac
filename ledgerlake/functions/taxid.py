"""Brazilian company tax id (CNPJ): cleaning and the two mod-11 check digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Check-digit weights of the CNPJ: the first list weighs digits 1-12, the second digits 1-13.
FIRST_DIGIT_WEIGHTS = [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
SECOND_DIGIT_WEIGHTS = [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]

# Label values of the tax-id status column.
VALID_LABEL = "Válido"
INVALID_LABEL = "Inconsistente"

ZERO_TAX_ID = "00000000000000"


def clean_tax_id(col: Column) -> Column:
    """Keeps only the digits and left-pads with zeros to 14; a longer id is never cut. NULL stays NULL."""
    digits = F.regexp_replace(col, r"[^0-9]", "")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(14)), "0")


def _check_digit(cleaned: Column, weights: list[int]) -> Column:
    total = None
    for pos, weight in enumerate(weights, start=1):
        term = F.substring(cleaned, pos, 1).cast("int") * F.lit(weight)
        total = term if total is None else total + term
    rest = total % 11
    return F.when(rest < 2, F.lit(0)).otherwise(F.lit(11) - rest)


def _digits_valid(cleaned: Column) -> Column:
    well_formed = cleaned.rlike(r"^[0-9]{14}$")
    first = _check_digit(cleaned, FIRST_DIGIT_WEIGHTS)
    second = _check_digit(cleaned, SECOND_DIGIT_WEIGHTS)
    digits_ok = (F.substring(cleaned, 13, 1).cast("int") == first) & (
        F.substring(cleaned, 14, 1).cast("int") == second
    )
    return F.when(cleaned.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.when(well_formed, digits_ok).otherwise(F.lit(False))
    )


def is_valid_tax_id(cleaned: Column) -> Column:
    """True when a cleaned id has 14 digits whose last two match the mod-11 check digits; NULL for NULL.

    The check reads the id some thirty times. It is written over a lambda variable bound once to ``cleaned``,
    so that when ``cleaned`` is itself an expression (and the optimizer inlines it, as into a pushed-down
    filter) it is evaluated once per row and the generated code stays small.
    """
    return F.transform(F.array(cleaned), _digits_valid)[0]


def tax_id_status(cleaned: Column) -> Column:
    """'Válido' or 'Inconsistente' for a cleaned id; NULL when there is no id."""
    return F.when(cleaned.isNull(), F.lit(None).cast("string")).when(
        is_valid_tax_id(cleaned), F.lit(VALID_LABEL)
    ).otherwise(F.lit(INVALID_LABEL))


def valid_tax_id_sql(cleaned: str) -> str:
    """The same check in SQL, over a column expression ``cleaned`` that holds a cleaned id."""

    def check_digit(weights: list[int]) -> str:
        total = " + ".join(f"CAST(substr({cleaned}, {i}, 1) AS INTEGER) * {w}" for i, w in enumerate(weights, 1))
        return f"(CASE WHEN ({total}) % 11 < 2 THEN 0 ELSE 11 - ({total}) % 11 END)"

    return (
        f"(CASE WHEN {cleaned} IS NULL THEN NULL WHEN NOT regexp_full_match({cleaned}, '[0-9]{{14}}') THEN false "
        f"ELSE CAST(substr({cleaned}, 13, 1) AS INTEGER) = {check_digit(FIRST_DIGIT_WEIGHTS)} "
        f"AND CAST(substr({cleaned}, 14, 1) AS INTEGER) = {check_digit(SECOND_DIGIT_WEIGHTS)} END)"
    )


def clean_tax_id_sql(raw: str) -> str:
    """``clean_tax_id`` in SQL over a column expression ``raw``."""
    digits = f"regexp_replace({raw}, '[^0-9]', '', 'g')"
    return f"(CASE WHEN length({digits}) < 14 THEN lpad({digits}, 14, '0') ELSE {digits} END)"
