"""Column expressions. Every helper maps Columns to a Column and stays inside Spark's generated code."""

from ledgerlake.functions.parsing import (
    clamp_negative,
    coerce_key,
    parse_date,
    parse_decimal_comma,
    parse_grouped_decimal,
    parse_grouped_int,
)
from ledgerlake.functions.periods import (
    period_key,
    quarter_from_name,
    validate_quarter_text,
    validate_year_text,
    year_from_name,
)
from ledgerlake.functions.taxid import clean_tax_id, is_valid_tax_id, tax_id_status
from ledgerlake.functions.text import fill_blank_name, format_brl, period_label

__all__ = [
    "clamp_negative",
    "clean_tax_id",
    "coerce_key",
    "fill_blank_name",
    "format_brl",
    "is_valid_tax_id",
    "parse_date",
    "parse_decimal_comma",
    "parse_grouped_decimal",
    "parse_grouped_int",
    "period_key",
    "period_label",
    "quarter_from_name",
    "tax_id_status",
    "validate_quarter_text",
    "validate_year_text",
    "year_from_name",
]
