"""Quarter and year of an archive name, and the sortable period key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_PERIOD = "N/A"


def quarter_from_name(name: Column) -> Column:
    """The first digit immediately followed by an upper-case 'T' ('1T'), else 'N/A'. Case matters."""
    found = F.regexp_extract(name, r"([0-9]T)", 1)
    return F.when(found == "", F.lit(MISSING_PERIOD)).otherwise(found)


def year_from_name(name: Column) -> Column:
    """The first '20' followed by two digits, else 'N/A'."""
    found = F.regexp_extract(name, r"(20[0-9]{2})", 1)
    return F.when(found == "", F.lit(MISSING_PERIOD)).otherwise(found)


# Label written where a period text does not have the expected shape.
INCONSISTENT = "Inconsistente"


def validate_quarter_text(text: Column) -> Column:
    """A period text kept when it starts with a digit, 'T' and four digits ('1T2025'), else 'Inconsistente'.

    For texts that carry quarter and year together, as some source files write them; the quarter stamped from
    an archive name ('1T') is never checked with it.
    """
    return F.when(text.rlike(r"^[0-9]T[0-9]{4}"), text).otherwise(F.lit(INCONSISTENT))


def validate_year_text(text: Column) -> Column:
    """A year text kept when it starts with four digits, else 'Inconsistente'."""
    return F.when(text.rlike(r"^[0-9]{4}"), text).otherwise(F.lit(INCONSISTENT))


def period_key(year: Column, quarter: Column) -> Column:
    """'2025-1T': year text, '-', quarter; sorts in time order as text. NULL in either part gives NULL."""
    return F.concat(year.cast("string"), F.lit("-"), quarter)


def quarter_sql(name: str) -> str:
    return f"(CASE WHEN regexp_extract({name}, '([0-9]T)', 1) = '' THEN 'N/A' ELSE regexp_extract({name}, '([0-9]T)', 1) END)"


def year_sql(name: str) -> str:
    return (
        f"(CASE WHEN regexp_extract({name}, '(20[0-9]{{2}})', 1) = '' THEN 'N/A' "
        f"ELSE regexp_extract({name}, '(20[0-9]{{2}})', 1) END)"
    )
