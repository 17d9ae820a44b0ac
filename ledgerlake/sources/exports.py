"""CSV datasets written for other teams: the facts file and the gzip bundle of modelled tables.

Every file is UTF-8 with a header row. Fields are quoted only when they hold the separator, a quote or a line
break, a quote inside a field is doubled, NULL is an empty field and an empty text is ``""``, and leading or
trailing blanks are written as they are. Reading uses the same rules, so a write followed by a read gives back
the same rows. Spark writes one part file per task, in parallel; the dataset is the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_NULL_MARKER = "\u0000null\u0000"
_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Writes ``df`` as a CSV dataset at ``path`` (replacing it) with the columns in the frame's order."""
    writer = df.write.mode("overwrite").options(**_CSV_OPTIONS)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads a dataset written by ``write_csv`` with the declared schema; quoted line breaks stay in fields."""
    # An unquoted empty field reads as the NULL marker and a quoted one ("") as an empty text; the marker is a
    # text no field holds, so only unquoted empty fields become NULL.
    read_options = dict(_CSV_OPTIONS, nullValue=_NULL_MARKER, emptyValue="", multiLine="true", mode="FAILFAST")
    return spark.read.options(**read_options).schema(schema).csv(path)


def csv_row_count(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One row with the number of data rows of a written CSV dataset, counted from the files themselves."""
    return read_csv(spark, path, schema).agg(F.count(F.lit(1)).alias("rows"))
