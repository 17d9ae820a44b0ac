"""The operator registry as its publisher offers it: Latin-1 CSV files with ';' between fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from ledgerlake.operators.registry import RAW_COLUMNS

SEPARATOR = ";"
