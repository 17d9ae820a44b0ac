"""Operator identity: keys that belong to one company because a chain of shared tax ids links them.

This is connected components on the graph of (operator key, tax id) pairs. Each key is linked to the smallest key of
each of its tax ids, so a tax id shared by many keys gives one link per key; the components of those links follow in
a number of rounds that grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import MONEY, coerce_key
from ledgerlake.functions.taxid import ZERO_TAX_ID, clean_tax_id, is_valid_tax_id
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.model import FACT_KEY


def linking_tax_id(cleaned: F.Column) -> F.Column:
    """The cleaned tax id when it may link keys (valid and not all zeros), else NULL."""
    return F.when(is_valid_tax_id(cleaned) & (cleaned != F.lit(ZERO_TAX_ID)), cleaned)


def key_tax_id_pairs(lines: DataFrame, raw_registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(keys, pairs): every operator key, and the distinct (key, linking tax id) pairs of ledger and registry. ``lines``
    has the kept ledger lines' RegistroANS and cleaned tax_id."""
    ledger = lines.filter(F.col("RegistroANS") != 0).select("RegistroANS", linking_tax_id(F.col("tax_id")).alias("tax_id"))
    registry = raw_registry.select(
        coerce_key(F.col("REGISTRO_OPERADORA"), default=None).alias("RegistroANS"),
        linking_tax_id(clean_tax_id(F.col("CNPJ"))).alias("tax_id"),
    ).filter(F.col("RegistroANS").isNotNull())
    both = ledger.unionByName(registry)
    keys = both.select("RegistroANS").distinct()
    pairs = both.filter(F.col("tax_id").isNotNull()).distinct()
    return keys, pairs


def connected_keys(keys: DataFrame, pairs: DataFrame) -> DataFrame:
    """(RegistroANS, group_id): the smallest key reachable through shared tax ids. Needs a checkpoint folder."""
    pairs = pairs.checkpoint()
    smallest = pairs.groupBy("tax_id").agg(F.min("RegistroANS").alias("least"))
    groups = connected_components(pairs.join(smallest, "tax_id"), "RegistroANS", "least")
    return keys.join(groups, keys["RegistroANS"] == groups["node"], "left").select(
        "RegistroANS", F.coalesce("component", "RegistroANS").alias("group_id")
    )


def identity_groups(keys: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per key: group_id (smallest key of its group) and group_size (number of keys in the group)."""
    groups = connected_keys(keys, pairs)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select(
        "RegistroANS", F.col("group_id").cast("int").alias("group_id"), "group_size"
    )


def company_facts(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Expenses per company and period: the facts of all keys of a group under the group's smallest key.

    ``n_keys`` counts the keys that filed in the period. Key 0, which stands for keys that could not be read, is no
    company and stays by itself.
    """
    sums = [F.sum(c).cast(MONEY).alias(c) for c in ("ValorDespesas", "VL_SALDO_INICIAL")]
    facts = lines.groupBy(*FACT_KEY).agg(*sums)
    company = F.coalesce("group_id", "RegistroANS").cast("int").alias("company_id")
    return facts.join(groups, "RegistroANS", "left").groupBy(company, "Trimestre", "Ano").agg(F.count(F.lit(1)).alias("n_keys"), *sums)
