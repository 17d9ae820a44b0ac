"""The batch model: landed ledger lines and the raw registry to facts, registry, stats and the result table.

``Model`` builds the four tables lazily from the landed tables and shares the intermediate frames. The expenses per
key and period, which every later table reads, are checkpointed once. ``refresh_model`` (in ``plans.store_jobs``)
materialises the tables as stored tables instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import cleaning, model, registry
from ledgerlake.session import work_root
from ledgerlake.sources.tables import LEDGER, REGISTRY, read_table


@dataclass
class Model:
    """Lazy frames of the batch model over the landed tables of one data folder."""

    ledger: DataFrame
    raw_registry: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Model":
        return cls(read_table(spark, data_dir, LEDGER), read_table(spark, data_dir, REGISTRY))

    @cached_property
    def clean_lines(self) -> DataFrame:
        """Kept ledger lines with archive, member and line order kept for later steps."""
        return cleaning.clean_canonical_lines(cleaning.ledger_canonical_lines(self.ledger))

    @cached_property
    def balance_lines(self) -> DataFrame:
        """Kept ledger lines with key, period and balances only."""
        return cleaning.balance_lines(self.ledger)

    @cached_property
    def clean_ledger(self) -> DataFrame:
        return self.clean_lines.select(*cleaning.CLEAN_COLUMNS)

    @cached_property
    def facts_plan(self) -> DataFrame:
        """The facts as a plan over the landed lines, for a caller that stores them itself."""
        return model.consolidate_periods(self.clean_lines)

    @cached_property
    def facts(self) -> DataFrame:
        """The full facts, checkpointed to the shared folder, so that the ledger is cleaned once for all their uses."""
        work_root(self.ledger.sparkSession)
        return self.facts_plan.checkpoint()

    @cached_property
    def expenses(self) -> DataFrame:
        """Key, period and expense of the facts, checkpointed to the shared folder.

        Stats, placeholders, the result and the analyses need no more than this, so their plans read only
        the ledger columns behind it and repair no names.
        """
        work_root(self.ledger.sparkSession)
        return model.period_expenses(self.balance_lines).checkpoint()

    @cached_property
    def registry(self) -> DataFrame:
        return registry.clean_registry(self.raw_registry)

    @cached_property
    def stats(self) -> DataFrame:
        return model.aggregate_expenses(self.expenses, self.registry)

    @cached_property
    def registry_with_placeholders(self) -> DataFrame:
        return model.registry_with_placeholders(self.registry, self.expenses)

    @cached_property
    def result(self) -> DataFrame:
        return model.build_result(self.registry_with_placeholders, self.expenses, self.stats)
