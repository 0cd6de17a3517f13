"""Persisted project balances with incremental corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hourledger.operators.balances import add_balances
from hourledger.sinks.keyed_table import KeyedTable
from hourledger.sinks.versions import VersionedTable


class Ledger:
    """Project balances in ``folder``. ``opening`` is computed and stored only if the folder is new.

    Set ``many_steps`` to hash-partition the ledger, so each step scans only the buckets it affects.
    """

    def __init__(self, folder: str, opening: DataFrame, many_steps: bool = False):
        spark = opening.sparkSession
        opening_table = VersionedTable(spark, f"{folder}/opening")
        paths = opening_table.current() or [opening_table.write(opening, 0, whole=True)]
        self.opening = spark.read.schema(opening.schema).parquet(*paths)
        key = ["project_id"]
        self._table = KeyedTable(
            f"{folder}/corrected", key, self.opening, found_by=key if many_steps else ()
        )

    def post(self, corrections: DataFrame, step: int) -> DataFrame:
        """Apply ``corrections`` and return the updated balances of the affected projects."""
        previous_balances = self._table.read(
            before=step, among=corrections.select("project_id")
        )
        return self._table.upsert(add_balances(previous_balances, corrections), step)

    def read(self) -> DataFrame:
        return self._table.read()
