"""Readers for the platform extracts.

Each table is one Parquet dataset ``<base_dir>/<name>.parquet``.  The stored
schema is checked against the declared one (a footer read, no data scan) and the
data is then read with the declared schema, so Catalyst can push filters and
prune columns straight into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hourbank.sources.schemas import SCHEMAS, check_schema


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one extract with its declared schema; fail if the stored schema differs."""
    path = table_path(base_dir, name)
    declared = SCHEMAS[name]
    check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


class Ledger:
    """The extracts of one platform snapshot, read lazily on first use.

    ``legs`` is the current version of every ledger leg (see
    :func:`hourbank.operators.ledger.current_movements`); every indicator works on
    legs, never on the raw ``movements`` extract, which holds copies and
    superseded corrections.
    """

    def __init__(self, spark: SparkSession, base_dir: str, legs: DataFrame | None = None,
                 work_dir: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.work_dir = work_dir
        # True when ``legs`` was given as an already written current-legs table.
        self.legs_written = legs is not None
        if legs is not None:
            self.__dict__["legs"] = legs

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def organizations(self) -> DataFrame:
        return self._read("organizations")

    @cached_property
    def users(self) -> DataFrame:
        return self._read("users")

    @cached_property
    def members(self) -> DataFrame:
        return self._read("members")

    @cached_property
    def accounts(self) -> DataFrame:
        return self._read("accounts")

    @cached_property
    def posts(self) -> DataFrame:
        return self._read("posts")

    @cached_property
    def transfers(self) -> DataFrame:
        return self._read("transfers")

    @cached_property
    def movements(self) -> DataFrame:
        return self._read("movements")

    @cached_property
    def kpi_history(self) -> DataFrame:
        return self._read("kpi_history")

    @cached_property
    def legs(self) -> DataFrame:
        """Current legs; with a ``work_dir`` written there once and read back by every consumer."""
        from hourbank.operators.ledger import current_movements

        legs = current_movements(self.movements)
        if not self.work_dir:
            return legs
        path = f"{self.work_dir}/current_legs"
        legs.write.mode("overwrite").parquet(path)
        self.legs_written = True
        return self.spark.read.schema(self.movements.schema).parquet(path)
