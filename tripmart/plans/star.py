"""The star as one value: six DataFrames that travel together."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.lookups import bounded_broadcast
from tripmart.schemas import WAREHOUSE_SCHEMAS
from tripmart.sources.tables import read_table, write_table


@dataclasses.dataclass(frozen=True)
class Star:
    time_dim: DataFrame
    vendor_dim: DataFrame
    location_dim: DataFrame
    rate_code_dim: DataFrame
    payment_type_dim: DataFrame
    trips_fact: DataFrame
    # Row counts of the written tables, when known, so size checks need no new job.
    row_counts: dict[str, int] | None = None
    # The folder holding the six tables as ``<root>/<table>``, once written.
    root: str | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in WAREHOUSE_SCHEMAS}

    def lookup(self, name: str, *cols: str | Column) -> DataFrame:
        """Columns of a dimension, marked for broadcast when its row count is within bound."""
        df = getattr(self, name)
        df = df.select(*cols) if cols else df
        return bounded_broadcast(df, rows=(self.row_counts or {}).get(name))

    def on_dates(self, fact_by_date: DataFrame, first: dt.date, last: dt.date) -> "Star":
        """The star with only the trips picked up from ``first`` to ``last``, for any question.

        ``fact_by_date`` is the fact as stored by pickup date; only those dates' files are read.
        """
        chosen = fact_by_date.where(F.col("pickup_date").between(F.lit(first), F.lit(last))).select(self.trips_fact.columns)
        counts = {name: n for name, n in (self.row_counts or {}).items() if name != "trips_fact"}
        return dataclasses.replace(self, trips_fact=chosen, row_counts=counts, root=None)

    def counted(self) -> "Star":
        """The same tables with their row counts recorded (cheap on written Parquet)."""
        return dataclasses.replace(self, row_counts={n: df.count() for n, df in self.tables().items()})

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Star":
        """Read a warehouse written by :meth:`write` (or any folder of the six tables)."""
        tables = {name: read_table(spark, f"{root}/{name}") for name in WAREHOUSE_SCHEMAS}
        return cls(**tables, root=root).counted()

    def write(self, root: str) -> "Star":
        """Write the six tables under ``root`` and return them read back."""
        return Star(**{name: write_table(df, f"{root}/{name}") for name, df in self.tables().items()},
                    root=root).counted()

    def register_views(self) -> None:
        """Expose the six tables to SQL as temporary views under their own names."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)
