"""Parquet table sinks that cut lineage: write once, read back for every later use.

Written tables are immutable: a table is written to a path that does not exist
yet, and a rerun writes a new one (each build has its own root). Nothing here
removes files, so a wrong path can never wipe existing data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                max_records_per_file: int | None = None) -> DataFrame:
    """Write ``df`` as a new table at ``path`` (which must not exist) and return it read back.

    Later steps read the written files instead of recomputing the plan, so a
    lost executor only re-reads Parquet.
    """
    writer = df.write.mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_table(df.sparkSession, path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def records_per_file(source: DataFrame) -> int | None:
    """A file size (in rows) that spreads output over the cluster's cores when
    ``source`` scans as fewer partitions than there are cores, else None.

    A month delivered as one file with a single row group scans as one task;
    writing its cleaned rows as one file would make every later stage over the
    written table a single task too. Capping rows per file splits that one
    task's output into ordered files (``-c000``, ``-c001``, ...), so rows keep
    their input order and no shuffle is added. ``source``'s row count comes
    from Parquet footers. Large inputs already scan as many tasks and get None.
    """
    cores = source.sparkSession.sparkContext.defaultParallelism
    if source.rdd.getNumPartitions() >= cores:
        return None
    return max(1, -(-source.count() // cores))
