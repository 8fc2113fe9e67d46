"""Keep every trip once while trip files land, however often and however late it is sent again.

The store keeps a digest beside each trip. A new delivery is compared with the digests
alone, so a batch never reads the trips of earlier months, and there is no time limit
after which a repeat would slip through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmart.operators.duplicates import DIGEST, row_digest
from tripmart.operators.lookups import bounded_broadcast
from tripmart.schemas import CANONICAL_TRIP_SCHEMA
from tripmart.sources.commits import read_versions, write_version
from tripmart.streaming.ingest import landed_files, read_aligned

STORE_SCHEMA = T.StructType([*CANONICAL_TRIP_SCHEMA.fields, *[T.StructField(name, T.LongType()) for name in DIGEST]])


def new_trips(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct rows of ``landed`` that ``stored`` lacks, with their digests.

    Digests alone are shuffled to find the rows that are stored already or arrive more than
    once. All others, usually nearly all, go from the landed files straight to the result.
    """
    landed = landed.withColumns(row_digest(landed))
    arriving = landed.groupBy(*DIGEST).agg((F.count("*") > 1).alias("repeated")).checkpoint()
    known = stored.select(*DIGEST).join(bounded_broadcast(arriving.select(*DIGEST)), DIGEST, "left_semi").checkpoint()
    new = landed.join(bounded_broadcast(known), DIGEST, "left_anti")
    repeated = bounded_broadcast(arriving.where("repeated").select(*DIGEST))
    return new.join(repeated, DIGEST, "left_anti").unionByName(new.join(repeated, DIGEST, "left_semi").distinct())


def keep_distinct_trips(spark: SparkSession, landing_dir: str, store: str, checkpoint: str,
                        files_per_batch: int | None = 500, available_now: bool = True) -> StreamingQuery:
    """Start the stream that adds the trips of newly landed files to ``store``, each once.

    Trips are the same when all columns are, once aligned to the canonical layout. A
    restart takes up its last batch again and adds nothing that is already committed.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in batch.collect()]
        if paths:
            landed = read_aligned(spark, paths).drop("source_file")
            write_version(new_trips(landed, read_versions(spark, store, STORE_SCHEMA)), store, batch_id)

    writer = (landed_files(spark, landing_dir, files_per_batch).writeStream
              .foreachBatch(add).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def distinct_trips(spark: SparkSession, store: str) -> DataFrame:
    return read_versions(spark, store, STORE_SCHEMA).drop(*DIGEST)
