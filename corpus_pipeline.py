"""From raw documents to packed training sequences, in five stages.

``STAGES`` names them in order. Each takes ``(spark, docs, source_dir)`` and returns a
DataFrame; ``run`` applies them to the documents of ``source_dir`` and stores what each
stage returns before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm import line_quality, mixing, near_duplicates, packing, secret_scan
from tripmart.llm.common import bound_batches, read_table, stored
from tripmart.session import new_run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or mostly boilerplate."""
    bound_batches(spark)  # for all stages: memory that workers take stays with them
    field = line_quality.fit_line_field(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
    return line_quality.good_documents(docs, field)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return near_duplicates.one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return secret_scan.without_secrets(docs, new_run_dir(spark, "secret-ledger"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat and sample documents so that each source gets its share of the words."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of every piece and its place in the packed sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
