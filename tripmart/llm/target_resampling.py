"""Draw the documents that look most like a target corpus, by importance resampling.

Texts become runs of consecutive words, counted in hashed buckets. A bucket that is more
frequent in the target than in the documents speaks for a document, a rarer one against it.
The mean over a document's runs, plus random noise of the right shape, ranks the documents;
the highest ranks are a sample without replacement, weighted by likeness.

To find the runs, all separators collapse to single spaces and a regular expression with
overlapping matches then yields every run as one piece of the text, ready to be hashed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.common import plain_words, read_table, stored
from tripmart.operators.keys import ids_by_bucket_order

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024

@lru_cache
def run_pattern(words: int) -> regex.Pattern:
    """Matches ``words`` consecutive words of a text whose words are parted by single spaces."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (words - 1))


def word_runs(text: str, longest: int) -> Iterator[bytes]:
    """Every run of 1 to ``longest`` consecutive words in UTF-8, repeats included."""
    spaced = b" ".join(plain_words(text))
    for words in range(1, longest + 1):
        for match in run_pattern(words).finditer(spaced, overlapped=True):
            yield match[0]


def hashed_runs(text: Column | str, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> Column:
    """The number of words of each text and the bucket of each of its runs, repeats included.

    A null text, like one without words, has none.
    """

    @F.pandas_udf("words long, runs array<int>")
    def hashed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            runs = list(word_runs(t, longest)) if t else []
            words = sum(b" " not in r for r in runs) if longest > 1 else len(runs)
            rows.append((words, [zlib.crc32(r) % buckets for r in runs]))
        return pd.DataFrame(rows, columns=["words", "runs"])

    return hashed(text)


def bucket_counts(texts: DataFrame, name: str) -> DataFrame:
    return texts.select(F.explode("runs").alias("bucket")).groupBy("bucket").agg(F.count("*").alias(name))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """How much each bucket speaks for the target, in thousandths of a natural logarithm.

    Both inputs hold ``runs``. The result has one number per bucket, whatever their size.
    """
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    counts = (every.join(bucket_counts(docs, "s"), "bucket", "left").join(bucket_counts(target, "t"), "bucket", "left")
              .fillna(0).select("bucket", F.col("s").cast("double"), F.col("t").cast("double")))
    all_s, all_t = (F.sum(c).over(Window.partitionBy()) for c in ("s", "t"))
    ratio = (F.col("t") + 1) * (all_s + buckets) / ((F.col("s") + 1) * (all_t + buckets))
    return [r.gain for r in counts.select("bucket", F.floor(1000 * F.log(ratio)).alias("gain")).orderBy("bucket").collect()]


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for an id in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
             longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document.

    ``docs`` holds doc_id and text, ``target`` holds text. Of the documents with at least
    ``least_words`` words, ``percent`` in a hundred are drawn: those of the highest scores, ties to
    the smaller doc_id. Their ranks run from 1; all others have none. A null text has no
    words: its weight is 0 and it is drawn only if ``least_words`` is 0. Rows that repeat an id are
    ranked each; rows without an id share their noise and come first among equal scores. An
    empty target speaks against frequent words alone; without documents there are no rows.
    """
    target = target.select(hashed_runs("text", longest, buckets).alias("h")).select("h.runs")
    hashed = stored(docs.select(F.col("doc_id").cast("long"), hashed_runs("text", longest, buckets).alias("h"))
                    .select("doc_id", "h.*"), "word-runs")
    # One constant; a literal list would put every number into the plan by itself.
    gains = F.split(F.lit(",".join(map(str, bucket_gains(hashed, target, buckets)))), ",").cast("array<long>")
    n = F.size("runs").cast("long")
    total = F.aggregate("runs", F.lit(0).cast("long"), lambda done, bucket: done + F.get(gains, bucket))
    # ``div`` cuts toward zero; without the remainder the mean is rounded down.
    weighed = hashed.select("doc_id", "words", n.alias("n_features"), total.alias("total")).withColumn(
        "weight", F.expr("CASE WHEN n_features > 0 THEN (total - pmod(total, n_features)) div n_features ELSE 0L END"))
    scored = stored(weighed.select("doc_id", "words", "n_features", "weight",
                                   (F.col("weight") + noise(F.col("doc_id"), seed)).alias("score")), "scores")
    eligible = scored.where(F.col("words") >= least_words)
    drawn = eligible.count() * percent // 100
    # Equal scores share a bucket; noise spreads the documents over thousands of them.
    ordered = ids_by_bucket_order(eligible.withColumn("_down", -F.col("score")), "rank", ["_down"], ["doc_id"], start=1)
    ranked = ordered.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    out = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(out).unionByName(
        scored.where(F.col("words") < least_words).withColumn("rank", F.lit(None).cast("long")).select(out))


def sampled(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents with all their columns. Ids must be unique."""
    chosen = resample(docs, target, **options).where("rank IS NOT NULL").select("doc_id")
    return docs.join(chosen, "doc_id", "left_semi")


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight, score and place of every document in a sample that resembles the benchmark texts."""
    return resample(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
