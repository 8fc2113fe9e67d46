"""Allow or block pages by their URL: a short rule list first, a learned filter for the rest.

The filter is a logistic regression on hashed character n-grams of host and path,
trained on a small table of sites labelled by what they are (``site_kinds.csv``).
Everything runs as DataFrame functions and Spark ML stages inside the JVM.
"""

from __future__ import annotations

import csv
from pathlib import Path

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import read_table

# (host, start of the path, verdict); a rule also holds for all subdomains of its host.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
NGRAM = 4
HASHED_FEATURES = 1 << 16
# Every labelled site is shown under each of these paths, and the sites of either verdict take
# turns with the host forms, so that neither language nor domain speaks for a verdict.
PATHS = ["/", "/en/", "/de/", "/fr/", "/es/"]
HOST_FORMS = [f"{start}{{}}.{end}" for end in ("com", "net", "org", "info", "de", "fr", "es") for start in ("", "www.", "m.", "blog.")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for NULL."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + F.lit(3)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(rules: list[tuple[str, str, str]], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of its text and verdict, else NULL."""
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    fitting = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                      F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))) for h, p, verdict in ordered]
    return F.coalesce(*fitting)


def labelled_sites() -> list[tuple[str, str]]:
    """(site, verdict) of the labelled table: ordinary sites are allowed, all other kinds blocked."""
    with Path(__file__).with_name("site_kinds.csv").open(encoding="utf-8", newline="") as file:
        return [(row["site"], "allow" if row["kind"] == "ordinary" else "block") for row in csv.DictReader(file)]


def labelled_urls(spark: SparkSession, sites: list[tuple[str, str]]) -> DataFrame:
    """Rows (host, path, verdict) that show each site under every path."""
    rows = []
    for verdict in ("allow", "block"):
        names = [site for site, v in sites if v == verdict]
        rows += [(HOST_FORMS[(n * len(PATHS) + k) % len(HOST_FORMS)].format(name), path, verdict)
                 for n, name in enumerate(names) for k, path in enumerate(PATHS)]
    return spark.createDataFrame(rows, "host string, path string, verdict string")


def train_filter(labelled: DataFrame) -> PipelineModel | None:
    """Fit on rows (host, path, verdict); None unless both verdicts occur."""
    rows = with_letters(labelled).withColumn("label", (F.col("verdict") == "block").cast("double"))
    if rows.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        NGram(n=NGRAM, inputCol="letters", outputCol="ngrams"),
        HashingTF(numFeatures=HASHED_FEATURES, binary=True, inputCol="ngrams", outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=50, probabilityCol="chance"),
    ]).fit(rows)


def with_letters(urls: DataFrame) -> DataFrame:
    return urls.withColumn("letters", F.split(F.concat(F.lit("^"), "host", "path"), ""))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES,
               labelled: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict of each row of ``pages`` (page_id, url).

    ``labelled`` (host, path, verdict) trains the filter for pages that no rule fits; by
    default it is the table of labelled sites. Without examples of both verdicts, such
    pages are allowed. Repeated rows stay.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("decided", longest_rule(rules, F.col("host"), F.col("path")))
    if labelled is None:
        labelled = labelled_urls(pages.sparkSession, labelled_sites())
    model = train_filter(labelled)
    if model is None:
        learned, scored = F.lit("allow"), urls
    else:
        scored = model.transform(with_letters(urls))
        learned = F.when(vector_to_array("chance")[1] > 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("decided.rule").alias("rule"),
                         F.coalesce("decided.verdict", learned).alias("verdict"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which crawled pages to allow or block, for all pages."""
    return judge_urls(read_table(spark, source_dir, "pages").select("page_id", "url"))
