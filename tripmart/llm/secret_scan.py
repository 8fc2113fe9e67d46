"""Scan versions of texts for secrets, reading each distinct content once per rule set.

Contents are addressed by their SHA-256. A ledger keeps one row for every content and
rule version scanned so far; a run scans only the pairs that the ledger lacks and
joins the findings back to every place where the content occurs.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import broadcast_within, free_name, read_table
from tripmart.session import new_run_dir

# Kinds in their listing order, each with its pattern and the group and length it must reach.
ANY_CASE = re.IGNORECASE | re.ASCII
KEY_LABEL = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
# What follows the first marker of a private key: header lines, then runs of base64 that are long,
# padded or fill a line, then the end marker, if there is one. Prose that names the markers is no key.
# A text that ends with the first marker was cut off in the key.
# Line breaks may be written as \n, as in JSON.
LINE_BREAK = r"(?:\r?\n|\r|(?:\\r)?\\n)"
KEY_HEADERS = rf"(?:{LINE_BREAK}[ \t>]*(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset|MessageID):[^\r\n\\]*)+{LINE_BREAK}?"
KEY_FILL = r"""(?:\s|\\[nrt]|["'+,>#*|])*"""
KEY_LINES = (rf"(?:{KEY_FILL}(?:[A-Za-z0-9+/]{{20,}}={{0,2}}|=?[A-Za-z0-9+/]+={{1,2}})"
             rf"|{LINE_BREAK}[ \t>]*=?[A-Za-z0-9+/]+(?=[ \t]*(?:[\r\n\\]|\Z)))+")
RULES: dict[str, tuple[re.Pattern, int, int]] = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", ANY_CASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
    "pem": (re.compile(rf"-----BEGIN {KEY_LABEL}(?:{KEY_HEADERS})?(?:{KEY_LINES}(?:{KEY_FILL}-----END {KEY_LABEL})?|\s*\Z)"), 0, 1),
    "login": (re.compile(r"[a-z][a-z0-9+.-]{1,20}://[^\s:/@]*:[^\s/@]+@", ANY_CASE), 0, 1),
}
BASE_KINDS = ("assign", "access", "hex")
# Without one of these strings a text cannot match the rule; looking for them is much faster.
NEEDLES = {"assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
           "access": ("akia",), "pem": ("private key",), "login": ("://",)}
RULE_VERSION = "1.3"

FINDINGS = "array<struct<start:int, kind_order:int, kind:string, end:int>>"


def find_secrets(text: str) -> list[tuple[int, int, str, int]]:
    """(start, listing order, kind, end) of every secret, in code points, ordered by start then kind."""
    lowered, found = text.lower(), []
    for order, (kind, (pattern, group, least)) in enumerate(RULES.items()):
        if kind in NEEDLES and not any(n in lowered for n in NEEDLES[kind]):
            continue
        found += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text)
                  if m.end(group) - m.start(group) >= least]
    return sorted(found)


def secret_spans(text: Column | str) -> Column:
    @F.pandas_udf(FINDINGS)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("start", "kind_order", "kind", "end"), s)) for s in find_secrets(t)] if t else []
                          for t in texts])

    return scan(text)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"content string, rule_version string, findings {FINDINGS}")


def scan_new_contents(versions: DataFrame, ledger_path: str, rule_version: str = RULE_VERSION) -> DataFrame:
    """Add the contents of ``versions`` (column ``text``) that the ledger lacks; return the ledger.

    A stop before the append is recorded leaves the ledger as it was, and the next
    run scans the same contents again. Contents that an interrupted or concurrent run
    recorded twice are read once.
    """
    spark = versions.sparkSession
    seen = (read_ledger(spark, ledger_path).where(F.col("rule_version") == rule_version)
            .select("content"))
    contents = versions.where(F.col("text").isNotNull()).select(F.sha2("text", 256).alias("content"), "text")
    unseen = contents.join(seen, "content", "left_anti").dropDuplicates(["content"])
    (unseen.select("content", F.lit(rule_version).alias("rule_version"), secret_spans("text").alias("findings"))
     .write.mode("append").parquet(ledger_path))
    return spark.read.parquet(ledger_path)


def find_in_versions(versions: DataFrame, ledger_path: str, rule_version: str = RULE_VERSION) -> DataFrame:
    """``versions`` with ``findings``: the secrets of each row's text, through the ledger.

    A null or empty text has none. Rows that repeat a text, whatever their other
    columns, share one scan and each get its findings. An input column named
    ``findings`` is replaced.
    """
    ledger = scan_new_contents(versions, ledger_path, rule_version)
    address = free_name(versions, "_content")
    known = (ledger.where((F.col("rule_version") == rule_version) & (F.size("findings") > 0))
             .dropDuplicates(["content"]).select(F.col("content").alias(address), F.col("findings").alias("_found")))
    known = broadcast_within(known, 200 + 40 * F.size("_found"))
    kept = [c for c in versions.columns if c != "findings"]
    return (versions.select(*kept, F.sha2("text", 256).alias(address)).join(known, address, "left")
            .select(*kept, F.coalesce("_found", F.array().cast(FINDINGS)).alias("findings")))


def span_list(findings: Column) -> Column:
    """``kind:start:end`` of each finding, joined by commas."""
    return F.concat_ws(",", F.transform(findings, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def document_secrets(spark: SparkSession, source_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Secrets in all documents: counts per base kind, a digest of the base spans, and all spans.

    Pass the same ``ledger_path`` again to scan only what is new; by default the run
    keeps a ledger of its own below the shared folder.
    """
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_in_versions(docs, ledger_path or new_run_dir(spark, "secret-ledger"))
    of_kind = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("findings", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *[of_kind(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("findings")).alias("spans"))


def mask(text: str, spans: list) -> str:
    """``text`` with its secrets replaced by their kind in angle brackets."""
    kept, at = [], 0
    for s in spans:
        if s["start"] >= at:
            kept += [text[at:s["start"]], f"<{s['kind']}>"]
        at = max(at, s["end"])
    return "".join([*kept, text[at:]])


def without_secrets(docs: DataFrame, ledger_path: str) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; rows and other columns stay as they are."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series, findings: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or not len(f) else mask(t, f) for t, f in zip(texts, findings)])

    found = find_in_versions(docs, ledger_path)
    text = F.when(F.size("findings") > 0, masked("text", "findings")).otherwise(F.col("text"))
    return found.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns])
