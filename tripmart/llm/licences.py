"""Recognise licence texts by a digest of their canonical wording.

Case, punctuation, line breaks, copyright lines and equivalent spellings do not change
what a licence says, so both the known wordings and the scanned texts are brought to
one canonical form first; then equal digests mean equal licences. Whole licences are
also compared without title, list numbers and the names of the holders. Everything runs
as SQL functions and one hash join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import read_table
from tripmart.llm.licence_texts import FILE_NOTICES, KNOWN_TEXTS

# Spellings that licence-matching treats as the same word; applied to lower-cased text.
SAME_WORDS = [
    ("licence", "license"), ("sub-license", "sublicense"), ("sub license", "sublicense"),
    ("non-infringement", "noninfringement"), ("non infringement", "noninfringement"),
    ("merchantibility", "merchantability"), ("http://", "https://"), ("&", " and "),
]
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}(©\n]*(copyright *(\(c\)|©|[0-9<\[{])|\(c\)|©|all rights reserved)[^\n]*$"

# A line at the head of a licence that has only these words is its title.
TITLE_WORDS = (r"the|this|software|package|project|code|work|is|are|released|licensed|distributed|available|under|terms|of|a|an|"
               r"mit|expat|x11|isc|bsd|freebsd|new|revised|modified|simplified|original|style|clause|two|three|or|"
               r"apache|mozilla|mpl|gnu|gpl|lgpl|lesser|library|general|public|free|documentation|creative|commons|legal|cc0|universal|"
               r"licen[sc]es?|agreement|version|v|january|february|june|november|https?|www|org|opensource|txt|\d+")
# Titles, copyright lines, the name of the work above one and the holders below it, up to the first line of terms.
NO_WORD = r"[^\p{L}\p{N}\n]*"
HEAD = (rf"^(?>{NO_WORD}(?>(?:(?:{TITLE_WORDS})(?![\p{{L}}\p{{N}}]){NO_WORD}){{1,20}}(?:\n|\z)|\n|"
        rf"[^\n]{{1,80}}\n{NO_WORD}\n?{NO_WORD}(?=copyright (?:\(c\)|©|\d)|\(c\)|©)|"
        rf"(?:portions |parts )?(?:copyright|\(c\)|©|all rights reserved)[^\n]*(?:\n|\z)"
        rf"(?>(?!{NO_WORD}(?:permission|redistribution|this |everyone|licensed|the ))[^\n]*[\p{{L}}\p{{N}}][^\n]*\n){{0,99}})){{0,99}}")
# Parts of a canonical wording that differ between equal licences, and what stands for them.
SAME_TERMS = [
    (r"(?<= |^)(?:\d|[a-d]|i{1,3}|iv) (?=redistributions? |neither the name|the names? )", ""),
    (r"(?:neither )?the names? (?:of )?.{1,300}? may (?:not )?be used to endorse", "no name may be used to endorse"),
    (r"is provided by .{1,200}? as is and any express", "is provided as is and any express"),
    (r"in no event (?:shall|will) .{1,200}? be (?:held )?liable", "in no event shall the holders be liable"),
    (r"as is and .{1,200}? disclaims? all warranties", "as is and the holders disclaim all warranties"),
    (r"copy modify and (?:or )?distribute", "copy modify and distribute"),
    (r" including the next paragraph ", " "),
    (r"otherwise arising from out of", "otherwise out of"),
    (r"org philosophy why not lgpl", "org licenses why not lgpl"),
    (r"gnu library general", "gnu lesser general"),
    (r"(?:write to the free software foundation inc )?(?:51 franklin st(?:reet)?(?: fifth floor)?|59 temple place(?: suite 330)?|675 mass ave)"
     r" (?:boston|cambridge) ma [\d ]+(?:usa)?|see https www gnu org licenses|https fsf org", ""),
    (r"signature of (?:ty coon|moe ghoul) 1 april \d+ (?:ty coon|moe ghoul) president of vice", ""),
    (r"copyright c (?:19yy|year) name of author", ""),
    (r" +", " "),
]


def canonical_lines(text: Column) -> Column:
    """Lower-case words and single spaces, line by line, without copyright lines."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    for spelling, same in SAME_WORDS:
        text = F.replace(text, F.lit(spelling), F.lit(same))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def one_line(lines: Column) -> Column:
    return F.trim(F.regexp_replace(lines, r"[ \n]+", " "))


def canonical_terms(text: Column) -> Column:
    """The wording of a whole licence without its title, holders, list numbers and addresses."""
    terms = one_line(canonical_lines(F.regexp_replace(F.lower(text), HEAD, "")))
    for form, same in SAME_TERMS:
        terms = F.regexp_replace(terms, form, same)
    return F.trim(terms)


def canonical_parts(docs: DataFrame) -> DataFrame:
    """doc_id, whole (the canonical text), terms (NULL for texts without a warranty clause,
    which all known licences have) and lines of ``docs`` (doc_id, text)."""
    text = F.coalesce("text", F.lit(""))
    each = F.filter(F.transform(F.split("lines", "\n"), lambda line: F.trim(line)), lambda line: line != "")
    return (docs.select("doc_id", canonical_lines(text).alias("lines"),
                        F.when(F.lower(text).contains("warrant"), canonical_terms(text)).alias("terms"))
            .select("doc_id", one_line(F.col("lines")).alias("whole"), "terms", F.array_distinct(each).alias("lines")))


def known_digests(spark: SparkSession, known: list[tuple[str, str]]) -> DataFrame:
    texts = canonical_parts(spark.createDataFrame(known, "doc_id string, text string"))
    return (texts.select(F.col("doc_id").alias("licence"), F.explode(F.array("whole", "terms")).alias("wording"))
            .where("wording is not null").select("licence", F.md5("wording").alias("digest")).dropDuplicates(["digest"]))


def noticed(whole: Column, notices: list[tuple[str, str]]) -> Column:
    """The licences whose file notice occurs in a canonical text, however its lines are broken."""
    found = F.array(*[F.when(whole.contains(phrase), licence) for licence, phrase in notices])
    return F.when(whole.contains("license"), F.array_compact(found)).otherwise(F.array().cast("array<string>"))


def scan_licences(docs: DataFrame, known: list[tuple[str, str]] = KNOWN_TEXTS,
                  notices: list[tuple[str, str]] = FILE_NOTICES) -> DataFrame:
    """One row per doc_id: its canonical digest, the licence whose text it is, and all
    licences that one of its lines or a file notice in it states.

    A document that is a licence as a whole, with or without title and copyright lines,
    has that licence in ``licence``; elsewhere it is NULL. ``stated`` is sorted and empty
    without a match. A null text counts as empty. Rows that repeat a doc_id are taken
    together (the smallest digest is shown). ``known`` and ``notices`` are short lists,
    small enough to broadcast.
    """
    digests = F.transform(F.concat(F.array("whole", F.coalesce("terms", "whole")), "lines"), F.md5)
    parts = (canonical_parts(docs.select("doc_id", "text"))
             .select("doc_id", noticed(F.col("whole"), notices).alias("noticed"), F.posexplode(digests).alias("at", "digest")))
    found = parts.join(F.broadcast(known_digests(docs.sparkSession, known)), "digest", "left")
    return found.groupBy("doc_id").agg(
        F.min(F.when(F.col("at") == 0, F.col("digest"))).alias("text_digest"),
        F.min(F.when(F.col("at") <= 1, F.col("licence"))).alias("licence"),
        F.array_sort(F.array_union(F.collect_set("licence"), F.flatten(F.collect_set("noticed")))).alias("stated"))


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences of all documents, to keep texts whose terms forbid training apart."""
    return scan_licences(read_table(spark, source_dir, "documents").select("doc_id", "text"))
