"""Find personal data in texts: patterns propose spans, validators confirm them, context scores them.

Every kind has a pattern and, where its form has one, a validator: Luhn's digit sum for payment
cards, the remainder modulo 97 for bank accounts, ranges for addresses and dates. What
is left gets a score from 0 to 100, the kind's own plus or minus what words close to the span
say. Kinds whose form is also that of ordinary numbers count only with a high enough score.

All patterns read a text once, however long its runs of digits or letters are.
"""

from __future__ import annotations

import datetime as dt
import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import free_name, read_table
from tripmart.llm.secret_scan import mask, span_list

Spans = Iterator[tuple[int, int]]

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
FOUR_NUMBERS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGIT_GROUPS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
PLUS_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ACCOUNT_START = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}")
SOCIAL_SECURITY = re.compile(r"(?<![0-9-])([0-9]{3})-([0-9]{2})-([0-9]{4})(?![0-9-])")
DATE = re.compile(r"(?<![0-9./-])(?:([0-9]{4})-([0-9]{2})-([0-9]{2})|([0-9]{1,2})([./])([0-9]{1,2})\5([0-9]{4}))(?![0-9/-])")

# Length of an international bank account number by country, as registered.
ACCOUNT_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29,
    "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29,
    "ES": 24, "FI": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28,
    "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20,
    "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MD": 24, "ME": 22, "MK": 19,
    "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29,
    "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28,
    "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20}


def passes_luhn(digits: str) -> bool:
    """Every second digit from the right doubled, digits of all products add up to a multiple of ten."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """The first four characters moved to the end and letters read as 10 to 35 leave 1 modulo 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def emails(text: str) -> Spans:
    """Addresses, found from their @: what precedes it is read back to the last match at most."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def ip_addresses(text: str) -> Spans:
    for m in FOUR_NUMBERS.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            yield m.span()


def payment_cards(text: str) -> Spans:
    for m in DIGIT_GROUPS.finditer(text):
        if 12 <= m.end() - m.start() < 2 * 19:  # at most one separator between digits
            digits = digits_of(m[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                yield m.span()


def phone_numbers(text: str) -> Spans:
    return (m.span() for m in PLUS_NUMBER.finditer(text) if 9 <= len(digits_of(m[0])) <= 15)


def bank_accounts(text: str) -> Spans:
    for m in ACCOUNT_START.finditer(text):
        rest = ACCOUNT_LENGTHS.get(m[1], 4) - 4
        whole = rest and re.compile(rf"(?: ?[A-Z0-9]){{{rest}}}(?![A-Za-z0-9])").match(text, m.end())
        if whole and passes_mod_97(text[m.start():whole.end()].replace(" ", "")):
            yield m.start(), whole.end()


def social_security_numbers(text: str) -> Spans:
    return (m.span() for m in SOCIAL_SECURITY.finditer(text)
            if m[1] not in ("000", "666") and m[1] < "900" and m[2] != "00" and m[3] != "0000")


def dates(text: str) -> Spans:
    """Calendar dates, year first or last; day and month are tried both ways round."""
    for m in DATE.finditer(text):
        year, one, other = (int(p) for p in ((m[1], m[2], m[3]) if m[1] else (m[7], m[4], m[6])))
        day, month = max(one, other), min(one, other)
        if year and month and month <= 12 and day <= 31 and (dt.date(2000, month, 1) + dt.timedelta(day - 1)).month == month:
            yield m.span()


class Kind(NamedTuple):
    find: Callable[[str], Spans]
    needle: str  # without it a text has none of the kind
    score: int
    words: str  # raise the score when near
    least: int = 0


# Kinds in their listing order.
KINDS = {
    "email": Kind(emails, "@", 85, "mail|e-mail|email|contact|kontakt|correo|courriel"),
    "ip": Kind(ip_addresses, ".", 60, "ip|address|adresse|server|host|login|dirección"),
    "card": Kind(payment_cards, "", 75, "card|visa|mastercard|amex|credit|karte|carte|tarjeta|cvv|cvc"),
    "phone": Kind(phone_numbers, "+", 70, "phone|tel|telephone|telefon|teléfono|téléphone|mobile|fax|call|handy|whatsapp"),
    "iban": Kind(bank_accounts, "", 90, "iban|account|konto|compte|cuenta|bank|banque|banco|bic", 50),
    "ssn": Kind(social_security_numbers, "-", 35, "ssn|social security|social", 50),
    "birth": Kind(dates, "", 25, "born|birth|birthday|dob|geboren|geburtsdatum|née?|naissance|nacid[oa]|nacimiento", 50),
}
BASE_KINDS = ("email", "ip", "card", "phone")
# Words that tell a number or address apart from personal data.
DOUBTS = re.compile(r"\b(?:version|release|isbn|issn|invoice|order|serial|part|model|sample|test|dummy)\b", re.IGNORECASE)
RAISE, LOWER, REACH = 30, 25, 40
CONTEXTS = {kind: re.compile(rf"\b(?:{k.words})\b", re.IGNORECASE) for kind, k in KINDS.items()}

FINDINGS = "array<struct<start:int, kind_order:int, kind:string, end:int, score:int>>"
FIELDS = ("start", "kind_order", "kind", "end", "score")


def context_score(text: str, kind: str, start: int, end: int) -> int:
    """The kind's score, adjusted by the words up to REACH characters before and after the span."""
    near = f"{text[max(0, start - REACH):start]}\n{text[end:end + REACH]}"
    score = KINDS[kind].score
    score += RAISE if CONTEXTS[kind].search(near) else 0
    score -= LOWER if DOUBTS.search(near) else 0
    return min(100, score)


def find_personal_data(text: str) -> list[tuple[int, int, str, int, int]]:
    """(start, listing order, kind, end, score) of every finding, in code points, by start then kind."""
    found = []
    for order, (kind, rule) in enumerate(KINDS.items()):
        if rule.needle in text:
            for start, end in rule.find(text):
                score = context_score(text, kind, start, end)
                if score >= rule.least:
                    found.append((start, order, kind, end, score))
    return sorted(found)


def personal_spans(text: Column | str) -> Column:
    """The findings of each text as an array; none for a null or empty text."""

    @F.pandas_udf(FINDINGS)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(FIELDS, f)) for f in find_personal_data(t)] if t else [] for t in texts])

    return scan(text)


def without_personal_data(docs: DataFrame, least_score: int = 50) -> DataFrame:
    """``docs`` with findings of at least ``least_score`` in ``text`` replaced by their kind, as in ``<email>``.

    Rows, their number and all other columns stay as they are; a null text stays null.
    """

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([t and mask(t, [dict(zip(FIELDS, f)) for f in find_personal_data(t) if f[-1] >= least_score])
                          for t in texts], dtype=object)

    clean = free_name(docs, "_clean")
    marked = docs.withColumn(clean, masked("text"))
    return marked.select(*[F.col(clean).alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns])


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all documents: counts and a digest of the plain kinds, then all spans with scores.

    One row per input row, also for repeated rows and null ids. ``scores`` lists the score of
    each span in the order of ``spans``. A null or empty text has no finding.
    """
    found = read_table(spark, source_dir, "documents").select("doc_id", personal_spans("text").alias("findings"))
    base = F.filter("findings", lambda s: s["kind"].isin(*BASE_KINDS))
    of_kind = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")
    counts = [of_kind(kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("findings")).alias("spans"),
                        F.concat_ws(",", F.col("findings.score").cast("array<string>")).alias("scores"))
