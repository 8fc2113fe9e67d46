"""Personal data and target resampling against plain Python.

All texts here are made up for the tests, addresses and numbers included.
"""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from tripmart.llm import personal_data, target_resampling
from tripmart.llm.common import read_table

SCHEMA = "doc_id long, text string, source string"

PERSONAL = [
    None, "", " ", "@", "a@b", "a@b.c_d@e.f x@y..z .@-.-", "one@two@three.org", "@" * 50 + "a@b.c",
    "ip 1.2.3.4.5.6.7.8 999.1.2.3.4 0000000001.2.3.004 1.2.3", "card 4111 1111 1111 1111, 4111-1111-1111-1112 4111  111111111111",
    "call +1 (499) 555-6503. or +49 30 1234567890123456 +1.2 +123456789)(+1", "é 🙂 name@mail.example.com 🙂 10.0.0.1",
    "1" * 5000, "0" * 5000 + ".1.1.1", "1-" * 3000 + "1", "+1" + "." * 3000, "a" * 4000 + "@" + "b" * 4000,
]


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.001", "documents").select("doc_id", "text", "source")


def luhn(digits):
    return sum(int(d) if k % 2 == 0 else (2 * int(d) - 9 * (int(d) > 4)) for k, d in enumerate(reversed(digits))) % 10 == 0


def plain_findings(text):
    """The plain kinds as their patterns read, with ordinary backtracking."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    found = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, pattern, holds) in enumerate(rules)
             for m in re.finditer(pattern, text) if holds(m)]
    return [span for _, _, span in sorted(found)]


def write_documents(df, folder, name="documents"):
    df.write.parquet(f"{folder}/{name}.parquet")


def test_plain_kinds_equal_their_patterns(spark, documents, tmp_path):
    odd = spark.createDataFrame([(10_000 + i, t, "s") for i, t in enumerate(PERSONAL)] + [(None, PERSONAL[9], None)] * 2, SCHEMA)
    docs = documents.unionByName(odd).selectExpr("*", "1 AS findings", "'x' AS spans")
    write_documents(docs, tmp_path)
    got = personal_data.document_personal_data(spark, str(tmp_path)).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(got) == docs.count()
    for r in got:
        base = plain_findings(texts[r.doc_id])
        kinds = Counter(s.split(":")[0] for s in base)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(kinds[k] for k in personal_data.BASE_KINDS), texts[r.doc_id][:80]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        spans = r.spans.split(",") if r.spans else []
        assert [s for s in spans if s.split(":")[0] in personal_data.BASE_KINDS] == base
        assert len(spans) == len(r.scores.split(",") if r.scores else [])


def test_checksums_and_context_decide_on_the_other_kinds():
    kinds = lambda text: [f[2] for f in personal_data.find_personal_data(text)]
    assert kinds("IBAN GB82 WEST 1234 5698 7654 32 OK") == ["iban"]
    assert kinds("IBAN GB82 WEST 1234 5698 7654 33 OK") == []
    assert kinds("DE89370400440532013000.") == ["iban"]
    assert kinds("Her SSN is 219-09-9999") == ["ssn"] and kinds("the range 219-09-9999 of parts") == []
    assert kinds("SSN 666-09-9999") == []
    assert kinds("born 31.12.1980, hired 01.01.2001" + " " * 60 + "on 02.02.2002") == ["birth", "birth"]
    assert kinds("born 31.02.1980") == []


def test_nearby_words_adjust_the_score():
    score = lambda text: personal_data.find_personal_data(text)[0][-1]
    assert score("release version 10.1.2.3") < score("see 10.1.2.3") < score("login from host 10.1.2.3")
    assert score("see 10.1.2.3" + " " * 50 + "host") == score("see 10.1.2.3")


def test_masking_keeps_rows_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "write a@b.org now", "x"), (1, "write a@b.org now", "x"), (None, None, None), (2, "", "y")], SCHEMA)
    docs = docs.withColumnRenamed("source", "_clean")
    got = personal_data.without_personal_data(docs)
    assert got.columns == docs.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, [
        *docs.selectExpr("doc_id", "replace(text, 'a@b.org', '<email>') AS text", "_clean").collect()]))


def plain_sample(docs, target, longest, percent, least, buckets=10_000):
    def runs(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        grams = [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(g.encode()) % buckets for g in grams]

    ours = {i: runs(t) for i, t in docs}
    s, t = Counter(b for _, r in ours.values() for b in r), Counter(b for text in target for b in runs(text)[1])
    S, T = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets)))) for b in range(buckets)]
    rows = {}
    for i, (words, r) in ours.items():
        weight = sum(gain[b] for b in r) // len(r) if r else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (len(r), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((-rows[i][2], i) for i, (words, _) in ours.items() if words >= least)
    rank = {i: k + 1 for k, (_, i) in enumerate(able[:percent * len(able) // 100])}
    return {i: (*row, rank.get(i)) for i, row in rows.items()}


@pytest.mark.parametrize("longest, percent, least", [(1, 10, 20), (3, 50, 4)])
def test_resampling_equals_plain_python(spark, data_dir, documents, longest, percent, least):
    target = read_table(spark, f"{data_dir}/sf0.001", "benchmark")
    odd = [None, "", " .. ", "word " * 30, "É é x\x1cy Z" * 9, "w" * 9000, "A b\nC, d!" * 9000]
    docs = documents.unionByName(spark.createDataFrame([(50_000 + i, t, "s") for i, t in enumerate(odd)], SCHEMA))
    docs = docs.selectExpr("*", "1 AS runs", "2 AS words", "3 AS score")
    expected = plain_sample([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()], longest, percent, least)
    got = target_resampling.resample(docs, target, longest=longest, percent=percent, least_words=least).collect()
    assert len(got) == len(expected)
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected


def test_resampling_of_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c", "s"), (1, "a b c", "s"), (None, "a b c", "s"), (None, None, None)], SCHEMA)
    target = spark.createDataFrame([("a",)], "text string")
    got = target_resampling.resample(docs, target, percent=100, least_words=1).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3] and len(got) == 4
    assert target_resampling.resample(docs.limit(0), target).count() == 0
    assert target_resampling.resample(docs, target.limit(0), percent=100, least_words=1).count() == 4
    assert target_resampling.sampled(docs.where("doc_id = 1").limit(1), target, percent=100, least_words=1).count() == 1


def test_the_sample_leans_towards_the_target(spark):
    texts = [(i, ("stars and planets in the sky " if i % 2 else "bread and butter on the table ") * 5, "s") for i in range(600)]
    docs, target = spark.createDataFrame(texts, SCHEMA), spark.createDataFrame([("planets and stars",)] * 50, "text string")
    drawn = [r.doc_id for r in target_resampling.sampled(docs, target, percent=30).collect()]
    assert len(drawn) == 180 and sum(i % 2 for i in drawn) > 0.7 * len(drawn)
