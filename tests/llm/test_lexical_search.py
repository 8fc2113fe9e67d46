"""Ranked search against scoring every document in plain Python."""

import math
import re
from collections import Counter

import pytest

from tripmart.llm import lexical_search
from tripmart.llm.common import read_table, stored

DOCS, QUERIES = "doc_id long, text string, shard int, term string", "item_id long, text string"


def plain_ranking(docs, queries, best):
    def words(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    held = [(i, Counter(words(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    N, L = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(words(text))
    rows = []
    for item, terms in asked.items():
        weights = {t: math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) for t in terms if df[t]}
        scores = []
        for i, c in held:
            m = 50 + (50 * c.total() * N) // L
            scores.append((-sum(w * ((1000000000 * c[t]) // (1000 * c[t] + 20 * m)) for t, w in weights.items() if c[t]), i))
        rows += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:best])]
    return sorted(rows)


@pytest.mark.parametrize("best, shard_postings, query_block", [(50, 4_000_000, 256), (3, 2_000, 7)])
def test_search_equals_scoring_everything(spark, data_dir, monkeypatch, best, shard_postings, query_block):
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", shard_postings)
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", query_block)
    docs = [(r.doc_id, r.text) for r in read_table(spark, f"{data_dir}/sf0.001", "documents").select("doc_id", "text").collect()]
    queries = [tuple(r) for r in read_table(spark, f"{data_dir}/sf0.001", "benchmark").select("item_id", "text").collect()]
    docs += [(90_000 + i, t) for i, t in enumerate([
        None, "", " .,! ", "Rare Word É", "rare word é x\x1cy", "rare " * 70_000, "w" * 70_000, *["same text again"] * 200])]
    queries += [(7_000, None), (7_001, "..."), (7_002, "nowhere-found"), (7_003, "RARE é same"), (7_003, "word"), (7_004, "same"), (7_004, "same")]
    frame = spark.createDataFrame([(*d, 1, "t") for d in docs], DOCS).repartition(3)
    index = stored(lexical_search.build_index(frame), "test-index")
    got = lexical_search.search(index, spark.createDataFrame(queries, QUERIES), best)
    assert sorted(tuple(r) for r in got.collect()) == plain_ranking(docs, queries, best)


def test_blocks_without_a_chance_stay_compressed(spark):
    """Many documents hold the frequent word; only blocks with a candidate are read."""
    rows = [(i, "common " * (1 + i % 3) + (f"rare{i % 5} " * 9 if i < 40 else "filler text ") * 2, 0, "") for i in range(9_000)]
    index = lexical_search.build_index(spark.createDataFrame(rows, DOCS).coalesce(1)).toPandas()
    about = index[index.term == ""].iloc[0]
    norms = lexical_search.Norms(lexical_search.np.frombuffer(about["data"], dtype="int64").reshape(2, -1)[1], int(about["docs"]), int(about["words"]))
    common, rare = (lexical_search.Postings(index[index.term == t], norms) for t in ("common", "rare1"))
    found, _ = lexical_search.best_in_shard([(10, common), (5_000, rare)], int(about["docs"]), 5)
    assert len(found) >= 5 and len(common.data) > 60 and len(common.read) <= 8


def test_search_without_documents_or_ids(spark):
    empty = stored(lexical_search.build_index(spark.createDataFrame([(None, "word", 0, "")], DOCS)), "test-index")
    queries = spark.createDataFrame([(1, "word")], QUERIES)
    assert lexical_search.search(empty, queries).count() == 0
    twice = stored(lexical_search.build_index(spark.createDataFrame([(5, "word", 0, "")] * 2 + [(6, "other", 0, "")], DOCS)), "test-index")
    assert [(r["rank"], r.doc_id) for r in lexical_search.search(twice, queries).collect()] == [(1, 5), (2, 5)]
    assert lexical_search.search(twice, queries.limit(0)).count() == 0
