"""Mixing, neighbours, near duplicates, URL verdicts and the pipeline against plain Python.

All texts, URLs and vectors here are made up for the tests.
"""

import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripmart.llm import mixing, near_duplicates, neighbours, url_filter
from tripmart.llm.common import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.001", "documents")


def plain_targets(sizes, weights, share=1.5):
    """Share by weight; cut at twice the size; share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, left, free = {}, share * sum(sizes.values()), set(order)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > 2 * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in free}
        target |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        free -= full
    return target


def test_mix_reaches_its_targets(spark, documents):
    odd = [(k, "word " * (k % 40), "en", [None, "", "b", "a", "ü"][k % 5], 0) for k in range(400)]
    odd += [(900, None, "en", "void", 0), (901, "one", "en", None, 0), (901, "one", "en", None, 0)]
    for docs in (spark.createDataFrame(odd, SCHEMA).selectExpr("*", "7 AS target", "8 AS key", "9 AS rank"), documents):
        rows = mixing.copies(docs).collect()
        assert len(rows) == docs.count()
        sizes, taken, largest, targets = defaultdict(int), defaultdict(int), defaultdict(int), {}
        for r in rows:
            assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.copies <= 2
            sizes[r.source] += r.size
            taken[r.source] += r.size * r.copies
            largest[r.source] = max(largest[r.source], r.size)
            targets[r.source] = r.target
        assert targets == pytest.approx(plain_targets(sizes, mixing.SOURCE_WEIGHTS))
        assert all(r.source_size == sizes[r.source] for r in rows)
        for s in sizes:
            assert abs(taken[s] - targets[s]) <= largest[s]
        assert sorted(map(str, mixing.copies(docs).collect())) == sorted(map(str, rows))


def test_pareto_order_draws_with_the_inclusion_odds(spark):
    """With chances 0.2 and 0.6 in one ranking, the first 40 % hold about that share of each group."""
    rows = spark.range(40_000).selectExpr("id", "if(id % 2 = 0, 0.2D, 0.6D) AS chance", "xxhash64(id) AS h")
    ranked = rows.withColumn("rank", mixing.inclusion_rank(rows["h"], rows["chance"])).orderBy("rank").limit(16_000)
    shares = {r.chance: r["count"] / 20_000 for r in ranked.groupBy("chance").count().collect()}
    assert shares[0.2] == pytest.approx(0.2, abs=0.02) and shares[0.6] == pytest.approx(0.6, abs=0.02)


def test_each_length_is_drawn_with_its_chance(spark):
    """The job's own ranking: of documents about as long, the stated share gets the further copy."""
    docs = spark.createDataFrame([(k, "word " * (3, 12, 50, 400)[k % 4], "en", "ab"[k % 8 // 4], 0) for k in range(24_000)], SCHEMA)
    groups = mixing.copies(docs, share=0.9).groupBy("source", "size", "chance", "target", "source_size").agg(
        {"copies": "avg"}).withColumnRenamed("avg(copies)", "copies").collect()
    assert len(groups) == 8 and len({g.chance for g in groups}) > 4
    for g in groups:
        assert g.copies == pytest.approx(g.target // g.source_size + g.chance, abs=0.04)


def test_second_copies_follow_after_all_first_ones(spark):
    docs = spark.createDataFrame([(k, f"text {k}", "en", "s", 0) for k in range(50)], SCHEMA).coalesce(1)
    ids = [r.doc_id for r in mixing.mixed(docs, share=2.0).collect()]
    assert len(ids) == 100 and all(a != b for a, b in zip(ids, ids[1:]))
    assert mixing.mixed(docs.limit(0)).columns == docs.columns and mixing.mixed(docs.limit(0)).count() == 0


def exact_neighbours(ids, vectors, query, k):
    scores = (vectors * vectors[query]).sum(axis=1)
    order = [i for i in np.lexsort((ids, -scores)) if i != query][:k]
    return [(int(ids[i]), float(scores[i])) for i in order]


def test_neighbours_recall(spark, data_dir):
    table = read_table(spark, f"{data_dir}/sf0.1", "embeddings").select("vec_id", "embedding")
    rows = [r for r in table.orderBy("vec_id").collect() if r.embedding]
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], dtype=float)
    got = defaultdict(list)
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), shard_rows=700, block_rows=60)
    for r in found.orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    hits = total = 0
    for q in np.flatnonzero(ids % 20 == 0):
        exact = exact_neighbours(ids, vectors, q, 20)
        mine = got[ids[q]]
        assert len(mine) == 20 and [(-s, i) for i, s in mine] == sorted((-s, i) for i, s in mine)
        hits += len({i for i, _ in mine} & {i for i, _ in exact})
        total += 20
    assert hits >= 0.9 * total


def test_odd_vectors(spark):
    same, longer = [1.0, 0.0], [3.0, 1.0]
    rows = [(k, same) for k in range(60)] + [(60, longer), (61, None), (62, [0.0, 0.0]), (63, [float("nan"), 1.0]),
                                             (64, [1.0, None]), (65, []), (66, [float("inf"), 0.0]), (80, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert set(got) == {0, 20, 40, 60}
    assert got[0] == [(60, 3.0)] + [(k, 1.0) for k in range(1, 20)]
    assert got[60] == [(k, 3.0) for k in range(20)]
    assert neighbours.nearest(table.where("false"), table.where("false")).count() == 0


def test_repeated_vectors_count_once(spark):
    """A query row present three times, and candidates that repeat, still give different neighbours."""
    rng = np.random.default_rng(5)
    rows = [(k, rng.standard_normal(8).tolist()) for k in range(60)]
    table = spark.createDataFrame(rows + rows[20:21] * 2 + rows[30:50] * 3 + [(7, [-1e9] * 8)], "vec_id long, embedding array<double>")
    plain = spark.createDataFrame(rows[:7] + [(7, [-1e9] * 8)] + rows[8:], "vec_id long, embedding array<double>")
    got, wanted = (sorted(map(tuple, neighbours.nearest(t, t.where("vec_id % 20 = 0")).collect())) for t in (table, plain))
    assert got == wanted and len({(q, v) for q, _, v, _ in got}) == 60


def plain_groups(texts, n, percent=80):
    """Components over all pairs of full shingle sets."""
    sets, group = {}, {i: i for i in texts}
    for i, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for x, i in enumerate(ids):
        for j in ids[x + 1:]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {i: (len(sets[i]), root(i)) for i in texts}


def test_near_duplicates_equal_all_pairs(spark, documents):
    rng = np.random.default_rng(1)
    base = [f"w{k}" for k in rng.integers(0, 500, 120)]
    edited = []
    for _ in range(60):  # copies around the threshold, in chains
        words = list(edited[-1].split() if edited and rng.random() < 0.5 else base)
        for at in rng.integers(0, len(words), rng.integers(0, 5)):
            words[at] = f"n{rng.integers(0, 10_000)}"
        edited.append(" ".join(words))
    odd = [None, "", "  ", "One", "one", "a b", "A  B\n", "É é", "é é", *edited, *edited[:5]]
    made = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(odd)], SCHEMA)
    for docs in (made.selectExpr("*", "1 AS band", "2 AS component", "3 AS digest"), documents):
        texts = {r.doc_id: r.text for r in docs.collect()}
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, 4).collect()}
        assert got == plain_groups(texts, 4)
    kept = near_duplicates.one_of_each_group(made, shingle_words=4)
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in plain_groups(dict(enumerate(odd)), 4).items() if i == c}


def test_one_row_stays_for_repeated_and_missing_ids(spark):
    one, two, three = (" ".join(f"{c}{k}" for k in range(40)) for c in "abc")
    rows = [(5, one), (5, one), (7, one + " end"), (None, one), (None, two), (None, two), (9, three), (9, three), (3, three + " end"),
            (8, ""), (8, ""), (None, None), (None, None), (6, "other words")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], SCHEMA)
    kept = near_duplicates.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(5, one), (None, two), (3, three + " end"), (8, ""), (None, None), (6, "other words")], key=str)


def test_members_that_stay_apart_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 3)
    bits = near_duplicates.packed_low_bits(np.arange(near_duplicates.HASHES, dtype=np.uint64)).tolist()
    same, other = (np.arange(k, k + 10, dtype=np.uint64).tobytes() for k in (0, 5))
    sketched = spark.createDataFrame([(i, list(range(32)), bits) for i in range(10)],
                                     "doc_id long, bands array<int>, signature array<long>")
    sets = spark.createDataFrame([(i, bytearray(other if i == 9 else same)) for i in range(10)], "doc_id long, shingles binary")
    members = spark.createDataFrame([(i, 0, 0 if i < 7 else i) for i in range(10)], "doc_id long, family long, component long")
    links = near_duplicates.links_across(members, sketched, sets, 0.7, 80).collect()
    assert sorted((r.a, r.b) for r in links) == sorted((a, b) for b in (7, 8) for a in range(b))


def test_signature_estimate(spark):
    hashes = near_duplicates.WordHashes()
    words = [f"w{k}" for k in range(1000)]
    a, b = (near_duplicates.shingle_set(" ".join(w), 1, hashes) for w in (words[:900], words[100:]))
    x, y = (near_duplicates.packed_low_bits(near_duplicates.minima(s)).tolist() for s in (a, b))
    df = spark.createDataFrame([(x, y)], "x array<long>, y array<long>")
    assert df.select(near_duplicates.estimate("x", "y")).first()[0] == pytest.approx(0.8, abs=0.13)


def test_url_rules_and_filter(spark, data_dir):
    urls = [None, "", "nothing here", "http://WWW.Example.com/en/a?x#y", "https://blog.example.com/en/", "http://example.com/en",
            "http://a.net/es/1", "http://net/fr/", "http://xnet/fr/1", "http://a.com", "x://h.org/p?q=http://b.com/", "http://ünï.ORG/Ä"]
    pages = spark.createDataFrame([(i, u, "<p>") for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [got[i].host for i in range(12)] == ["", "", "", "www.example.com", "blog.example.com", "example.com", "a.net", "net",
                                               "xnet", "a.com", "h.org", "ünï.org"]
    assert [got[i].path for i in range(12)] == ["", "", "", "/en/a", "/en/", "/en", "/es/1", "/fr/", "/fr/1", "", "/p", "/Ä"]
    assert [got[i].rule for i in range(12)] == [None] * 3 + ["www.example.com/en/", "example.com/en/", "com/", "net/es/", "net/fr/"] + [None] * 4
    assert all(r.verdict in ("allow", "block") for r in got.values())
    assert url_filter.judge_urls(pages.where("false")).count() == 0


def test_url_filter_on_held_out_sites(spark):
    """Trained on four fifths of the labelled sites, the filter knows most of the others."""
    sites = url_filter.labelled_sites()
    held = url_filter.labelled_urls(spark, sites[::5]).withColumn("page_id", F.monotonically_increasing_id())
    held = held.withColumn("url", F.concat(F.lit("https://"), "host", "path")).cache()
    labelled = url_filter.labelled_urls(spark, [s for n, s in enumerate(sites) if n % 5])
    judged = url_filter.judge_urls(held, labelled=labelled).where("rule is null").select("page_id", F.col("verdict").alias("judged"))
    for verdict in ("allow", "block"):
        right = [r.judged == verdict for r in held.join(judged, "page_id").where(F.col("verdict") == verdict).collect()]
        assert len(right) > 50 and sum(right) > 0.8 * len(right), verdict


def test_neither_language_nor_domain_decides(spark):
    """Every path and top-level domain occurs in both classes; the sites judged here are made up."""
    rows = url_filter.labelled_urls(spark, url_filter.labelled_sites()).select(
        "verdict", "path", F.regexp_extract("host", "[a-z]+$", 0).alias("end")).distinct().collect()
    assert {(r.path, r.end) for r in rows if r.verdict == "allow"} == {(r.path, r.end) for r in rows if r.verdict == "block"}
    urls = [f"https://{site}.example.{end}/{language}/7" for site in ("village-library", "grand-casino-bonus")
            for end, language in (("org", "en"), ("net", "en"), ("org", "de"), ("net", "de"), ("org", "fr"))]
    decided = [f"https://shop{k}.example.com/en/{k}" for k in range(20)] + [f"https://shop{k}.net/es/{k}" for k in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls + decided)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages).collect()}
    assert [got[i] for i in range(10)] == ["allow"] * 5 + ["block"] * 5


def test_repeated_urls_change_no_verdict(spark):
    """One address that fills the crawl leaves the filter as it is; the sites are made up."""
    urls = ["https://grand-casino-bonus.example.org/de/1", "https://village-library.example.org/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls + ["https://shop.com/"] * 5000)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages).where("page_id < 2").collect()}
    assert got == {0: "block", 1: "allow"}


def test_pipeline(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    docs = read_table(spark, source, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, source)
        assert docs.columns == columns and docs.count() > 0, name
    assert corpus_pipeline.run(spark, source).where("length < 1 or length > 1024").count() == 0
