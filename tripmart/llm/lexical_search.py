"""Ranked word search: the best documents for each query, exactly, without scoring them all.

The index is split into shards of documents. In a shard every term has its postings, the documents
that hold it, in small compressed blocks. A block states the most occurrences and the fewest
words among its documents, which bounds what the term can add to any of their scores.

A query is answered per shard by MaxScore with block maxima. Its terms are taken from the
highest bound to the lowest. Once the terms left could no longer lift a new document among
the best found so far, the documents known by then are the only candidates. The remaining terms
are looked up for these alone, and a block is decompressed only if its bound still leaves
one of its candidates a chance. The best of all shards are then merged.
"""

from __future__ import annotations

import json
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.common import broadcast_within, plain_words, read_table, stored

BEST = 50
BLOCK_DOCS = 128
# A shard is closed with the document that reaches this many postings.
SHARD_POSTINGS = 4_000_000
# So many queries are answered together in a shard.
QUERY_BLOCK = 256
ROWS_AT_ONCE = 50_000

# Weights count in thousandths. LENGTH_PERCENT is how much a document's length matters.
SCALE, SATURATION, LENGTH_PERCENT = 1_000, 20, 50

INDEX = ("shard long, term string, first int, last int, docs int, words long, most_times int, "
         "fewest_words int, data binary")
WIDTHS = [np.dtype(t) for t in ("u1", "<u2", "<u4")]


class Shard:
    """Documents gathered for one part of the index."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.terms, self.times, self.distinct = array("I"), array("I"), array("I")
        self.ids, self.words = array("q"), array("q")

    def add(self, doc_id: int, words: list[bytes]) -> None:
        counts = Counter(words)
        self.terms.extend([self.numbers.setdefault(w, len(self.numbers)) for w in counts])
        self.times.extend(counts.values())
        self.distinct.append(len(counts))
        self.ids.append(doc_id)
        self.words.append(len(words))

    def rows(self, shard: int) -> Iterator[pd.DataFrame]:
        """The shard's documents as a row with an empty term, then the blocks of all terms.

        Documents are numbered by length, so those of a block are about equally long and
        its bound is close to what they reach.
        """
        ids, words = (np.frombuffer(a, dtype=np.int64) for a in (self.ids, self.words))
        by_length = np.argsort(words, kind="stable")
        place = np.empty(len(ids), dtype=np.int64)
        place[by_length] = np.arange(len(ids))
        words = words[by_length]
        yield pd.DataFrame([(shard, "", 0, len(ids) - 1, len(ids), words.sum(), 0, 0, ids[by_length].tobytes() + words.tobytes())],
                           columns=[c.split()[0] for c in INDEX.split(", ")])

        key = (np.frombuffer(self.terms, dtype=np.uint32).astype(np.int64) << 32) + np.repeat(place, self.distinct)
        order = np.argsort(key)
        key, times = key[order], np.frombuffer(self.times, dtype=np.uint32)[order]
        term, doc = key >> 32, key & 0xFFFFFFFF
        runs = np.flatnonzero(np.diff(term, prepend=-1))
        within = np.arange(len(term)) - np.repeat(runs, np.diff(np.append(runs, len(term))))
        heads = np.flatnonzero(within % BLOCK_DOCS == 0)
        ends = np.append(heads[1:], len(term))
        gaps = np.diff(doc, prepend=0)
        gaps[heads] = 0
        most_times = np.maximum.reduceat(times, heads)
        widest = np.maximum(most_times, np.maximum.reduceat(gaps, heads))
        width = (widest > 0xFF).astype(int) + (widest > 0xFFFF)
        packed = [(gaps.astype(w).tobytes(), times.astype(w).tobytes(), w.itemsize) for w in WIDTHS]

        def data(head: int, end: int, w: int) -> bytes:
            left, right, size = packed[w]
            return left[head * size:end * size] + right[head * size:end * size]

        names = [w.decode() for w in self.numbers]
        total = np.add.reduceat(times, heads, dtype=np.int64)
        for a in range(0, len(heads), ROWS_AT_ONCE):
            part = slice(a, a + ROWS_AT_ONCE)
            yield pd.DataFrame({
                "shard": shard, "term": [names[t] for t in term[heads[part]]], "first": doc[heads[part]], "last": doc[ends[part] - 1],
                "docs": (ends - heads)[part], "words": total[part], "most_times": most_times[part].astype(np.int64),
                "fewest_words": np.minimum(words[doc[heads[part]]], 0x7FFFFFFF),
                "data": [data(*b) for b in zip(heads[part], ends[part], width[part])]})


def build_index(docs: DataFrame) -> DataFrame:
    """The index of ``docs`` (doc_id, text); store it before searching.

    Documents without a word are left out, as are rows without an id. Rows that repeat
    an id count and rank as documents of their own.
    """

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, made, part = Shard(), 0, TaskContext.get().partitionId()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = plain_words(text)
                if words:
                    shard.add(doc_id, words)
                if len(shard.terms) >= SHARD_POSTINGS:
                    yield from shard.rows((part << 32) + made)
                    shard, made = Shard(), made + 1
        if shard.ids:
            yield from shard.rows((part << 32) + made)

    return (docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
            .mapInPandas(index, INDEX))


class Norms:
    """What a shard's documents make of a term's occurrences, longer ones less."""

    def __init__(self, words: np.ndarray, all_docs: int, all_words: int):
        self.all_docs, self.all_words = all_docs, all_words
        self.own = self.of(words)

    def of(self, words: np.ndarray) -> np.ndarray:
        return 100 - LENGTH_PERCENT + LENGTH_PERCENT * words * self.all_docs // self.all_words

    @staticmethod
    def impact(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return SCALE ** 3 * times // (SCALE * times + SATURATION * norm)


class Postings:
    """A term's blocks in one shard, decompressed when first asked for."""

    def __init__(self, blocks: pd.DataFrame, norms: Norms):
        self.first, self.last, self.docs = (blocks[c].to_numpy(dtype=np.int64) for c in ("first", "last", "docs"))
        self.data, self.norms = blocks["data"].to_list(), norms
        times, words = (blocks[c].to_numpy(dtype=np.int64) for c in ("most_times", "fewest_words"))
        self.bounds = norms.impact(times, norms.of(words))
        self.bound = int(self.bounds.max())
        self.read: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, b: int) -> tuple[np.ndarray, np.ndarray]:
        """The block's documents and the term's impact in each."""
        if b not in self.read:
            n = int(self.docs[b])
            gaps, times = np.frombuffer(self.data[b], dtype=WIDTHS[(len(self.data[b]) // n).bit_length() - 2]).reshape(2, n)
            docs = self.first[b] + np.cumsum(gaps, dtype=np.int64)
            self.read[b] = docs, self.norms.impact(times.astype(np.int64), self.norms.own[docs])
        return self.read[b]


def kth_largest(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, len(scores) - k)[-k]) if len(scores) >= k else 0


def best_in_shard(terms: list[tuple[int, Postings]], n_docs: int, best: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of all documents that may be among the ``best``; ties are all kept."""
    terms = sorted(terms, key=lambda t: -t[0] * t[1].bound)
    # What the terms from each place on can add together.
    rest = np.append(np.cumsum([w * p.bound for w, p in terms][::-1])[::-1], 0)
    scores, reached, essential = np.zeros(n_docs, dtype=np.int64), 0, 0
    while essential < len(terms) and rest[essential] >= max(reached, 1):
        weight, postings = terms[essential]
        for b in range(len(postings.data)):
            docs, impact = postings.block(b)
            scores[docs] += weight * impact
        reached = kth_largest(scores, best)
        essential += 1
    found = np.flatnonzero((scores > 0) & (scores + rest[essential] >= reached))
    scores = scores[found]
    for k, (weight, postings) in enumerate(terms[essential:], essential + 1):
        block = np.searchsorted(postings.last, found)
        inside = block < len(postings.last)
        inside[inside] = postings.first[block[inside]] <= found[inside]
        bound = np.zeros(len(found), dtype=np.int64)
        bound[inside] = weight * postings.bounds[block[inside]]
        chance = scores + bound + rest[k] >= reached
        found, scores, block, inside = found[chance], scores[chance], block[chance], inside[chance]
        for b in np.unique(block[inside]):
            docs, impact = postings.block(b)
            _, ours, theirs = np.intersect1d(found, docs, assume_unique=True, return_indices=True)
            scores[ours] += weight * impact[theirs]
        reached = max(reached, kth_largest(scores, best))
    good = (scores > 0) & (scores >= reached)
    return found[good], scores[good]


def search(index: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """item_id, rank, doc_id and score of the ``best`` documents for each query.

    ``index`` is a stored :func:`build_index`; ``queries`` holds item_id and text. Equal scores rank by
    ascending doc_id. Queries that hold no indexed term, null ones among them, return nothing;
    rows that repeat an item_id ask for the terms of all of them, each once.
    """

    @F.pandas_udf("array<string>")
    def terms_of(texts: pd.Series) -> pd.Series:
        return pd.Series([[w.decode() for w in dict.fromkeys(plain_words(t))] if t else [] for t in texts])

    totals = index.where("term = ''").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")).first()
    all_docs, all_words = totals.docs or 0, totals.words or 0
    asked = stored(queries.select(F.col("item_id").cast("long"), F.explode(terms_of("text")).alias("term")).distinct(), "query-terms")
    vocabulary = broadcast_within(asked.select("term").distinct(), 100 + F.octet_length("term"))
    held = index.join(vocabulary, "term", "left_semi").groupBy("term").agg(F.sum("docs").alias("holders"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * all_docs + 2) / (2 * F.col("holders") + 1)))
    weighed = asked.join(held, "term").select("item_id", "term", weight.alias("weight"))
    blocks = -(-asked.select("item_id").distinct().count() // QUERY_BLOCK)
    weighed = stored(weighed.withColumn("query_block", F.pmod(F.xxhash64("item_id"), F.lit(max(blocks, 1)))), "weighed-terms")

    # The row of a shard's documents brings the queries of a block, all others the blocks of their terms.
    asks = F.to_json(F.collect_list(F.struct("item_id", "term", "weight")))
    wanted = weighed.groupBy("query_block").agg(F.lit("").alias("term"), asks.alias("queries")).unionByName(
        weighed.select("query_block", "term").distinct().withColumn("queries", F.lit(None).cast("string")))
    wanted = broadcast_within(stored(wanted, "wanted-terms"), 100 + F.octet_length("term") + F.coalesce(F.octet_length("queries"), F.lit(0)))

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        about = rows["term"] == ""
        documents = rows[about].iloc[0]
        ids, words = np.frombuffer(documents["data"], dtype=np.int64).reshape(2, -1)
        norms = Norms(words, all_docs, all_words)
        postings = {term: Postings(part, norms) for term, part in rows[~about].sort_values("first").groupby("term")}
        items: dict[int, list[tuple[int, Postings]]] = {}
        for q in json.loads(documents["queries"]):
            if q["term"] in postings:
                items.setdefault(q["item_id"], []).append((q["weight"], postings[q["term"]]))
        out = []
        for item, terms in items.items():
            found, scores = best_in_shard(terms, len(ids), best)
            top = np.lexsort((ids[found], -scores))[:best]
            out.append(pd.DataFrame({"item_id": item, "doc_id": ids[found][top], "score": scores[top]}))
        return pd.concat(out) if out else pd.DataFrame({"item_id": [], "doc_id": [], "score": []}, dtype="int64")

    found = index.join(wanted, "term").groupBy("query_block", "shard").applyInPandas(answer, "item_id long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents closest in words to each benchmark item."""
    index = stored(build_index(read_table(spark, source_dir, "documents")), "word-index")
    return search(index, read_table(spark, source_dir, "benchmark"))
