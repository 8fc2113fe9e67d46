"""Find near-duplicate documents with b-bit MinHash and confirm every link exactly.

A document is the set of its word shingles. Of the minima of many hash functions only
the low two bits are kept, packed into a few longs; whole minima are used once, hashed
in bands, to find candidates. Bit counts of two signatures estimate the similarity,
corrected for chance agreement, and the pairs that may reach the threshold are
confirmed on the full sets.

Documents with equal sets are one class from the start. Within a band's bucket, its
best-connected member is compared with the others, which joins nearly all of a group.
Documents that buckets connect form a family; members that stay outside its largest
group are then compared with the rest of the family in blocks, of which only confirmed
links leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import broadcast_within, free_name, read_table, stored

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BANDS, BAND_ROWS = 32, 5
HASHES = BANDS * BAND_ROWS
LOW_BITS = 2
PER_LONG = 64 // LOW_BITS
# Two unrelated minima agree in their low bits with this chance.
CHANCE = 0.5 ** LOW_BITS
# Pairs estimated this far under the threshold are dropped: about four standard errors.
MARGIN = 0.15
BLOCK_ROWS = 512
REMEMBERED_WORDS = 500_000

MULTIPLIERS = np.random.default_rng(5).integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)
MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)]
SKETCH = "doc_id long, n_shingles long, digest binary, bands array<int>, signature array<long>"


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: str | None, n: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's n-word shingles, A-Z lower-cased.

    A text of fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(n, len(h))
    mixed = np.full(len(h) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX[0] + h[k:len(h) - width + 1 + k]
    mixed = (mixed ^ (mixed >> np.uint64(30))) * MIX[1]
    return np.unique(mixed ^ (mixed >> np.uint64(31)))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The 32-bit minimum of every hash function, a bounded stretch of the set at a time."""
    least = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint64)
    for at in range(0, len(shingles), 2048):
        part = shingles[None, at:at + 2048] * MULTIPLIERS[:, None]
        np.minimum(least, part.min(axis=1) >> np.uint64(32), out=least)
    return least


def packed_low_bits(least: np.ndarray) -> np.ndarray:
    low = (least & np.uint64((1 << LOW_BITS) - 1)).reshape(-1, PER_LONG)
    shifts = np.arange(0, 64, LOW_BITS, dtype=np.uint64)
    return np.bitwise_or.reduce(low << shifts, axis=1).view(np.int64)


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Set size, digest of the set, band keys and b-bit signature of every document."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                s = shingle_set(text, shingle_words, hashes)
                if len(s):
                    least = minima(s)
                    bands = [xxhash.xxh32_intdigest(b.tobytes(), k) for k, b in enumerate(least.reshape(BANDS, -1))]
                    rows.append((doc_id, len(s), xxhash.xxh128_digest(s.tobytes()),
                                 np.array(bands, dtype=np.uint32).view(np.int32), packed_low_bits(least)))
                else:
                    rows.append((doc_id, 0, None, None, None))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in SKETCH.split(", ")])

    return docs.select("doc_id", "text").mapInPandas(sketch, SKETCH)


def agreeing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of hash functions whose low bits agree, by bit counts over packed signatures."""
    differ = a ^ b
    differ = (differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555)
    return 1 - np.bitwise_count(differ).sum(axis=-1) / HASHES


def estimate(left: str, right: str) -> Column:
    """Similarity of two packed signatures, corrected for chance agreement."""
    differ = F.zip_with(left, right, lambda a, b: a.bitwiseXOR(b))
    each = F.transform(differ, lambda d: F.bit_count(
        d.bitwiseOR(F.shiftrightunsigned(d, 1)).bitwiseAND(F.lit(0x5555555555555555))))
    agree = 1 - F.aggregate(each, F.lit(0), lambda total, n: total + n) / HASHES
    return (agree - CHANCE) / (1 - CHANCE)


def full_sets(docs: DataFrame, members: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, shingles): the whole shingle sets of the documents listed in ``members``."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [
                shingle_set(t, shingle_words, hashes).tobytes() for t in batch["text"]]})

    texts = docs.join(broadcast_within(members, 16), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return stored(texts.select("doc_id", "text").mapInPandas(sets, "doc_id long, shingles binary"), "shingle-sets")


def are_similar(one: np.ndarray, others: list[np.ndarray], min_percent: int) -> np.ndarray:
    """Whether ``one`` set shares enough of its union with each of ``others`` (all sorted and not empty)."""
    sizes = np.array([len(o) for o in others])
    values = np.concatenate(others)
    hits = one[np.minimum(np.searchsorted(one, values), len(one) - 1)] == values
    both = np.add.reduceat(hits.astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * both >= min_percent * (len(one) + sizes - both)


def confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) of doc_ids whose full shingle sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        as_set = lambda raw: np.frombuffer(raw, dtype=np.uint64)
        return pd.Series([bool(are_similar(as_set(a), [as_set(b)], min_percent)[0]) for a, b in zip(left, right)], dtype=bool)

    left, right = (sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(f"set_{k}")) for k in ("a", "b"))
    return stored(pairs.join(left, "a").join(right, "b").where(similar("set_a", "set_b")).select("a", "b"), "links")


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node of ``links`` (a, b).

    Every round hooks each component's label to the smallest neighbouring label, then
    shortens the chains; labels only fall, so the smallest node of a component wins.
    """
    labels = stored(links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                    .withColumn("component", F.col("node")), "components")
    while True:
        small = broadcast_within(labels, 32)
        of = lambda k: small.select(F.col("node").alias(k), F.col("component").alias(f"c{k}"))
        edges = links.join(of("a"), "a").join(of("b"), "b").where("ca != cb")
        hooks = stored(edges.groupBy(F.greatest("ca", "cb").alias("component")).agg(F.min(F.least("ca", "cb")).alias("to")), "hooks")
        if hooks.isEmpty():
            return labels
        hook = broadcast_within(hooks, 32)
        step = labels.join(hook, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        labels = stored(step.join(hook, "component", "left")
                        .select("node", F.coalesce("to", "component").alias("component")), "components")


def links_across(members: DataFrame, sketched: DataFrame, sets: DataFrame, least: float, min_percent: int) -> DataFrame:
    """Links between documents that share a band but are not yet in one component.

    ``members`` holds (doc_id, family, component). In each family the members outside its
    largest component ask all others. Both sides are dealt into blocks, so a task
    holds two blocks of a family, whatever its size.
    """
    sizes = stored(members.groupBy("family", "component").agg(F.count("*").alias("n")), "family-parts")
    parts = sizes.groupBy("family").agg(F.max(F.struct("n", "component"))["component"].alias("main"),
                                        F.count("*").alias("parts"), F.sum("n").alias("members"))
    blocks = F.ceil(F.col("members") / BLOCK_ROWS).cast("int")
    split = stored(parts.where("parts > 1").select("family", "main", blocks.alias("blocks")), "split-families")
    rows = (members.join(broadcast_within(split, 32), "family")
            .join(sketched.select("doc_id", "bands", "signature"), "doc_id").join(sets, "doc_id")
            .withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")))
    rows = stored(rows, "split-members")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asking = rows.where("component != main").select("*", F.col("own").alias("asks"), every.alias("block"))
    asked = rows.select("*", F.col("own").alias("block"), every.alias("asks"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        links: list[tuple[int, int]] = []
        if len(left) and len(right):
            ids, group = right["doc_id"].to_numpy(), right["component"].to_numpy()
            bands, bits = np.stack(right["bands"]), np.stack(right["signature"]).view(np.uint64)
            in_main = group == right["main"].to_numpy()
            shingles = [np.frombuffer(s, dtype=np.uint64) for s in right["shingles"]]
            for one in left.itertuples():
                agree = agreeing(bits, np.asarray(one.signature).view(np.uint64))
                likely = (group != one.component) & ((agree - CHANCE) / (1 - CHANCE) >= least)
                # Where both members ask, the smaller one's question is enough.
                near = np.flatnonzero(likely & (in_main | (ids > one.doc_id)) & (bands == one.bands).any(axis=1))
                if len(near):
                    found = are_similar(np.frombuffer(one.shingles, dtype=np.uint64), [shingles[k] for k in near], min_percent)
                    links += [(min(one.doc_id, i), max(one.doc_id, i)) for i in ids[near[found]].tolist()]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    keys = ["family", "asks", "block"]
    return stored(asking.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(compare, "a long, b long"), "links")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          min_percent: int = MIN_PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable over links).

    Two documents are linked when their shingle sets share at least ``min_percent``
    percent of their union. Texts without words are linked with nothing. doc_id must
    not repeat for different texts; repeated rows fall into one component. Rows with a
    null doc_id have a null component.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    least = min_percent / 100 - MARGIN
    sketched = stored(sketches(docs, shingle_words), "sketches")
    known = sketched.where("doc_id is not null and n_shingles > 0")
    same = stored(known.groupBy("digest").agg(F.min("doc_id").alias("class_id")), "set-classes")
    classes = known.join(same.select(F.col("class_id").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    classes = stored(classes, "classes")

    banded = classes.select("doc_id", F.posexplode("bands").alias("band", "key"))
    shared = banded.groupBy("band", "key").agg(F.count("*").alias("members")).where("members > 1")
    buckets = stored(banded.join(broadcast_within(stored(shared, "shared-bands"), 24), ["band", "key"]), "buckets")
    # A text that its copies were made from meets more of them than they meet one another.
    ranks = stored(buckets.groupBy("doc_id").agg(F.sum("members").alias("met")), "bucket-ranks")
    ranked = buckets.join(broadcast_within(ranks, 24), "doc_id")
    heads = ranked.groupBy("band", "key").agg(F.max(F.struct("met", (-F.col("doc_id")).alias("id")))["id"].alias("minus"))
    pairs = (buckets.join(broadcast_within(stored(heads, "bucket-heads"), 24), ["band", "key"])
             .select(F.least("doc_id", -F.col("minus")).alias("a"), F.greatest("doc_id", -F.col("minus")).alias("b"))
             .where("a != b").distinct())
    pairs = stored(pairs, "bucket-pairs")
    bits = lambda k: classes.select(F.col("doc_id").alias(k), F.col("signature").alias(f"bits_{k}"))
    likely = pairs.join(bits("a"), "a").join(bits("b"), "b").where(estimate("bits_a", "bits_b") >= least).select("a", "b")
    sets = full_sets(docs, ranks.select("doc_id"), shingle_words)
    links = confirmed(likely, sets, min_percent)

    found = components(links)
    family = components(pairs).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    placed = family.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "family", F.coalesce("component", "doc_id").alias("component"))
    more = links_across(stored(placed, "placed"), classes, sets, least, min_percent)
    if not more.isEmpty():
        found = components(links.unionByName(more))

    members = same.join(found.select(F.col("node").alias("class_id"), "component"), "class_id", "left").select(
        "digest", F.coalesce("component", "class_id").alias("component"))
    return sketched.select("doc_id", "n_shingles", "digest").join(members, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_duplicates(spark: SparkSession, source_dir: str, shingle_words: int = 4) -> DataFrame:
    """The near-duplicate group of every document and which one of each group to keep."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"), shingle_words)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def one_of_each_group(docs: DataFrame, **how) -> DataFrame:
    """``docs`` without near duplicates: the smallest doc_id of each group stays, once.

    Rows with a null doc_id are grouped by their text like all others and stay only
    where their group has no doc_id. Rows equal in doc_id and text count as one, also
    when the text has no words.
    """
    if not docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return one_row_of_each_group(docs, **how)
    repeated = near_duplicate_groups(docs, **how).where("doc_id != component_id").select("doc_id").distinct()
    others = broadcast_within(stored(repeated, "repeated-documents"), 16)
    key = free_name(docs, "_doc")
    return docs.join(others.withColumnRenamed("doc_id", key), docs["doc_id"] == F.col(key), "left_anti")


def one_row_of_each_group(docs: DataFrame, **how) -> DataFrame:
    """The same where doc_id does not name a row: rows are numbered first and grouped by number."""
    row = free_name(docs, "_row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    firsts = rows.groupBy("doc_id", F.sha2("text", 256)).agg(F.min(row).alias(row)).select(row)
    once = stored(rows.join(firsts, row, "left_semi").select(F.col(row).alias("doc_id"), "text", F.col("doc_id").alias("name")),
                  "distinct-documents")
    groups = near_duplicate_groups(once, **how).select("doc_id", "component_id")
    kept = (once.select("doc_id", "name").join(groups, "doc_id").groupBy("component_id")
            .agg(F.min(F.struct(F.col("name").isNull().alias("unnamed"), "name", "doc_id"))["doc_id"].alias(row)).select(row))
    return rows.join(kept, row, "left_semi").select(*docs.columns)
