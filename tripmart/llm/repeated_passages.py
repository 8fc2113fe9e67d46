"""Remove every byte that lies in a long string which also starts somewhere else.

The search sorts text positions into buckets by the string that begins there, as a
suffix array built by bucket-pointer refinement does. The first buckets come from short
strings; a bucket's identifier is then refined with the identifier found at a later
offset, and refined identifiers are reused, so strings double in length with every step.
Positions that are alone in their bucket are finished and never looked at again.

Most of what repeats is long, so texts are first cut into chunks where their content says
so. Chunks that cover equal bytes are settled as a whole, and only one of them goes on. Three
refinements follow, and each moves only what the last one left over:

1. Strings of GRAM bytes at anchors. Of all such strings inside a window of the wanted
   length, the one with the smallest identifier is the window's anchor, so equal windows
   have equal anchors at equal offsets, and few positions are anchors.
2. Blocks of neighbouring windows with a repeated anchor: the bytes that all windows of
   a block share tell whether any can be repeated, the bytes they cover whether all are.
3. Single windows of the blocks that this leaves undecided.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import bound_batches, broadcast_within, read_table, stored

MIN_BYTES = 200
GRAM = 64
BLOCK = 32
# Chunks end where the next eight bytes, mixed, fall below a bound: after CHUNK more bytes on average.
CHUNK = LEAST_CHUNK = 512
# What one identifier takes in a broadcast hash table, the copies made while it grows included.
NAME_BYTES = 64
# Texts are worked through in stretches of this many bytes, however long they are.
STRETCH = 1 << 18

BYTE_CODES = np.random.default_rng(11).integers(0, 1 << 64, 256, dtype=np.uint64)
FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]


def refine(front: np.ndarray, later: np.ndarray, length: int | np.ndarray = 0) -> np.ndarray:
    """Bucket identifiers of longer strings from those at their start and at a later offset."""
    mixed = (front + np.asarray(length).astype(np.uint64)) * FACTORS[0] + later
    mixed ^= mixed >> np.uint64(29)
    mixed *= FACTORS[1]
    mixed ^= mixed >> np.uint64(32)
    return mixed


class Stretch:
    """Some bytes of one or more documents with the bucket identifiers of their positions."""

    def __init__(self, parts: list[tuple[int, int, bytes]], window: int):
        self.window = window
        self.data = np.frombuffer(b"".join(p for _, _, p in parts), dtype=np.uint8)
        lengths = np.array([len(p) for _, _, p in parts])
        ends = np.cumsum(lengths)
        starts = [np.arange(e - n, e - window + 1) for e, n in zip(ends, lengths)]
        self.starts = np.concatenate(starts)  # of every window that lies in one document
        counts = lengths - window + 1
        self.row = np.repeat([row for row, _, _ in parts], counts)
        self.shift = np.repeat([at for _, at, _ in parts] - (ends - lengths), counts)  # place in the document
        self.grams = BYTE_CODES[self.data]
        length = 1
        while length < GRAM:
            self.grams = refine(self.grams[:-length], self.grams[length:])
            length *= 2
        self.double = refine(self.grams[:-GRAM], self.grams[GRAM:])

    def names(self, at: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Identifiers of the strings of ``length`` bytes (2 to 4 GRAM) that start at ``at``."""
        return refine(self.double[at], self.double[at + length - 2 * GRAM], length)

    def anchors(self) -> np.ndarray:
        """The anchor of every window: the first of its smallest grams."""
        value, place = self.grams, np.arange(len(self.grams), dtype=np.int32)
        width, wanted = 1, self.window - GRAM + 1
        while width < wanted:
            step = min(width, wanted - width)
            later = value[step:] < value[:-step]
            place = np.where(later, place[step:], place[:-step])
            value = np.minimum(value[step:], value[:-step])
            width += step
        return place[self.starts]


def stretches(texts: list[bytes], wanted: list[list[tuple[int, int]]], window: int) -> Iterator[Stretch]:
    """The ``wanted`` ranges (first, end) of each text's windows, a bounded number of bytes at a time."""
    parts, held = [], 0
    for row, (text, ranges) in enumerate(zip(texts, wanted)):
        for first, end in ranges:
            for at in range(first, end, STRETCH):
                parts.append((row, at, text[at:min(at + STRETCH, end) + window - 1]))
                held += len(parts[-1][2])
                if held >= STRETCH:
                    yield Stretch(parts, window)
                    parts, held = [], 0
    if parts:
        yield Stretch(parts, window)


def chunk_starts(text: bytes, windows: int) -> list[int]:
    """Where the chunks of a text with so many windows begin; equal passages are cut alike."""
    starts = [0]
    for at in range(0, windows, STRETCH):
        eight = np.ndarray(min(STRETCH, windows - at), "<u8", text, at, (1,))
        for cut in np.flatnonzero(eight * FACTORS[0] < np.uint64((1 << 64) // CHUNK)).tolist():
            if at + cut - starts[-1] >= LEAST_CHUNK:
                starts.append(at + cut)
    return starts


def chunks(texts: DataFrame) -> DataFrame:
    """(digest, doc_id, start, windows) of every chunk; the digest is that of all bytes its windows cover."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, body in zip(batch["doc_id"], batch["body"]):
                windows = len(body) - MIN_BYTES + 1
                starts = chunk_starts(body, windows) if windows > 0 else []
                for start, end in zip(starts, [*starts[1:], windows]):
                    rows.append((xxhash.xxh3_128_digest(body[start:end + MIN_BYTES - 1]), doc_id, start, end - start))
            yield pd.DataFrame(rows, columns=["digest", "doc_id", "start", "windows"])

    return texts.mapInPandas(cut, "digest binary, doc_id long, start int, windows int")


def run_heads(*columns: np.ndarray) -> np.ndarray:
    """Where a new run of equal values begins."""
    new = np.zeros(len(columns[0]), dtype=bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def ranges_without(settled: list | None, windows: int) -> list[tuple[int, int]]:
    """What the settled chunks (start, windows) leave of so many windows."""
    left, at = [], 0
    for chunk in sorted(settled if settled is not None else [], key=lambda c: c["start"]):
        if chunk["start"] > at:
            left.append((at, chunk["start"]))
        at = chunk["start"] + chunk["windows"]
    return [*left, (at, windows)] if at < windows else left


def scan(texts: DataFrame, rows: Callable[[Stretch, pd.DataFrame], dict[str, np.ndarray]], schema: str) -> DataFrame:
    """Apply ``rows`` to every stretch of the texts; its ``row`` column becomes the doc_id.

    Chunks listed in a column ``settled`` are left out.
    """

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, bodies = batch["doc_id"].to_numpy(), list(batch["body"])
            wanted = [ranges_without(settled, len(body) - MIN_BYTES + 1) for settled, body in zip(batch["settled"], bodies)]
            for stretch in stretches(bodies, wanted, MIN_BYTES):
                out = rows(stretch, batch)
                if "row" in out:
                    out["doc_id"] = ids[out.pop("row")]
                yield pd.DataFrame({k: v.view(np.int64) if v.dtype == np.uint64 else v for k, v in out.items()})

    return texts.mapInPandas(each, schema)


def placed_anchor_grams(s: Stretch, batch: pd.DataFrame) -> dict[str, np.ndarray]:
    anchors = s.anchors()
    heads = run_heads(anchors)
    return {"gram": s.grams[anchors[heads]], "row": s.row[heads], "at": (anchors[heads] + s.shift[heads]).astype(np.int32)}


def window_blocks(s: Stretch, batch: pd.DataFrame) -> dict[str, np.ndarray]:
    """Blocks of windows whose anchor is listed in the batch's ``marks``."""
    anchors = s.anchors()
    runs = run_heads(anchors)
    marked = np.concatenate([np.stack([np.full(len(m), r), m]) for r, m in enumerate(batch["marks"])], axis=1)
    key = lambda row, at: (row.astype(np.int64) << 40) + at
    listed = np.isin(key(s.row[runs], anchors[runs] + s.shift[runs]), key(marked[0], marked[1]))
    repeated = np.repeat(listed, np.diff(np.append(runs, len(anchors))))
    starts, anchors, row, shift = s.starts[repeated], anchors[repeated], s.row[repeated], s.shift[repeated]
    block = (anchors - starts) // BLOCK
    heads = run_heads(anchors, block)
    count = np.diff(np.append(heads, len(starts)))
    nearest_start = anchors[heads] - block[heads] * BLOCK
    return {"core": s.names(nearest_start, s.window - BLOCK + 1), "cover": s.names(starts[heads], s.window - 1 + count),
            "row": row[heads], "start": (starts[heads] + shift[heads]).astype(np.int32), "windows": count.astype(np.int32)}


def single_windows(s: Stretch, batch: pd.DataFrame) -> dict[str, np.ndarray]:
    """Identifiers of the windows that lie in the blocks listed in the batch's ``marks``."""
    place, wanted = s.starts + s.shift, np.zeros(len(s.starts), dtype=bool)
    heads = run_heads(s.row, s.shift)  # of every unbroken range
    for r, lo, hi in zip(s.row[heads], heads, np.append(heads[1:], len(s.row))):
        for mark in batch["marks"].iloc[r]:
            start, windows = divmod(int(mark), 2 * BLOCK)  # both in one number, to keep the lists short
            at = start - place[lo]
            wanted[lo + max(at, 0):max(lo, min(lo + at + windows, hi))] = True
    return {"name": s.names(s.starts[wanted], s.window), "row": s.row[wanted], "start": place[wanted].astype(np.int32)}


def beside_equals(batches: Iterator[pd.DataFrame], name: str) -> Iterator[pd.DataFrame]:
    """Of one sorted partition, the rows with a neighbour of the same ``name``, and the two outermost rows."""
    held, same_before, outermost = None, False, True
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if rows.empty:
            continue
        names = rows[name].to_numpy()
        same = names[1:] == names[:-1]
        found = rows.assign(repeated=np.append(same_before, same) | np.append(same, False), outermost=False)
        found.loc[found.index[0], "outermost"] = outermost
        same_before, outermost = found["repeated"].iloc[-1], outermost and len(rows) == 1
        held, found = rows[-1:], found[:-1]  # the last row's next neighbour is still to come
        yield found[found["repeated"] | found["outermost"]]
    if held is not None:
        yield held.assign(repeated=same_before, outermost=True)


def repeated_rows(rows: DataFrame, name: str) -> DataFrame:
    """The stored ``rows`` whose identifier ``name`` occurs twice or more.

    They are sorted by all their columns over all partitions, so a frequent identifier is
    spread over several. One that crosses a border shows in the outermost rows, of which
    every partition has two.
    """
    columns = [name, *(c for c in rows.columns if c != name)]
    schema = ", ".join(f"{c} {t}" for c, t in rows.select(*columns).dtypes) + ", repeated boolean, outermost boolean"
    ordered = rows.select(*columns).repartitionByRange(*columns).sortWithinPartitions(*columns)
    found = stored(ordered.mapInPandas(lambda batches: beside_equals(batches, name), schema), "repeated-rows")
    borders = found.where("outermost")
    crossing = borders.groupBy(name).agg(F.count("*").alias("n")).where("n > 1").select(name)
    more = borders.where("not repeated").join(F.broadcast(crossing), name, "left_semi")
    return found.where("repeated").unionByName(more).select(*columns)


def with_marks(texts: DataFrame, marks: DataFrame, value: Column, value_bytes: int) -> DataFrame:
    """The documents that have marks, each with the list of its own."""
    lists = stored(marks.groupBy("doc_id").agg(F.collect_list(value).alias("marks")), "marks")
    # Lists may be too long to broadcast where their ids are not: then only texts with marks are shuffled.
    marked = texts.join(broadcast_within(lists.select("doc_id"), NAME_BYTES), "doc_id", "left_semi")
    return marked.join(broadcast_within(lists, NAME_BYTES + value_bytes * F.size("marks")), "doc_id")


def repeated_chunks(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The chunks that occur twice or more, and the texts with those of them that need no further look.

    The first chunk of each kind stays in, as it may share windows with other chunks.
    """
    every = stored(chunks(texts), "chunks")
    repeated = stored(every.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first"))
                      .where("n > 1").select("digest", "first"), "repeated-chunks")
    found = stored(every.join(broadcast_within(repeated, 2 * NAME_BYTES), "digest").select(
        "doc_id", "start", "windows", (F.struct("doc_id", "start") != F.col("first")).alias("settled")), "settled-chunks")
    lists = stored(found.where("settled").groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("settled")), "settled-lists")
    return found.drop("settled"), texts.join(broadcast_within(lists, NAME_BYTES + 16 * F.size("settled")), "doc_id", "left")


def repeated_windows(texts: DataFrame) -> DataFrame:
    """(doc_id, start, windows): runs of window starts whose string occurs more than once."""
    whole_chunks, texts = repeated_chunks(texts)
    anchors = stored(scan(texts, placed_anchor_grams, "gram long, doc_id long, at int"), "anchors")
    marked = with_marks(texts, repeated_rows(anchors, "gram"), F.col("at"), 4)
    blocks = stored(scan(marked, window_blocks, "core long, cover long, doc_id long, start int, windows int"), "window-blocks")

    # One block stands for all that cover the same bytes.
    covers = stored(blocks.groupBy("core", "cover").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "windows")).alias("one")), "covers")
    decided = repeated_rows(blocks.drop("core"), "cover").select("doc_id", "start", "windows")
    undecided = covers.groupBy("core").agg(F.count("*").alias("covers"), F.min("n").alias("least")).where(
        "covers > 1 and least = 1").select("core")
    open_blocks = covers.join(broadcast_within(stored(undecided, "undecided-cores"), NAME_BYTES), "core", "left_semi").select("one.*")
    marked = with_marks(texts, open_blocks, F.col("start").cast("long") * (2 * BLOCK) + F.col("windows"), 8)
    singles = stored(scan(marked, single_windows, "name long, doc_id long, start int"), "single-windows")
    found = repeated_rows(singles, "name").select("doc_id", "start", F.lit(1).alias("windows"))
    return whole_chunks.unionByName(decided).unionByName(found)


def span_edges(runs: np.ndarray, window: int) -> np.ndarray:
    """The edges (start, end, start, ...) of the maximal stretches that repeated windows cover.

    ``runs`` holds start and number of windows in the high and low half of each number, in order.
    """
    starts, ends = runs >> 32, np.maximum.accumulate((runs >> 32) + (runs & 0xFFFFFFFF) + window - 1)
    new = np.append(True, starts[1:] > ends[:-1])
    return np.stack([starts[new], ends[np.append(new[1:], True)]], axis=1).ravel().astype(np.int32)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """doc_id and the edges (start, end, start, ...) of what is to be removed from it, in order."""

    @F.pandas_udf("array<int>")
    def edges(runs: pd.Series) -> pd.Series:
        return pd.Series([span_edges(r, MIN_BYTES) for r in runs])

    run = F.shiftleft(F.col("start").cast("long"), 32) + F.col("windows")
    runs = repeated_windows(texts).groupBy("doc_id").agg(F.sort_array(F.collect_list(run)).alias("runs"))
    return stored(runs.select("doc_id", edges("runs").alias("edges")), "repeated-spans")


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, body, kept and n_spans: each text as UTF-8 bytes before and after removal.

    A byte goes when it lies in a string of MIN_BYTES bytes that starts at two or more
    places of the corpus, in one document or several; strings are judged on the input.
    A null text counts as empty. doc_id must be unique and not null; a text's copies
    under other ids are removed like any other repeat, all of them.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    spans = broadcast_within(repeated_spans(texts), NAME_BYTES + 4 * F.size("edges"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept, spans = [], []
            for body, removed in zip(batch["body"], batch["edges"]):
                edges = [0, *(() if removed is None else removed), len(body)]
                kept.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append(len(edges) // 2 - 1)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "body": batch["body"], "kept": kept, "n_spans": spans})

    return texts.join(spans, "doc_id", "left").mapInPandas(cut, "doc_id long, body binary, kept binary, n_spans long")


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are removed."""
    n_bytes, left = F.octet_length("body").cast("long"), F.octet_length("kept").cast("long")
    return without_repeats(read_table(spark, source_dir, "documents")).select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - left).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
