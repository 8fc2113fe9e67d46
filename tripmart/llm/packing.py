"""Pack documents into fixed token windows by concatenating and cutting.

All documents form one long token stream. The first pass encodes each document once
and keeps the running total inside its partition; prefix sums over the partitions'
totals then give every document its place in the stream, and the second pass cuts at
multiples of the window. Only the last window can be short. A window that spans two
partitions is simply described by the pieces from both.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm.common import bound_batches, read_table, stored

VOCABULARY = "byte_bpe_50k.tiktoken"
WINDOW_TOKENS = 1024
END_OF_DOCUMENT = 0
# Rows hold whole texts, so what Python hands back is cut by bytes of ids.
FLUSH_BYTES = 4 << 20
# The rank file's library gives up on white space much longer than this.
LONG_SPACE = re.compile(r"\s{100000}")

# How byte-level vocabularies of this kind split a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

STREAM = "doc_id long, part int, part_start long, doc_tokens long, ids binary"
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")


def text_encoding(ranks_path: str) -> tiktoken.Encoding:
    """The encoding of a file of base64 byte strings and their ranks.

    The special string that ends texts has the id after the last rank.
    """
    with open(ranks_path, "rb") as f:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


class TextIds:
    """The ids of texts, as little-endian unsigned 32-bit numbers.

    Texts with very long white space go through the other library that reads this
    vocabulary, from the file of the same name that ends in .json; it is slower.
    """

    def __init__(self, ranks_path: str):
        self.ranks_path, self.fast, self.slow = ranks_path, text_encoding(ranks_path), None

    def of(self, text: str) -> bytes:
        if not LONG_SPACE.search(text):
            return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        self.slow = self.slow or Tokenizer.from_file(os.path.splitext(self.ranks_path)[0] + ".json")
        return np.array(self.slow.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def encoded(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Each document's ids (with the end mark) and its place in its partition's stream."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_in, part, position = TextIds(ranks_path), TaskContext.get().partitionId(), 0
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = ids_in.of(text or "") + end
                rows.append((doc_id, part, position, len(ids) // 4, ids))
                position += len(ids) // 4
                held += len(ids)
                if held > FLUSH_BYTES:
                    yield pd.DataFrame(rows, columns=["doc_id", "part", "part_start", "doc_tokens", "ids"])
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=["doc_id", "part", "part_start", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(encode, STREAM)


def cut(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """Cut documents, placed in the stream by ``begin``, at multiples of ``window``."""
    names = [c.split()[0] for c in PIECES.split(", ")]
    for batch in batches:
        rows, held = [], 0
        for doc_id, begin, tokens, ids in zip(batch["doc_id"], batch["begin"], batch["doc_tokens"], batch["ids"]):
            edges = [begin, *range((begin // window + 1) * window, begin + tokens, window), begin + tokens]
            for a, b in zip(edges, edges[1:]):
                piece = ids[(a - begin) * 4:(b - begin) * 4]
                rows.append((doc_id, a - begin, b - a, zlib.crc32(piece), tokens, a // window, a % window, piece))
            held += len(ids)
            if held > FLUSH_BYTES:
                yield pd.DataFrame(rows, columns=names)
                rows, held = [], 0
        yield pd.DataFrame(rows, columns=names)


def pack(docs: DataFrame, ranks_path: str, window: int = WINDOW_TOKENS) -> DataFrame:
    """The pieces of ``docs`` in windows of ``window`` tokens, with their ids.

    ``ranks_path`` names the vocabulary's rank file, at the same path on every executor.
    A null text counts as empty: its only token is the end mark. Repeated rows are
    packed as often as they occur. A document longer than a window is cut as often as
    needed; neither long documents nor long runs of one character need special care. An empty table gives no pieces. The encoded stream is stored once, so
    places in it are the same for every later read.
    """
    bound_batches(docs.sparkSession)
    stream = stored(encoded(docs, ranks_path), "token-stream")
    totals = stream.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    # One row per partition of the input, however many documents there are.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = stream.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("part_start")).alias("begin"), "doc_tokens", "ids")
    return placed.mapInPandas(lambda batches: cut(batches, window), PIECES)


def sequences(pieces: DataFrame) -> DataFrame:
    """Assemble whole windows: sequence_id, its ids in order and the documents in it.

    A window holds at most its size in pieces, so groups are bounded.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (pieces.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.col("parts.doc_id").alias("doc_ids"),
                    F.aggregate("parts.ids", F.lit(b""), lambda done, ids: F.concat(done, ids)).alias("ids")))


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, source_dir, "documents")
    return pack(docs, os.path.join(folder, VOCABULARY)).drop("ids")
